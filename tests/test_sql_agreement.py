"""Every job with an SQL statement returns exactly the rows that statement gives."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from velotags.plans import bikeshare, exports, loads, quality, reports

CASES = [
    ("ingest_trips", loads.ingest_trips, loads.INGEST_TRIPS_SQL),
    ("ingest_stations", loads.ingest_stations, loads.INGEST_STATIONS_SQL),
    ("ingest_languages", reports.ingest_languages, reports.INGEST_LANGUAGES_SQL),
    ("ingest_posts", loads.ingest_posts, reports.INGEST_POSTS_SQL),
    ("load_trips_upsert", loads.load_trips_upsert, loads.LOAD_TRIPS_UPSERT_SQL),
    ("trip_corrections", loads.trip_corrections, loads.TRIP_CORRECTIONS_SQL),
    ("trip_quarantine", loads.trip_quarantine, loads.TRIP_QUARANTINE_SQL),
    ("station_quarantine", loads.station_quarantine, loads.STATION_QUARANTINE_SQL),
    ("post_quarantine", loads.post_quarantine, loads.POST_QUARANTINE_SQL),
    ("duplicate_trip_lines", loads.duplicate_trip_lines, loads.DUPLICATE_TRIP_LINES_SQL),
    ("late_trip_lines", loads.late_trip_lines, loads.LATE_TRIP_LINES_SQL),
    ("batch_coverage", loads.batch_coverage, loads.BATCH_COVERAGE_SQL),
    ("file_line_counts", quality.file_line_counts, quality.FILE_LINE_COUNTS_SQL),
    ("file_first_lines", quality.file_first_lines, quality.FILE_FIRST_LINES_SQL),
    ("validate_trip_lines", quality.validate_trip_lines, quality.VALIDATE_TRIP_LINES_SQL),
    ("validate_post_lines", quality.validate_post_lines, quality.VALIDATE_POST_LINES_SQL),
    ("busiest_bike", bikeshare.busiest_bike, bikeshare.BUSIEST_BIKE_SQL),
    ("busiest_bike_route", bikeshare.busiest_bike_route, bikeshare.BUSIEST_BIKE_ROUTE_SQL),
    ("trips_of_bike", bikeshare.trips_of_bike, bikeshare.TRIPS_OF_BUSIEST_BIKE_SQL),
    ("bike_count", bikeshare.bike_count, bikeshare.BIKE_COUNT_SQL),
    ("bike_duration_ranking", bikeshare.bike_duration_ranking, bikeshare.BIKE_DURATION_RANKING_SQL),
    ("bike_monthly_usage", bikeshare.bike_monthly_usage, bikeshare.BIKE_MONTHLY_USAGE_SQL),
    ("top_bikes_per_month", bikeshare.top_bikes_per_month, bikeshare.TOP_BIKES_PER_MONTH_SQL),
    ("bike_idle_gaps", bikeshare.bike_idle_gaps, bikeshare.BIKE_IDLE_GAPS_SQL),
    ("bike_relocations", bikeshare.bike_relocations, bikeshare.BIKE_RELOCATIONS_SQL),
    ("heavy_users", bikeshare.heavy_users, bikeshare.HEAVY_USERS_SQL),
    ("heavy_users_by_month", bikeshare.heavy_users_by_month, bikeshare.HEAVY_USERS_BY_MONTH_SQL),
    (
        "subscription_duration_stats",
        bikeshare.subscription_duration_stats,
        bikeshare.SUBSCRIPTION_DURATION_STATS_SQL,
    ),
    ("daily_trip_counts", bikeshare.daily_trip_counts, bikeshare.DAILY_TRIP_COUNTS_SQL),
    ("overlong_trips", bikeshare.overlong_trips, bikeshare.OVERLONG_TRIPS_SQL),
    ("avg_duration_by_station", bikeshare.avg_duration_by_station, bikeshare.AVG_DURATION_BY_STATION_SQL),
    ("station_average_preview", bikeshare.station_average_preview, bikeshare.STATION_AVERAGE_PREVIEW_SQL),
    ("station_trip_counts", bikeshare.station_trip_counts, bikeshare.STATION_TRIP_COUNTS_SQL),
    ("round_trip_share", bikeshare.round_trip_share, bikeshare.ROUND_TRIP_SHARE_SQL),
    ("hourly_station_demand", bikeshare.hourly_station_demand, bikeshare.HOURLY_STATION_DEMAND_SQL),
    ("station_net_flow", bikeshare.station_net_flow, bikeshare.STATION_NET_FLOW_SQL),
    ("station_name_variants", bikeshare.station_name_variants, bikeshare.STATION_NAME_VARIANTS_SQL),
    ("top_routes", bikeshare.top_routes, bikeshare.TOP_ROUTES_SQL),
    ("farthest_stations", bikeshare.farthest_stations, bikeshare.FARTHEST_STATIONS_SQL),
    ("station_pair_distances", bikeshare.station_pair_distances, bikeshare.STATION_PAIR_DISTANCES_SQL),
    ("nearest_stations", bikeshare.nearest_stations, bikeshare.NEAREST_STATIONS_SQL),
    ("trips_with_stations", bikeshare.trips_with_stations, bikeshare.TRIPS_WITH_STATIONS_SQL),
    ("distance_by_subscription", bikeshare.distance_by_subscription, bikeshare.DISTANCE_BY_SUBSCRIPTION_SQL),
    ("trips_without_station", bikeshare.trips_without_station, bikeshare.TRIPS_WITHOUT_STATION_SQL),
    ("trips_per_dock", bikeshare.trips_per_dock, bikeshare.TRIPS_PER_DOCK_SQL),
    ("landmark_usage_rollup", bikeshare.landmark_usage_rollup, bikeshare.LANDMARK_USAGE_ROLLUP_SQL),
    ("top_languages", reports.top_languages, reports.TOP_LANGUAGES_SQL),
    ("top_languages_sampled", reports.top_languages_sampled, reports.TOP_LANGUAGES_SAMPLED_SQL),
    ("post_head_sample", reports.post_head_sample, reports.POST_HEAD_SAMPLE_SQL),
    ("export_post_tags", exports.export_post_tags, reports.EXPORT_POST_TAGS_SQL),
    ("export_post_tags_by_year", exports.export_post_tags_by_year, reports.EXPORT_POST_TAGS_SQL),
    ("tag_counts_by_year", reports.tag_counts_by_year, reports.TAG_COUNTS_BY_YEAR_SQL),
    ("language_counts_by_year", reports.language_counts_by_year, reports.LANGUAGE_COUNTS_BY_YEAR_SQL),
    ("top_languages_for_year", reports.top_languages_for_year, reports.TOP_LANGUAGES_FOR_LATEST_YEAR_SQL),
    ("language_share_by_year", reports.language_share_by_year, reports.LANGUAGE_SHARE_BY_YEAR_SQL),
    ("language_rank_changes", reports.language_rank_changes, reports.LANGUAGE_RANK_CHANGES_SQL),
    ("language_growth", reports.language_growth, reports.LANGUAGE_GROWTH_SQL),
    ("language_first_year", reports.language_first_year, reports.LANGUAGE_FIRST_YEAR_SQL),
    ("report_text_lines", reports.report_text_lines, reports.REPORT_TEXT_LINES_SQL),
    ("unmatched_tags", reports.unmatched_tags, reports.UNMATCHED_TAGS_SQL),
    ("tag_case_variants", reports.tag_case_variants, reports.TAG_CASE_VARIANTS_SQL),
    ("tag_cooccurrence", reports.tag_cooccurrence, reports.TAG_COOCCURRENCE_SQL),
    ("tags_per_post", reports.tags_per_post, reports.TAGS_PER_POST_SQL),
    ("duplicate_posts", reports.duplicate_posts, reports.DUPLICATE_POSTS_SQL),
    ("posts_by_month", reports.posts_by_month, reports.POSTS_BY_MONTH_SQL),
    ("language_list_duplicates", reports.language_list_duplicates, reports.LANGUAGE_LIST_DUPLICATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
