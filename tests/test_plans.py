"""Physical plans keep the intended shape: one XML parse, broadcast lookups, no Python."""

from __future__ import annotations

import contextlib
import io

from velotags.plans import bikeshare, demand, reports


def _plan(df) -> str:
    """The final physical plan after running the query (adaptive re-planning included)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    text = out.getvalue()
    return text.split("== Initial Plan ==")[0]


def test_report_parses_xml_once_and_broadcasts_languages(spark, sf001):
    plan = _plan(reports.top_languages_report(spark, sf001))
    assert plan.count("from_xml(") == 1
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "partial_count" in plan


def test_trip_parse_runs_once_above_the_scan(spark, sf001):
    plan = _plan(bikeshare.busiest_bike(spark, sf001))
    assert "Generate inline" in plan
    assert "DataFilters: []" in plan and plan.count("FileScan parquet") == 1
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_jobs(spark, sf001):
    for job in (
        reports.top_languages_report,
        reports.tag_cooccurrence,
        bikeshare.bike_idle_gaps,
        bikeshare.nearest_stations,
        bikeshare.station_net_flow,
    ):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_hot_key_sequence_is_split_by_day(spark, sf001):
    plan = _plan(bikeshare.bike_idle_gaps(spark, sf001))
    assert "hashpartitioning(bike_id" in plan and "_day" in plan


def test_heavy_jobs_never_funnel_into_one_task(spark, sf001):
    for job in (
        bikeshare.busiest_bike_route,
        bikeshare.bike_idle_gaps,
        bikeshare.station_net_flow,
        bikeshare.trips_with_stations,
        reports.tag_cooccurrence,
        reports.language_counts_by_year,
    ):
        plan = _plan(job(spark, sf001))
        assert "SinglePartition" not in plan, job.__name__


def test_ranking_gathers_only_one_row_per_partition(spark, sf001):
    plan = _plan(bikeshare.bike_duration_ranking(spark, sf001))
    single = plan.split("Exchange SinglePartition")
    assert len(single) == 2
    assert "_part" in single[1].split("Exchange")[0]
    assert "Scan ExistingRDD" in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = _plan(reports.language_list_duplicates(spark, sf001))
    assert "ReadSchema: struct<line_no:bigint,value:string>" in plan
    assert "GreaterThanOrEqual(line_no,2)" in plan


def test_reports_parse_the_dump_once(spark, sf001):
    for job in (reports.language_share_by_year, reports.language_rank_changes, reports.top_languages_for_year):
        assert _plan(job(spark, sf001)).count("from_xml(") == 1, job.__name__


def test_trip_jobs_parse_each_line_once(spark, sf001):
    for job in (bikeshare.bike_idle_gaps, bikeshare.bike_relocations, bikeshare.station_name_variants):
        assert _plan(job(spark, sf001)).count("FileScan parquet") == 1, job.__name__


def test_occupancy_never_gathers_all_hours_of_all_terminals(spark, sf001):
    lines = _plan(demand.station_occupancy_by_hour(spark, sf001)).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), len(lines))
            assert not any("Generate explode" in below for below in lines[i:end])
