"""Jobs on a small hand-built data folder whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.lines import write_tables
from tests.test_ingest import POSTS
from velotags.plans import bikeshare, exports, loads, quality, reports

# Invented trips and stations; terminal 99 names no station.
TRIPS = "\n".join(
    [
        "1,6000,2013-08-29 14:13,Alpha,1,2013-08-29 15:53,Beta,2,10,Subscriber,94107",
        "2,4800,2013-08-29 9:5,Beta,2,2013-08-29 10:25,Alpha,1,10,Subscriber,94107",
        "3,9001,2013-08-30 8:00,Alpha,1,2013-08-30 10:30,Gamma,3,20,Customer,",
        "4,1800,2013-08-31 23:50,Gamma,3,2013-09-01 0:20,Depot,99,30,Customer,",
        "5,61,2013-09-01 7:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,02134,extra",
        "",
    ]
)
STATIONS = "\n".join(
    [
        "1,Alpha,37.0,-122.0,15,North,2013-08-05",
        "2,Beta,37.5,-121.5,19,North,2013-08-06",
        "3,Gamma,40.0,-118.0,11,South,8/7/2013",
    ]
)
# An invented language dictionary (the first two lines are skipped by position).
LANGUAGES = "\n".join(
    [
        "name,link",
        "Ada,http://example.org/ada",
        "Java,http://example.org/java",
        "Python,http://example.org/python",
        "C,http://example.org/c,,",
        "Ruby,",
        "Perl,http://example.org/a,b",
        "Java,http://example.org/java2",
    ]
)


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    return write_tables(
        spark,
        folder,
        {
            "trip_lines": {"feed00/trips_20130831.csv": TRIPS},
            "station_lines": {"stations.csv": STATIONS},
            "language_lines": {"languages.csv": LANGUAGES},
            "post_lines": {"dumps/posts_00.xml": POSTS},
        },
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_busiest_bike_is_largest_total(spark, small_dir):
    assert rows(bikeshare.busiest_bike(spark, small_dir)) == [(10, 10800)]


def test_farthest_stations(spark, small_dir):
    assert rows(bikeshare.farthest_stations(spark, small_dir)) == [(1, 3, 5.0)]


def test_busiest_bike_route_in_time_order(spark, small_dir):
    got = rows(bikeshare.busiest_bike_route(spark, small_dir))
    assert [(r[0], r[1]) for r in got] == [(1, 2), (2, 1)]


def test_counts(spark, small_dir):
    assert rows(bikeshare.bike_count(spark, small_dir)) == [(3,)]
    assert rows(bikeshare.heavy_users(spark, small_dir)) == [("", 10801)]
    assert rows(bikeshare.station_trip_counts(spark, small_dir)) == [(5, 4)]


def test_truncated_means(spark, small_dir):
    got = dict(rows(bikeshare.avg_duration_by_station(spark, small_dir)))
    assert got == {"Alpha": 7500, "Beta": 2430, "Gamma": 1800}
    preview = rows(bikeshare.station_average_preview(spark, small_dir))
    assert preview == [(1, "Alpha", 7500), (2, "Beta", 2430), (3, "Gamma", 1800)]


def test_trips_without_station_and_rollup(spark, small_dir):
    missing = rows(bikeshare.trips_without_station(spark, small_dir))
    assert [(r[2], r[5]) for r in missing] == [(4, "end")]
    rollup = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows(bikeshare.landmark_usage_rollup(spark, small_dir))}
    assert rollup[("total", None, None)] == (5, 21662)
    assert rollup[("landmark", "North", None)] == (4, 19862)
    assert rollup[("station", "South", 3)] == (1, 1800)


def test_idle_gaps_and_relocations(spark, small_dir):
    gaps = {r[3]: (r[4], r[5]) for r in rows(bikeshare.bike_idle_gaps(spark, small_dir))}
    assert gaps[2] == (None, None)
    assert gaps[1] == (2, 14 * 60 + 13 - (10 * 60 + 25))
    moves = rows(bikeshare.bike_relocations(spark, small_dir))
    assert [(r[3], r[4], r[5], r[6]) for r in moves] == [(4, 5, 99, 2)]


def test_station_net_flow(spark, small_dir):
    flow = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(bikeshare.station_net_flow(spark, small_dir))}
    assert flow[(99, dt.date(2013, 9, 1))] == (0, 1, 1)
    assert flow[(3, dt.date(2013, 8, 31))] == (1, 0, -1)


def test_top_languages_report(spark, small_dir):
    got = rows(reports.top_languages(spark, small_dir))
    assert got == [(2010, "java", 2), (2010, "c", 1), (2010, "python", 1), (2020, "python", 1)]
    lines = rows(reports.report_text_lines(spark, small_dir))
    assert lines[0] == (1, "2010 java 2")


def test_case_variants_and_unmatched(spark, small_dir):
    assert rows(reports.tag_case_variants(spark, small_dir)) == [("Java", "java", 1)]
    unmatched = {r[0]: r[1] for r in rows(reports.unmatched_tags(spark, small_dir))}
    assert unmatched["a&b"] == 2 and "java" not in unmatched


def test_export_round_trip(spark, small_dir):
    flat = sorted(rows(exports.export_post_tags(spark, small_dir)))
    by_year = sorted(rows(exports.export_post_tags_by_year(spark, small_dir)))
    assert flat == by_year and len(flat) == 13


def test_validation_reports(spark, small_dir):
    trips = dict((r[1], r[2]) for r in rows(quality.validate_trip_lines(spark, small_dir)))
    assert trips == {"ok": 5, "empty": 1}
    posts = rows(quality.validate_post_lines(spark, small_dir))
    assert posts == [("dumps/posts_00.xml", 3, 12, 1, 1, 0, 1)]


def test_upsert_keeps_latest_and_is_idempotent(spark, small_dir):
    table = loads.load_trips_upsert(spark, small_dir)
    assert table.count() == 5
    again = loads.merge_trips(table, table)
    assert sorted(rows(again)) == sorted(rows(table))


def test_upsert_merges_only_new_files_into_its_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    first = rows(loads.load_trips_upsert(spark, small_dir, out))
    assert sorted(rows(loads.load_trips_upsert(spark, small_dir, out))) == sorted(first)
    # An invented later batch corrects trip 1 and adds trip 6.
    later = "\n".join(
        [
            "1,60,2013-08-29 14:13,Alpha,1,2013-08-29 14:14,Beta,2,10,Subscriber,94107",
            "6,120,2013-09-02 8:00,Alpha,1,2013-09-02 8:02,Beta,2,10,Subscriber,94107",
            "7,x",
        ]
    )
    files = {"feed00/trips_20130831.csv": TRIPS, "feed00/trips_20130902.csv": later}
    grown = write_tables(spark, str(tmp_path / "grown"), {"trip_lines": files})
    merged = {r.trip_id: r.duration for r in loads.load_trips_upsert(spark, grown, out).collect()}
    assert merged == {1: 60, 2: 4800, 3: 9001, 4: 1800, 5: 61, 6: 120}
    parsed = loads.read_trip_quarantine(spark, f"{out}/lines").groupBy("file").count().collect()
    assert sorted(map(tuple, parsed)) == [("feed00/trips_20130831.csv", 1), ("feed00/trips_20130902.csv", 1)]


def test_batch_coverage(spark, small_dir):
    got = rows(loads.batch_coverage(spark, small_dir))
    assert got == [
        ("feed00/trips_20130831.csv", "feed00", dt.date(2013, 8, 29), dt.date(2013, 8, 31), 5, 0, 1)
    ]
