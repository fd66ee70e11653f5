"""Ingestion rules on small hand-built files, odd lines included."""

from __future__ import annotations

import datetime as dt

from tests.lines import lines_df
from velotags.sources.languages import ingest_language_lines, language_set
from velotags.sources.posts import ingest_post_lines, tag_occurrences
from velotags.sources.stations import ingest_station_lines, unique_stations
from velotags.sources.trips import classify_trip_lines, ingest_trip_lines

# Invented trip lines: valid ones plus every kind of defect the exports show.
TRIPS = "\n".join(
    [
        "1,6000,2013-08-29 14:13,Alpha,1,2013-08-29 15:53,Beta,2,10,Subscriber,94107",
        "2,4800,2013-08-29 9:5,Beta,2,2013-08-29 10:25,Alpha,1,10,Subscriber,94107",
        "3,9001,2013-08-30 8:00,Alpha,1,2013-08-30 10:30,Gamma,3,20,Customer,",
        "5,61,2013-09-01 7:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,02134,extra",
        "6,abc,2013-09-01 7:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,1",
        "7,60,2013-09-01 7:00:30,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,1",
        "8,60,2013-02-30 1:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,1",
        "9,60,2013-09-01 24:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,1",
        "10,60,2013-09-01 7:00,Beta,2,2013-09-01 7:01",
        "11, 60,2013-09-01 7:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,1",
        "12,99999999999,2013-09-01 7:00,Beta,2,2013-09-01 7:01,Beta,2,30,Subscriber,1",
        "99999999999,60,2013-09-01 7:00,A,2,2013-09-01 7:01,B,2,30,subscriber, 1234",
        "13,60,2013-09-01 7:00,Beta,2,bad,Beta,2,30,Subscriber,1",
        "",
    ]
)


def test_trip_reasons(spark):
    rows = classify_trip_lines(lines_df(spark, {"f/trips_20130901.csv": TRIPS})).orderBy("line_no")
    reasons = [r["reason"] for r in rows.collect()]
    assert reasons == [
        "ok",
        "ok",
        "ok",
        "ok",
        "bad_number",
        "bad_time",
        "bad_time",
        "bad_time",
        "short",
        "bad_number",
        "bad_number",
        "ok",
        "bad_time",
        "empty",
    ]


def test_trip_fields_kept_exactly(spark):
    ingest = ingest_trip_lines(lines_df(spark, {"f.csv": TRIPS}))
    trips = {r["trip_id"]: r for r in ingest.trips.collect()}
    assert trips[2]["start_date"] == dt.datetime(2013, 8, 29, 9, 5)
    assert trips[3]["zip_code"] == ""
    assert trips[5]["zip_code"] == "02134"
    big = trips[99999999999]
    assert big["subscription_type"] == "subscriber" and big["zip_code"] == " 1234"
    assert ingest.quarantine.count() == 9


def test_station_rules_and_first_row_wins(spark):
    # Invented stations: a repeated id, a name with a comma, a short line.
    text = "\n".join(
        [
            "1,Alpha,37.0,-122.0,15,North,2013-08-05",
            "2,Beta,37.5,-121.5,19,North,8/6/2013",
            "2,Beta later,1.0,1.0,5,South,2013-08-07",
            "3,Gamma, East,40.0,-118.0,11,South,8/7/2013",
            "4,Delta,40.0,-118.0,11",
            "5,Épsilon,41.,-.5,0,West,2014-01-01,extra",
        ]
    )
    ingest = ingest_station_lines(lines_df(spark, {"stations.csv": text}))
    assert ingest.quarantine.count() == 2
    stations = {r["station_id"]: r for r in unique_stations(ingest.stations).collect()}
    assert sorted(stations) == [1, 2, 5]
    assert stations[2]["name"] == "Beta" and stations[2]["installation"] == "8/6/2013"
    assert stations[5]["lat"] == 41.0 and stations[5]["lon"] == -0.5
    assert stations[1]["notes"] is None


def test_language_rules(spark):
    # An invented dictionary: header, one skipped line, trailing commas, a
    # missing link, a link with a comma and a repeated name.
    text = "\n".join(
        [
            "name,link",
            "Ada,http://example.org/ada",
            "Java,http://example.org/java",
            "Python,http://example.org/python",
            "C,http://example.org/c,,",
            "Ruby,",
            "Perl,http://example.org/a,b",
            "Java,http://example.org/java2",
            "ΩMEGA,http://example.org/omega",
        ]
    )
    rows = ingest_language_lines(lines_df(spark, {"languages.csv": text}))
    assert sorted(r["language"] for r in rows.collect()) == ["c", "java", "java", "python", "ωmega"]
    assert language_set(rows).count() == 4


# An invented post dump: framing lines, missing attributes, escaped tags,
# an empty tag list, a cut-short row and a non-numeric id.
POSTS = "\n".join(
    [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<posts>",
        '  <row Id="1" CreationDate="2010-01-01T00:00:00.000" Tags="&lt;python&gt;" />',
        '  <row Id="2" CreationDate="2010-03-01T00:00:00.000" Tags="&lt;java&gt;&lt;linux&gt;" />',
        '  <row Id="3" CreationDate="2010-04-01T00:00:00.000" Tags="&lt;java&gt;&lt;c&gt;" />',
        '  <row Id="4" CreationDate="2010-05-01T00:00:00.000" />',
        '  <row Id="5" Tags="&lt;java&gt;" />',
        '  <row Id="6" CreationDate="2009-12-31T23:59:59.999" Tags="&lt;c&gt;" />',
        '  <row Id="7" CreationDate="2020-12-31T23:59:59.999" Tags="&lt;python&gt;&lt;c#&gt;&lt;Java&gt;" />',
        '  <row Id="8" CreationDate="2021-01-01T00:00:00.000" Tags="&lt;python&gt;" />',
        '  <row Id="9" CreationDate="2011-01-01T00:00:00.000" Tags="&lt;a&amp;b&gt;&lt;&gt;&lt;a&amp;b&gt;" />',
        '  <row Id="10" CreationDate="2011-01-01T00:00:00.000" Tags="" />',
        '  <row Id="11" CreationDate="2011-01-0',
        '  <row Id="x" CreationDate="2011-02-01T00:00:00.000" Tags="&lt;go&gt;" />',
        "</posts>",
    ]
)


def test_posts_by_content_and_quarantine(spark):
    ingest = ingest_post_lines(lines_df(spark, {"dumps/posts_00.xml": POSTS}))
    assert [r["line_no"] for r in ingest.quarantine.collect()] == [12]
    posts = {r["line_no"]: r for r in ingest.posts.collect()}
    assert len(posts) == 11
    assert posts[2]["post_id"] == 1 and posts[13]["post_id"] is None
    assert posts[5]["tags"] is None and posts[6]["creation_date"] is None
    assert posts[11]["tags"] == ""
    occ = sorted((r["year"], r["tag"]) for r in tag_occurrences(ingest.posts).collect())
    assert (2011, "a&b") in occ and occ.count((2011, "a&b")) == 2
    assert (2020, "Java") in occ and (2020, "c#") in occ
    assert len(occ) == 13
