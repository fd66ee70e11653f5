"""Properties that hold whatever the partitioning, repeats or route through storage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.lines import write_tables
from velotags.plans import bikeshare, exports, inputs, reports
from velotags.plans.exports import read_post_tags
from velotags.sources.languages import language_set
from velotags.sources.lines import read_table
from velotags.sources.posts import classify_post_lines, parse_posts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [_rows(bikeshare.bike_duration_ranking(spark, sf001)), _rows(reports.top_languages_report(spark, sf001))]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [_rows(bikeshare.bike_duration_ranking(spark, sf001)), _rows(reports.top_languages_report(spark, sf001))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few == many


def test_route_durations_add_up_to_busiest_total(spark, sf001):
    total = bikeshare.busiest_bike(spark, sf001).first()["total_duration"]
    route = bikeshare.trips_of_bike(spark, sf001)
    assert route.agg(F.sum("duration")).first()[0] == total
    assert bikeshare.busiest_bike_route(spark, sf001).count() == route.count()


def test_repeated_dictionary_lines_change_nothing(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "language_lines")
    last = lines.agg(F.max("line_no")).first()[0]
    doubled = lines.unionByName(
        lines.filter(F.col("line_no") >= 2).withColumn("line_no", F.col("line_no") + last + 1)
    )
    folder = str(tmp_path)
    doubled.write.parquet(os.path.join(folder, "language_lines.parquet"))
    read_table(spark, sf001, "post_lines").write.parquet(os.path.join(folder, "post_lines.parquet"))
    assert _rows(reports.top_languages_report(spark, folder)) == _rows(reports.top_languages_report(spark, sf001))


def test_report_over_export_equals_report_over_dump(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    exports.export_post_tags(spark, sf001, out_dir=out)
    langs = inputs.languages(spark, sf001)
    occ = read_post_tags(spark, os.path.join(out, "post_tags"))
    again = reports.top_languages_of(occ, langs)
    assert _rows(again) == _rows(reports.top_languages_report(spark, sf001))
    assert _rows(language_set(inputs.language_rows(spark, sf001))) == _rows(langs)


def test_posts_survive_an_xml_round_trip(spark, sf001):
    posts = parse_posts(read_table(spark, sf001, "post_lines"), with_type=True)
    rendered = posts.select(
        "file",
        "line_no",
        F.concat(
            F.lit("  "),
            F.to_xml(
                F.struct(
                    F.col("post_id").alias("_Id"),
                    F.col("post_type").alias("_PostTypeId"),
                    F.col("creation_date").alias("_CreationDate"),
                    F.col("tags").alias("_Tags"),
                ),
                {"rowTag": "row"},
            ),
        ).alias("value"),
    ).filter(F.col("post_id").isNotNull())
    again = classify_post_lines(rendered).filter(~F.col("malformed"))
    cols = ["file", "line_no", "post_id", "post_type", "creation_date", "tags"]
    assert _rows(again.select(*cols)) == _rows(posts.filter(F.col("post_id").isNotNull()).select(*cols))


def test_tiny_inputs(spark, tmp_path):
    # Invented one-station, one-trip data: the smallest non-empty inputs.
    folder = write_tables(
        spark,
        str(tmp_path),
        {
            "trip_lines": {"f/trips_20140101.csv": "1,60,2014-01-01 0:00,A,1,2014-01-01 0:01,A,1,5,Customer,"},
            "station_lines": {"stations.csv": "1,A,1.5,2.5,3,L,2014-01-01"},
        },
    )
    assert _rows(bikeshare.farthest_stations(spark, folder)) == [(1, 1, 0.0)]
    assert bikeshare.nearest_stations(spark, folder).count() == 0
    assert _rows(bikeshare.busiest_bike_route(spark, folder))[0][:2] == (1, 1)
