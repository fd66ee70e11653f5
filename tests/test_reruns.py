"""Reruns and batch-by-batch merges leave the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from velotags.plans import exports, loads
from velotags.plans.inputs import trips


def test_year_export_rerun_replaces(spark, sf001, tmp_path):
    out = str(tmp_path / "tags_by_year")
    first = sorted(tuple(r) for r in exports.export_post_tags_by_year(spark, sf001, out).collect())
    second = sorted(tuple(r) for r in exports.export_post_tags_by_year(spark, sf001, out).collect())
    assert first == second and len(first) > 0


def test_upsert_batch_by_batch_equals_all_at_once(spark, sf001):
    all_trips = trips(spark, sf001)
    files = sorted(r["file"] for r in all_trips.select("file").distinct().collect())
    table = None
    for name in files:
        table = loads.merge_trips(table, all_trips.filter(F.col("file") == name))
        table = loads.merge_trips(table, all_trips.filter(F.col("file") == name))
    at_once = loads.load_trips_upsert(spark, sf001)
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in at_once.collect())


def test_unpublished_version_is_never_read(spark, sf001, tmp_path):
    import os

    out = str(tmp_path / "tags_by_year")
    first = sorted(tuple(r) for r in exports.export_post_tags_by_year(spark, sf001, out).collect())
    # A run stopped before publishing leaves a version folder with no entry in the list.
    spark.createDataFrame([(1999, "partial")], "year INT, tag STRING").write.partitionBy("year").parquet(
        os.path.join(out, "version=99999999999999999999-stopped")
    )
    again = sorted(tuple(r) for r in exports.read_post_tags_by_year(spark, out).collect())
    assert again == first
