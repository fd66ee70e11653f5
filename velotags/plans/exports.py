"""Exports of post tag occurrences to Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotags.plans import inputs
from velotags.plans.loads import load_post_lines, read_loaded_posts
from velotags.sources.lines import POST_LINES, read_lines
from velotags.sources.posts import tag_occurrences
from velotags.sources.sinks import new_run_folder, publish_version, published_path, write_new_parquet

EXPORT_SCHEMA = "year INT, tag STRING"


def export_post_tags_to(spark: SparkSession, lines: DataFrame, out_dir: str) -> str:
    """Write every (year, tag) occurrence under ``out_dir/post_tags``.

    The dump is parsed once into ``out_dir/posts`` (posts plus quarantined
    malformed row lines); the export reads the posts back, so malformed lines
    never fail it. The tag table must not exist yet.
    """
    posts_dir = os.path.join(out_dir, "posts")
    load_post_lines(lines, posts_dir)
    occ = tag_occurrences(read_loaded_posts(spark, posts_dir)).select("year", "tag")
    target = os.path.join(out_dir, "post_tags")
    write_new_parquet(occ, target)
    return target


def export_post_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every (year, tag) occurrence of the dump to Parquet and return the written rows.

    No year or language filter and no deduplication: repeated lines give
    repeated rows.
    """
    out = out_dir or new_run_folder(spark, "export_post_tags")
    target = export_post_tags_to(spark, read_lines(spark, data_dir, POST_LINES), out)
    return spark.read.schema(EXPORT_SCHEMA).parquet(target)


def export_post_tags_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write tag occurrences partitioned by year, replacing any earlier run's output.

    Each run writes a new version of the table and publishes it only once it
    is complete; readers (and the returned frame) see the latest published
    version. Rerunning, or rerunning after a stop partway, therefore leaves
    the same content and never duplicates rows, and no earlier output is
    deleted.
    """
    out = out_dir or new_run_folder(spark, "export_post_tags_by_year")
    occ = inputs.post_tags(spark, data_dir)
    publish_version(by_year_slices(occ).select("year", "tag"), out, partition_by="year")
    return read_post_tags_by_year(spark, out)


def read_post_tags_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest published year-partitioned export, with year from the partition."""
    path = published_path(spark, table_dir)
    return spark.read.schema("tag STRING, year INT").parquet(path).select("year", "tag")


def by_year_slices(occurrences: DataFrame) -> DataFrame:
    """Range-partition occurrences on (year, a hash of the source line).

    Each task then holds a contiguous slice of one or two years and writes
    files into only those year folders, instead of every task writing a file
    into every year. The hash splits a year (or a very common tag) evenly
    across tasks, so no task receives a whole year. No partition count is
    fixed, so adaptive execution can merge slices of a small export.
    """
    salt = F.xxhash64("file", "line_no")
    return occurrences.repartitionByRange(F.col("year"), salt)


def read_post_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported (year, tag) table, partitioned by year or not."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path).select(F.col("year"), F.col("tag"))
