"""Build small line tables for tests: text files as (file, line_no, value) rows."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from velotags.sources.lines import LINE_SCHEMA


def lines_df(spark: SparkSession, files: dict[str, str]):
    """One row per line of each file; a trailing newline gives a final empty line."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, dict[str, str]]) -> str:
    """Write line tables as ``<folder>/<table>.parquet`` and return the folder."""
    for table, files in tables.items():
        lines_df(spark, files).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def land(spark: SparkSession, files: dict[str, str], landing_dir: str, start: int = 0) -> None:
    """Deliver files into a landing folder the way an upstream copy would.

    Each file's lines are written to a staging folder first and then moved
    into the landing folder whole, in the order given.
    """
    os.makedirs(landing_dir, exist_ok=True)
    for i, (name, text) in enumerate(files.items(), start=start):
        staging = os.path.join(landing_dir + "_staging", f"{i:05d}")
        lines_df(spark, {name: text}).coalesce(1).write.parquet(staging)
        part = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))[0]
        os.rename(os.path.join(staging, part), os.path.join(landing_dir, f"{i:05d}.parquet"))
