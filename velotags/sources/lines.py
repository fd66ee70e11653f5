"""Line tables: text files as ``(file, line_no, value)`` rows.

Every input of the jobs is a set of text files. They arrive either as line
tables already stored in Parquet (one row per line, numbered from 0 within each
file) or as raw text files, which :func:`read_text_files` turns into the same
shape without moving any line through a shuffle.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file", "line_no", "value")
LINE_SCHEMA = "file STRING, line_no BIGINT, value STRING"

TRIP_LINES = "trip_lines"
STATION_LINES = "station_lines"
LANGUAGE_LINES = "language_lines"
POST_LINES = "post_lines"
LINE_TABLES = (TRIP_LINES, STATION_LINES, LANGUAGE_LINES, POST_LINES)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a stored line table, keeping only the three line columns."""
    return read_table(spark, data_dir, table).select(*LINE_COLUMNS)


def drop_edge_lines(lines: DataFrame, head: int = 0, tail: int = 0) -> DataFrame:
    """Drop the first ``head`` and the last ``tail`` lines of every file, by position.

    For files whose framing has a fixed number of lines. The last line number
    of each file comes from a per-file aggregate (one row per file), joined
    back; lines themselves never shuffle for it.
    """
    if tail <= 0:
        return lines.filter(F.col("line_no") >= head)
    last = lines.groupBy("file").agg(F.max("line_no").alias("_last"))
    return (
        lines.join(last, "file")
        .filter((F.col("line_no") >= head) & (F.col("line_no") <= F.col("_last") - tail))
        .drop("_last")
    )


def read_text_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read raw text files as numbered lines, in parallel.

    Each line keeps its file (relative to ``root`` when given) and its position
    in that file, counted from 0. A file may be split into several blocks read
    by different tasks; within a block ``monotonically_increasing_id`` grows by
    one per line, so the position is the block's first-line offset plus the
    distance from the block's smallest id. Only one small row per block is
    aggregated and joined back. That table grows with the input (one row per
    split), so it carries no broadcast hint: adaptive execution broadcasts it
    once its measured size is small, and keeps a shuffle join otherwise.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count("*").alias("_lines")
    )
    in_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(in_file), F.lit(0)))
    numbered = raw.join(blocks, ["_path", "_block"]).select(
        _relative(F.col("_path"), root).alias("file"),
        (F.col("_offset") + F.col("_id") - F.col("_first_id")).alias("line_no"),
        "value",
    )
    return numbered


def _relative(path_col, root: str | None):
    if not root:
        return path_col
    prefix = root.rstrip("/") + "/"
    # file paths come back as URIs ("file:/tmp/x"); strip up to the root folder.
    return F.regexp_replace(path_col, r"^.*?" + _escape(prefix), "")


def _escape(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)


# Where each kind of raw export sits under a raw-export folder.
RAW_LAYOUT = {
    TRIP_LINES: "*/trips_*.csv",
    STATION_LINES: "stations.csv",
    LANGUAGE_LINES: "languages.csv",
    POST_LINES: "dumps/*.xml",
}


def write_line_tables(
    spark: SparkSession, raw_dir: str, out_dir: str, layout: dict[str, str] | None = None
) -> dict[str, str]:
    """Turn a folder of raw exports into the line tables the jobs read.

    Each table's files (found by its pattern under ``raw_dir``) are read as
    numbered lines with :func:`read_text_files`, file names relative to
    ``raw_dir``, and written to ``<out_dir>/<table>.parquet``. Tables whose
    pattern matches nothing are skipped. Returns the tables written.
    """
    written = {}
    for table, pattern in (layout or RAW_LAYOUT).items():
        try:
            lines = read_text_files(spark, os.path.join(raw_dir, pattern), root=raw_dir)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            continue
        target = table_path(out_dir, table)
        lines.write.mode("errorifexists").parquet(target)
        written[table] = target
    return written
