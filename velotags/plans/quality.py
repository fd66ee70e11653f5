"""Input checks: line statistics, first-line previews and validation reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotags.sources.lines import LINE_TABLES, POST_LINES, TRIP_LINES, read_lines
from velotags.sources.posts import POST_ROWS_SQL, classify_post_lines
from velotags.sources.trips import TRIP_LINE_REASONS_SQL, classify_trip_lines


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        read_lines(spark, data_dir, t).select(F.lit(t).alias("table"), "file", "line_no", "value")
        for t in LINE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, empty lines and the longest line (in code points) of every input file."""
    return _all_lines(spark, data_dir).groupBy("table", "file").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )


def file_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of every input file, exactly as stored (nothing is removed)."""
    lines = _all_lines(spark, data_dir)
    return lines.filter(F.col("line_no") == 0).select("table", "file", F.col("value").alias("first_line"))


def validate_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file, how many lines are ok and how many fail for each reason."""
    classified = classify_trip_lines(read_lines(spark, data_dir, TRIP_LINES))
    return classified.groupBy("file", "reason").agg(F.count("*").alias("lines"))


def validate_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: framing lines, row lines, malformed rows and rows missing what reports need."""
    c = classify_post_lines(read_lines(spark, data_dir, POST_LINES))
    ok = F.col("row_line") & ~F.col("malformed")
    return c.groupBy("file").agg(
        F.count_if(~F.col("row_line")).alias("framing_lines"),
        F.count_if(F.col("row_line")).alias("row_lines"),
        F.count_if(F.col("malformed")).alias("malformed_rows"),
        F.count_if(ok & F.col("creation_date").isNull()).alias("missing_date"),
        F.count_if(ok & (F.col("post_type") == "1") & F.col("tags").isNull()).alias(
            "questions_missing_tags"
        ),
        F.count_if(ok & (F.col("tags") == "")).alias("empty_tags"),
    )


# ---------------------------------------------------------------- SQL statements
# Each states in SQL (over the line tables) what the job of the same name returns.

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", file, line_no, value FROM {t}" for t in LINE_TABLES
)

FILE_LINE_COUNTS_SQL = f"""
SELECT "table", file, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM ({_ALL_LINES}) GROUP BY 1, 2
"""

FILE_FIRST_LINES_SQL = f"""
SELECT "table", file, value AS first_line FROM ({_ALL_LINES}) WHERE line_no = 0
"""

VALIDATE_TRIP_LINES_SQL = f"""
SELECT file, reason, count(*) AS lines FROM ({TRIP_LINE_REASONS_SQL}) GROUP BY 1, 2
"""

VALIDATE_POST_LINES_SQL = f"""
SELECT file,
  count(*) FILTER (WHERE NOT row_line) AS framing_lines,
  count(*) FILTER (WHERE row_line) AS row_lines,
  count(*) FILTER (WHERE malformed) AS malformed_rows,
  count(*) FILTER (WHERE row_line AND NOT malformed AND creation_date IS NULL) AS missing_date,
  count(*) FILTER (WHERE row_line AND NOT malformed AND post_type = '1' AND tags IS NULL)
    AS questions_missing_tags,
  count(*) FILTER (WHERE row_line AND NOT malformed AND tags = '') AS empty_tags
FROM ({POST_ROWS_SQL}) GROUP BY file
"""
