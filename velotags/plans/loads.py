"""Ingestion and merge jobs that leave tables behind.

Each job parses a line table once and writes the valid rows and the
quarantined lines in the same pass: both go into one Parquet folder
partitioned by ``kind`` (``row`` or ``quarantine``), and readers prune to the
partition they need. Targets default to a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotags.operators.dedup import latest_per_key, repeated_values
from velotags.plans import inputs
from velotags.sources.lines import POST_LINES, STATION_LINES, TRIP_LINES, read_lines
from velotags.sources.sinks import has_published, new_run_folder, publish_version, published_path
from velotags.sources.stations import STATION_COLUMNS, classify_station_lines, ingest_station_lines
from velotags.sources.posts import POST_COLUMNS, POST_ROWS_SQL, classify_post_lines, ingest_post_lines
from velotags.sources.stations import STATION_ROWS_SQL
from velotags.sources.trips import (
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_LINE_REASONS_SQL,
    TRIPS_SQL,
    classify_trip_lines,
    ingest_trip_lines,
)

ROW = "row"
QUARANTINE = "quarantine"


def _write_split(df: DataFrame, is_row: F.Column, out_dir: str, drop: str | None = None) -> None:
    """Write rows and quarantined lines in one pass, partitioned by kind."""
    kind = F.when(is_row, F.lit(ROW)).otherwise(F.lit(QUARANTINE))
    staged = df.withColumn("kind", kind)
    if drop:
        staged = staged.drop(drop)
    staged.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)


def read_kind(spark: SparkSession, out_dir: str, schema: str, kind: str) -> DataFrame:
    """Read one kind back; partition pruning skips the other folder."""
    full = f"{schema}, kind STRING"
    return spark.read.schema(full).parquet(out_dir).filter(F.col("kind") == kind).drop("kind")


# ---------------------------------------------------------------- trips

_TRIP_STORE = (
    "file STRING, line_no BIGINT, value STRING, reason STRING, trip_id BIGINT, duration INT, "
    "start_date TIMESTAMP_NTZ, start_station STRING, start_terminal INT, end_date TIMESTAMP_NTZ, "
    "end_station STRING, end_terminal INT, bike_id INT, subscription_type STRING, zip_code STRING"
)


TRIP_STORE_SCHEMA = _TRIP_STORE + ", kind STRING"


def split_trip_lines(lines: DataFrame) -> DataFrame:
    """Trip lines as stored: typed fields for valid rows, raw value and reason otherwise.

    ``kind`` is ``row`` or ``quarantine``; writers partition by it so one pass
    fills both tables.
    """
    classified = classify_trip_lines(lines)
    ok = F.col("reason") == "ok"
    return classified.select(
        "file",
        "line_no",
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, F.col("reason")).alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in TRIP_FIELDS],
        F.when(ok, F.lit(ROW)).otherwise(F.lit(QUARANTINE)).alias("kind"),
    )


def load_trip_lines(lines: DataFrame, out_dir: str) -> None:
    """Parse trip lines and write ``out_dir`` with trips and quarantined lines.

    Valid rows keep their 11 typed fields; quarantined rows keep the raw value
    and the reason (empty, short, bad_number, bad_time).
    """
    split_trip_lines(lines).write.mode("errorifexists").partitionBy("kind").parquet(out_dir)


def read_loaded_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_kind(spark, out_dir, _TRIP_STORE, ROW).select(*TRIP_COLUMNS)


def read_trip_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_kind(spark, out_dir, _TRIP_STORE, QUARANTINE).select(
        "file", "line_no", "value", "reason"
    )


def ingest_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse trip lines into the trips table and a quarantine; return the trips."""
    out = out_dir or new_run_folder(spark, "trips")
    load_trip_lines(read_lines(spark, data_dir, TRIP_LINES), out)
    return read_loaded_trips(spark, out)


# ---------------------------------------------------------------- stations

_STATION_STORE = (
    "file STRING, line_no BIGINT, value STRING, station_id INT, name STRING, lat DOUBLE, "
    "lon DOUBLE, dock_count INT, landmark STRING, installation STRING, notes STRING"
)


def ingest_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse station lines into the stations table and a quarantine; return valid rows.

    One row per valid line, repeats included; jobs that need one station per
    id use :func:`velotags.sources.stations.unique_stations`.
    """
    out = out_dir or new_run_folder(spark, "stations")
    classified = classify_station_lines(read_lines(spark, data_dir, STATION_LINES))
    valid = F.col("valid")
    stored = classified.select(
        "file",
        "line_no",
        F.when(~valid, F.col("value")).alias("value"),
        *[F.when(valid, F.col(c)).alias(c) for c in STATION_COLUMNS[2:]],
        "valid",
    )
    _write_split(stored, valid, out, drop="valid")
    return read_kind(spark, out, _STATION_STORE, ROW).select(*STATION_COLUMNS)


# ---------------------------------------------------------------- posts

_POST_STORE = (
    "file STRING, line_no BIGINT, value STRING, post_id BIGINT, creation_date STRING, tags STRING"
)


def load_post_lines(lines: DataFrame, out_dir: str) -> None:
    """Write well-formed posts and malformed row lines (raw text) to ``out_dir``.

    Framing lines (declaration, root tags, blanks) are skipped by content.
    """
    classified = classify_post_lines(lines).filter("row_line")
    bad = F.col("malformed")
    stored = classified.select(
        "file",
        "line_no",
        F.when(bad, F.col("value")).alias("value"),
        *[F.when(~bad, F.col(c)).alias(c) for c in POST_COLUMNS[2:]],
        "malformed",
    )
    _write_split(stored, ~bad, out_dir, drop="malformed")


def read_loaded_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_kind(spark, out_dir, _POST_STORE, ROW).select(*POST_COLUMNS)


def read_post_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_kind(spark, out_dir, _POST_STORE, QUARANTINE).select("file", "line_no", "value")


def ingest_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the post dump into the posts table and a quarantine; return the posts."""
    out = out_dir or new_run_folder(spark, "posts")
    load_post_lines(read_lines(spark, data_dir, POST_LINES), out)
    return read_loaded_posts(spark, out)


# ---------------------------------------------------------------- merges

UPSERT_ORDER = ("file", "line_no")


def merge_trips(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of trips into a table with one current row per trip_id.

    The current row of a trip is the one with the greatest (file, line_no),
    so merging batches one by one, all at once or twice gives the same table.
    """
    cols = ["trip_id"] + [c for c in TRIP_COLUMNS if c != "trip_id"]
    merged = batch.select(*cols)
    if current is not None:
        merged = current.select(*cols).unionByName(merged)
    return latest_per_key(merged, ["trip_id"], list(UPSERT_ORDER))


def load_trips_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the trip batches that are new to ``out_dir`` into its current-trips table.

    The names of merged batch files are kept in ``merged``, so a later run parses new
    files alone and one without any changes nothing. Each run publishes the
    table anew under ``current`` and returns it.
    Invalid lines go to the quarantine and never change the table. The merge
    is a per-key ``max_by`` with partial aggregation, so a trip id resent
    many times never gathers its versions in one task.
    """
    out = out_dir or new_run_folder(spark, "trips_current")
    table, merged = os.path.join(out, "current"), os.path.join(out, "merged")
    lines, current = read_lines(spark, data_dir, TRIP_LINES), None
    if has_published(spark, table):
        current = spark.read.parquet(published_path(spark, table))
        lines = lines.join(spark.read.schema("file STRING").parquet(merged), "file", "left_anti")
    staged = os.path.join(out, "lines", f"load={uuid.uuid4().hex}")
    load_trip_lines(lines, staged)
    files = spark.read.schema(TRIP_STORE_SCHEMA).parquet(staged).select("file").distinct()
    if current is None:
        files.limit(0).write.mode("append").parquet(merged)
    # After a stop between the next two writes, these files are merged again, which changes nothing.
    path = publish_version(merge_trips(current, read_loaded_trips(spark, staged)), table)
    files.write.mode("append").parquet(merged)
    return spark.read.parquet(path)


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids resent with different contents: versions, lines and the current row.

    A digest stands for a version's fields, so lines shuffle as short rows.
    """
    trips = inputs.trips(spark, data_dir)
    fields = [c for c in TRIP_FIELDS if c != "trip_id"]
    # As JSON, a null differs from an empty text and fields can't run into each other.
    digest = F.unhex(F.md5(F.to_json(F.struct(*fields)).cast("binary")))
    versions = trips.groupBy("trip_id", digest.alias("_version")).agg(
        F.count("*").alias("_lines"),
        F.max(F.struct("file", "line_no", "duration")).alias("_last"),
    )
    per_trip = versions.groupBy("trip_id").agg(
        F.count("*").alias("versions"),
        F.sum("_lines").alias("lines"),
        F.max("_last").alias("_latest"),
    )
    return per_trip.filter(F.col("versions") > 1).select(
        "trip_id",
        "versions",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("_latest.file").alias("latest_file"),
        F.col("_latest.line_no").alias("latest_line_no"),
        F.col("_latest.duration").alias("latest_duration"),
    )


def duplicate_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip export lines found more than once, with the first place they appear."""
    lines = read_lines(spark, data_dir, TRIP_LINES).filter(F.col("value") != "")
    dup = repeated_values(lines, "value", ["file", "line_no"], "copies")
    return dup.select(
        "value", "copies", F.col("file").alias("first_file"), F.col("line_no").alias("first_line_no")
    )


# Batch files are named after their last day: <anything>_YYYYMMDD.csv
BATCH_NAME_PATTERN = r"_([0-9]{8})\.csv$"


def batch_files(lines: DataFrame) -> DataFrame:
    """One row per batch file: folder, last day and first day of the batch.

    A batch covers the days after the previous batch of its folder (in name
    order) up to its own last day; the first batch has no lower bound.
    """
    files = lines.select("file").distinct()
    files = files.select(
        "file",
        F.regexp_extract("file", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.when(
            F.col("file").rlike(BATCH_NAME_PATTERN),
            F.try_to_date(F.regexp_extract("file", BATCH_NAME_PATTERN, 1), "yyyyMMdd"),
        ).alias("last_day"),
    ).filter(F.col("last_day").isNotNull())
    in_folder = Window.partitionBy("folder").orderBy("file")
    return files.withColumn(
        "batch_first_day", F.date_add(F.lag("last_day").over(in_folder), 1)
    )


def late_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that arrived in a batch later than the one covering their start day."""
    lines = read_lines(spark, data_dir, TRIP_LINES)
    # One row per batch file: adaptive execution measures this table once it is
    # built and broadcasts it when small, so no extra pass over the lines is
    # spent on checking its size.
    batches = batch_files(lines).filter(F.col("batch_first_day").isNotNull()).select(
        "file", "batch_first_day"
    )
    trips = inputs.trips(spark, data_dir)
    dated = trips.join(batches, "file").withColumn("_d", F.to_date("start_date"))
    late = dated.filter(F.col("_d") < F.col("batch_first_day"))
    return late.select(
        "file",
        "line_no",
        "trip_id",
        "start_date",
        "batch_first_day",
        F.datediff("batch_first_day", "_d").alias("days_late"),
    )


def batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip batch file: its day range and how well its trips cover it.

    A batch covers the days from the day after the previous batch of its
    folder (for a folder's first batch, from its earliest start day) to the
    last day in its name. ``trips`` counts its valid rows, ``empty_days`` the
    days of that range on which none of its trips starts (a sign of a missing
    export) and ``after_last_day`` its rows starting after the last day (a
    sign of a mislabelled file). Files whose names carry no date are left out.
    The set of start days kept per file is bounded by the calendar, not by
    the number of trips.
    """
    lines = read_lines(spark, data_dir, TRIP_LINES)
    batches = batch_files(lines).select("file", "folder", "batch_first_day", "last_day")
    trips = inputs.trips(spark, data_dir).select("file", F.to_date("start_date").alias("day"))
    dated = trips.join(batches.select("file", "last_day"), "file")
    per_file = dated.groupBy("file").agg(
        F.count("*").alias("trips"),
        F.min("day").alias("_first_seen"),
        F.count_if(F.col("day") > F.col("last_day")).alias("after_last_day"),
        F.collect_set(F.when(F.col("day") <= F.col("last_day"), F.col("day"))).alias("_days"),
    )
    joined = batches.join(per_file, "file", "left")
    first_day = F.coalesce(F.col("batch_first_day"), F.col("_first_seen"))
    covered = F.size(
        F.filter(F.coalesce(F.col("_days"), F.array().cast("array<date>")), lambda d: d >= first_day)
    )
    span = F.datediff(F.col("last_day"), first_day) + 1
    return joined.select(
        "file",
        "folder",
        first_day.alias("first_day"),
        "last_day",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.when(first_day.isNull(), F.lit(0))
        .otherwise(F.greatest(span - covered, F.lit(0)))
        .cast("int")
        .alias("empty_days"),
        F.coalesce(F.col("after_last_day"), F.lit(0)).cast("int").alias("after_last_day"),
    )


# ---------------------------------------------------------------- quarantines


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip line that does not parse, with the first reason it fails."""
    return ingest_trip_lines(read_lines(spark, data_dir, TRIP_LINES)).quarantine


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station line that does not parse."""
    return ingest_station_lines(read_lines(spark, data_dir, STATION_LINES)).quarantine


def post_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row line of the dump that is not one well-formed element."""
    return ingest_post_lines(read_lines(spark, data_dir, POST_LINES)).quarantine


# ---------------------------------------------------------------- SQL statements
# Each states in SQL (over the line tables) what the job of the same name returns.

INGEST_TRIPS_SQL = TRIPS_SQL

INGEST_STATIONS_SQL = STATION_ROWS_SQL

LOAD_TRIPS_UPSERT_SQL = f"""
SELECT trip_id, file, line_no, duration, start_date, start_station, start_terminal, end_date,
       end_station, end_terminal, bike_id, subscription_type, zip_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY file DESC, line_no DESC) AS rn
  FROM ({TRIPS_SQL})
) WHERE rn = 1
"""

TRIP_CORRECTIONS_SQL = f"""
WITH trips AS ({TRIPS_SQL}),
latest AS (
  SELECT trip_id, file AS latest_file, line_no AS latest_line_no, duration AS latest_duration
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY file DESC, line_no DESC) AS rn
        FROM trips) WHERE rn = 1
),
counts AS (
  SELECT trip_id,
    count(DISTINCT (duration, start_date, start_station, start_terminal, end_date, end_station,
                    end_terminal, bike_id, subscription_type, zip_code)) AS versions,
    count(*) AS lines
  FROM trips GROUP BY trip_id
)
SELECT c.trip_id, c.versions, c.lines, l.latest_file, l.latest_line_no, l.latest_duration
FROM counts c JOIN latest l USING (trip_id) WHERE c.versions > 1
"""

DUPLICATE_TRIP_LINES_SQL = """
SELECT value, count(*) AS copies, min(pos).file AS first_file, min(pos).line_no AS first_line_no
FROM (SELECT value, {'file': file, 'line_no': line_no} AS pos FROM trip_lines)
WHERE value <> '' GROUP BY value HAVING count(*) >= 2
"""

LATE_TRIP_LINES_SQL = f"""
WITH trips AS ({TRIPS_SQL}),
files AS (
  SELECT file, regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder,
         try_strptime(regexp_extract(file, '_([0-9]{{8}})[.]csv$', 1), '%Y%m%d')::DATE AS last_day
  FROM (SELECT DISTINCT file FROM trip_lines)
  WHERE regexp_matches(file, '_[0-9]{{8}}[.]csv$')
),
batches AS (
  SELECT file, lag(last_day) OVER (PARTITION BY folder ORDER BY file) + 1 AS batch_first_day
  FROM files WHERE last_day IS NOT NULL
)
SELECT t.file, t.line_no, t.trip_id, t.start_date, b.batch_first_day,
       CAST(b.batch_first_day - CAST(t.start_date AS DATE) AS INTEGER) AS days_late
FROM trips t JOIN batches b USING (file)
WHERE CAST(t.start_date AS DATE) < b.batch_first_day
"""

TRIP_QUARANTINE_SQL = f"""
SELECT file, line_no, value, reason FROM ({TRIP_LINE_REASONS_SQL}) WHERE reason <> 'ok'
"""

STATION_QUARANTINE_SQL = f"""
SELECT file, line_no, value FROM station_lines
WHERE (file, line_no) NOT IN (SELECT (file, line_no) FROM ({STATION_ROWS_SQL}))
"""

POST_QUARANTINE_SQL = f"SELECT file, line_no, value FROM ({POST_ROWS_SQL}) WHERE malformed"

BATCH_COVERAGE_SQL = f"""
WITH trips AS ({TRIPS_SQL}),
files AS (
  SELECT file, regexp_extract(file, '^(.*)/[^/]*$', 1) AS folder,
         try_strptime(regexp_extract(file, '_([0-9]{{8}})[.]csv$', 1), '%Y%m%d')::DATE AS last_day
  FROM (SELECT DISTINCT file FROM trip_lines)
  WHERE regexp_matches(file, '_[0-9]{{8}}[.]csv$')
),
batches AS (
  SELECT file, folder, last_day,
         lag(last_day) OVER (PARTITION BY folder ORDER BY file) + 1 AS batch_first_day
  FROM files WHERE last_day IS NOT NULL
),
d AS (
  SELECT b.file, b.folder, b.last_day, b.batch_first_day, CAST(t.start_date AS DATE) AS day
  FROM batches b LEFT JOIN trips t ON t.file = b.file
),
f AS (
  SELECT file, any_value(folder) AS folder, any_value(last_day) AS last_day,
         coalesce(any_value(batch_first_day), min(day)) AS first_day,
         count(day) AS trips,
         count(*) FILTER (WHERE day > last_day) AS after_last_day
  FROM d GROUP BY file
)
SELECT f.file, f.folder, f.first_day, f.last_day, f.trips,
  CAST(CASE WHEN f.first_day IS NULL THEN 0 ELSE greatest(
    date_diff('day', f.first_day, f.last_day) + 1
    - (SELECT count(DISTINCT d.day) FROM d WHERE d.file = f.file
       AND d.day BETWEEN f.first_day AND f.last_day), 0) END AS INTEGER) AS empty_days,
  CAST(f.after_last_day AS INTEGER) AS after_last_day
FROM f
"""
