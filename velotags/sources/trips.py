"""Trip exports: positional CSV lines into typed trips, with a quarantine.

A trip line has at least 11 comma-separated fields (no quoting; fields past
the 11th are ignored): trip_id, duration, start_date, start_station,
start_terminal, end_date, end_station, end_terminal, bike_id,
subscription_type, zip_code. Integers are ``-?[0-9]+`` within range (trip_id is
64-bit, the others 32-bit); times are ``yyyy-MM-dd H:m`` local times. Text
fields are kept exactly, empty strings included. Any other line, empty lines
too, is set aside with the reason it failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotags.functions.text import field, split_keep_empty, strict_integer
from velotags.functions.time import parse_local_minute

TRIP_FIELDS = (
    "trip_id",
    "duration",
    "start_date",
    "start_station",
    "start_terminal",
    "end_date",
    "end_station",
    "end_terminal",
    "bike_id",
    "subscription_type",
    "zip_code",
)
TRIP_COLUMNS = ("file", "line_no") + TRIP_FIELDS
TRIP_SCHEMA = (
    "file STRING, line_no BIGINT, trip_id BIGINT, duration INT, start_date TIMESTAMP_NTZ, "
    "start_station STRING, start_terminal INT, end_date TIMESTAMP_NTZ, end_station STRING, "
    "end_terminal INT, bike_id INT, subscription_type STRING, zip_code STRING"
)
QUARANTINE_COLUMNS = ("file", "line_no", "value", "reason")

# Position, name, kind and type of each field, in the order a line is checked.
_FIELD_RULES = (
    (0, "trip_id", "number", "bigint"),
    (1, "duration", "number", "int"),
    (2, "start_date", "time", None),
    (3, "start_station", "text", None),
    (4, "start_terminal", "number", "int"),
    (5, "end_date", "time", None),
    (6, "end_station", "text", None),
    (7, "end_terminal", "number", "int"),
    (8, "bike_id", "number", "int"),
    (9, "subscription_type", "text", None),
    (10, "zip_code", "text", None),
)

REASONS = ("ok", "empty", "short", "bad_number", "bad_time")


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and give it a reason: ok, empty, short, bad_number or bad_time.

    The reason of an invalid line is the first failing field in field order.
    Output: file, line_no, value, reason and the 11 typed fields (null unless ok).

    The line is split once in a projection and the fields are parsed inside a
    generator (``inline`` of a one-element array). That evaluates every field
    parse once per line, keeps the generated code small (compiling it is most
    of the cost on small inputs) and keeps Catalyst from pushing the validity
    test, with all its parsing, below a repartition into the scan.
    """
    split = lines.select("file", "line_no", "value", split_keep_empty("value").alias("_f"))
    fields = F.col("_f")
    parsed: list[Column] = [F.size(fields).alias("_n")]
    failures: list[tuple[Column, str]] = []
    for pos, name, kind, type_name in _FIELD_RULES:
        text = field(fields, pos)
        if kind == "number":
            value = strict_integer(text, type_name)
            failures.append((F.col(name).isNull(), "bad_number"))
        elif kind == "time":
            value = parse_local_minute(text)
            failures.append((F.col(name).isNull(), "bad_time"))
        else:
            value = text
        parsed.append(value.alias(name))
    typed = split.select("file", "line_no", "value", F.inline(F.array(F.struct(*parsed))))

    reason = F.when(F.col("value") == "", "empty").when(F.col("_n") < 11, "short")
    for failed, label in failures:
        reason = reason.when(failed, label)
    reason = reason.otherwise("ok")
    return typed.select("file", "line_no", "value", reason.alias("reason"), *TRIP_FIELDS)


@dataclass(frozen=True)
class TripIngest:
    """Valid trips and the quarantined lines of one pass over trip lines."""

    trips: DataFrame
    quarantine: DataFrame


def ingest_trip_lines(lines: DataFrame) -> TripIngest:
    """Split trip lines into typed trips and a quarantine of (file, line_no, value, reason)."""
    classified = classify_trip_lines(lines)
    trips = classified.filter(F.col("reason") == "ok").select(*TRIP_COLUMNS)
    quarantine = classified.filter(F.col("reason") != "ok").select(*QUARANTINE_COLUMNS)
    return TripIngest(trips, quarantine)


def parse_trips(lines: DataFrame) -> DataFrame:
    """The valid trips of ``lines``, one row per valid line, repeats included."""
    return ingest_trip_lines(lines).trips


# What ingest_trips returns, stated in SQL over the ``trip_lines`` table.
TRIPS_SQL = """
SELECT file, line_no, trip_id, duration, start_date, start_station, start_terminal,
       end_date, end_station, end_terminal, bike_id, subscription_type, zip_code
FROM (
  SELECT file, line_no, value, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS trip_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS duration,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(f[3], '%Y-%m-%d %H:%M') END AS start_date,
    f[4] AS start_station,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS start_terminal,
    CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(f[6], '%Y-%m-%d %H:%M') END AS end_date,
    f[7] AS end_station,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS end_terminal,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS bike_id,
    f[10] AS subscription_type,
    f[11] AS zip_code
  FROM (SELECT file, line_no, value, string_split(value, ',') AS f FROM trip_lines)
)
WHERE value <> '' AND n >= 11 AND trip_id IS NOT NULL AND duration IS NOT NULL
  AND start_date IS NOT NULL AND start_terminal IS NOT NULL AND end_date IS NOT NULL
  AND end_terminal IS NOT NULL AND bike_id IS NOT NULL
"""

# Every trip line with its validation reason, in SQL over ``trip_lines``.
TRIP_LINE_REASONS_SQL = """
SELECT file, line_no, value,
  CASE WHEN value = '' THEN 'empty'
       WHEN len(f) < 11 THEN 'short'
       WHEN NOT coalesce(regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) THEN 'bad_number'
       WHEN NOT coalesce(regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false) THEN 'bad_number'
       WHEN NOT coalesce(regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}') AND try_strptime(f[3], '%Y-%m-%d %H:%M') IS NOT NULL, false) THEN 'bad_time'
       WHEN NOT coalesce(regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false) THEN 'bad_number'
       WHEN NOT coalesce(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{1,2}') AND try_strptime(f[6], '%Y-%m-%d %H:%M') IS NOT NULL, false) THEN 'bad_time'
       WHEN NOT coalesce(regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL, false) THEN 'bad_number'
       WHEN NOT coalesce(regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL, false) THEN 'bad_number'
       ELSE 'ok' END AS reason
FROM (SELECT file, line_no, value, string_split(value, ',') AS f FROM trip_lines)
"""
