"""Station list: positional CSV lines into typed stations.

A station line has at least 7 fields: station_id, name, lat, lon, dock_count,
landmark, installation. station_id and dock_count are integers, lat and lon
decimal numbers; name, landmark and installation stay text (installation is
never read as a date: the list mixes two date formats). ``notes`` is always
null. Lines failing these rules go to the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.functions.text import field, split_keep_empty, strict_decimal, strict_integer

STATION_FIELDS = (
    "station_id",
    "name",
    "lat",
    "lon",
    "dock_count",
    "landmark",
    "installation",
    "notes",
)
STATION_COLUMNS = ("file", "line_no") + STATION_FIELDS


def classify_station_lines(lines: DataFrame) -> DataFrame:
    """Typed station fields plus ``valid`` for every line."""
    f = split_keep_empty("value")
    typed = lines.select("file", "line_no", "value", f.alias("_f")).select(
        "file",
        "line_no",
        "value",
        F.size("_f").alias("_n"),
        strict_integer(field(F.col("_f"), 0), "int").alias("station_id"),
        field(F.col("_f"), 1).alias("name"),
        strict_decimal(field(F.col("_f"), 2)).alias("lat"),
        strict_decimal(field(F.col("_f"), 3)).alias("lon"),
        strict_integer(field(F.col("_f"), 4), "int").alias("dock_count"),
        field(F.col("_f"), 5).alias("landmark"),
        field(F.col("_f"), 6).alias("installation"),
        F.lit(None).cast("string").alias("notes"),
    )
    valid = (
        (F.col("_n") >= 7)
        & F.col("station_id").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("dock_count").isNotNull()
    )
    return typed.withColumn("valid", valid).drop("_n")


@dataclass(frozen=True)
class StationIngest:
    stations: DataFrame
    quarantine: DataFrame


def ingest_station_lines(lines: DataFrame) -> StationIngest:
    """Valid station rows (one per valid line) and the quarantined lines."""
    classified = classify_station_lines(lines)
    return StationIngest(
        classified.filter("valid").select(*STATION_COLUMNS),
        classified.filter(~F.col("valid")).select("file", "line_no", "value"),
    )


def unique_stations(station_rows: DataFrame) -> DataFrame:
    """One station per station_id: the row with the lowest (file, line_no).

    A partial-then-final ``min`` over a struct led by the position, so repeated
    lines and re-listed ids collapse without sorting a group.
    """
    fields = [c for c in STATION_COLUMNS if c != "station_id"]
    first = station_rows.groupBy("station_id").agg(F.min(F.struct(*fields)).alias("_s"))
    return first.select("station_id", *[F.col(f"_s.{c}").alias(c) for c in fields]).select(
        *STATION_COLUMNS
    )


def parse_stations(lines: DataFrame) -> DataFrame:
    """Stations as the jobs use them: valid lines, one row per station_id."""
    return unique_stations(ingest_station_lines(lines).stations)


# What ingest_stations returns (one row per valid line), in SQL over ``station_lines``.
STATION_ROWS_SQL = """
SELECT file, line_no, station_id, name, lat, lon, dock_count, landmark, installation,
       CAST(NULL AS VARCHAR) AS notes
FROM (
  SELECT file, line_no, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS station_id,
    f[2] AS name,
    CASE WHEN regexp_full_match(f[3], '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(f[4], '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS dock_count,
    f[6] AS landmark,
    f[7] AS installation
  FROM (SELECT file, line_no, string_split(value, ',') AS f FROM station_lines)
)
WHERE n >= 7 AND station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND dock_count IS NOT NULL
"""

# Stations as the jobs use them: one per station_id, the lowest (file, line_no).
STATIONS_SQL = f"""
SELECT station_id, name, lat, lon, dock_count, landmark, installation, notes
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file, line_no) AS rn
  FROM ({STATION_ROWS_SQL})
)
WHERE rn = 1
"""
