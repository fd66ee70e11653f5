"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (stations, languages, batch files) are broadcast up to this many rows.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unmarked and the join falls back to a shuffle join (which AQE may
    still turn into a broadcast once it has measured the real size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def semi_join(
    df: DataFrame, keys: DataFrame, left_on: str, right_on: str, anti: bool = False
) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` equals (or, with ``anti``, equals no) ``keys.right_on``.

    A semi join never multiplies rows, so a key listed twice counts once.
    """
    right = bounded_broadcast(keys.select(F.col(right_on).alias("_key")).distinct())
    how = "left_anti" if anti else "left_semi"
    return df.join(right, F.col(left_on) == F.col("_key"), how)
