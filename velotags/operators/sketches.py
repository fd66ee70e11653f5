"""Approximate aggregates that merge partial results, so hot groups stay cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, group_cols: Sequence[str], col: str, rsd: float = 0.01, name: str = "approx"
) -> DataFrame:
    """HyperLogLog++ distinct count per group with relative standard deviation ``rsd``.

    Each task builds a sketch per group and only sketches shuffle, so the cost
    does not depend on how many rows a group holds.
    """
    agg = F.approx_count_distinct(col, rsd).cast("bigint").alias(name)
    return df.groupBy(*group_cols).agg(agg) if group_cols else df.agg(agg)


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    col: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-group quantiles with rank error at most ``1/accuracy`` of the group size.

    Each returned value is one of the group's values; sketches merge partially.
    """
    q = F.percentile_approx(col, list(probabilities), accuracy)
    out = df.groupBy(*group_cols).agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        *group_cols, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]
    )


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values making up at least ``min_share`` of all rows, with their counts.

    Counting is exact: a partial-then-final count per value ships one row per
    value and task, however skewed the values are. The total sums these counts in a
    scalar subquery that reuses their shuffle.
    """
    counts = df.groupBy(col).agg(F.count("*").alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= F.lit(min_share) * total)
