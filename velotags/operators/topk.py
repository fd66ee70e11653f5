"""Ranking operators: top-k per group, global top-n and arg-max.

Ties are always broken by explicit columns, so results never depend on
arrival order. Ranks come from ``row_number``: ties at a cutoff are cut, never
extended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnLike],
    order_cols: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k by ``order_cols``.

    ``row_number() <= k`` is planned as a ``WindowGroupLimit``: each task keeps
    only its k best rows per group before the shuffle, so a hot group sends at
    most k rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_n(
    df: DataFrame, order_cols: Sequence[ColumnLike], n: int, pos_col: str | None = None
) -> DataFrame:
    """The first ``n`` rows by ``order_cols``, optionally numbered from 1.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject``: each task keeps n
    rows and only those reach the final merge. Numbering runs over those n
    rows only.
    """
    head = df.orderBy(*order_cols).limit(n)
    if pos_col is None:
        return head
    w = Window.orderBy(*order_cols)
    return head.withColumn(pos_col, F.row_number().over(w))


def arg_max(df: DataFrame, value: ColumnLike, tie_break: Sequence[ColumnLike]) -> DataFrame:
    """The one row with the largest ``value``; ties go to the smallest ``tie_break``.

    Empty input gives no row.
    """
    v = F.col(value) if isinstance(value, str) else value
    return df.orderBy(v.desc(), *tie_break).limit(1)
