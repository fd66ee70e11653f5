"""Ordered operations on keyed sequences that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of the data would stall the job. Here each key's sequence
is cut into buckets (for trips: the start day) that follow the sort order. The
window runs per (key, bucket); the only cross-bucket information, the last row
or the row count of each bucket, is one row per (key, bucket) and is carried
forward with a second window over that small set of rows.

The bucket must never decrease along the order: rows of a later bucket always
sort after rows of an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotags.sources.sinks import work_root


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each value column: its value on the previous row of the key.

    Rows are ordered by ``order_cols`` ascending (unique within a key). A key's
    first row gets nulls.

    Within a (key, bucket) the previous row comes from ``lag``. Only the first
    row of a bucket needs the previous bucket's last row: the first and last
    rows of every bucket (at most two per bucket) are ranked again per key,
    where ``lag`` hands each first row the last row before it. The rows then
    come back together with a union, without a join. The struct of previous
    values is built below the first window, so both branches need the same
    columns and share one shuffle, and the input is read once.
    """
    keys = list(key_cols)
    cols = list(df.columns)
    in_bucket = Window.partitionBy(*keys, bucket_col).orderBy(*order_cols)
    ranked = df.select(*cols, F.struct(*value_cols).alias("_values")).select(
        *cols,
        "_values",
        F.lag("_values").over(in_bucket).alias("_prev"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("_last"),
    )
    inner = ranked.filter(F.col("_prev").isNotNull()).select(*cols, "_prev")
    edges = ranked.filter(F.col("_prev").isNull() | F.col("_last"))
    by_key = Window.partitionBy(*keys).orderBy(*order_cols)
    firsts = (
        edges.select(*cols, "_prev", F.lag("_values").over(by_key).alias("_carry"))
        .filter(F.col("_prev").isNull())
        .select(*cols, F.col("_carry").alias("_prev"))
    )
    both = inner.unionByName(firsts)
    return both.select(*cols, *[F.col("_prev")[c].alias(prefix + c) for c in value_cols])


def sequence_numbers(
    df: DataFrame,
    key_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    name: str = "seq",
) -> DataFrame:
    """Number each key's rows from 1 in ``order_cols`` order.

    The number is the row's position within its bucket plus the row count of
    the key's earlier buckets.
    """
    keys = list(key_cols)
    df = df.repartition(*keys, bucket_col)
    in_bucket = Window.partitionBy(*keys, bucket_col).orderBy(*order_cols)
    rows = df.withColumn("_pos", F.row_number().over(in_bucket))
    counts = df.groupBy(*keys, bucket_col).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, bucket_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = rows.join(offsets, [*keys, bucket_col], "left")
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_pos")).alias(name)
    )


def global_row_number(df: DataFrame, order_cols: Sequence, name: str = "row_number") -> DataFrame:
    """Number all rows from 1 in ``order_cols`` order without a single-task window.

    The frame is range-partitioned and sorted, tagged with its partition id and
    a per-partition running id, and checkpointed to the shared checkpoint
    folder so both uses below see the same partitions. One row per partition
    (its size and first id) is turned into offsets; that table has as many rows
    as there are partitions, so broadcasting it is safe.
    """
    work_root(df.sparkSession)
    tagged = df.orderBy(*order_cols).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    tagged = tagged.checkpoint(eager=True)
    parts = tagged.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min("_mono").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(parts), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias(name),
    )
    return numbered
