"""Head samples of line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head_of_blocks(lines: DataFrame, head: int = 1000, block: int = 10_000) -> DataFrame:
    """Lines whose ``line_no`` modulo ``block`` is below ``head``.

    The first ``head`` lines of every ``block`` lines of each file: a sample
    that is fixed by the data, not by how the files were split into tasks.
    A plain filter, so it runs inside the scan's stage.
    """
    return lines.filter(F.pmod(F.col("line_no"), F.lit(block)) < head)


def head_of_partitions(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of every partition, as read.

    ``monotonically_increasing_id`` holds the row's index within its partition
    in its lower 33 bits. Unlike :func:`head_of_blocks`, the sample depends on
    how the input was split.
    """
    return df.filter(F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) < n)
