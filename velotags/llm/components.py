"""Connected components by alternating large-star and small-star steps.

These shuffle all links several times a round, and a few thousand links take as many rounds as a
few million. So links that fill no more than one task are followed to their ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.llm.tables import stage

TASK_LINKS = 1 << 18  # 4 MB


def least_reached(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links and the least node it can reach."""
    nodes, ends = np.unique(np.concatenate([high, low]), return_inverse=True)
    one, other = np.split(ends, 2)
    least = np.arange(len(nodes))
    while (apart := least[one] != least[other]).any():
        a, b = least[one[apart]], least[other[apart]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least != least[least]).any():
            least = least[least]
    return nodes, nodes[least]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(b.column("high").to_numpy(), b.column("low").to_numpy()) for b in batches if len(b)]
    if links:
        nodes, least = least_reached(*map(np.concatenate, zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least)], ["node", "component"])


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it.

    The large step moves the greater neighbours, the small step the lesser
    ones and the node itself. ``edges`` has high > low.
    """
    ways = edges
    if large:
        ways = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = ways.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    around = ways.join(least, F.col("high") == F.col("node"))
    if large:
        moved = around.where("low > node").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = around.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` (columns a, b) links.

    The component is the least node that can be reached. Self-links, repeated
    links and links with a null end are ignored. Every round is written to the shared
    folder, and only its row count and checksum reach the driver.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").cast("long").alias("high"), F.least("a", "b").cast("long").alias("low")).distinct()
    before = None
    while True:
        current = stage(current, "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state[0] <= TASK_LINKS:
            return current.coalesce(1).mapInArrow(_follow, "node LONG, component LONG")
        if state == before:
            break
        before = state
        current = _star(_star(current, large=True), large=False)
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
