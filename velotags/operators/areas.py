"""Groups of nodes that most links stay within."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotags.sources.sinks import store

# Above every node number, so that a node's own new group gets a label no other group has.
_NEW = 1 << 32


def modular_groups(links: DataFrame, start: DataFrame, least_gain: float = 1e-7) -> DataFrame:
    """Improve the grouping ``start`` (node INT, label) by modularity; returns (node, area), an area being its smallest node.

    ``links`` (source, target, weight) have no direction, join different nodes and touch every node.
    Each round moves nodes to another group or to a new one, or merges two groups. Changes that share no
    group add up exactly, so a round makes all changes that are the best one for both of their groups. The
    modularity therefore rises each round and never ends below that of ``start``; the loop ends once no move
    or merge gains more than ``least_gain``.
    """
    pair = [F.struct(F.col(a).alias("node"), F.col(b).alias("other"), "weight") for a, b in (("source", "target"), ("target", "source"))]
    ends = links.select(F.inline(F.array(*pair))).groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    ends = store(ends, "group_links")
    total = (ends.agg(F.sum("weight")).first()[0] or 0) / 2
    degrees = ends.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    # Every node knows its area's size, so a round joins links with this small table alone.
    groups = store(_measured(start.join(degrees, "node")), "groups")
    while True:
        changes = _best_changes(ends, groups, total, least_gain * 2 * total**2)
        moved = groups.join(changes, "node", "left").withColumn("moved", F.col("to").isNotNull())
        labelled = moved.select("node", "degree", "moved", F.coalesce("to", "area").alias("label"))
        groups = store(_measured(labelled), "groups")
        if groups.filter("moved").isEmpty():
            return groups.select("node", F.col("area").cast("int").alias("area"))


def _measured(nodes: DataFrame) -> DataFrame:
    """Name each ``label`` after its smallest node, as ``area``, and add the sum of its degrees, as ``size``."""
    same = Window.partitionBy("label")
    return nodes.withColumns({"area": F.min("node").over(same).cast("long"), "size": F.sum("degree").over(same)}).drop("label")


def _best_changes(ends: DataFrame, groups: DataFrame, total: float, least: float) -> DataFrame:
    """(node, to) of this round. Gains are in modularity times ``2 * total ** 2``."""
    others = groups.select(F.col("node").alias("other"), F.col("area").alias("to"), F.col("size").alias("to_size"))
    ties = ends.join(others, "other").groupBy("node", "to", "to_size").agg(F.sum("weight").alias("tie"))
    alone = groups.select("node", (F.col("node") + F.lit(_NEW)).alias("to"), F.lit(0.0).alias("to_size"), F.lit(0).cast("long").alias("tie"))
    reach = ties.unionByName(alone).join(groups.select("node", "area", "degree", "size"), "node")
    own = F.coalesce(F.sum(F.when(F.col("to") == F.col("area"), F.col("tie"))).over(Window.partitionBy("node")), F.lit(0))
    reach = reach.withColumn("own", own).filter(F.col("to") != F.col("area"))

    # Several nodes may take the same way at once: what they lose by adding up is taken off, ties among them would only add.
    gain = 2 * total * (F.col("tie") - F.col("own")) - F.col("degree") * (F.col("to_size") - F.col("size") + F.col("degree"))
    way = Window.partitionBy("area", "to")
    so_far = way.orderBy(F.col("gain").desc(), "node").rowsBetween(Window.unboundedPreceding, 0)
    joint = F.sum("degree").over(so_far)
    together = F.sum("gain").over(so_far) - joint * joint + F.sum(F.col("degree") * F.col("degree")).over(so_far)
    moves = reach.withColumn("gain", gain).filter(F.col("gain") > least)
    moves = moves.withColumns({"value": together, "place": F.count("*").over(so_far)})
    moves = moves.withColumn("best", F.max(F.struct("value", "place")).over(way)).filter("place <= best.place")
    moves = moves.groupBy("area", "to").agg(F.max("best.value").alias("value"), F.collect_list("node").alias("nodes"))

    met = reach.filter((F.col("area") < F.col("to")) & (F.col("to") < _NEW))
    met = met.groupBy("area", "to", "size", "to_size").agg(F.sum("tie").alias("tie"))
    merges = met.withColumn("value", 2 * total * F.col("tie") - F.col("size") * F.col("to_size")).filter(F.col("value") > least)
    merges = merges.join(groups.groupBy("area").agg(F.collect_list("node").alias("nodes")), "area")

    options = moves.unionByName(merges.select(*moves.columns))
    touched = options.select(F.explode(F.array("area", "to")).alias("group"), F.struct("value", "area", "to", "nodes").alias("option"))
    best = touched.groupBy("group").agg(F.max("option").alias("option"))
    chosen = best.groupBy("option").agg(F.count("*").alias("n")).filter("n = 2")
    return chosen.select(F.explode("option.nodes").alias("node"), F.col("option.to").alias("to"))
