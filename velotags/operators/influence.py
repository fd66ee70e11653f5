"""Scores of linked nodes: how strongly links lead to each, directly and by way of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.operators.joins import bounded_broadcast
from velotags.sources.sinks import store

# Rounds between two looks at the error.
ROUNDS = 8


def influence_scores(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """PageRank of the nodes of ``links`` (source, target, weight) as (node, score), within ``tolerance``, relative.

    Without its constant share, a score is ``damping`` times the scores that links pass on. So all scores are
    in proportion to the solution of ``x = 1 + damping * passed(x)``, where a node without
    links passes nothing on; dividing by their sum also deals out what such nodes hold. No x is below 1, and what
    one round changes bounds the remaining error, so the loop ends only once the bound is proven.

    A round takes the one before it into account as well (Chebyshev's method), which needs a third of the plain
    rounds if most links go both ways. If that doesn't converge, plain rounds follow, which always do.
    """
    totals = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("share"))
    passed = shares.groupBy(F.col("source").alias("node")).agg(F.collect_list(F.struct("target", "share")).alias("links"))
    passed = bounded_broadcast(store(passed, "link_shares"))

    ones = {c: F.lit(1.0) for c in ("score", "before", "plain")}
    state = links.select(F.explode(F.array("source", "target")).alias("node")).distinct().withColumns(ones)
    change, weight, accelerated = None, 1.0, True
    while True:
        for i in range(ROUNDS):
            state = _round(state, passed, weight)
            if accelerated:
                weight = 1 / (1 - damping**2 * weight / (2 if change is None and i == 0 else 4))
        state = store(state, "influence")
        last, change = change, state.agg(F.sum(F.abs(F.col("plain") - F.col("before")))).first()[0] or 0.0
        error = change * damping / (1 - damping)
        if 2 * error <= tolerance * (1 - error):
            break
        if last is not None and change > last * damping**ROUNDS:
            weight, accelerated = 1.0, False
    total = state.agg(F.sum("plain")).first()[0]
    return state.select("node", (F.col("plain") / F.lit(total)).alias("score"))


def _round(state: DataFrame, passed: DataFrame, weight: float) -> DataFrame:
    """From (node, score, before) to the next scores; ``plain`` is what a plain round gives.

    Every node passes on shares of its score and sends itself what it had.
    """
    own = F.struct("node", F.lit(1.0).alias("inflow"), "score", "before")
    none = F.lit(None).cast("double")
    given = F.transform(
        F.coalesce("links", F.array()),
        lambda x: F.struct(
            x["target"].alias("node"), (x["share"] * F.col("score")).alias("inflow"), none.alias("score"), none.alias("before")
        ),
    )
    sent = state.join(passed, "node", "left").select(F.inline(F.concat(F.array(own), given)))
    met = sent.groupBy("node").agg(F.sum("inflow").alias("plain"), F.max("score").alias("score"), F.max("before").alias("before"))
    score = weight * (F.col("plain") - F.col("before")) + F.col("before")
    return met.select("node", score.alias("score"), F.col("score").alias("before"), "plain")
