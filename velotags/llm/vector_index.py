"""Approximate nearest neighbours: one navigable small-world graph per shard.

Vectors are dealt to shards by hash. A shard's graph has levels: few nodes
with long links above, all nodes below. Each level's links are one flat array
of neighbour numbers. Every block of queries searches every shard; a task takes
several shards one after another and keeps the best matches only, and what
such tasks found is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotags.llm.tables import stage

SHARD_ROWS = 4096  # vectors of a shard on average
LINKS = 16  # chosen neighbours of a node; as many more may link back
WIDTH = 96  # candidates that a search keeps open
QUERY_ROWS = 512  # queries of a block
TASK_SHARDS = 16  # shards that a block of queries searches in one task, some 30 MB


def _links(near: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each node from the nearness of all pairs; -1 fills short rows.

    Of the nearest candidates, those nearer to an already chosen neighbour than to the node
    are passed over, so links lead in different directions.
    """
    count = len(near)
    width = min(count - 1, 4 * LINKS)
    if width < 1:
        return np.full((count, 1), -1, np.int32)
    np.fill_diagonal(near, -np.inf)
    order = np.argpartition(-near, width - 1, axis=1)[:, :width]
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, 1), axis=1, kind="stable"), 1)
    chosen = np.zeros((count, width), bool)
    for k in range(width):
        candidate = order[:, k]
        to_node = near[np.arange(count), candidate]
        nearer = (near[candidate[:, None], order[:, :k]] > to_node[:, None]) & chosen[:, :k]
        chosen[:, k] = ~nearer.any(axis=1) & (chosen.sum(axis=1) < LINKS)
    node, at = np.nonzero(chosen)
    to = order[node, at]
    # Links back make every node reachable; the nearest of them find room.
    ends = np.concatenate([np.stack([node, to]), np.stack([to, node])], axis=1)
    ends = np.unique(ends, axis=1)
    ends = ends[:, np.lexsort((-near[ends[0], ends[1]], ends[0]))]
    place = np.arange(ends.shape[1]) - np.searchsorted(ends[0], ends[0])
    fits = place < 2 * LINKS
    links = np.full((count, 2 * LINKS), -1, np.int32)
    links[ends[0][fits], place[fits]] = ends[1][fits]
    return links


def build_graph(vectors: np.ndarray, longest: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, links) of each level from the top; links are numbers among the members.

    One more coordinate gives all vectors the length ``longest``, so the largest inner product is the nearest.
    """
    rest = np.sqrt(np.maximum(longest**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
    even = np.column_stack([vectors, rest]).astype(np.float32)
    members, levels = np.arange(len(vectors)), []
    rng = np.random.default_rng(len(vectors))
    while True:
        levels.append((members.astype(np.int32), _links(even[members] @ even[members].T)))
        if len(members) <= 2 * LINKS:
            return levels[::-1]
        members = np.sort(rng.choice(members, len(members) // LINKS, replace=False))


def search_graph(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Numbers of the nearest vectors found for each query, nearest first; -1 fills short rows."""
    rows = np.arange(len(queries))[:, None]
    starts = np.zeros((len(queries), 1), np.int64)
    for depth, (members, links) in enumerate(levels):
        own, last = vectors[members], depth == len(levels) - 1
        keep = width if last else 4
        best = np.full((len(queries), keep), -1, np.int64)
        near = np.full((len(queries), keep), -np.inf, np.float32)
        open_ = np.zeros((len(queries), keep), bool)
        seen = np.zeros((len(queries), len(members) + 1), bool)
        seen[:, -1] = True  # where -1 points
        fresh = np.searchsorted(members, starts)
        while True:
            new = ~seen[rows, fresh]
            seen[rows, fresh] = True
            found = np.where(new, np.einsum("qd,qkd->qk", queries, own[fresh]), -np.inf)
            every, score = np.concatenate([best, fresh], 1), np.concatenate([near, found], 1)
            pending = np.concatenate([open_, new], 1)
            top = np.argsort(-score, axis=1, kind="stable")[:, :keep]
            best, near, open_ = (np.take_along_axis(x, top, 1) for x in (every, score, pending))
            open_ &= near > -np.inf
            if not open_.any():
                break
            at = open_.argmax(axis=1)[:, None]
            more = np.take_along_axis(open_, at, 1)
            open_[rows, at] = False
            fresh = np.where(more, links[np.take_along_axis(best, at, 1)[:, 0]], -1)
        best = np.where(near > -np.inf, best, -1)
        starts = np.where(best[:, :1] >= 0, members[best[:, :1]], 0)
        if last:
            return best
    raise ValueError("a graph has one level at least")


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(column.as_py(), kind).reshape(rows, -1)


INDEX = "shard INT, rows INT, nodes BINARY, vectors BINARY, levels ARRAY<STRUCT<members: BINARY, links: BINARY>>"


def build_index(vectors: DataFrame, longest: float, shards: int) -> DataFrame:
    """One row per shard of ``vectors`` (node, vector): its vectors and its graph's flat arrays."""

    def build(table: pa.Table) -> pa.Table:
        own = np.vstack(table.column("vector").to_numpy()).astype(np.float32)
        levels = [{"members": m.tobytes(), "links": x.tobytes()} for m, x in build_graph(own, longest)]
        nodes = table.column("node").to_numpy().astype(np.int64).tobytes()
        row = {"shard": table.column("shard")[0].as_py(), "rows": len(own), "nodes": nodes, "vectors": own.tobytes(), "levels": levels}
        kind = pa.list_(pa.struct([("members", pa.binary()), ("links", pa.binary())]))
        schema = pa.schema([("shard", pa.int32()), ("rows", pa.int32()), ("nodes", pa.binary()), ("vectors", pa.binary()), ("levels", kind)])
        return pa.Table.from_pylist([row], schema)

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(build, INDEX)


def _search(queries: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """The ``k`` best matches of each query in all shards of ``index``, with inner products in double precision."""
    asked = np.vstack(queries.column("embedding").to_numpy()).astype(np.float32)
    nodes, scores = np.zeros((len(asked), 0), np.int64), np.zeros((len(asked), 0))
    for row in range(len(index)):
        shard = {name: index.column(name)[row] for name in index.column_names}
        vectors = _matrix(shard["vectors"], np.float32, shard["rows"].as_py())
        levels = [(np.frombuffer(x["members"], np.int32), np.frombuffer(x["links"], np.int32)) for x in shard["levels"].as_py()]
        best = search_graph(vectors, [(m, x.reshape(len(m), -1)) for m, x in levels], asked)
        near = np.einsum("qd,qkd->qk", asked.astype(np.float64), vectors[best].astype(np.float64))
        own = np.frombuffer(shard["nodes"].as_py(), np.int64)[best]
        nodes, scores = np.concatenate([nodes, own], 1), np.concatenate([scores, np.where(best >= 0, near, -np.inf)], 1)
        order = np.lexsort((nodes, -scores), axis=1)[:, :k]
        nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
    query, at = np.nonzero(scores > -np.inf)
    return pa.table({"query_node": queries.column("query_node").to_numpy()[query], "node": nodes[query, at], "score": scores[query, at]})


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows found for each row whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id and embedding; nearness is the inner product, ties
    go to the smaller vec_id. Rows without an id, and vectors that are null, empty, zero, hold null
    or non-finite components or differ in length from most, take no part. Equal vectors
    share one node of the graph, which keeps their k + 1 smallest ids: no result can need more. A repeated row counts once.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    lengths = valid.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    valid = valid.join(F.broadcast(lengths), F.size("embedding") == F.col("length")).select("vec_id", "embedding").distinct()
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    smallest = valid.withColumn("_rank", rank).where(F.col("_rank") <= k + 1)
    groups = stage(smallest.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x.cast("double")))
    count, longest = groups.agg(F.count("*"), F.max(norm)).first()
    shards = 1 + count // SHARD_ROWS
    index = build_index(groups.select("node", F.col("embedding").alias("vector")), longest or 0.0, shards)
    index = stage(index, "vector-index")

    queries = valid.where(F.col("vec_id") % every == 0).join(groups.select("embedding", "node"), "embedding")
    queries = stage(queries.select("vec_id", F.col("node").alias("query_node"), "embedding"), "queries")
    asked = queries.dropDuplicates(["query_node"]).select("query_node", "embedding")
    n_blocks, n_tasks = 1 + count // every // QUERY_ROWS, 1 + (shards - 1) // TASK_SHARDS
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_node"), F.lit(n_blocks)))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))))
    dealt = index.withColumn("part", F.floor(F.col("shard") / TASK_SHARDS).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table({"query_node": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search(queries, index, k + 1)

    both = asked.groupBy("block", "part").cogroup(dealt.groupBy("block", "part"))
    found = both.applyInArrow(search, "query_node LONG, node LONG, score DOUBLE")
    near = Window.partitionBy("query_node").orderBy(F.desc("score"), "node")
    merged = found.withColumn("_rank", F.row_number().over(near)).where(F.col("_rank") <= k + 1).drop("_rank")
    matches = merged.join(groups.select("node", "ids"), "node").select("query_node", "score", F.explode("ids").alias("match"))
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = queries.select(F.col("vec_id").alias("query_id"), "query_node").join(matches, "query_node").where("match <> query_id")
    ranked = pairs.select("query_id", F.col("match").alias("vec_id"), "score").withColumn("rank", F.row_number().over(last))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
