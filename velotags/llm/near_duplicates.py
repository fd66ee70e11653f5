"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them.

Documents with equal shingle sets share one node. Each node has many minima
under universal hash functions; bands of them put alike nodes into the same
buckets. In small buckets all nodes are compared. A node of large ones is first compared
with the most central node it meets there, so a group of alike texts has
one candidate a node, however many buckets it shares. Whole signatures thin the candidates
out, and Spark intersects the full sets of the rest: first each node's best
candidate, then only those that would join two components.

Large buckets that still hold several components get an exact second way: a
prefix-filter join on the rarest shingles of their nodes finds every pair of
different components that can be alike. A passage that many texts share ranks
last among their shingles, so it proposes no pairs unless it makes up nearly
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.llm.components import connected_components
from velotags.llm.tables import stage
from velotags.llm.words import hash_words, mix_bits, split_words, text_slices

WIDTH = 5  # words in a shingle
BANDS, ROWS = 32, 4
# A pair at 75 % similarity agrees on 96 of the 128 minima, 5 fewer per standard deviation.
LEAST_AGREEING = 69
NEIGHBOURS = 4
FILTER_BITS = 1 << 27  # 16 MB
COUNTERS = 1 << 22  # 16 MB


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    factor, rolled = np.uint64(0x9E3779B97F4A7C15), np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width if len(rolled) else 0):
        rolled = rolled * factor + hashes[k : k + len(rolled)]
    rolled = mix_bits(rolled)
    sets = []
    for start, stop in zip(words.starts[:-1], words.starts[1:], strict=True):
        if stop - start >= width:
            sets.append(np.unique(rolled[start : stop - width + 1]))
        else:
            whole = np.full(int(stop > start), stop - start, np.uint64)
            for h in hashes[start:stop]:
                whole = whole * factor + h
            sets.append(mix_bits(whole))
    return sets


def _coefficients(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    odd = rng.integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    return odd, rng.integers(0, 1 << 63, count, np.uint64)


def minima(sets: list[np.ndarray], count: int = BANDS * ROWS) -> np.ndarray:
    """For each non-empty set, the least value of ``count`` multiply-shift hash functions."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), count), np.uint64)
    for k, (a, b) in enumerate(zip(*_coefficients(count), strict=True)):
        out[:, k] = np.minimum.reduceat((values * a + b) >> np.uint64(32), starts)
    return out


SIGNED = "doc_id LONG, n_shingles LONG, set_key BINARY, buckets ARRAY<LONG>, signature BINARY"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        some = [i for i, s in enumerate(sets) if len(s)]
        keys, buckets, signatures = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        if some:
            least = minima([sets[i] for i in some])
            banded = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(some), 0)
            for r in range(ROWS):
                banded = mix_bits(banded * np.uint64(0x9E3779B97F4A7C15) + least[:, r::ROWS])
            low = least.astype(np.uint8)
            for k, i in enumerate(some):
                one, two = sets[i].sum(), np.bitwise_xor.reduce(mix_bits(sets[i] + np.uint64(1)))
                keys[i] = np.array([one, two], np.uint64).tobytes()
                buckets[i], signatures[i] = banded[k].view(np.int64), low[k].tobytes()
        columns = [
            batch.column("doc_id").cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(keys, pa.binary()),
            pa.array(buckets, pa.list_(pa.int64())),
            pa.array(signatures, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "buckets", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        arrays = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("node"), arrays], ["node", "shingles"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most NEIGHBOURS apart in the same bucket; rows arrive sorted."""
    buckets, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        old = len(nodes)
        buckets = np.concatenate([buckets, batch.column("bucket").to_numpy()])
        nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
        for gap in range(1, NEIGHBOURS + 1):
            later = np.arange(max(old, gap), len(nodes))
            later = later[buckets[later] == buckets[later - gap]]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[later - gap]), pa.array(nodes[later])], ["a", "b"])
        buckets, nodes = buckets[-NEIGHBOURS:], nodes[-NEIGHBOURS:]


def _agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
    def matrix(s: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(s), np.uint8).reshape(len(s), BANDS * ROWS)

    return pd.Series((matrix(a) == matrix(b)).sum(axis=1).astype(np.int32))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node, members) of every bucket that several ``nodes`` (node, buckets) share."""
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return stage(banded.join(shared, "bucket"), "buckets")


def _rated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) with the number of minima that agree, where these are enough."""
    signatures = nodes.select("node", "signature")
    left = signatures.select(F.col("node").alias("a"), F.col("signature").alias("_a"))
    right = signatures.select(F.col("node").alias("b"), F.col("signature").alias("_b"))
    agreeing = F.pandas_udf(_agreeing, "int")("_a", "_b").alias("agreeing")
    rated = pairs.join(left, "a").join(right, "b").select("a", "b", agreeing)
    return rated.where(F.col("agreeing") >= LEAST_AGREEING)


def candidate_pairs(nodes: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs (a < b, agreeing) of ``nodes`` (node, signature) that share a bucket and may be alike.

    In buckets of up to NEIGHBOURS + 1 nodes these are all pairs. Each node of larger ones is
    paired with the most central node of them all.
    """
    weights = crowded.groupBy("node").agg(F.sum("members").alias("weight"))
    large = crowded.where(F.col("members") > NEIGHBOURS + 1)
    centres = large.join(weights, "node").groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), F.col("node").alias("a"))).alias("centre"))
    starred = large.join(centres, "bucket").groupBy("node").agg(F.min("centre").alias("centre")).select("centre.a", F.col("node").alias("b"))
    small = crowded.where(F.col("members") <= NEIGHBOURS + 1).select("bucket", "node")
    ordered = small.repartition("bucket").sortWithinPartitions("bucket", "node")
    pairs = starred.unionByName(ordered.mapInArrow(_neighbours, "a LONG, b LONG")).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return _rated(pairs, nodes)


def unsettled_nodes(crowded: DataFrame, found: DataFrame) -> DataFrame:
    """(node, component) of the nodes in large buckets that hold more than one component."""
    large = crowded.where(F.col("members") > NEIGHBOURS + 1).join(found, "node", "left")
    large = large.select("bucket", "node", F.coalesce("component", "node").alias("component"))
    several = large.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return large.join(several, "bucket", "left_semi").select("node", "component").distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return shingles & (COUNTERS - 1)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many of ``sets`` hold the shingles of each slot; 1 stands for none as well."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in text_slices(batches, "shingles"):
            slots, n = np.unique(_slots(batch.column("shingles").flatten().to_numpy()), return_counts=True)
            total[slots] += n
        slots = np.flatnonzero(total)
        for start in range(0, len(slots), 1 << 16):
            some = slots[start : start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])

    summed = sets.select("shingles").mapInArrow(count, "slot LONG, n LONG").groupBy("slot").agg(F.sum("n").alias("n"))
    often = summed.where("n > 1").toArrow()
    counts = np.ones(COUNTERS, np.int32)
    counts[often.column("slot").to_numpy()] = np.minimum(often.column("n").to_numpy(), np.iinfo(np.int32).max)
    return counts


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a < b) of ``sets`` (node, component, shingles) in different components that can overlap by ``percent``.

    All sets are ordered by the same counts, rarest shingles first. The first common shingle of
    two alike sets has at least their overlap from there on in both, and at least the mean
    of the overlaps asked for in one of them ("early").
    """
    counts = _shingle_counts(sets)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "shingles"):
            lists = batch.column("shingles")
            shingles, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64)
            owner, often = np.repeat(np.arange(len(sizes)), sizes), counts[_slots(shingles)]
            order = np.lexsort((shingles, often, owner))
            size = sizes[owner]
            rest = size - (np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            chosen = np.flatnonzero((100 * rest >= percent * size) & (often[order] > 1))
            early = (100 + percent) * rest[chosen] >= 2 * percent * size[chosen]
            rows = pa.array(owner[chosen])
            columns = [batch.column("node").take(rows), batch.column("component").take(rows)]
            columns += [pa.array(x) for x in (shingles[order[chosen]], size[chosen], rest[chosen], early)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "component", "shingle", "size", "rest", "early"])

    kind = "node LONG, component LONG, shingle LONG, size LONG, rest LONG, early BOOLEAN"
    firsts = stage(sets.mapInArrow(first_shingles, kind), "first-shingles")
    several = firsts.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max("early").alias("any"))
    firsts = firsts.join(several.where("least < most AND any"), "shingle", "left_semi")
    left, right = firsts.where("early").alias("l"), firsts.alias("r")
    enough = (100 + percent) * F.least("l.rest", "r.rest") >= percent * (F.col("l.size") + F.col("r.size"))
    met = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.component") != F.col("r.component")) & enough)
    return met.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()


def _with_partner(texts: DataFrame, ends: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose node ``ends`` lists.

    A bitmap of hashed nodes, never larger than FILTER_BITS, drops most others before the
    join, so their texts are not shuffled. The join itself is exact.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    placed = ends.select(place.alias("place")).groupBy(F.expr("place >> 6").alias("slot"))
    slots = placed.agg(F.expr("bit_or(1L << int(place & 63))").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy()

    def listed(places: pd.Series) -> pd.Series:
        at = places.fillna(0).to_numpy(np.int64)
        return pd.Series(bitmap[at >> 6] >> (at & 63) & 1 == 1)

    return texts.where(F.pandas_udf(listed, "boolean")(place)).join(ends, "node", "left_semi")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets overlap by ``percent`` of their union or more."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    alike = 100 * common >= percent * (F.size("_a") + F.size("_b") - common)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets overlap by ``percent`` or
    more; a component has the least id that links reach. Rows with the same id
    are one document. A row without words is linked with nothing, and one with a null id gets
    the component of equal texts, or null; such a row is kept only in the latter case.
    """
    signed = stage(docs.select("doc_id", "text").mapInArrow(_sign, SIGNED), "signatures")
    known = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    grouped = known.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"), F.first("signature").alias("signature")
    )
    nodes = stage(grouped, "nodes")
    crowded = shared_buckets(nodes)
    pairs = stage(candidate_pairs(nodes, crowded), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = _with_partner(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), ends)
    sets = stage(texts.mapInArrow(_sets, "node LONG, shingles ARRAY<LONG>"), "shingles")

    each = pairs.select("a", "b", "agreeing", F.explode(F.array("a", "b")).alias("node"))
    best = each.groupBy("node").agg(F.max_by(F.struct("a", "b"), F.struct("agreeing", -F.col("a"))).alias("pair"))
    links = stage(_confirm(best.select("pair.*").distinct(), sets, percent), "links")
    found = stage(connected_components(links), "components")
    a, b = (found.select(F.col("node").alias(k), F.col("component").alias(f"_{k}")) for k in "ab")
    apart = pairs.join(a, "a", "left").join(b, "b", "left")
    apart = apart.where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b")
    more = stage(_confirm(apart, sets, percent), "links")
    stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = stage(connected_components(stars.unionByName(more)), "components")

    unsettled = stage(unsettled_nodes(crowded, found), "unsettled")
    if not unsettled.isEmpty():
        texts = _with_partner(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), unsettled.select("node"))
        sets = stage(texts.mapInArrow(_sets, "node LONG, shingles ARRAY<LONG>").join(unsettled, "node"), "shingles")
        more = _confirm(stage(_rated(pairs_by_rare_shingles(sets, percent), nodes), "candidates"), sets, percent)
        stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = connected_components(stars.unionByName(more))

    # Equal sets meet in their node; its component is that of all their documents.
    named = nodes.select("set_key", "node").join(found, "node", "left")
    named = named.select("set_key", F.coalesce("component", "node").alias("_component"))
    labelled = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("_component", "doc_id")
    kept = F.coalesce(F.col("doc_id") == component, component.isNull())
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
