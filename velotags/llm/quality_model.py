"""Quality classifier: gradient-boosted histogram trees over document statistics.

The trees are complete and equally deep, so a model is three small arrays and
a block of documents descends all levels with numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.llm.quality_rules import STOP_WORDS
from velotags.llm.words import hash_words, mix_bits, split_words, text_slices

TRAINING_ROWS = 40_000  # labelled documents that the trees are fitted on, at most
BINS, DEPTH, TREES, RATE, SHRINK = 64, 4, 80, 0.15, 5.0
BYTE_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#*$%&|<>{}[]=_/\\~^@+", "\n")


def _distinct_share(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of ``values``, how many of its members are distinct; 1 for an empty run."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    mixed = np.sort(mix_bits(values.astype(np.uint64)) >> np.uint64(24) | owner << np.uint64(40))
    fresh = np.ones(len(mixed), bool)
    fresh[1:] = mixed[1:] != mixed[:-1]
    distinct = np.bincount((mixed[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(sizes))
    return np.where(sizes > 0, distinct / np.maximum(sizes, 1), 1.0)


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(np.diff(starts), 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    sizes = np.diff(words.starts)
    lengths = np.asarray(pc.utf8_length(words.distinct), np.int64)[words.codes]
    stops = np.asarray(pc.is_in(words.distinct, pa.array(STOP_WORDS)), bool)[words.codes]
    hashes = hash_words(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    triples = hashes.copy()
    triples[:-2] = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7)

    lines = pc.split_pattern(texts, "\n")
    line_starts = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lines), np.int64))])
    line_codes = np.asarray(lines.flatten().dictionary_encode().indices, np.int64)

    ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
    byte_starts = np.concatenate([[0], ends])
    raw = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    kinds = np.zeros((len(BYTE_CLASSES), 256), np.float32)
    for k, characters in enumerate(BYTE_CLASSES):
        kinds[k, np.frombuffer(characters.encode(), np.uint8)] = 1

    columns = [
        np.log1p(sizes), _means(lengths, words.starts), _means(lengths.astype(float) ** 2, words.starts), _means(stops, words.starts),
        _distinct_share(words.codes, words.starts), _distinct_share(triples, words.starts),
        _distinct_share(line_codes, line_starts), np.log1p(np.diff(line_starts)),
        *(_means(kind[raw], byte_starts) for kind in kinds),
    ]
    return np.column_stack(columns)


class Trees(NamedTuple):
    """Complete trees: inner nodes by tree and level order, then the leaves' values."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost on the logistic loss; splits are sought among ``BINS`` quantiles of each column.

    Without rows, or with one class only, the model is a constant.
    """
    wanted = (y.sum() + 1) / (len(y) + 1) if len(y) == y.sum() else max(y.sum(), 0.5) / len(y)
    base = float(np.log(wanted / (1 - wanted))) if wanted < 1 else 10.0
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(feature, threshold, leaf, base)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(x.shape[1])])
    margin = np.full(len(y), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            count, first = 2**level, 2**level - 1
            best = np.full(count, 1e-6)
            for f in range(x.shape[1]):
                cell = node * BINS + binned[:, f]
                g, h = (np.bincount(cell, w, count * BINS).reshape(count, BINS).cumsum(1) for w in (slope, curve))
                left, right = (g[:, :-1], h[:, :-1]), (g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1])
                whole = g[:, -1:] ** 2 / (h[:, -1:] + SHRINK)
                gain = sum(a**2 / (b + SHRINK) for a, b in (left, right)) - whole
                at = gain.argmax(1)
                top = gain[np.arange(count), at]
                better = top > best
                best[better] = top[better]
                feature[t, first : first + count][better] = f
                threshold[t, first : first + count][better] = edges[at[better], f]
            here = first + node
            node = node * 2 + (x[np.arange(len(y)), feature[t, here]] > threshold[t, here])
        g, h = (np.bincount(node, w, inner + 1) for w in (slope, curve))
        leaf[t] = RATE * g / (h + SHRINK)
        margin += leaf[t, node]
    return Trees(feature, threshold, leaf, base)


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of ``x``."""
    margin, rows = np.full(len(x), trees.base), np.arange(len(x))
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf, strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        margin += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-margin))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``rows`` documents (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    The sample is by hash of the id. Documents with contradicting labels are left
    out. Only the statistics of the sample reach the driver.
    """
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
    clear = marked.agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
    sample = clear.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("quality").cast(pa.int32()), values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "x"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = chosen.mapInArrow(measure, "doc_id LONG, quality INT, x ARRAY<DOUBLE>").dropDuplicates(["doc_id"])
    table = found.toPandas().sort_values("doc_id")
    if not len(table):
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.vstack(table["x"]), table["quality"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; an earlier column of that name is replaced.

    Null and empty texts are scored like any other. A model without labelled
    rows finds nothing to object to: all scores are near 1.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = predict(trees, statistics(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score DOUBLE")
