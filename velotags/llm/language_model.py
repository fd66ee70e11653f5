"""Score texts with a bigram language model by deleted interpolation.

A token's probability mixes three maximum-likelihood estimates: after the
token before it, anywhere, and any word alike. The mixture weights depend on
how often the token before was seen; expectation-maximisation learns them on
texts that the estimates leave out.

Texts are gathered into blocks of limited size. Each block counts its words and
pairs, Spark adds up equal ones over all blocks, and a block gets back the
sums in the order of its own counts. So all pairs of the corpus count, and no
task or driver holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotags.llm.tables import stage
from velotags.llm.words import hash_words, mix_bits, split_words, text_slices

FITTED, TUNED, OTHER = range(3)  # what a block's texts are for; its number modulo 3
CLASSES = 48  # of counts of the token before, each twice the one below
EM_ROUNDS = 20
BLOCK_BYTES = 8 << 20
END = np.uint64(2)  # stands for the end mark among word hashes


class Block(NamedTuple):
    """Tokens of a block's texts, as places among its distinct ``keys``: first those of words, then those of pairs, each sorted."""

    keys: np.ndarray
    n_words: int
    counts: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    starts: np.ndarray


class Totals(NamedTuple):
    """Tokens, and distinct ones, that estimates rest on."""

    tokens: int
    distinct: int


def read_block(texts: pa.Table) -> Block:
    """Words have even keys and pairs odd ones. The first token of a text follows an end mark."""
    words = split_words(texts.column("text"))
    starts = words.starts + np.arange(len(words.starts))
    hashes = hash_words(words.distinct) & ~np.uint64(1) if len(words.distinct) else np.zeros(0, np.uint64)
    of_words, numbers = np.unique(np.append(hashes, END).view(np.int64), return_inverse=True)
    numbers = numbers.astype(np.int32)
    word = np.insert(numbers[words.codes], words.starts[1:], numbers[-1])
    del words, hashes
    before = np.concatenate([numbers[-1:], word[:-1]])
    spread = of_words.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pairs = spread[before]
    pairs += of_words.view(np.uint64)[word]
    pairs = (mix_bits(pairs) | np.uint64(1)).view(np.int64)
    order = np.argsort(pairs)
    pairs = pairs[order]
    new = np.diff(pairs, prepend=pairs[:1] - 1) != 0
    pair = np.empty(len(order), np.int32)
    pair[order] = np.cumsum(new, dtype=np.int32) + np.int32(len(of_words) - 1)
    counts = np.concatenate([np.bincount(word, minlength=len(of_words)), np.diff(np.flatnonzero(np.append(new, True)))]).astype(np.int32)
    return Block(np.concatenate([of_words, pairs[new]]), len(of_words), counts, word, pair, before, starts)


def _pack(texts: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(texts.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpack(texts: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(texts.as_buffer()).read_all()


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts for the same use, numbered by their first row."""
    waiting: list[list[pa.RecordBatch]] = [[], [], []]
    sizes = [0, 0, 0]

    def block(use: int) -> pa.RecordBatch:
        texts = pa.Table.from_batches(waiting[use])
        number = texts.column("row")[0].as_py() * 3 + use
        waiting[use], sizes[use] = [], 0
        return pa.RecordBatch.from_pydict({"block": [number], "texts": [_pack(texts.select(["doc_id", "text"]))]})

    for batch in text_slices(batches, "text"):
        for use in range(3):
            own = batch.filter(pc.equal(batch.column("use"), use))
            if len(own):
                waiting[use].append(own)
                sizes[use] += own.nbytes
            if sizes[use] >= BLOCK_BYTES:
                yield block(use)
    yield from (block(use) for use in range(3) if waiting[use])


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The keys of each block and their counts in rising order, one row for each of ``parts`` ranges of keys.

    Keys are random numbers, so the gaps between them take less room than they do.
    """
    for batch in batches:
        for number, texts in zip(batch.column("block").to_pylist(), batch.column("texts"), strict=True):
            block = read_block(_unpack(texts))
            order = np.argsort(block.keys)
            keys = block.keys[order]
            part = ((keys >> 32) + (1 << 31)) * parts >> 32
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            gaps = [pa.compress(np.diff(k, prepend=np.int64(0)), codec="zstd", asbytes=True) for k in np.split(keys, starts[1:])]
            n = pa.ListArray.from_arrays(np.append(starts, len(keys)).astype(np.int32), block.counts[order])
            yield pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array(np.full(len(starts), number)), pa.array(gaps, pa.binary()), n], ["part", "block", "gaps", "n"])


def _add_up_part(rows: pa.Table) -> pa.Table:
    """For each block the counts of its keys in training texts: ``known`` in all, ``fitted`` in those that estimates rest on while weights are learnt.

    One row also has the sums over the part's words: tokens and distinct ones, of the fitted texts and of all.
    """
    n = rows.column("n").combine_chunks()
    sizes = np.asarray(pc.list_value_length(n), np.int64)
    gaps = zip(rows.column("gaps"), sizes.tolist(), strict=True)
    keys = np.concatenate([np.cumsum(np.frombuffer(pa.decompress(g.as_buffer(), 8 * size, codec="zstd"), np.int64)) for g, size in gaps])
    distinct, place = np.unique(keys, return_inverse=True)
    use = np.repeat(rows.column("block").to_numpy() % 3, sizes)
    n = n.flatten().to_numpy()
    fitted, known = (np.bincount(place, n * np.isin(use, uses)).astype(np.int64) for uses in ([FITTED], [FITTED, TUNED]))
    totals = [int(f(counts[distinct & 1 == 0])) for counts in (fitted, known) for f in (np.sum, np.count_nonzero)]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    # Only texts to tune on read the fitted counts; zeros elsewhere keep rows small.
    answers = [pa.ListArray.from_arrays(ends, values) for values in (known[place], fitted[place] * (use == TUNED))]
    totals = pa.array([totals] + [None] * (len(rows) - 1), pa.list_(pa.int64()))
    return pa.Table.from_arrays([rows.column("block"), rows.column("part"), *answers, totals], ["block", "part", "known", "fitted", "totals"])


def _corpus_counts(texts: pa.Table, answers: pa.Table, training: str) -> tuple[Block, np.ndarray]:
    """A block with the count of each key in training texts, ``known`` or ``fitted``."""
    block = read_block(texts)
    counts = np.empty(len(block.keys), np.int64)
    counts[np.argsort(block.keys)] = answers.sort_by("part").column(training).combine_chunks().flatten().to_numpy()
    return block, counts


def estimates(block: Block, counts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the class of the one before, its estimate after that one, and anywhere.

    A token before that was never seen tells nothing, so both estimates are then equal.
    """
    seen = counts[block.before]
    anywhere = counts[block.word] / max(tokens, 1)
    after = np.where(seen > 0, counts[block.pair] / np.maximum(seen, 1), anywhere)
    return np.minimum(np.frexp(seen)[1], CLASSES - 1), after, anywhere


def learn_weights(kind: np.ndarray, parts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixture weights of each class, from the estimates of ``n`` held-out tokens each."""
    weights = np.tile([0.4, 0.5, 0.1], (CLASSES, 1))
    for _ in range(EM_ROUNDS):
        shares = weights[kind].T * parts
        shares *= n / shares.sum(axis=0)
        # An imagined token, shared as at first, keeps all weights above 0.
        sums = np.array([np.bincount(kind, s, minlength=CLASSES) for s in shares]).T + [0.4, 0.5, 0.1]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _held_out_estimates(blocks: DataFrame, answers: DataFrame, tokens: int) -> pa.Table:
    """How many tokens of the tuning texts have which estimates, rounded to some 9 %.

    Rounding bounds the rows: there are a few hundred levels of each estimate at any size of the corpus.
    """

    def tally(texts: pa.Table, answers: pa.Table) -> pa.Table:
        kind, *parts = estimates(*_corpus_counts(_unpack(texts.column("texts")[0]), answers, "fitted"), tokens)
        with np.errstate(divide="ignore"):
            levels = np.maximum(np.round(4 * np.log2(parts)), -999).astype(np.int64)
        rows, n = np.unique(np.array([kind, *levels]), axis=1, return_counts=True)
        return pa.table({"kind": rows[0], "after": rows[1], "anywhere": rows[2], "n": n})

    texts, counts = (df.where(F.col("block") % 3 == TUNED).groupBy("block") for df in (blocks, answers))
    tallies = texts.cogroup(counts).applyInArrow(tally, "kind LONG, after LONG, anywhere LONG, n LONG")
    return tallies.groupBy("kind", "after", "anywhere").agg(F.sum("n").alias("n")).toArrow()


def score_texts(docs: DataFrame, training: Column, tuning: Column) -> DataFrame:
    """Probabilities of the texts of ``docs`` (doc_id, text), learnt from those that ``training`` marks.

    ``tuning`` marks the part of the training texts that the mixture weights are
    learnt on. Words are between ASCII white space with A-Z lower-cased, then
    one end mark a text; null and empty texts are the end mark alone. Returns
    doc_id, n_tokens, n_known (tokens that training texts have), train_tokens,
    base_score (log10 under add-half word frequencies) and score (log10 under the model).
    Words, and pairs of them, are told apart by 63 bits of their hashes.
    """
    use = F.when(training & tuning, TUNED).when(training, FITTED).otherwise(OTHER)
    marked = docs.select("doc_id", "text", use.alias("use"), F.monotonically_increasing_id().alias("row"))
    blocks = stage(marked.mapInArrow(_gather, "block LONG, texts BINARY"), "text-blocks")
    parts = blocks.count()  # so that a part has about as many keys as a block
    counted = blocks.mapInArrow(lambda batches: _count(batches, parts), "part LONG, block LONG, gaps BINARY, n ARRAY<INT>")
    summed = counted.groupBy("part").applyInArrow(
        _add_up_part, "block LONG, part LONG, known ARRAY<LONG>, fitted ARRAY<LONG>, totals ARRAY<LONG>"
    )
    answers = stage(summed, "token-counts")
    sums = [n or 0 for n in answers.agg(*(F.sum(F.get("totals", F.lit(i))) for i in range(4))).first()]
    fitted, known = Totals(*sums[:2]), Totals(*sums[2:])
    held_out = _held_out_estimates(blocks, answers, fitted.tokens)
    kind, after, anywhere, n_held_out = (held_out.column(c).to_numpy() for c in ("kind", "after", "anywhere", "n"))
    parts = np.array([np.exp2(after / 4), np.exp2(anywhere / 4), np.full(len(kind), 1 / (fitted.distinct + 1))])
    weights = learn_weights(kind, parts, n_held_out)

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _unpack(texts.column("texts")[0])
        block, counts = _corpus_counts(texts, answers, "known")
        kind, after, anywhere = estimates(block, counts, known.tokens)
        score = np.log10(weights[kind, 0] * after + weights[kind, 1] * anywhere + weights[kind, 2] / (known.distinct + 1))
        n = counts[block.word]
        base = np.log10((n + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))
        n_known, base, score = (np.add.reduceat(v, block.starts[:-1]) for v in ((n > 0).astype(np.int64), base, score))
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": np.diff(block.starts), "n_known": n_known,
            "train_tokens": np.full(len(texts), known.tokens), "base_score": base, "score": score,
        })

    schema = "doc_id LONG, n_tokens LONG, n_known LONG, train_tokens LONG, base_score DOUBLE, score DOUBLE"
    counts = answers.select("block", "part", "known")
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(add_up, schema)
