"""Line up the tokens that two tokenizers make of the same texts, and count which go together.

Both token streams of a text cover the same bytes. Places where a token of either
ends cut them into groups, and every token of a group is linked with every one of the
other side. A pair's count says how many documents hold such a link.

Equal texts are brought together by a shuffle, so each is tokenised and aligned once,
and its pairs count as often as it occurs. A task numbers the pairs of a block of texts
and passes on each text's pairs by these numbers; Spark adds up the pairs of all blocks
and hands every block the counts of its own. No task or driver holds all pairs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotags.llm.tables import stage
from velotags.llm.words import text_slices

# How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LARGE_GROUP = 64  # tokens of one side; equal ones are then linked together
ID_BITS = 20  # of either vocabulary
BLOCK_BYTES = 4 << 20  # of texts; larger blocks list fewer pairs


class Tokenizer(NamedTuple):
    """Token ids of a text, and the bytes that each id stands for."""

    encode: Callable[[str], list[int]]
    pieces: pa.Array


@lru_cache(1)
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level vocabulary from a file of ranks; it gets each text with a blank before it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = pa.array(sorted(ranks, key=ranks.__getitem__), pa.binary())
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), pieces)


@lru_cache(1)
def piece_tokenizer(path: str) -> Tokenizer:
    """A sentence-piece vocabulary; it puts a blank before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Tokenizer(lambda text: model.encode(text, num_threads=1), pa.array(pieces, pa.binary()))


class Tokens(NamedTuple):
    """Token ids of several texts: text i has ``ids[starts[i]:starts[i + 1]]``; ``ends`` count bytes over all texts."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _tokenize(texts: list[str], *tokenizers: Tokenizer) -> list[Tokens]:
    """The tokens of each tokenizer. A text that any of them doesn't give back byte for byte has none."""
    whole = [b" " + text.encode() for text in texts]
    lossless = np.array([bool(t) for t in texts], bool)
    streams = []
    for encode, pieces in tokenizers:
        ids = [encode(text) for text in texts]
        starts = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, np.int64), *(np.array(i, np.int64) for i in ids)])
        joined = pieces.take(pa.array(flat))
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[: len(flat) + 1]
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        bounds = offsets[starts].tolist()
        lossless &= [data[i:j] == text for i, j, text in zip(bounds[:-1], bounds[1:], whole, strict=True)]
        streams.append((flat, np.diff(offsets), np.diff(starts)))
    found = []
    for flat, sizes, counts in streams:
        kept = np.repeat(lossless, counts)
        found.append(Tokens(flat[kept], np.cumsum([0, *(counts * lossless)]), np.cumsum(sizes[kept], dtype=np.int64)))
    return found


def _groups(first: Tokens, second: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of either side, numbered over all texts."""
    size = int(first.ends[-1]) if len(first.ends) else 0
    cuts = np.zeros(size + 1, np.int8)
    cuts[first.ends] = 1
    both = np.zeros(size + 1, np.int64)
    both[second.ends] = cuts[second.ends]
    before = np.cumsum(both)
    return before[first.ends - 1], before[second.ends - 1]


def _written(sides: tuple[Tokens, Tokens], groups: tuple[np.ndarray, np.ndarray], symbols: pa.Array) -> pa.Array:
    """Each text's groups as text: "1,2|7;3|8,9". ``symbols`` are the numbers with ",", then with "|", then with ";"."""
    n = len(symbols) // 3
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    last = [np.diff(g, append=-1) != 0 for g in groups]
    codes = np.concatenate([t.ids + side * n * end for side, t, end in zip((1, 2), sides, last, strict=True)])[order]
    parts = symbols.take(pa.array(codes))
    offsets = np.frombuffer(parts.buffers()[1], np.int32)[sides[0].starts + sides[1].starts]
    texts = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.tobytes()), parts.buffers()[2] or pa.py_buffer(b""))
    return pc.utf8_rtrim(texts, ";")


def _merge_equal(ids: np.ndarray, group: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, groups and how often each id stands there; equal ids of ``large`` groups become one."""
    crowded = large[group]
    if not crowded.any():
        return ids, group, np.ones(len(ids), np.int64)
    keys, times = np.unique(group[crowded] << 32 | ids[crowded], return_counts=True)
    ids = np.concatenate([ids[~crowded], keys & 0xFFFFFFFF])
    group = np.concatenate([group[~crowded], keys >> 32])
    times = np.concatenate([np.ones(len(group) - len(keys), np.int64), times])
    order = np.argsort(group, kind="stable")
    return ids[order], group[order], times[order]


def _links(sides: tuple[Tokens, Tokens], groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, times) of the distinct pairs that each text links, by text; a pair has A's id in its high bits."""
    n = int(groups[0][-1]) + 1 if len(groups[0]) else 0
    sizes = [np.bincount(g, minlength=n) for g in groups]
    large = np.maximum(*sizes) >= LARGE_GROUP
    (a, of_a, times_a), (b, of_b, times_b) = (_merge_equal(t.ids, g, large) for t, g in zip(sides, groups, strict=True))
    width_b = np.bincount(of_b, minlength=n)
    first_b = np.cumsum(width_b) - width_b
    partners = width_b[of_a]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first_b[of_a[left]]
    # A text's first group tells its number.
    firsts = groups[0][sides[0].starts[:-1][np.diff(sides[0].starts) > 0]]
    filled = np.flatnonzero(np.diff(sides[0].starts))
    text = filled[np.searchsorted(firsts, of_a[left], "right") - 1]
    keys = text << 2 * ID_BITS | a[left] << ID_BITS | b[right]
    order = np.argsort(keys)
    keys, times = keys[order], (times_a[left] * times_b[right])[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] >> 2 * ID_BITS, keys[new] & (1 << 2 * ID_BITS) - 1, np.add.reduceat(times, new) if len(new) else times


MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = "id BINARY, block LONG, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups STRING, codes BINARY, times BINARY, pairs ARRAY<LONG>, holders ARRAY<LONG>"


def _align(rows: pa.RecordBatch, tokenizers: tuple[Tokenizer, Tokenizer], symbols: pa.Array, block: int) -> pa.RecordBatch:
    """One row a text. The first also lists the block's pairs, and how many documents hold each."""
    sides = _tokenize(rows.column("text").to_pylist(), *tokenizers)
    groups = _groups(*sides)
    text, pair, times = _links(sides, groups)
    pairs, codes = np.unique(pair, return_inverse=True)
    holders = np.bincount(codes, np.asarray(rows.column("copies"))[text], len(pairs)).astype(np.int64)
    bounds = np.searchsorted(text, np.arange(len(rows) + 1))

    def cut(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((bounds * 4).astype(np.int32).tobytes())
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(values.astype(np.uint32).tobytes())])

    of_text = np.cumsum([0, *times])[bounds]
    n_groups = [len(np.unique(groups[0][i:j])) for i, j in zip(sides[0].starts[:-1], sides[0].starts[1:], strict=True)]
    once = [None] * (len(rows) - 1)
    columns = {
        "id": rows.column("id"), "block": np.full(len(rows), block), "n_a": np.diff(sides[0].starts), "n_b": np.diff(sides[1].starts),
        "n_groups": pa.array(n_groups, pa.int64()), "n_links": np.diff(of_text), "groups": _written(sides, groups, symbols),
        "codes": cut(codes), "times": cut(times),
        "pairs": pa.array([pairs, *once], pa.list_(pa.int64())), "holders": pa.array([holders, *once], pa.list_(pa.int64())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _corpus_measures(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """How many of each text's links are the most common ones of their first token, and the sum of the links' counts."""
    order = np.argsort(pairs.column("pair").to_numpy())
    n, best = pairs.column("n").to_numpy()[order], pairs.column("best").to_numpy(zero_copy_only=False)[order]
    sums = []
    for codes, times in zip(texts.column("codes").to_pylist(), texts.column("times").to_pylist(), strict=True):
        codes, times = np.frombuffer(codes, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
        sums.append((int(times[best[codes]].sum()), int((times * n[codes]).sum())))
    n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
    kept = texts.select(["id", *MEASURES, "groups"])
    return kept.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def align_tokenizers(docs: DataFrame, folder: str | None = None, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two tokenizers go together in each text of ``docs`` (doc_id, text).

    Tokenizer A is byte_bpe_50k.tiktoken and B piece_bpe_32k.model in ``folder``, by default the one
    that TOKENIZER_DIR names on each executor. Returns doc_id; n_a, n_b, n_groups and n_links; n_best, the links
    whose pair is in the most documents of all pairs with its A token, ties included; count_sum, the sum over
    links of the documents that hold the pair; and groups, written like "1,2|7;3|8,9" with A's ids before
    the bar. As these can be longer than the texts, ``keep`` may make something shorter of them early.
    Texts that are null or empty, or that a tokenizer doesn't give back byte for byte, have no tokens:
    their measures are 0 and groups is empty. Every row is returned, those with equal or null ids too.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = folder or os.environ["TOKENIZER_DIR"]
        tokenizers = byte_tokenizer(os.path.join(place, "byte_bpe_50k.tiktoken")), piece_tokenizer(os.path.join(place, "piece_bpe_32k.model"))
        symbols = pa.array([f"{i}{end}" for end in ",|;" for i in range(max(len(t.pieces) for t in tokenizers))])
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            yield _align(batch, tokenizers, symbols, next(numbers))

    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(digest.alias("id"), "text", "copies")
    aligned = distinct.mapInArrow(align, _ALIGNED).withColumn("groups", keep(F.col("groups")))
    aligned = stage(aligned, "aligned-texts")

    of_blocks = aligned.where("pairs IS NOT NULL").select("block", F.inline(F.arrays_zip("pairs", "holders"))).withColumnRenamed("pairs", "pair")
    totals = of_blocks.groupBy("pair").agg(F.sum("holders").alias("n"))
    # One A token has no more pairs than B has tokens.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    answers = of_blocks.select(F.col("block").alias("for_block"), "pair").join(totals.withColumn("best", F.col("n") == most), "pair")

    schema = "id BINARY, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups STRING, n_best LONG, count_sum LONG"
    texts = aligned.select("id", "block", *MEASURES, "groups", "codes", "times").groupBy("block")
    measured = texts.cogroup(answers.groupBy("for_block")).applyInArrow(_corpus_measures, schema)
    every = docs.select("doc_id", F.when(F.col("text") != "", digest).alias("id")).join(measured, "id", "left")
    numbers = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    return every.select("doc_id", *numbers, F.coalesce("groups", F.lit("")).alias("groups"))
