"""Pack documents into training sequences along a space-filling curve.

Each document's hashed words are projected to a few dimensions, and their cell
gets a place on a Hilbert curve. Spark range-sorts the documents by that place
and every partition fills sequences in order, so alike documents share them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.llm.tables import stage
from velotags.llm.words import hash_words, split_words, text_slices

DIMENSIONS, BITS = 4, 8
CACHED_WORDS = 1_000_000  # some 30 MB


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (one row of integers below 2**bits) on the Hilbert curve."""
    x = cells.T.astype(np.int64).copy()
    dims = len(x)
    for k in range(bits - 1, 0, -1):  # undo the rotations and reflections, from the coarsest level
        high, low = 1 << k, (1 << k) - 1
        for i in range(dims):
            flip = (x[i] & high) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= np.where(flip, 0, swap)
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= parity
    keys = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> k & 1)
    return keys


def curve_places(texts: pa.Array) -> np.ndarray:
    """Curve keys of texts by their words; those of equal texts are equal."""
    words = split_words(texts)
    hashes = hash_words(words.distinct) if len(words.codes) else np.zeros(0, np.uint64)
    signs = (hashes[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64) & np.uint64(1)).astype(np.float64) * 2 - 1
    sums = np.vstack([np.zeros((1, DIMENSIONS)), np.cumsum(signs[words.codes], axis=0)])
    sizes = np.maximum(np.diff(words.starts), 1)[:, None]
    spread = (sums[words.starts[1:]] - sums[words.starts[:-1]]) / np.sqrt(sizes)
    cells = ((np.tanh(spread / 2) + 1) / 2 * (2**BITS - 1)).astype(np.int64)
    return hilbert_keys(cells, BITS)


class WordEncoder:
    """Token ids of texts for tokenizers whose tokens never span white space.

    The words met first, which are the frequent ones, are encoded once and kept in flat arrays:
    their sorted 64-bit hashes, and where the ids of each begin and how many there are.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, self.kind)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first place and number of those of each word."""
        hashes = hash_words(distinct) if len(distinct) else np.zeros(0, np.uint64)
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        fresh = np.flatnonzero(~known)
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(distinct.take(pa.array(fresh)).to_pylist(), add_special_tokens=False)]
        new_sizes = np.array([len(x) for x in encoded], np.int64)
        ids = np.concatenate([self.ids, *(np.array(x, self.kind) for x in encoded)])
        starts, sizes = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        starts[known], sizes[known] = self.starts[at[known]], self.sizes[at[known]]
        starts[fresh], sizes[fresh] = len(self.ids) + np.cumsum(new_sizes) - new_sizes, new_sizes
        if len(fresh) and len(self.hashes) + len(fresh) <= CACHED_WORDS:
            order = np.argsort(hashes[fresh])
            place, fresh = at[fresh][order], fresh[order]
            self.hashes = np.insert(self.hashes, place, hashes[fresh])
            self.starts, self.sizes = np.insert(self.starts, place, starts[fresh]), np.insert(self.sizes, place, sizes[fresh])
            self.ids = ids
        return ids, starts, sizes

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of each text, then ``end``, as unsigned integers of the width that the vocabulary needs."""
        words = split_words(texts, lower=False)
        ids, starts, sizes = self._look_up(words.distinct)
        starts, sizes = starts[words.codes], sizes[words.codes]
        before = np.concatenate([[0], np.cumsum(sizes)])
        stream = ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)]
        bounds = before[words.starts]
        stream = np.insert(stream, bounds[1:], end)
        offsets = (bounds + np.arange(len(bounds))) * self.kind.itemsize
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(stream.tobytes())])


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


class _Filler:
    """Cuts a stream of documents into sequences of ``size`` ids.

    What is left at the end goes to sequences whose lengths are powers of two, so none needs padding.
    """

    def __init__(self, size: int, first: int) -> None:
        self.size, self.sequence, self.held, self.used = size, first, [], 0

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.size - self.used]
            self.held.append((doc, start, piece, len(ids)))
            self.used += len(piece)
            start += len(piece)
            if self.used == self.size:
                yield from self._close()

    def _close(self) -> Iterator[tuple]:
        offset = 0
        for doc, start, piece, total in self.held:
            yield doc, start, piece.astype("<u4").tobytes(), total, self.sequence, offset
            offset += len(piece)
        self.held, self.used, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> Iterator[tuple]:
        rest, left = self.held, self.used
        self.held, self.used = [], 0
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            while room:
                doc, start, piece, total = rest.pop(0)
                self.held.append((doc, start, piece[:room], total))
                if len(piece) > room:
                    rest.insert(0, (doc, start + room, piece[room:], total))
                room -= min(room, len(piece))
            yield from self._close()


PIECES = "doc_id LONG, start LONG, ids BINARY, doc_tokens LONG, sequence_id LONG, offset LONG"


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) that fill sequences of ``size`` token ids.

    A piece has its document's id, its first position there, its ids
    (little-endian, 32 bits each), the document's token count, and its sequence
    and place in it. Every id of every document, ``end`` included, is in exactly one piece;
    null and empty texts are ``end`` alone. ``vocabulary`` is a file for the
    ``tokenizers`` library whose tokens don't span white space, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names on each executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in text_slices(batches, "text"):
            ids = encoder.encode(batch.column("text"), end)
            places = pa.array(curve_places(batch.column("text")))
            width = pa.array(np.full(len(ids), encoder.kind.itemsize, np.int32))
            columns = [batch.column("doc_id").cast(pa.int64()), places, width, ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "width", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        filler = _Filler(size, TaskContext.get().partitionId() << 32)
        for batch in text_slices(batches, "ids"):
            rows = []
            for doc, width, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "width", "ids")), strict=True):
                rows += filler.add(doc, np.frombuffer(ids, f"<u{width}"))
            if rows:
                yield table(rows)
        if rows := list(filler.finish()):
            yield table(rows)

    encoded = stage(docs.select("doc_id", "text").mapInArrow(encode, "doc_id LONG, place LONG, width INT, ids BINARY"), "tokens")
    along = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", F.xxhash64("ids"))
    return along.mapInArrow(fill, PIECES)
