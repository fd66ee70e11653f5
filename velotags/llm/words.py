"""Words of text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The words of several texts: text i has ``codes[starts[i]:starts[i + 1]]``, numbers into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of about ``limit`` bytes of text, so memory doesn't follow the batch size.

    A column of lists counts 8 bytes an element.
    """
    for batch in batches:
        values = batch.column(column)
        lists = pa.types.is_list(values.type)
        sizes = pc.multiply(pc.list_value_length(values), 8) if lists else pc.binary_length(values)
        ends = np.cumsum(np.asarray(pc.fill_null(sizes, 0), dtype=np.int64))
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # a worker that waits for its next task would keep it


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Words between ASCII white space, with A-Z lower-cased if ``lower``; null and empty texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.asarray(pc.list_value_length(lists), dtype=np.int64)
    counts[np.asarray(pc.equal(trimmed, ""), dtype=bool)] = 0  # these split into one empty word
    flat = lists.flatten()
    coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(counts)])
    return Words(np.asarray(coded.indices, dtype=np.int64), coded.dictionary, starts)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
