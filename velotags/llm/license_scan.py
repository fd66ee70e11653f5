"""Find license notices in texts by exact set-similarity join.

Each run of as many words as a template has is a block, also across line breaks; each template is a set
of words. A block matches when it holds at least ``THRESHOLD`` of a template's words. Templates
order their words from rare to frequent in the whole corpus. A matching block must hold one
of a template's first words in that order (prefix filter) and enough places with its words at all
(length filter), in a row as short as the template (positional filter); only blocks that pass are
compared in full, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.llm.words import Words, split_words, text_slices

THRESHOLD = 0.8

# Phrases that name a license when their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences that license notices are made of.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
}

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def _line_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of every line (runs of letters, digits and non-ASCII characters), and each text's first line."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    firsts = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lines), np.int64))])
    flat = lines.flatten()
    offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(flat), np.int64))]).astype(np.int32)
    # Each separator is one byte like the space that replaces it, so the lines' bounds stay.
    plain = b"".join(flat.cast(pa.binary()).to_pylist()).translate(_PLAIN)
    rebuilt = pa.StringArray.from_buffers(len(flat), pa.py_buffer(offsets.tobytes()), pa.py_buffer(plain))
    return split_words(rebuilt), firsts


def _codes(words: Words, wanted: list[str]) -> np.ndarray:
    """The number of each wanted word among the distinct ones, or -1."""
    return np.asarray(pc.fill_null(pc.index_in(pa.array(wanted, pa.string()), words.distinct), -1), np.int64)


def _phrase_places(words: Words, text_of: np.ndarray, phrase: str) -> np.ndarray:
    """First positions of the phrase among all words, never across two texts."""
    codes = _codes(words, phrase.split())
    if (codes < 0).any() or len(words.codes) < len(codes):
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words.codes[: len(words.codes) - len(codes) + 1] == codes[0])
    for k, code in enumerate(codes[1:], 1):
        at = at[words.codes[at + k] == code]
    return at[text_of[at] == text_of[at + len(codes) - 1]]


def _template_runs(words: Words, text_of: np.ndarray, template: list[str], length: int) -> Iterator[tuple[int, int, float]]:
    """(first word, last word, share of the template's words) of matching runs of ``length`` words; ``template`` is ordered.

    Of runs that overlap, the fullest counts.
    """
    codes = _codes(words, template)
    needed = math.ceil(THRESHOLD * len(template))
    prefix = [c for c in codes[: len(template) - needed + 1] if c >= 0]
    if (codes >= 0).sum() < needed or not prefix:
        return
    spots = np.flatnonzero(np.isin(words.codes, prefix))
    bits = np.zeros(len(words.distinct), np.int64)
    bits[codes[codes >= 0]] = np.int64(1) << np.flatnonzero(codes >= 0)
    held = bits[words.codes]
    before = np.concatenate([[0], np.cumsum(held != 0)])
    # A run starts at most length - 1 words before its prefix word, and ends with its text.
    near = np.zeros(len(held) + 1, np.int64)
    np.add.at(near, np.maximum(spots - length + 1, 0), 1)
    np.add.at(near, spots + 1, -1)
    firsts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (held != 0))
    lasts = np.minimum(firsts + length, np.searchsorted(text_of, text_of[firsts], "right")) - 1
    enough = before[lasts + 1] - before[firsts] >= needed
    firsts, lasts = firsts[enough], lasts[enough]
    union = np.zeros(len(firsts), np.int64)
    for k in range(length):
        union |= np.where(firsts + k <= lasts, held[np.minimum(firsts + k, lasts)], 0)
    common = np.bitwise_count(union)
    found: list[tuple[int, int, int]] = []
    end = -1
    for i in np.flatnonzero(common >= needed):
        run = (int(common[i]), int(firsts[i]), int(lasts[i]))
        if firsts[i] > end:
            found.append(run)
        elif common[i] > found[-1][0]:
            found[-1] = run
        end = lasts[i]
    for n, first, last in found:
        yield first, first + int(np.flatnonzero(held[first : last + 1])[-1]), n / len(template)


def order_templates(docs: DataFrame, text: str = "text") -> list[tuple[list[str], int, str]]:
    """Each template's distinct words, rarest in the corpus first, with its length and label."""
    wanted = sorted({w for t in TEMPLATES for w in t.split()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in text_slices(batches, text):
            words, _ = _line_words(batch.column(text))
            total += np.append(np.bincount(words.codes, minlength=len(words.distinct)), 0)[_codes(words, wanted)]
        yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(total)], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word STRING, n LONG").groupBy("word").agg(F.sum("n").alias("n")).collect()
    frequency = {r.word: r.n for r in counts}
    return [(sorted(set(t.split()), key=lambda w: (frequency.get(w, 0), w)), len(t.split()), label) for t, label in TEMPLATES.items()]


MATCH = "STRUCT<label: STRING, first_word: LONG, last_word: LONG, share: DOUBLE, phrase: BOOLEAN>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, matches) of ``docs`` (doc_id, text).

    A match is a phrase (share 1), or a run of words, as long as a template at most, that holds ``share`` of it;
    words are numbered from 0, and first_word and last_word are the ends of the match. Null and empty
    texts have no words and no matches.
    """
    templates = order_templates(docs)
    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, firsts = _line_words(batch.column("text"))
            starts = words.starts[firsts]
            text_of = np.repeat(np.arange(len(batch)), np.diff(starts))
            matches: list[list[dict]] = [[] for _ in range(len(batch))]

            def add(first: int, last: int, label: str, share: float, phrase: bool) -> None:
                row = text_of[first]
                begin = starts[row]
                matches[row].append({"label": label, "first_word": first - begin, "last_word": last - begin, "share": share, "phrase": phrase})

            for phrase, label in PHRASES.items():
                for at in _phrase_places(words, text_of, phrase):
                    add(at, at + len(phrase.split()) - 1, label, 1.0, True)
            for template, length, label in templates:
                for first, last, share in _template_runs(words, text_of, template, length):
                    add(first, last, label, share, False)
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(starts)), pa.array(matches, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id LONG, n_words LONG, matches ARRAY<{MATCH}>")
