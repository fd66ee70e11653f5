"""Find passages that repeat themselves over and over, such as "a b c a b c a b c a b c".

A suffix automaton of a text has a state for every set of word sequences that
occur at the same places, and its links form a tree. Walking through the text,
each word's prefix state has all sequences that end there on its way to the
root. A link-cut access recolours that way with the word's place. Every segment
it runs over was last seen at one earlier place: if the distance is no more
than the segment's length, the sequence touches its own copy, which is a
square. Squares that go on are extended to whole runs.

Natural text repeats its common words only, so numpy first leaves out stretches
that can't hold a run; the automaton reads the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velotags.llm.words import Words, split_words, text_slices

LEAST_TIMES, LEAST_WORDS = 4, 6
# The fewest words that a run has after its first period.
SHORTEST = min(max(LEAST_WORDS - p, (LEAST_TIMES - 1) * p) for p in range(1, LEAST_WORDS))


class SuffixAutomaton:
    """States of a sequence: the longest word sequence of each, and its link; 0 is the empty sequence."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.prefixes = [0], [0], []
        edges: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            state = self._add(self.length[last] + 1, 0)
            edges.append({})
            at = last
            while word not in edges[at]:
                edges[at][word] = state
                if not at:
                    break
                at = self.link[at]
            else:
                target = edges[at][word]
                if self.length[target] > self.length[at] + 1:
                    part = self._add(self.length[at] + 1, self.link[target])
                    edges.append(edges[target].copy())
                    self.link[target] = part
                    while edges[at].get(word) == target:
                        edges[at][word] = part
                        if not at:
                            break
                        at = self.link[at]
                    target = part
                self.link[state] = target
            self.prefixes.append(state)
            last = state

    def _add(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1


class ColouredPaths:
    """The link tree cut into paths of one colour, each a splay tree ordered by depth; 0 stands for none."""

    def __init__(self, parents: list[int]) -> None:
        self.up = list(parents)
        self.left, self.right = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)  # of a path, kept at the root of its splay tree

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved:
            up[moved] = p
        up[p], up[x] = x, g
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self.colour[x] = self.colour[g]
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            else:
                self.colour[x] = self.colour[p]
            self._rotate(x)

    def access(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Recolour the way from ``node`` to the root; yields the deepest node and old colour of each segment."""
        below, x = 0, node
        while x:
            self._splay(x)
            yield x, self.colour[x]
            if cut := self.right[x]:
                self.colour[cut] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(node)
        self.colour[node] = colour


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period."""
    automaton = SuffixAutomaton(words)
    paths, length = ColouredPaths(automaton.link), automaton.length
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes):
        for deepest, before in paths.access(state, end):
            period, size = end - before, length[deepest]
            if before >= 0 and size >= (LEAST_TIMES - 1) * period and size + period >= LEAST_WORDS:
                ends[before - size + 1, period] = end
    return [(start, end - start + 1, period) for (start, period), end in sorted(ends.items())]


def _stretches(words: Words) -> Iterator[tuple[int, int]]:
    """First and past-the-end places of stretches of words that may repeat what stands a period before.

    Every word of a run but its first period has an equal one at most a period before it, and there are
    at least three times as many of these words as a period has. So a word that is farther from its
    last equal than a third of its stretch ends the stretch; this goes on until nothing changes.
    """
    text_of = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    keys = text_of * (len(words.distinct) + 1) + words.codes
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    distance = np.full(len(keys), len(keys) + 1, np.int64)
    distance[order[1:][same]] = np.diff(order)[same]
    held = distance <= len(keys)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]])))
        firsts, sizes = edges[::2], edges[1::2] - edges[::2]
        near = (LEAST_TIMES - 1) * distance[held] <= np.repeat(np.where(sizes < SHORTEST, 0, sizes), sizes)
        if near.all():
            return zip(firsts.tolist(), (firsts + sizes).tolist(), strict=True)
        held[held] = near


def _runs_of_texts(words: Words) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, numbered within it."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in words.starts[1:]]
    for first, past in _stretches(words):
        text = int(np.searchsorted(words.starts, first, "right")) - 1
        start = int(words.starts[text])
        # A run's first period may stand before the stretch.
        read_from = max(start, first - (past - first) // (LEAST_TIMES - 1))
        for at, length, period in runs_of(words.codes[read_from:past].tolist()):
            if read_from + at + period >= first:  # else it is the end of an earlier stretch's run
                found[text].append((read_from + at - start, length, period))
    return found


def _collapse(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    words = (text or "").encode().split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


RUNS = "ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>"


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of ``docs`` (doc_id, text).

    Words stand between ASCII white space and are numbered from 0. A run is a stretch of at least six words
    in which words ``period`` apart are equal, no smaller period does, it holds four periods or more, and no word
    beside it goes on; runs are ordered by start, then period. ``collapsed`` is the text's words, joined by one space,
    without those that any run holds after its first period. Null and empty texts have no runs and collapse
    to an empty text; rows with equal or null ids are judged each on its own.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs = [sorted(r, key=lambda r: (r[0], r[2])) for r in _runs_of_texts(split_words(batch.column("text"), lower=False))]
            collapsed = [_collapse(t, r) for t, r in zip(batch.column("text").to_pylist(), runs, strict=True)]
            rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in text] for text in runs]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(rows, kind), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id LONG, runs {RUNS}, collapsed STRING")
