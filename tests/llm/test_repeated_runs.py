"""Runs of repeated words against a search of every period."""

import random

import pytest

from velotags.llm.jobs import repeated_runs_of
from velotags.llm.repeated_runs import find_runs, runs_of


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - start
            finer = any(all(words[k] == words[k - p] for k in range(start + p, at)) for p in range(1, period))
            if length >= max(6, 4 * period) and not finer:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    """Words of a small alphabet, partly repeated."""
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice("abcd") for _ in range(rng.randint(1, 6))]
        words += part if rng.random() < 0.5 else (part * 8)[: rng.randint(1, 30)]
    return words


def test_runs_match_a_search_of_every_period():
    rng = random.Random(2)
    for _ in range(500):
        words = random_words(rng)
        assert runs_of([ord(w) for w in words]) == plain_runs(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", " \n", "a", "a a a a a", "a\ta a\x0ba  a\na", "É é " * 9, "x " * 30_000 + "y", " ".join(map(str, range(5000)))]
    return odd + [" ".join(random_words(rng)) for _ in range(300)]


def test_texts_lose_what_repeats(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows, "doc_id LONG, text STRING, runs STRING")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 30_000, 1)] if words[0] == "x" else []
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_the_longest_run_is_reported(spark):
    texts = ["b " * 7 + "c d " * 4 + "e " * 8, "plain words", None]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a " * 6)], "doc_id LONG, text STRING")
    found = {r.doc_id: tuple(r)[1:6] for r in repeated_runs_of(docs).collect()}
    assert found == {0: (3, 7, 8, 2, 4000), 1: (0, None, None, None, None), 2: (0, None, None, None, None), None: (1, 0, 6, 1, 6000)}
    assert repeated_runs_of(docs.limit(0)).count() == 0
