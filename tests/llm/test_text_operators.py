"""Operators on texts, urls and pages against plain Python on small invented rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velotags.llm import language_model, license_scan, near_duplicates, packing, quality_model, quality_rules, url_filter, vector_index

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented texts: null, empty, blank, short, repeated, symbols, shared beginnings and a very long one.
SENTENCE = "the river ran past the old mill and the children of the village went to it with their boats"
TEXTS = [
    None, "", " \t\n", "one", "Two words", SENTENCE, SENTENCE, SENTENCE + " again", SENTENCE.upper(),
    "a b c a b c a b c\na b c\na b c", "# $ & | < > *x*\n\n#", "été naïve 日本語 " * 30, "marks \x01 and a\x01b <|endoftext|>",
    "\n".join(f"line {i} of a long text that is not repeated at all {i * i}" for i in range(3000)),
    "Licensed under the Apache License, Version 2.0.\nMIT License", "gnu general\npublic license CC BY-NC 4.0",
]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(5, SENTENCE, "extra"), (None, SENTENCE, None)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, kept STRING")


def test_rule_measures_match_plain_counts(docs):
    for row in quality_rules.apply_rules(docs.where("doc_id IS NOT NULL")).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        m = row.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_windows_with_a_shared_hash_between_them_are_repeated(spark):
    """The first and second window of three words have equal high halves of their hashes."""
    text = "a242725 b242725 c242725 a249635 b249635 c249635 a242725 b242725 c242725"
    measured = quality_rules.measure_text(spark.createDataFrame([(text,)], "text STRING"))
    assert measured.first().measures.n_repeat_words == 6


def test_filter_on_the_verdict_keeps_whole_rows(docs):
    kept = quality_rules.apply_rules(docs).where("kept").select("doc_id", "text").collect()
    assert all(r.text == TEXTS[r.doc_id] for r in kept)


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = WORD.findall(lowered(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert (row.component_id, row.kept) == (5, None) or not row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), label[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_near_duplicates_among_many_texts_with_one_template(spark):
    template = " ".join(f"t{i}" for i in range(174))
    ids = np.random.default_rng(5).permutation(400).tolist()
    # Texts 2 k and 2 k + 1 overlap by 79 %, all others by 72 %.
    texts = [f"{template} {' '.join(f'p{i // 2}x{k}' for k in range(9))} {' '.join(f'o{i}x{k}' for k in range(22))}" for i in range(400)]
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id LONG, text STRING")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == {ids[i]: min(ids[i], ids[i ^ 1]) for i in range(400)}


def test_one_of_each_group_stays_when_ids_are_missing_or_shared(spark):
    rows = [(None, SENTENCE), (None, "quite another text about the hills"), (None, None), (7, "one more text about the sea and its fish"), (7, SENTENCE), (3, SENTENCE), (None, SENTENCE)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[2], rows[3], rows[5]], key=str)


def test_license_phrases_match_a_word_scan(docs):
    for row in license_scan.scan_licenses(docs.where("doc_id IS NOT NULL")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(TEXTS[row.doc_id]))
        places = sorted(
            (i, label)
            for phrase, label in license_scan.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert row.n_words == len(words)
        assert sorted((m.first_word, m.label) for m in row.matches if m.phrase) == places


def test_license_notices_match_across_line_breaks(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided"
    texts = [f"Some words\n{bsd}", isc, "Redistribution and use in source and binary forms", "modification are permitted with or without", bsd.replace("\n#", "")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").coalesce(1)
    found = {r.doc_id: [(m.label, m.first_word, m.last_word, m.share) for m in r.matches] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: [("bsd", 2, 15, 1.0)], 1: [("isc", 0, 19, 1.0)], 2: [], 3: [], 4: [("bsd", 0, 13, 1.0)]}


def test_license_words_strewn_over_prose_are_no_notice(spark):
    prose = (
        "You may think that a long report in one line is easy. We do not use every file. The city sells a fishing license each spring. "
        "Nobody complains, except in March, when the office works with paper. This takes time, and compliance is checked."
    )
    docs = spark.createDataFrame([(1, prose), (2, f"{prose} You may not use this file except in compliance with the License. {prose}")], "doc_id LONG, text STRING")
    found = {r.doc_id: [(m.label, m.share) for m in r.matches] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {1: [], 2: [("apache", 1.0)]}


def test_every_token_is_packed_once_and_in_order(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    unique = docs.where("doc_id <> 5")
    pieces = packing.pack_documents(unique, size=64).toPandas().sort_values(["doc_id", "start"])
    for doc, own in pieces.groupby("doc_id"):
        ids = np.array(tokenizer.encode(TEXTS[int(doc)] or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and set(own.doc_tokens) == {len(ids)}
    lengths = pieces.ids.str.len() // 4
    for _, own in pieces.assign(length=lengths).sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() & (own.length.sum() - 1) == 0 and own.length.sum() <= 64


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_base_scores_match_word_counts_and_the_model_is_no_worse(spark):
    texts = [(i, f"{SENTENCE} {i % 7}") for i in range(60)] + [(90, None), (91, "unseen wörds only")]
    docs = spark.createDataFrame(texts, "doc_id LONG, text STRING")

    found = language_model.score_texts(docs, F.col("doc_id") < 50, F.col("doc_id") % 5 == 0).collect()
    tokens = {i: WORD.findall(lowered(t)) + ["\n"] for i, t in texts}
    counts = Counter(w for i, t in tokens.items() if i < 50 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base)
    held_out = [r for r in found if 50 <= r.doc_id < 60]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_bigram_scores_match_a_plain_count(spark):
    texts = ["a b c", "a b", None, "", "b A\tb c c", "x a b", "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 5, F.lit(False)).collect()}
    split = [[*(t or "").lower().split(), "</s>"] for t in texts]
    words = Counter(w for t in split[:5] for w in t)
    pairs = Counter(p for t in split[:5] for p in zip(["</s>", *t], t))
    for doc, tokens in enumerate(split):
        score = 0.0
        for before, word in zip(["</s>", *tokens], tokens):
            anywhere = words[word] / words.total()
            after = pairs[before, word] / words[before] if words[before] else anywhere
            # Without texts to tune on, the weights stay as they start.
            score += math.log10(0.4 * after + 0.5 * anywhere + 0.1 / (len(words) + 1))
        assert found[doc] == pytest.approx(score)


def test_counts_of_a_block_travel_in_few_rows_and_bytes():
    """Made-up words: one row for each range of keys, with less than 8 bytes for a key and its count."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 4000) % 100_000) for _ in range(20)]
    rows = pa.RecordBatch.from_pydict({"row": range(20), "doc_id": range(20), "text": texts, "use": [0, 1] * 10})
    blocks = list(language_model._gather(iter([rows])))
    counted = pa.Table.from_batches(c for b in blocks for c in language_model._count(iter([b]), 3))
    assert len(counted) == 2 * 3
    assert sum(map(len, counted.column("gaps").to_pylist())) < 7.5 * sum(map(len, counted.column("n").to_pylist()))
    parts = [language_model._add_up_part(counted.filter(pc.equal(counted.column("part"), k))) for k in range(3)]
    totals = np.sum([t for part in parts for t in part.column("totals").to_pylist() if t], axis=0)
    words = [[*t.split(), "</s>"] for t in texts]
    expected = [f(w for t in chosen for w in t) for chosen in (words[::2], words) for f in (lambda x: len(list(x)), lambda x: len(set(x)))]
    assert totals.tolist() == expected


def test_trees_learn_and_stay_constant_without_contrast():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    trees = quality_model.fit_trees(x[:3000], y[:3000])
    assert ((quality_model.predict(trees, x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert quality_model.predict(quality_model.fit_trees(x[:0], y[:0]), x).min() > 0.99
    assert np.isfinite(quality_model.statistics(pa.array(TEXTS))).all()


def test_alike_texts_have_few_candidates_each(spark):
    """300 texts that differ in two of 60 words meet in many buckets, yet each is compared about once, and all are linked."""
    rows = [(i, " ".join(["word%d" % k for k in range(58)] + [f"own{i}", f"last{i}"])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    nodes = docs.mapInArrow(near_duplicates._sign, near_duplicates.SIGNED).withColumnRenamed("doc_id", "node")
    pairs = near_duplicates.candidate_pairs(nodes, near_duplicates.shared_buckets(nodes))
    assert pairs.count() < 2 * len(rows)
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}


def test_url_parts_and_rules(spark):
    urls = [
        (None, "", "", None), ("no scheme", "", "", None), ("http://A.Example.NET/en/1?q#f", "a.example.net", "/en/1", "example.net/en/"),
        ("http://x.net/en/", "x.net", "/en/", "net/"), ("http://xnet/", "xnet", "/", None), ("http://b.org/fr/2", "b.org", "/fr/2", "org/fr/"),
        ("ftp://example.com?x/de/", "example.com", "", None), ("http://example.com/de/", "example.com", "/de/", "example.com/de/"),
    ]
    pages = spark.createDataFrame([(u,) for u, *_ in urls], "url STRING")
    found = {r.url: (r.host, r.path, r.rule) for r in url_filter.filter_urls(pages).collect()}
    assert found == {u: tuple(rest) for u, *rest in urls}


def test_url_models_block_look_alikes(spark):
    first = "garden river school music north green family city travel sport".split()
    hosts = [f"{a}{b}.org" for a in first for b in "house club news lab works world blog shop press guide".split()]
    hosts += ["casino-royal.org", "best-casino.org", "free-bets.org"]
    judged = url_filter.filter_urls(spark.createDataFrame([(f"http://{h}/a",) for h in [*hosts, "best-casinos.org"]], "url STRING"))
    verdicts = {r.host: r.verdict for r in judged.collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {"casino-royal.org", "best-casino.org", "free-bets.org", "best-casinos.org"}


def test_url_models_learn_from_every_url(spark):
    """Counts are those of all urls, found by searching each text."""
    letters = "abcdefghij"
    hosts = [f"{a}{b}{c}{d}.org" for a in letters for b in letters for c in letters for d in letters[:8]]
    model = url_filter.train_url_model(spark.createDataFrame([(h, "/") for h in [*hosts, "poker.org"]], "host STRING, path STRING"))
    text = url_filter.Characters.read(["a"])
    n, followers = next(text.contexts())[1], model.accepted.contexts
    assert followers.of(n)[0][0] == 10 * len(hosts)  # nine characters and the end mark
    assert followers.of(n)[1][0] == len({*"".join(hosts), "/", "\x03"})


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    """Extra columns are named like those that the stages work with."""
    texts = [" ".join(f"the word{i}x{j} of other{i}x{j} and" for j in range(20)) for i in range(20)]
    rows = [(i, text, "a", "mine", 7, "own") for i, text in enumerate(texts)]
    schema = "doc_id LONG, text STRING, source STRING, kept STRING, measures INT, score STRING, _row INT, _others STRING"
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], schema)
    spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT").write.parquet(str(tmp_path / "labels.parquet"))
    for name, apply in corpus_pipeline.STAGES[:4]:
        kept = apply(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.schema.names, name
        rows_left = {tuple(r) for r in kept.collect()}
        assert rows_left and rows_left <= {tuple(r) for r in docs.collect()}, name
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 20


def test_shards_are_searched_and_merged(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SHARD_ROWS", 50)
    monkeypatch.setattr(vector_index, "TASK_SHARDS", 3)
    monkeypatch.setattr(vector_index, "QUERY_ROWS", 8)
    vectors = np.random.default_rng(8).normal(size=(600, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_index.nearest_neighbours(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")).toPandas()
    near = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    np.fill_diagonal(near, -np.inf)
    hits = 0
    for query, own in found.groupby("query_id"):
        assert list(own.sort_values("rank")["rank"]) == list(range(1, 21))
        assert own.score.to_numpy() == pytest.approx(near[query][own.vec_id])
        hits += len(set(own.vec_id) & set(np.argsort(-near[query])[:20]))
    assert found.query_id.nunique() == 30 and hits >= 0.95 * 600
