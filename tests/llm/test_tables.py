"""Mixing, vector search and components on small invented tables."""

import random

import numpy as np

from velotags.llm.components import connected_components
from velotags.llm.mixing import mix_documents, plan_mix
from velotags.llm.vector_index import nearest_neighbours


def test_mix_meets_targets_and_keeps_repeated_rows(spark):
    rng = random.Random(5)
    rows = [(i, source, "w " * rng.randint(1, 300)) for source in ("a", "b", "c", None) for i in range(200)]
    rows += [(7, "a", "w " * 40)] * 50 + [(None, "b", None), (1, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id LONG, source STRING, text STRING")
    plan = plan_mix(docs).toPandas()
    assert len(plan) == len(rows) and plan.copies.max() <= 3 and plan.copies.min() >= 0
    for _, own in plan.groupby("source", dropna=False):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 150
    assert plan.drop_duplicates("source")["target"].sum() == plan["size"].sum()
    assert mix_documents(docs).count() == plan.copies.sum()
    order = ["doc_id", "source", "fingerprint", "unit"]
    again = plan_mix(docs.repartition(5)).toPandas()
    assert plan.sort_values(order).copies.tolist() == again.sort_values(order).copies.tolist()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id LONG, source STRING, text STRING")
    assert plan_mix(docs).count() == mix_documents(docs).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>")).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, [1.0] * 16), (0, rows[0][1])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(900), -np.round(score, 9))) if i != query][:20]
        assert list(own.sort_values("rank")["rank"]) == list(range(1, 21))
        hits += len(set(best) & set(own.vec_id))
    assert found.query_id.nunique() == 45 and hits >= 0.95 * 20 * 45


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, None), (130, 129)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 131)}
