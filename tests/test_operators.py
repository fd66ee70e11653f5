"""Operators against brute-force versions on built rows, a hot key and ties included."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from velotags.operators.sampling import head_of_blocks
from velotags.operators.sequence import global_row_number, sequence_numbers, with_previous
from velotags.operators.spatial import all_pairs, farthest_pair, nearest_neighbors
from velotags.operators.topk import top_k_per_group


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)  # key 0 is hot
        day = rnd.randint(0, 40)
        rows.append((key, day, day * 1000 + rnd.randint(0, 50), i, rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "k INT, day INT, t INT, id INT, v INT")


def test_with_previous_matches_plain_lag(spark):
    df = _events(spark)
    got = with_previous(df, ["k"], "day", ["t", "id"], ["id", "v"]).select("id", "prev_id", "prev_v")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sequence_numbers_match_row_number(spark):
    df = _events(spark, seed=11)
    got = sequence_numbers(df, ["k"], "day", ["t", "id"], "seq").select("id", "seq")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.row_number().over(w).alias("seq"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_row_number_is_a_total_order(spark):
    df = _events(spark, seed=3).repartition(7)
    got = global_row_number(df, [F.col("v").desc(), "id"], "rn").select("id", "rn")
    want = df.select("id", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")).alias("rn"))
    assert sorted(got.collect()) == sorted(want.collect())


def _points(spark, n, seed, dup=False):
    rnd = random.Random(seed)
    pts = [(i, round(rnd.uniform(40, 41), 3), round(rnd.uniform(-88, -87), 3)) for i in range(n)]
    if dup:
        pts += [(n + i, pts[i][1], pts[i][2]) for i in range(5)]  # exact duplicates: ties
        pts += [(n + 10 + i, 40.5, -87.5 + i * 1e-3) for i in range(12)]  # a dense cluster
    return pts, spark.createDataFrame(pts, "station_id INT, lat DOUBLE, lon DOUBLE")


def _dist(a, b):
    dlat, dlon = a[1] - b[1], a[2] - b[2]
    return math.sqrt(dlat * dlat + dlon * dlon)


def test_nearest_neighbors_brute_force(spark):
    pts, df = _points(spark, 120, 5, dup=True)
    got = sorted(tuple(r) for r in nearest_neighbors(df, 3).collect())
    want = []
    for a in pts:
        others = sorted(((_dist(a, b), b[0]) for b in pts if b[0] != a[0]))[:3]
        want += [(a[0], i + 1, b, d) for i, (d, b) in enumerate(others)]
    assert [(r[0], r[1], r[2]) for r in got] == [(r[0], r[1], r[2]) for r in sorted(want)]
    assert all(abs(x[3] - y[3]) < 1e-12 for x, y in zip(got, sorted(want)))


def test_nearest_neighbors_few_points(spark):
    _, df = _points(spark, 3, 1)
    assert nearest_neighbors(df, 3).count() == 6
    _, one = _points(spark, 1, 1)
    assert nearest_neighbors(one, 3).count() == 0


def test_farthest_pair_brute_force(spark):
    for seed in range(3):
        pts, df = _points(spark, 60, seed, dup=True)
        best = max(((a[0], b[0], _dist(a, b)) for a in pts for b in pts if a[0] <= b[0]),
                   key=lambda t: (t[2], -t[0], -t[1]))
        got = farthest_pair(df).collect()
        assert len(got) == 1 and (got[0][0], got[0][1]) == best[:2]
    _, one = _points(spark, 1, 0)
    assert [tuple(r) for r in farthest_pair(one).collect()] == [(0, 0, 0.0)]
    empty = one.filter("false")
    assert farthest_pair(empty).count() == 0


def test_all_pairs_count(spark):
    _, df = _points(spark, 25, 2)
    assert all_pairs(df).count() == 25 * 24 // 2


def test_top_k_cuts_ties(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 5), (2, "d", 1)], "g INT, t STRING, c INT")
    got = top_k_per_group(df, ["g"], [F.col("c").desc(), "t"], 2).select("g", "t", "rank").collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", 1), (1, "b", 2), (2, "d", 1)]


def test_head_of_blocks(spark):
    df = spark.range(0, 25_000).select(F.lit("f").alias("file"), F.col("id").alias("line_no"))
    got = head_of_blocks(df, 1000, 10_000).count()
    assert got == 3000


def test_head_of_partitions_bound(spark):
    from velotags.operators.sampling import head_of_partitions

    df = spark.range(0, 5000, numPartitions=5)
    got = head_of_partitions(df, 100).collect()
    assert len(got) == 500
    assert {r["id"] // 1000 for r in got} == {0, 1, 2, 3, 4}
