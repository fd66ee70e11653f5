"""Estimating jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from velotags.plans import bikeshare, inputs, reports


def test_approx_bike_count(spark, sf001):
    exact = inputs.trips(spark, sf001).select("bike_id").distinct().count()
    est = bikeshare.approx_bike_count(spark, sf001).first()[0]
    assert abs(est - exact) <= max(1, 0.03 * exact)


def test_approx_zip_count_by_station(spark, sf001):
    trips = inputs.trips(spark, sf001)
    exact = dict(trips.groupBy("start_terminal").agg(F.count_distinct("zip_code")).collect())
    for terminal, n, est in bikeshare.approx_zip_count_by_station(spark, sf001).collect():
        assert abs(est - exact[terminal]) <= max(2, 0.05 * exact[terminal])


def test_approx_distinct_tags_by_year(spark, sf001):
    occ = inputs.post_tags(spark, sf001)
    exact = {r[0]: (r[1], r[2]) for r in occ.groupBy("year").agg(F.count("*"), F.count_distinct("tag")).collect()}
    got = reports.approx_distinct_tags_by_year(spark, sf001).collect()
    assert len(got) == len(exact)
    for year, occurrences, est in got:
        assert occurrences == exact[year][0]
        assert abs(est - exact[year][1]) <= max(2, 0.03 * exact[year][1])


def test_approx_top_tags(spark, sf001):
    occ = inputs.post_tags(spark, sf001)
    n = occ.count()
    counts = dict(occ.groupBy("tag").count().collect())
    got = dict(reports.approx_top_tags(spark, sf001).collect())
    for tag, c in counts.items():
        if c >= 0.01 * n:
            assert tag in got
        if c < 0.009 * n:
            assert tag not in got
    for tag, c in got.items():
        assert abs(c - counts[tag]) <= 0.001 * n


def test_station_duration_quantiles(spark, sf001):
    trips = inputs.trips(spark, sf001)
    groups = {}
    for t, d in trips.select("start_terminal", "duration").collect():
        groups.setdefault(t, []).append(d)
    for t, n, med, p90 in bikeshare.station_duration_quantiles(spark, sf001).collect():
        values = groups[t]
        assert n == len(values)
        for q, v in ((0.5, med), (0.9, p90)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
