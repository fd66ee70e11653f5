"""Travel areas, overnight plans and ride times, against plain calculations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import time
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from velotags.operators.transport import cheapest_transport
from velotags.plans import inputs, network
from velotags.plans.demand import current_trips

STATIONS = "station_id INT, lat DOUBLE, lon DOUBLE, landmark STRING"
DAY = dt.datetime(2015, 3, 8)


def modularity(links, areas):
    total, within, ends = sum(links.values()), 0, Counter()
    for (a, b), n in links.items():
        within += n * (areas[a] == areas[b])
        ends[areas[a]] += n
        ends[areas[b]] += n
    return within / total - sum((d / (2 * total)) ** 2 for d in ends.values())


def check_areas(trips, stations, found):
    """No single move or merge improves the areas, and they are no worse than landmarks."""
    links = Counter(t for t in trips if t[0] != t[1])
    terminals = {t for pair in links for t in pair}
    assert set(found) == terminals
    for area in set(found.values()):
        assert area == min(t for t in terminals if found[t] == area)
    best = modularity(links, found) + 1e-6
    for terminal in terminals:
        for area in {*found.values(), "new"}:
            assert modularity(links, found | {terminal: area}) <= best
    for a, b in itertools.combinations(set(found.values()), 2):
        assert modularity(links, {t: a if area == b else area for t, area in found.items()}) <= best
    assert modularity(links, {t: stations.get(t, t) for t in terminals}) <= best


@pytest.mark.parametrize("seed", [1, 2])
def test_areas_cannot_be_improved(spark, seed):
    """Invented trips among three clusters that the landmarks describe badly."""
    rng = random.Random(seed)
    trips = []
    for _ in range(600):
        a = rng.randrange(14)
        trips.append((a, rng.choice([b for b in range(14) if b % 3 == a % 3]) if rng.random() < 0.7 else rng.randrange(14)))
    stations = [(i, 0.0, 0.0, "north" if i < 6 else "south") for i in range(12)]
    found = network.travel_areas_of(spark.createDataFrame(trips, "start_terminal INT, end_terminal INT"), spark.createDataFrame(stations, STATIONS))
    check_areas(trips, {s[0]: s[3] for s in stations}, {r.terminal: r.area for r in found.collect()})


def test_areas_of_the_sample_data(spark, sf001):
    trips = [tuple(r) for r in current_trips(spark, sf001, "start_terminal", "end_terminal").drop("trip_id").collect()]
    stations = {r.station_id: r.landmark for r in inputs.stations(spark, sf001).collect()}
    check_areas(trips, stations, {r.terminal: r.area for r in network.travel_areas(spark, sf001).collect()})


def test_no_links_give_no_areas(spark):
    trips = spark.createDataFrame([(1, 1)], "start_terminal INT, end_terminal INT")
    assert network.travel_areas_of(trips, spark.createDataFrame([], STATIONS)).collect() == []


@pytest.mark.parametrize("seed", range(30))
def test_transport_costs_the_least(seed):
    rng = np.random.default_rng(seed)
    supply, demand = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
    cost = rng.integers(0, 9, (len(supply), len(demand)))
    sent = cheapest_transport(supply, demand, cost)
    assert (sent >= 0).all() and (sent.sum(axis=1) <= supply).all() and (sent.sum(axis=0) <= demand).all()
    assert sent.sum() == min(supply.sum(), demand.sum())
    # One by one, each unit of the smaller side gets a different unit of the other.
    few, many = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(len(demand)), demand)
    if len(few) > len(many):
        few, many, cost_of = many, few, cost.T
    else:
        cost_of = cost
    best = {0: 0}
    for unit in few:
        following = {}
        for used, so_far in best.items():
            for k, other in enumerate(many):
                if not used >> k & 1:
                    now = used | 1 << k
                    following[now] = min(following.get(now, math.inf), so_far + cost_of[unit, other])
        best = following
    assert (sent * cost).sum() == min(best.values())


def test_large_networks_are_planned_in_seconds():
    """The plan is also the cheapest: no exchange between suppliers saves anything."""
    rng = np.random.default_rng(8)
    places, others = rng.random((300, 2)), rng.random((300, 2))
    cost = np.rint(np.hypot(*(places.T[:, :, None] - others.T[:, None])) * 1e9).astype(np.int64)
    supply, demand = rng.integers(1, 60, 300), rng.integers(1, 60, 300)
    began = time.process_time()
    sent = cheapest_transport(supply, demand, cost)
    assert time.process_time() - began < 10
    assert sent.sum() == min(supply.sum(), demand.sum()) and (sent.sum(axis=1) <= supply).all() and (sent.sum(axis=0) <= demand).all()
    # What it costs if one supplier takes over a unit from another, directly or by way of others.
    change = np.full((300, 300), 1 << 60)
    for k in range(300):
        givers = np.flatnonzero(sent[:, k])
        if len(givers):
            change[givers] = np.minimum(change[givers], cost[:, k] - cost[givers, k][:, None])
    for k in range(300):
        change = np.minimum(change, change[:, k, None] + change[None, k])
    assert (np.diag(change) >= 0).all()


def test_bikes_are_carried_to_the_nearest_lack(spark):
    """Station 1 gains two bikes, 2 and 3 lack one each, and terminal 9 has no station."""
    late = DAY + dt.timedelta(days=1)
    trips = [(DAY, 2, DAY, 1), (DAY, 3, DAY, 1), (DAY, 9, DAY, 3), (DAY, 3, DAY, 9), (late, 1, late, 1), (late, 4, late, 2), (late, 4, late, 3), (late, 9, late, 1)]
    stations = [(1, 0.0, 0.0, "a"), (2, 0.0, 1.0, "a"), (3, 0.0, 2.0, "a"), (4, 0.0, 3.0, "a")]
    schema = "start_date TIMESTAMP_NTZ, start_terminal INT, end_date TIMESTAMP_NTZ, end_terminal INT"
    rows = network.rebalancing_of(spark.createDataFrame(trips, schema), spark.createDataFrame(stations, STATIONS)).collect()
    assert sorted(map(tuple, rows)) == [
        (DAY.date(), 1, 2, 1),
        (DAY.date(), 1, 3, 1),
        (late.date(), 2, 4, 1),
        (late.date(), 3, 4, 1),
    ]


def test_overnight_plans_of_the_sample_data(spark, sf001):
    """Every day carries as much as the smaller of surplus and lack, and no station gives or gets too much."""
    stations = {r.station_id for r in inputs.stations(spark, sf001).collect()}
    surplus = defaultdict(Counter)
    for trip in current_trips(spark, sf001, "start_date", "start_terminal", "end_date", "end_terminal").collect():
        surplus[trip.end_date.date()][trip.end_terminal] += 1
        surplus[trip.start_date.date()][trip.start_terminal] -= 1
    moved, given = Counter(), defaultdict(Counter)
    for r in network.overnight_rebalancing(spark, sf001).collect():
        moved[r.day] += r.bikes
        given[r.day][r.from_station] += r.bikes
        given[r.day][r.to_station] -= r.bikes
    for day, stands in surplus.items():
        known = {s: n for s, n in stands.items() if s in stations}
        assert moved[day] == min(sum(n for n in known.values() if n > 0), -sum(n for n in known.values() if n < 0))
        assert all(0 <= n * (1 if known[s] > 0 else -1) <= abs(known[s]) for s, n in given[day].items())


def test_ride_times_beat_the_median(spark, sf001):
    columns = ("start_date", "end_date", "start_terminal", "end_terminal", "subscription_type", "duration")
    trips = current_trips(spark, sf001, *columns).filter("duration > 0")
    rows = {r.trip_id: r for r in trips.collect()}
    first = dt.datetime.combine(network.FORECAST_FROM, dt.time())
    plain = statistics.median(r.duration for r in rows.values() if r.start_date < first and r.end_date < first)
    found = {r.trip_id: r.estimate for r in network.ride_time_estimates(spark, sf001).collect()}
    assert set(found) == {t for t, r in rows.items() if r.start_date >= first}
    error = sum(abs(math.log(estimate / rows[t].duration)) for t, estimate in found.items())
    assert error <= 0.95 * sum(abs(math.log(plain / rows[t].duration)) for t in found)

    # What new trips turn out to be tells nothing about them.
    changed = trips.selectExpr("* except (duration, end_date)", f"if(start_date >= '{first}', 7, duration) duration", f"if(start_date >= '{first}', start_date, end_date) end_date")
    again = network.ride_times_of(changed, inputs.stations(spark, sf001))
    assert {r.trip_id: r.estimate for r in again.collect()} == found


def test_ride_times_need_past_trips(spark):
    trips = [(1, dt.datetime(2015, 8, 2), dt.datetime(2015, 8, 2), 1, 2, "Customer", 60)]
    schema = "trip_id LONG, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, start_terminal INT, end_terminal INT, subscription_type STRING, duration INT"
    stations = spark.createDataFrame([], STATIONS)
    assert network.ride_times_of(spark.createDataFrame(trips, schema), stations).collect() == []
    # A past trip with no station and another kind of rider still gives an estimate.
    trips.append((2, dt.datetime(2015, 7, 2), dt.datetime(2015, 7, 2), 3, 4, None, 600))
    (row,) = network.ride_times_of(spark.createDataFrame(trips, schema), stations).collect()
    assert row.trip_id == 1 and row.estimate == pytest.approx(600)
