"""Docked bikes, important terminals and the demand forecast, against plain calculations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.lines import write_tables
from velotags.operators.influence import influence_scores
from velotags.plans import demand

TRIPS = "trip_id LONG, start_date TIMESTAMP_NTZ, start_terminal INT, end_date TIMESTAMP_NTZ, end_terminal INT, bike_id INT"


def plain_occupancy(trips):
    """Docked bikes in the last minute of each hour, looking at every bike anew."""
    hours = sorted({t.replace(minute=0) for _, start, _, end, _, _ in trips for t in (start, end)})
    terminals = sorted({t for trip in trips for t in (trip[2], trip[4])})
    bikes = {}
    for trip in sorted(trips, key=lambda t: (t[1], t[0])):
        bikes.setdefault(trip[5], []).append(trip)
    rows = {}
    for hour in hours:
        last_minute = hour + dt.timedelta(minutes=59)
        docked = Counter()
        for own in bikes.values():
            begun = [t for t in own if t[1] <= last_minute]
            if not begun:
                docked[own[0][2]] += 1
            elif begun[-1][3] <= last_minute:
                docked[begun[-1][4]] += 1
        starts = Counter(t[2] for t in trips if t[1].replace(minute=0) == hour)
        ends = Counter(t[4] for t in trips if t[3].replace(minute=0) == hour)
        rows |= {(terminal, hour): (starts[terminal], ends[terminal], docked[terminal]) for terminal in terminals}
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_occupancy_matches_a_simulation(spark, seed):
    """Invented trips that overlap, end before they start, start at once or move without a ride."""
    rng = random.Random(seed)
    day = dt.datetime(2015, 3, 8)
    trips = []
    for i in range(150):
        start = day + dt.timedelta(minutes=rng.randrange(0, 4000, 7))
        end = start + dt.timedelta(minutes=rng.choice([0, 3, 20, 20, 90, 700, -60]))
        trips.append((i, start, rng.randrange(4), end, rng.randrange(5), rng.randrange(6)))
    found = demand.occupancy_of(spark.createDataFrame(trips, TRIPS)).collect()
    expected = plain_occupancy(trips)
    assert len(found) == len(expected)
    assert {(r.terminal, r.hour): (r.departures, r.arrivals, r.docks_in_use) for r in found} == expected


def trip_line(trip, start, terminal=1, end_terminal=2, duration=60, bike=5):
    return f"{trip},{duration},{start},A,{terminal},{start},B,{end_terminal},{bike},Subscriber,94107"


def test_jobs_use_the_last_version_of_a_trip(spark, tmp_path):
    files = {"a.csv": "\n".join([trip_line(1, "2015-07-01 8:05"), trip_line(2, "2015-07-01 9:00", 2, 1)]), "b.csv": trip_line(1, "2015-07-01 8:05", 1, 3)}
    folder = write_tables(spark, str(tmp_path), {"trip_lines": files})
    rows = {(r.terminal, r.hour.hour): r.docks_in_use for r in demand.station_occupancy_by_hour(spark, folder).collect()}
    assert rows == {(1, 8): 0, (2, 8): 0, (3, 8): 1, (1, 9): 1, (2, 9): 0, (3, 9): 0}
    assert {r.start_terminal for r in demand.station_demand_forecast(spark, folder).collect()} == {1, 2}


def exact_scores(links, damping=0.85):
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    place = {n: i for i, n in enumerate(nodes)}
    shares = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in links:
        shares[place[b], place[a]] += weight
    totals = shares.sum(axis=0)
    shares = np.where(totals > 0, shares / np.maximum(totals, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * shares, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores.tolist()))


@pytest.mark.parametrize("kind", ["mixed", "one way"])
def test_scores_match_an_exact_solution(spark, kind):
    rng = random.Random(3)
    if kind == "mixed":  # two towns, nodes without links onward, and one that only links to itself
        links = [(10 * town + rng.randrange(8), 10 * town + rng.randrange(10), rng.randrange(1, 50)) for town in (0, 1) for _ in range(60)]
        links.append((30, 30, 5))
    else:  # a ring, where the faster method doesn't converge
        links = [(i, (i + 1) % 9, 1) for i in range(9)] + [(0, 20, 2)]
    merged = Counter()
    for a, b, weight in links:
        merged[a, b] += weight
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in merged.items()], "source INT, target INT, weight LONG")
    found = {r.node: r.score for r in influence_scores(frame).collect()}
    assert found == {n: pytest.approx(s, rel=1e-4) for n, s in exact_scores(links).items()}
    assert sum(found.values()) == pytest.approx(1)


def test_importance_of_all_terminals(spark, sf001):
    from velotags.plans import inputs

    trips = inputs.trips(spark, sf001).select("start_terminal", "end_terminal").collect()
    found = {r.terminal: r.score for r in demand.station_importance(spark, sf001).collect()}
    assert found == {n: pytest.approx(s, rel=1e-4) for n, s in exact_scores([(*t, 1) for t in trips]).items()}


def test_forecast_beats_the_mean_and_ignores_the_future(spark, data_root):
    first = demand.FORECAST_FROM
    trips = demand.current_trips(spark, os.path.join(data_root, "sf0.1"), "start_date", "start_terminal").persist()
    forecast = demand.forecast_of(trips).toPandas().set_index(["start_terminal", "hour"]).expected_starts
    past = trips.where(f"start_date < '{first}'").toPandas()
    later = trips.where(f"start_date >= '{first}'").toPandas()
    trips.unpersist()
    terminals = past.start_terminal.unique()
    assert len(forecast) == len(terminals) * 24 * demand.FORECAST_DAYS and forecast.index.is_unique
    assert np.isfinite(forecast).all() and (forecast >= 0).all()

    actual = later.groupby(["start_terminal", later.start_date.dt.floor("h")]).size().reindex(forecast.index, fill_value=0)
    mean = past.groupby("start_terminal").size() / (24 * past.start_date.dt.date.nunique())
    plain = mean.reindex(forecast.index.get_level_values(0)).to_numpy()
    assert actual.sum() >= 500
    assert ((forecast - actual) ** 2).sum() <= 0.8 * ((plain - actual) ** 2).sum()

    columns = "start_date TIMESTAMP_NTZ, start_terminal INT"
    few = [(dt.datetime(2015, 7, 1 + i % 30, 8 + i % 3), i % 4) for i in range(200)]
    new = [(dt.datetime(2015, 8, 1 + i % 9, 3), 9) for i in range(500)]
    runs = [{tuple(r) for r in demand.forecast_of(spark.createDataFrame(rows, columns)).collect()} for rows in (few, few + new)]
    assert runs[0] == runs[1] and len(runs[0]) == 4 * 24 * 31


def test_forecast_of_a_single_day(spark):
    trips = spark.createDataFrame([(dt.datetime(2015, 7, 29, 8), 1)] * 2, "start_date TIMESTAMP_NTZ, start_terminal INT")
    rows = demand.forecast_of(trips).collect()
    # One weekday was seen, with two departures at eight; nothing is known of weekends.
    assert {(r.hour.weekday() < 5, r.hour.hour): r.expected_starts for r in rows if r.expected_starts} == {(True, 8): pytest.approx(2)}
    assert len(rows) == 24 * 31 and demand.forecast_of(trips.limit(0)).count() == 0
