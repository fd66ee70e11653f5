"""Plans for the whole network: areas that trips stay within, bikes to carry overnight, and how long rides take."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotags.functions.geo import planar_distance
from velotags.operators.areas import modular_groups
from velotags.operators.joins import bounded_broadcast
from velotags.operators.transport import cheapest_transport
from velotags.plans import inputs
from velotags.plans.demand import FORECAST_FROM, current_trips
from velotags.sources.sinks import store

# ---------------------------------------------------------------- areas


def travel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terminals into areas that most trips stay within."""
    trips = current_trips(spark, data_dir, "start_terminal", "end_terminal")
    return travel_areas_of(trips, inputs.stations(spark, data_dir))


def travel_areas_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Areas of all terminals that trips link with another one, each named after its smallest terminal.

    Trips are counted per pair of terminals once; the rounds run over that small table. They start from the
    stations' landmarks, so the areas are never worse than those.
    """
    a, b = F.least("start_terminal", "end_terminal"), F.greatest("start_terminal", "end_terminal")
    between = trips.filter("start_terminal <> end_terminal").groupBy(a.alias("source"), b.alias("target"))
    links = store(between.agg(F.count("*").alias("weight")), "terminal_links")
    terminals = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    landmarks = stations.select(F.col("station_id").alias("node"), "landmark")
    # A terminal without a landmark starts on its own.
    label = F.struct("landmark", F.when(F.col("landmark").isNull(), F.col("node")).alias("node"))
    start = terminals.join(landmarks, "node", "left").select("node", label.alias("label"))
    return modular_groups(links, start).withColumnRenamed("node", "terminal")


# ---------------------------------------------------------------- bikes to carry


def overnight_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes to carry between which stations after each day, over the least distance."""
    trips = current_trips(spark, data_dir, "start_date", "start_terminal", "end_date", "end_terminal")
    return rebalancing_of(trips, inputs.stations(spark, data_dir))


def rebalancing_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Carry bikes from stations where more trips ended than started that day to those where fewer did.

    Each day is planned on its own from one row per station, so a task holds at most all stations.
    """
    sides = (("end_terminal", "end_date", 1), ("start_terminal", "start_date", -1))
    events = [F.struct(F.to_date(at).alias("day"), F.col(terminal).alias("station_id"), F.lit(n).alias("n")) for terminal, at, n in sides]
    surplus = trips.select(F.inline(F.array(*events))).groupBy("day", "station_id").agg(F.sum("n").alias("surplus"))
    places = bounded_broadcast(stations.select("station_id", "lat", "lon"))
    uneven = surplus.filter("surplus <> 0").join(places, "station_id")
    return uneven.groupBy("day").applyInPandas(_carry, "day DATE, from_station INT, to_station INT, bikes BIGINT")


def _carry(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("station_id")
    giving, getting = day[day.surplus > 0], day[day.surplus < 0]
    away = [np.subtract.outer(giving[c].to_numpy(float), getting[c].to_numpy(float)) for c in ("lat", "lon")]
    # In billionths of a degree, distances are whole numbers.
    cost = np.rint(np.hypot(*away) * 1e9).astype(np.int64)
    bikes = cheapest_transport(giving.surplus.to_numpy(), -getting.surplus.to_numpy(), cost)
    i, j = np.nonzero(bikes)
    stations = {"from_station": giving.station_id.to_numpy()[i], "to_station": getting.station_id.to_numpy()[j]}
    return pd.DataFrame({"day": day.day.iloc[0], **stations, "bikes": bikes[i, j]})


# ---------------------------------------------------------------- ride times

# A rider type's, distance's or route's own rides count as much as the wider group's once there are so many.
COMMON_RIDES = 50
# Distances are compared in steps of so many degrees, some 500 m.
DISTANCE_STEP = 0.005
_MILLION = 1_000_000


def ride_time_estimates(spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Estimated seconds of every trip that starts on or after ``first_day``, learnt from the trips before it."""
    columns = ("start_date", "end_date", "start_terminal", "end_terminal", "subscription_type", "duration")
    trips = store(current_trips(spark, data_dir, *columns).filter("duration > 0"), "rides")
    return ride_times_of(trips, inputs.stations(spark, data_dir), first_day)


def ride_times_of(trips: DataFrame, stations: DataFrame, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """(trip_id, estimate), from the usual time of the rider's type and what distance and route add to it.

    Times are compared as logarithms, since an hour's ride may be off by more than one of five minutes. Without any
    past trip there are no estimates.
    """
    rider = F.lower(F.trim(F.coalesce("subscription_type", F.lit("")))).alias("rider")
    trips = trips.withColumn("rider", rider)
    past = (F.to_date("start_date") < F.lit(first_day)) & (F.to_date("end_date") < F.lit(first_day))
    usual = store(_usual_times(trips.filter(past)), "usual_ride_times")
    overall = usual.filter("rider IS NULL").first()
    new = trips.filter(F.to_date("start_date") >= F.lit(first_day))
    if overall is None:
        return new.limit(0).select("trip_id", F.lit(0.0).alias("estimate"))
    general = F.log(F.lit(float(overall.seconds)))
    level = (F.col("n") * F.log("seconds") + COMMON_RIDES * general) / (F.col("n") + COMMON_RIDES)
    riders = bounded_broadcast(usual.filter("rider IS NOT NULL").select("rider", level.alias("level")))

    def with_level(df: DataFrame) -> DataFrame:
        return df.join(riders, "rider", "left").withColumn("level", F.coalesce("level", general))

    # One ride adds at most a factor of e. Whole millionths add up to the same sum in any order.
    extra = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.log("duration") - F.col("level")))
    extra = F.when(past, F.round(extra * _MILLION).cast("long"))
    route = ["start_terminal", "end_terminal"]
    routes = with_level(trips).groupBy(*route).agg(F.coalesce(F.sum(extra), F.lit(0)).alias("extra"), F.count(extra).alias("n"))
    routes = store(_with_distance(routes, stations), "routes")
    alike = routes.groupBy("distance").agg((F.sum("extra") / (F.sum("n") + COMMON_RIDES)).alias("common"))
    own = (F.col("extra") + COMMON_RIDES * F.col("common")) / (F.col("n") + COMMON_RIDES) / _MILLION
    added = routes.join(alike, "distance").select(*route, own.alias("added"))
    return with_level(new).join(added, route).select("trip_id", F.exp(F.col("level") + F.col("added")).alias("estimate"))


def _usual_times(trips: DataFrame) -> DataFrame:
    """Median ``seconds`` and number ``n`` of rides per rider type, and of all rides under a null type.

    Medians are read off the number of rides per duration, so no group of rides is gathered.
    """
    counts = trips.groupBy("rider", "duration").agg(F.count("*").alias("n"))
    either = F.explode(F.array("rider", F.lit(None).cast("string"))).alias("rider")
    counts = counts.select(either, "duration", "n").groupBy("rider", "duration").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("rider")
    placed = counts.withColumns({"total": F.sum("n").over(group), "so_far": F.sum("n").over(group.orderBy("duration"))})
    return placed.filter("2 * so_far >= total").groupBy("rider").agg(F.min("duration").alias("seconds"), F.max("total").alias("n"))


def _with_distance(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Routes with their ``distance`` in steps: -1 for round trips, -2 where a terminal has no station."""

    def place(side: str) -> DataFrame:
        return bounded_broadcast(stations.select(F.col("station_id").alias(f"{side}_terminal"), *[F.col(c).alias(f"{side}_{c}") for c in ("lat", "lon")]))

    joined = routes.join(place("start"), "start_terminal", "left").join(place("end"), "end_terminal", "left")
    apart: Column = planar_distance(*(F.col(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")))
    steps = F.coalesce(F.floor(apart / DISTANCE_STEP), F.lit(-2))
    distance = F.when(F.col("start_terminal") == F.col("end_terminal"), -1).otherwise(steps)
    return joined.select(*routes.columns, distance.alias("distance"))
