"""Where bikes stand, which terminals matter most, and how many bikes will be wanted when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotags.functions.time import instant_to_local, local_epoch_seconds
from velotags.operators.dedup import latest_per_key
from velotags.operators.influence import influence_scores
from velotags.operators.sequence import global_row_number, with_previous
from velotags.plans import inputs
from velotags.sources.sinks import store


def current_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The last version of every trip: its trip_id and ``columns``."""
    trips = inputs.trips(spark, data_dir).select("trip_id", "file", "line_no", *columns)
    return latest_per_key(trips, ["trip_id"], ["file", "line_no"]).drop("file", "line_no")


def _hour_number(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to a wall-clock time."""
    return F.floor(local_epoch_seconds(ts) / 3600)


def _hour_start(number: Column) -> Column:
    return instant_to_local(F.timestamp_seconds(number * 3600))


# ---------------------------------------------------------------- occupancy


def station_occupancy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and docked bikes of every terminal for every hour in which any trip starts or ends."""
    columns = ("start_date", "start_terminal", "end_date", "end_terminal", "bike_id")
    return occupancy_of(current_trips(spark, data_dir, *columns))


def occupancy_of(trips: DataFrame) -> DataFrame:
    """Occupancy from each bike's stays.

    A bike's trips follow each other by start, then trip_id. It is docked where its last trip ended, from that trip's end
    until the next start; before its first trip it is docked where that trip starts. Each stay adds one bike at its first
    hour and takes it away at its last, so docked bikes are running sums of changes per terminal and hour.
    """
    ordered = with_previous(
        trips.withColumn("_day", F.to_date("start_date")), ["bike_id"], "_day", ["start_date", "trip_id"], ["end_terminal", "end_date"]
    )
    start, end = F.col("start_date"), F.col("end_date")

    def event(terminal: str, at: Column, departures: int = 0, arrivals: int = 0, change: int = 0) -> Column:
        numbers = {"departures": departures, "arrivals": arrivals, "change": change}
        return F.struct(
            F.col(terminal).alias("terminal"), at.alias("hour"), *[F.lit(n).alias(c) for c, n in numbers.items()]
        )

    # A trip that overtakes the stay before it ends that stay where it would begin, so it counts nothing.
    left = _hour_number(F.greatest(start, F.col("prev_end_date")))
    always = [
        event("start_terminal", _hour_number(start), departures=1),
        event("end_terminal", _hour_number(end), arrivals=1),
        event("end_terminal", _hour_number(F.greatest(start, end)), change=1),
    ]
    first = [event("start_terminal", F.lit(None).cast("long"), change=1), event("start_terminal", _hour_number(start), change=-1)]
    later = [event("prev_end_terminal", left, change=-1)]
    events = F.when(F.col("prev_end_date").isNull(), F.array(*always, *first)).otherwise(F.array(*always, *later))
    sums = [F.sum(c).alias(c) for c in ("departures", "arrivals", "change")]
    changes = store(ordered.select(F.inline(events)).groupBy("terminal", "hour").agg(*sums), "dock_changes")

    # One row per hour that any trip touches: small, as it grows with the calendar and not with the trips.
    hours = F.broadcast(global_row_number(changes.select("hour").dropna().distinct(), ["hour"], "number"))
    n_hours, first_hour = hours.agg(F.count("*"), F.min("hour")).first()
    # Every terminal begins in the first hour, with the bikes that wait there for their first trip.
    zeros = [F.lit(0).cast("long").alias(c) for c in ("departures", "arrivals", "change")]
    begin = changes.select("terminal", F.lit(first_hour).cast("long").alias("hour")).distinct().select("*", *zeros)
    known = changes.withColumn("hour", F.coalesce("hour", F.lit(first_hour))).unionByName(begin)
    known = known.groupBy("terminal", "hour").agg(*sums).join(hours, "hour").drop("hour")
    # Nothing changes until the terminal's next known hour, so each row fills the hours up to there.
    in_order = Window.partitionBy("terminal").orderBy("number")
    until = F.coalesce(F.lead("number").over(in_order), F.lit(n_hours + 1)) - 1
    runs = known.withColumns({"docks_in_use": F.sum("change").over(in_order), "until": until})
    filled = runs.withColumnRenamed("number", "since").withColumn("number", F.explode(F.sequence("since", "until")))
    moved = [F.when(F.col("number") == F.col("since"), F.col(c)).otherwise(0).alias(c) for c in ("departures", "arrivals")]
    return filled.join(hours, "number").select("terminal", _hour_start(F.col("hour")).alias("hour"), *moved, "docks_in_use")


# ---------------------------------------------------------------- importance


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals by how strongly trips lead to them, directly and by way of other important ones."""
    return importance_of(inputs.trips(spark, data_dir))


def importance_of(trips: DataFrame) -> DataFrame:
    """Trips are counted per route once; the rounds run over that small table."""
    routes = trips.groupBy(F.col("start_terminal").alias("source"), F.col("end_terminal").alias("target"))
    scores = influence_scores(store(routes.agg(F.count("*").alias("weight")), "routes"))
    return scores.withColumnRenamed("node", "terminal")


# ---------------------------------------------------------------- forecast

FORECAST_FROM = dt.date(2015, 8, 1)
FORECAST_DAYS = 31
# Demand drifts over the years, so only the latest days before the forecast tell the level and the daily course.
HISTORY_DAYS = 180
# A terminal's own course counts as much as the common one once it rests on so many days.
COMMON_DAYS = 50


def station_demand_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Expected departures per terminal and hour of the 31 days from ``first_day``."""
    return forecast_of(current_trips(spark, data_dir, "start_date", "start_terminal"), first_day)


def forecast_of(trips: DataFrame, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Forecast from the trips before ``first_day``, for every terminal where one of them started.

    Departures follow the hour of the day, in one way from Monday to Friday and in another at weekends. A terminal's
    own mean for such an hour is mixed with what it would be if the terminal followed the course of all
    terminals together, since single terminals have few trips an hour.
    """
    start = F.col("start_date")
    past = trips.filter(F.to_date(start) < F.lit(first_day))
    by_hour = past.groupBy("start_terminal", F.to_date(start).alias("day"), F.hour(start).alias("hour"))
    counts = store(by_hour.agg(F.count("*").alias("n")), "hourly_departures")

    weekend = F.weekday("day") >= 5
    earliest, latest = counts.agg(F.min("day"), F.max("day")).first()
    latest = latest or first_day
    earliest = max(earliest or first_day, latest - dt.timedelta(days=HISTORY_DAYS - 1))
    observed = [earliest + dt.timedelta(days=i) for i in range((latest - earliest).days + 1)]
    weekends = sum(day.weekday() >= 5 for day in observed)
    n_days = F.when(F.col("weekend"), weekends).otherwise(len(observed) - weekends)

    recent = counts.filter(F.col("day") >= F.lit(earliest))
    own = recent.groupBy("start_terminal", weekend.alias("weekend"), "hour").agg(F.sum("n").alias("own"))
    common = own.groupBy("weekend", "hour").agg(F.sum("own").alias("common"))
    total = recent.agg(F.sum("n")).first()[0] or 1
    levels = counts.groupBy("start_terminal").agg(
        (F.coalesce(F.sum(F.when(F.col("day") >= F.lit(earliest), F.col("n"))), F.lit(0)) / F.lit(total)).alias("level")
    )
    kinds = F.explode(F.array(F.lit(False), F.lit(True))).alias("weekend")
    pattern = levels.select("start_terminal", "level", kinds).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    pattern = pattern.join(own, ["start_terminal", "weekend", "hour"], "left").join(common, ["weekend", "hour"], "left").fillna(0)
    # Where no day of a kind was observed, nothing is known of it and the forecast is 0.
    usual = F.coalesce(F.try_divide(F.col("level") * F.col("common"), n_days), F.lit(0.0))
    expected = (F.col("own") + COMMON_DAYS * usual) / (n_days + COMMON_DAYS)

    days = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=FORECAST_DAYS - 1)))
    alike = F.filter(days, lambda day: (F.weekday(day) >= 5) == F.col("weekend"))
    hourly = pattern.select("start_terminal", "hour", expected.alias("expected_starts"), F.explode(alike).alias("day"))
    at = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0))
    return hourly.select("start_terminal", at.alias("hour"), "expected_starts")
