"""Bike-share jobs over trip exports and the station list.

Every job takes a Spark session and the folder holding the line tables, and
returns a DataFrame. Trips are the valid trip lines (repeated lines count each
time); stations are unique per station_id. Durations are summed as 64-bit
integers and means are truncated toward zero. Ties are broken by explicit keys,
never by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotags.functions.geo import planar_distance
from velotags.functions.time import month_start, whole_minutes_between
from velotags.operators.joins import bounded_broadcast
from velotags.operators.sequence import global_row_number, sequence_numbers, with_previous
from velotags.operators.sketches import approx_distinct, approx_quantiles
from velotags.operators.spatial import all_pairs, farthest_pair, nearest_neighbors
from velotags.operators.topk import arg_max, top_k_per_group, top_n
from velotags.plans import inputs
from velotags.sources.sinks import work_root
from velotags.sources.stations import STATIONS_SQL
from velotags.sources.trips import TRIPS_SQL

# A "heavy user" rides more than three hours in total.
HEAVY_USER_SECONDS = 3 * 60 * 60
# A trip longer than a day usually means a bike that was not docked.
OVERLONG_SECONDS = 24 * 60 * 60
# Order of a bike's trips: start time, then trip id, then source position.
TRIP_ORDER = ("start_date", "trip_id", "file", "line_no")


def _sum_duration() -> F.Column:
    return F.sum(F.col("duration").cast("bigint"))


def _truncated_mean() -> F.Column:
    """Sum of duration divided by the row count, truncated toward zero."""
    return F.expr("sum(cast(duration as bigint)) div count(*)")


def _day(col: str = "start_date") -> F.Column:
    return F.to_date(F.col(col))


# ---------------------------------------------------------------- per bike


def bike_totals(trips: DataFrame) -> DataFrame:
    """(bike_id, trips, total_duration) per bike, aggregated partially per task."""
    return trips.groupBy("bike_id").agg(
        F.count("*").alias("trips"), _sum_duration().alias("total_duration")
    )


def busiest_bike_of(trips: DataFrame) -> DataFrame:
    """The bike with the largest total riding time; the smaller id wins a tie."""
    totals = bike_totals(trips).select("bike_id", "total_duration")
    return arg_max(totals, "total_duration", ["bike_id"])


def busiest_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bike with the largest total (not longest single) riding time."""
    return busiest_bike_of(inputs.trips(spark, data_dir))


def busiest_bike_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of the busiest bike, numbered in time order.

    The bike (one row) filters the trips through a broadcast semi join. Its
    trips are checkpointed, as the numbering reads them twice; that is split by
    start day, so even a bike with a huge share of all trips is numbered by
    many tasks.
    """
    trips = inputs.trips(spark, data_dir)
    bike = F.broadcast(busiest_bike_of(trips).select("bike_id"))
    route = trips.join(bike, "bike_id", "left_semi").withColumn("_day", _day())
    work_root(spark)
    numbered = sequence_numbers(route.checkpoint(), ["bike_id"], "_day", TRIP_ORDER, "seq")
    return numbered.select(
        F.col("seq").cast("bigint").alias("seq"),
        "trip_id",
        "start_station",
        "start_date",
        "end_station",
        "end_date",
    ).orderBy("seq")


def trips_of_bike(spark: SparkSession, data_dir: str, bike_id: int | None = None) -> DataFrame:
    """All trips of one bike, all columns. Without ``bike_id``, the busiest bike's."""
    trips = inputs.trips(spark, data_dir)
    if bike_id is None:
        chosen = F.broadcast(busiest_bike_of(trips).select("bike_id"))
        return trips.join(chosen, "bike_id", "left_semi").select(*trips.columns)
    return trips.filter(F.col("bike_id") == F.lit(bike_id))


def bike_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct bikes."""
    trips = inputs.trips(spark, data_dir)
    return trips.agg(F.count_distinct("bike_id").cast("bigint").alias("bike_count"))


def approx_bike_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bikes estimated with a HyperLogLog++ sketch (about 1% error)."""
    trips = inputs.trips(spark, data_dir)
    return approx_distinct(trips, [], "bike_id", rsd=0.01, name="approx_bike_count")


def bike_duration_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bikes ranked by total riding time, ties to the smaller bike id.

    The ranking is numbered over range partitions (see ``global_row_number``),
    not in one task, so it scales with the number of bikes.
    """
    totals = bike_totals(inputs.trips(spark, data_dir))
    ranked = global_row_number(totals, [F.col("total_duration").desc(), "bike_id"], "rank")
    return ranked.select(
        "bike_id", "trips", "total_duration", F.col("rank").cast("int").alias("rank")
    )


def bike_monthly_usage_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bike_id", month_start(F.col("start_date")).alias("month")).agg(
        F.count("*").alias("trips"), _sum_duration().alias("total_duration")
    )


def bike_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riding time of each bike per calendar month of the start."""
    return bike_monthly_usage_of(inputs.trips(spark, data_dir))


def top_bikes_per_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` bikes with the most riding time in each month."""
    usage = bike_monthly_usage_of(inputs.trips(spark, data_dir))
    best = top_k_per_group(
        usage, ["month"], [F.col("total_duration").desc(), "bike_id"], k, "rank"
    )
    return best.select("month", F.col("rank").cast("int").alias("rank"), "bike_id", "total_duration")


def bike_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, the bike's previous trip and the whole minutes it stood idle."""
    trips = inputs.trips(spark, data_dir).withColumn("_day", _day())
    linked = with_previous(trips, ["bike_id"], "_day", TRIP_ORDER, ["trip_id", "end_date"])
    return linked.select(
        "file",
        "line_no",
        "bike_id",
        "trip_id",
        F.col("prev_trip_id").alias("prev_trip_id"),
        whole_minutes_between(F.col("prev_end_date"), F.col("start_date")).alias("gap_minutes"),
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting away from where the bike's previous trip ended: it was moved."""
    trips = inputs.trips(spark, data_dir).withColumn("_day", _day())
    linked = with_previous(
        trips, ["bike_id"], "_day", TRIP_ORDER, ["trip_id", "end_terminal", "end_date"]
    )
    moved = linked.filter(
        F.col("prev_trip_id").isNotNull() & (F.col("start_terminal") != F.col("prev_end_terminal"))
    )
    return moved.select(
        "file",
        "line_no",
        "bike_id",
        "prev_trip_id",
        "trip_id",
        F.col("prev_end_terminal").alias("from_terminal"),
        F.col("start_terminal").alias("to_terminal"),
        F.col("prev_end_date").alias("moved_after"),
        F.col("start_date").alias("moved_before"),
    )


# ---------------------------------------------------------------- per rider


def heavy_users(spark: SparkSession, data_dir: str, threshold: int = HEAVY_USER_SECONDS) -> DataFrame:
    """Zip codes (exact text, '' included) riding more than ``threshold`` seconds in total."""
    totals = inputs.trips(spark, data_dir).groupBy("zip_code").agg(
        _sum_duration().alias("total_duration")
    )
    return totals.filter(F.col("total_duration") > threshold)


def heavy_users_by_month(
    spark: SparkSession, data_dir: str, threshold: int = HEAVY_USER_SECONDS
) -> DataFrame:
    """Zip codes riding more than ``threshold`` seconds within one calendar month."""
    trips = inputs.trips(spark, data_dir)
    totals = trips.groupBy(month_start(F.col("start_date")).alias("month"), "zip_code").agg(
        _sum_duration().alias("total_duration")
    )
    return totals.filter(F.col("total_duration") > threshold)


def subscription_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and duration statistics per rider type (exact text)."""
    trips = inputs.trips(spark, data_dir)
    return trips.groupBy("subscription_type").agg(
        F.count("*").alias("trips"),
        _sum_duration().alias("total_duration"),
        _truncated_mean().alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riding time per start day, with subscriber and customer trips."""
    trips = inputs.trips(spark, data_dir)
    return trips.groupBy(_day().alias("day")).agg(
        F.count("*").alias("trips"),
        _sum_duration().alias("total_duration"),
        F.count_if(F.col("subscription_type") == "Subscriber").alias("subscriber_trips"),
        F.count_if(F.col("subscription_type") == "Customer").alias("customer_trips"),
    )


def overlong_trips(spark: SparkSession, data_dir: str, limit: int = OVERLONG_SECONDS) -> DataFrame:
    """Trips lasting more than ``limit`` seconds (a day by default)."""
    trips = inputs.trips(spark, data_dir)
    return trips.filter(F.col("duration") > limit).select(
        "file", "line_no", "trip_id", "bike_id", "duration", "start_date", "start_terminal", "end_terminal"
    )


# ---------------------------------------------------------------- per station


def avg_duration_by_station_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("start_station").agg(_truncated_mean().alias("avg_duration"))


def avg_duration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per start station name, truncated to whole seconds.

    A mergeable (sum, count) per task, so it never gathers a station's
    durations in one place.
    """
    return avg_duration_by_station_of(inputs.trips(spark, data_dir))


def station_average_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` per-station means in station-name order."""
    means = avg_duration_by_station_of(inputs.trips(spark, data_dir))
    head = top_n(means, ["start_station"], n, "pos")
    return head.select(F.col("pos").cast("int").alias("pos"), "start_station", "avg_duration")


def station_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose start terminal, and separately end terminal, is a known station."""
    trips = inputs.trips(spark, data_dir)
    ids = bounded_broadcast(inputs.stations(spark, data_dir).select("station_id"))
    starts = ids.select(F.col("station_id").alias("_s"))
    ends = ids.select(F.col("station_id").alias("_e"))
    joined = trips.join(starts, F.col("start_terminal") == F.col("_s"), "left").join(
        ends, F.col("end_terminal") == F.col("_e"), "left"
    )
    return joined.agg(
        F.count("_s").cast("bigint").alias("start_trips"),
        F.count("_e").cast("bigint").alias("end_trips"),
    )


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each start terminal's trips that end where they started."""
    trips = inputs.trips(spark, data_dir)
    counts = trips.groupBy("start_terminal").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("end_terminal") == F.col("start_terminal")).alias("round_trips"),
    )
    return counts.withColumn("share", F.col("round_trips").cast("double") / F.col("trips"))


def hourly_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start terminal and hour of day, and the days that had any."""
    trips = inputs.trips(spark, data_dir)
    return trips.groupBy("start_terminal", F.hour("start_date").alias("hour")).agg(
        F.count("*").alias("starts"),
        F.count_distinct(_day()).cast("bigint").alias("active_days"),
    )


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures, arrivals and net change of bikes per terminal.

    Each trip is expanded into its departure and its arrival and both are
    summed in one aggregation: one scan and one shuffle, no outer join.
    """
    trips = inputs.trips(spark, data_dir)
    moves = trips.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_terminal").alias("terminal"),
                    _day("start_date").alias("day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_terminal").alias("terminal"),
                    _day("end_date").alias("day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    flow = moves.groupBy("terminal", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per start terminal."""
    trips = inputs.trips(spark, data_dir)
    q = approx_quantiles(
        trips, ["start_terminal"], "duration", [0.5, 0.9], ["median_duration", "p90_duration"]
    )
    return q.select("start_terminal", F.col("n").alias("trips"), "median_duration", "p90_duration")


def approx_zip_count_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and an estimate of distinct zip codes per start terminal."""
    trips = inputs.trips(spark, data_dir)
    return trips.groupBy("start_terminal").agg(
        F.count("*").alias("trips"),
        F.approx_count_distinct("zip_code", 0.01).cast("bigint").alias("approx_zip_codes"),
    )


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals printed under several names, with each name's uses and time span."""
    trips = inputs.trips(spark, data_dir)
    uses = trips.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_terminal").alias("terminal"),
                    F.col("start_station").alias("name"),
                    F.col("start_date").alias("at"),
                ),
                F.struct(
                    F.col("end_terminal").alias("terminal"),
                    F.col("end_station").alias("name"),
                    F.col("end_date").alias("at"),
                ),
            )
        ).alias("u")
    ).select("u.*")
    names = uses.groupBy("terminal", "name").agg(
        F.count("*").alias("uses"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen")
    )
    of_terminal = Window.partitionBy("terminal")
    counted = names.withColumn("_names", F.count("*").over(of_terminal))
    return counted.filter(F.col("_names") >= 2).drop("_names")


def top_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most travelled (start terminal, end terminal) routes."""
    trips = inputs.trips(spark, data_dir)
    routes = trips.groupBy("start_terminal", "end_terminal").agg(
        F.count("*").alias("trips"), _truncated_mean().alias("avg_duration")
    )
    best = top_n(routes, [F.col("trips").desc(), "start_terminal", "end_terminal"], n, "rank")
    return best.select(
        F.col("rank").cast("int").alias("rank"), "start_terminal", "end_terminal", "trips", "avg_duration"
    )


# ---------------------------------------------------------------- with stations


def farthest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two stations farthest apart in planar degrees."""
    return farthest_pair(inputs.stations(spark, data_dir))


def station_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar distance of every pair of distinct stations."""
    return all_pairs(inputs.stations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other stations of every station."""
    return nearest_neighbors(inputs.stations(spark, data_dir), k)


def trips_with_stations_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    st = bounded_broadcast(stations.select("station_id", "name", "landmark", "lat", "lon"))
    start = st.select(
        F.col("station_id").alias("_sid"),
        F.col("name").alias("start_name"),
        F.col("landmark").alias("start_landmark"),
        F.col("lat").alias("_slat"),
        F.col("lon").alias("_slon"),
    )
    end = st.select(
        F.col("station_id").alias("_eid"),
        F.col("name").alias("end_name"),
        F.col("landmark").alias("end_landmark"),
        F.col("lat").alias("_elat"),
        F.col("lon").alias("_elon"),
    )
    joined = trips.join(start, F.col("start_terminal") == F.col("_sid"), "left").join(
        end, F.col("end_terminal") == F.col("_eid"), "left"
    )
    return joined.withColumn(
        "distance", planar_distance(F.col("_slat"), F.col("_slon"), F.col("_elat"), F.col("_elon"))
    )


def trips_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its start and end station's name and landmark and its distance."""
    joined = trips_with_stations_of(inputs.trips(spark, data_dir), inputs.stations(spark, data_dir))
    return joined.select(
        "file",
        "line_no",
        "trip_id",
        "start_terminal",
        "start_name",
        "start_landmark",
        "end_terminal",
        "end_name",
        "end_landmark",
        "distance",
    )


def distance_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest planar ride distance per rider type."""
    joined = trips_with_stations_of(inputs.trips(spark, data_dir), inputs.stations(spark, data_dir))
    return (
        joined.filter(F.col("distance").isNotNull())
        .groupBy("subscription_type")
        .agg(
            F.count("*").alias("trips"),
            F.avg("distance").alias("avg_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def trips_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose start or end terminal names no station."""
    trips = inputs.trips(spark, data_dir)
    ids = bounded_broadcast(inputs.stations(spark, data_dir).select("station_id"))
    joined = trips.join(
        ids.select(F.col("station_id").alias("_s")), F.col("start_terminal") == F.col("_s"), "left"
    ).join(ids.select(F.col("station_id").alias("_e")), F.col("end_terminal") == F.col("_e"), "left")
    missing = (
        F.when(F.col("_s").isNull() & F.col("_e").isNull(), "both")
        .when(F.col("_s").isNull(), "start")
        .when(F.col("_e").isNull(), "end")
    )
    return joined.select(
        "file", "line_no", "trip_id", "start_terminal", "end_terminal", missing.alias("missing")
    ).filter(F.col("missing").isNotNull())


def trips_per_dock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per dock of each station.

    Trips are first reduced to one row per (terminal, day), then joined to the
    small station table.
    """
    trips = inputs.trips(spark, data_dir)
    daily = trips.groupBy("start_terminal", _day().alias("day")).agg(F.count("*").alias("starts"))
    st = bounded_broadcast(inputs.stations(spark, data_dir).select("station_id", "dock_count"))
    joined = daily.join(st, F.col("start_terminal") == F.col("station_id"))
    return joined.select(
        "station_id",
        "day",
        "starts",
        "dock_count",
        F.when(F.col("dock_count") != 0, F.col("starts") / F.col("dock_count")).alias("starts_per_dock"),
    )


def landmark_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and riding time per start station, subtotalled per landmark, with a total."""
    trips = inputs.trips(spark, data_dir)
    st = bounded_broadcast(inputs.stations(spark, data_dir).select("station_id", "landmark"))
    known = trips.join(st, F.col("start_terminal") == F.col("station_id"))
    rolled = known.rollup("landmark", "start_terminal").agg(
        F.count("*").alias("trips"),
        _sum_duration().alias("total_duration"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "station").when(F.col("_g") == 1, "landmark").otherwise("total")
    return rolled.select(level.alias("level"), "landmark", "start_terminal", "trips", "total_duration")


# ---------------------------------------------------------------- SQL statements
# Each states in SQL (over the line tables) what the job of the same name returns.

_T = f"WITH trips AS ({TRIPS_SQL})"
_TS = f"WITH trips AS ({TRIPS_SQL}), stations AS ({STATIONS_SQL})"
_BUSIEST = """
  SELECT bike_id, CAST(sum(duration) AS BIGINT) AS total_duration
  FROM trips GROUP BY bike_id ORDER BY total_duration DESC, bike_id LIMIT 1
"""

BUSIEST_BIKE_SQL = f"{_T} {_BUSIEST}"

BUSIEST_BIKE_ROUTE_SQL = f"""{_T}, best AS ({_BUSIEST})
SELECT row_number() OVER (ORDER BY start_date, trip_id, file, line_no) AS seq,
       trip_id, start_station, start_date, end_station, end_date
FROM trips WHERE bike_id = (SELECT bike_id FROM best)
"""

TRIPS_OF_BUSIEST_BIKE_SQL = f"""{_T}, best AS ({_BUSIEST})
SELECT * FROM trips WHERE bike_id = (SELECT bike_id FROM best)
"""

BIKE_COUNT_SQL = f"{_T} SELECT count(DISTINCT bike_id) AS bike_count FROM trips"

BIKE_DURATION_RANKING_SQL = f"""{_T}
SELECT bike_id, trips, total_duration,
       CAST(row_number() OVER (ORDER BY total_duration DESC, bike_id) AS INTEGER) AS rank
FROM (SELECT bike_id, count(*) AS trips, CAST(sum(duration) AS BIGINT) AS total_duration
      FROM trips GROUP BY bike_id)
"""

BIKE_MONTHLY_USAGE_SQL = f"""{_T}
SELECT bike_id, CAST(date_trunc('month', start_date) AS DATE) AS month,
       count(*) AS trips, CAST(sum(duration) AS BIGINT) AS total_duration
FROM trips GROUP BY 1, 2
"""

TOP_BIKES_PER_MONTH_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, bike_id, total_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_duration DESC, bike_id) AS rank
  FROM ({BIKE_MONTHLY_USAGE_SQL})
) WHERE rank <= 3
"""

BIKE_IDLE_GAPS_SQL = f"""{_T}
SELECT file, line_no, bike_id, trip_id,
  lag(trip_id) OVER w AS prev_trip_id,
  date_diff('minute', lag(end_date) OVER w, start_date) AS gap_minutes
FROM trips
WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, trip_id, file, line_no)
"""

BIKE_RELOCATIONS_SQL = f"""{_T}
SELECT file, line_no, bike_id, prev_trip_id, trip_id, from_terminal, to_terminal,
       moved_after, moved_before
FROM (
  SELECT file, line_no, bike_id, trip_id,
    lag(trip_id) OVER w AS prev_trip_id,
    lag(end_terminal) OVER w AS from_terminal,
    start_terminal AS to_terminal,
    lag(end_date) OVER w AS moved_after,
    start_date AS moved_before
  FROM trips
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, trip_id, file, line_no)
)
WHERE prev_trip_id IS NOT NULL AND from_terminal <> to_terminal
"""

HEAVY_USERS_SQL = f"""{_T}
SELECT zip_code, CAST(sum(duration) AS BIGINT) AS total_duration
FROM trips GROUP BY zip_code HAVING sum(duration) > 10800
"""

HEAVY_USERS_BY_MONTH_SQL = f"""{_T}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, zip_code,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM trips GROUP BY 1, 2 HAVING sum(duration) > 10800
"""

SUBSCRIPTION_DURATION_STATS_SQL = f"""{_T}
SELECT subscription_type, count(*) AS trips, CAST(sum(duration) AS BIGINT) AS total_duration,
       CAST(sum(duration) AS BIGINT) // count(*) AS avg_duration,
       min(duration) AS min_duration, max(duration) AS max_duration
FROM trips GROUP BY subscription_type
"""

DAILY_TRIP_COUNTS_SQL = f"""{_T}
SELECT CAST(start_date AS DATE) AS day, count(*) AS trips,
       CAST(sum(duration) AS BIGINT) AS total_duration,
       count(*) FILTER (WHERE subscription_type = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (WHERE subscription_type = 'Customer') AS customer_trips
FROM trips GROUP BY 1
"""

OVERLONG_TRIPS_SQL = f"""{_T}
SELECT file, line_no, trip_id, bike_id, duration, start_date, start_terminal, end_terminal
FROM trips WHERE duration > 86400
"""

AVG_DURATION_BY_STATION_SQL = f"""{_T}
SELECT start_station, CAST(sum(duration) AS BIGINT) // count(*) AS avg_duration
FROM trips GROUP BY start_station
"""

STATION_AVERAGE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_station) AS INTEGER) AS pos, start_station, avg_duration
FROM ({AVG_DURATION_BY_STATION_SQL}) ORDER BY start_station LIMIT 3
"""

STATION_TRIP_COUNTS_SQL = f"""{_TS}
SELECT (SELECT count(*) FROM trips WHERE start_terminal IN (SELECT station_id FROM stations)) AS start_trips,
       (SELECT count(*) FROM trips WHERE end_terminal IN (SELECT station_id FROM stations)) AS end_trips
"""

ROUND_TRIP_SHARE_SQL = f"""{_T}
SELECT start_terminal, count(*) AS trips,
       count(*) FILTER (WHERE end_terminal = start_terminal) AS round_trips,
       CAST(count(*) FILTER (WHERE end_terminal = start_terminal) AS DOUBLE) / count(*) AS share
FROM trips GROUP BY start_terminal
"""

HOURLY_STATION_DEMAND_SQL = f"""{_T}
SELECT start_terminal, CAST(hour(start_date) AS INTEGER) AS hour, count(*) AS starts,
       count(DISTINCT CAST(start_date AS DATE)) AS active_days
FROM trips GROUP BY 1, 2
"""

STATION_NET_FLOW_SQL = f"""{_T}
SELECT terminal, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (
  SELECT start_terminal AS terminal, CAST(start_date AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips
  UNION ALL
  SELECT end_terminal, CAST(end_date AS DATE), 0, 1 FROM trips
) GROUP BY 1, 2
"""

STATION_NAME_VARIANTS_SQL = f"""{_T}, uses AS (
  SELECT start_terminal AS terminal, start_station AS name, start_date AS used_at FROM trips
  UNION ALL SELECT end_terminal, end_station, end_date FROM trips
), names AS (
  SELECT terminal, name, count(*) AS uses, min(used_at) AS first_seen, max(used_at) AS last_seen
  FROM uses GROUP BY 1, 2
)
SELECT * FROM names WHERE terminal IN (SELECT terminal FROM names GROUP BY 1 HAVING count(*) >= 2)
"""

TOP_ROUTES_SQL = f"""{_T}
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_terminal, end_terminal) AS INTEGER) AS rank,
       start_terminal, end_terminal, trips, avg_duration
FROM (SELECT start_terminal, end_terminal, count(*) AS trips,
             CAST(sum(duration) AS BIGINT) // count(*) AS avg_duration
      FROM trips GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

FARTHEST_STATIONS_SQL = f"""{_TS}
SELECT a.station_id AS station_a, b.station_id AS station_b,
       sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
FROM stations a JOIN stations b ON a.station_id <= b.station_id
ORDER BY distance DESC, station_a, station_b LIMIT 1
"""

STATION_PAIR_DISTANCES_SQL = f"""{_TS}
SELECT a.station_id AS station_a, b.station_id AS station_b,
       sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
FROM stations a JOIN stations b ON a.station_id < b.station_id
"""

NEAREST_STATIONS_SQL = f"""{_TS}
SELECT station_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT a.station_id, b.station_id AS neighbor_id,
         sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance,
         row_number() OVER (PARTITION BY a.station_id ORDER BY
           sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)), b.station_id) AS rank
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
) WHERE rank <= 3
"""

_TRIPS_WITH_STATIONS = """
SELECT t.*, s.name AS start_name, s.landmark AS start_landmark,
       e.name AS end_name, e.landmark AS end_landmark,
       sqrt((s.lat - e.lat) * (s.lat - e.lat) + (s.lon - e.lon) * (s.lon - e.lon)) AS distance
FROM trips t
LEFT JOIN stations s ON t.start_terminal = s.station_id
LEFT JOIN stations e ON t.end_terminal = e.station_id
"""

TRIPS_WITH_STATIONS_SQL = f"""{_TS}
SELECT file, line_no, trip_id, start_terminal, start_name, start_landmark, end_terminal,
       end_name, end_landmark, distance
FROM ({_TRIPS_WITH_STATIONS})
"""

DISTANCE_BY_SUBSCRIPTION_SQL = f"""{_TS}
SELECT subscription_type, count(*) AS trips, avg(distance) AS avg_distance, max(distance) AS max_distance
FROM ({_TRIPS_WITH_STATIONS}) WHERE distance IS NOT NULL GROUP BY subscription_type
"""

TRIPS_WITHOUT_STATION_SQL = f"""{_TS}
SELECT file, line_no, trip_id, start_terminal, end_terminal,
  CASE WHEN s IS NULL AND e IS NULL THEN 'both' WHEN s IS NULL THEN 'start' ELSE 'end' END AS missing
FROM (
  SELECT t.*, s.station_id AS s, e.station_id AS e FROM trips t
  LEFT JOIN stations s ON t.start_terminal = s.station_id
  LEFT JOIN stations e ON t.end_terminal = e.station_id
) WHERE s IS NULL OR e IS NULL
"""

TRIPS_PER_DOCK_SQL = f"""{_TS}
SELECT s.station_id, d.day, d.starts, s.dock_count,
       CASE WHEN s.dock_count <> 0 THEN CAST(d.starts AS DOUBLE) / s.dock_count END AS starts_per_dock
FROM (SELECT start_terminal, CAST(start_date AS DATE) AS day, count(*) AS starts
      FROM trips GROUP BY 1, 2) d
JOIN stations s ON d.start_terminal = s.station_id
"""

LANDMARK_USAGE_ROLLUP_SQL = f"""{_TS}
SELECT CASE grouping(s.landmark, t.start_terminal) WHEN 0 THEN 'station' WHEN 1 THEN 'landmark'
            ELSE 'total' END AS level,
       s.landmark, t.start_terminal, count(*) AS trips, CAST(sum(t.duration) AS BIGINT) AS total_duration
FROM trips t JOIN stations s ON t.start_terminal = s.station_id
GROUP BY ROLLUP (s.landmark, t.start_terminal)
"""
