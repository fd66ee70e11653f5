"""Local trip times are zone-free: results do not depend on the session time zone."""

from __future__ import annotations

from velotags.plans import bikeshare


def test_results_ignore_session_time_zone(spark, sf001):
    jobs = (
        bikeshare.daily_trip_counts,
        bikeshare.hourly_station_demand,
        bikeshare.bike_idle_gaps,
        bikeshare.heavy_users_by_month,
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = [sorted(tuple(r) for r in job(spark, sf001).collect()) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = [sorted(tuple(r) for r in job(spark, sf001).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == other


def test_local_time_helpers_ignore_daylight_saving(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from velotags.functions.time import instant_to_local, local_to_instant, whole_minutes_between

    old = spark.conf.get("spark.sql.session.timeZone")
    rows = [(dt.datetime(2015, 3, 7, 16, 14), dt.datetime(2015, 3, 8, 2, 3))]
    try:
        for tz in ("UTC", "America/Los_Angeles", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame(rows, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
            got = df.select(
                whole_minutes_between(F.col("a"), F.col("b")).alias("m"),
                instant_to_local(local_to_instant(F.col("b"))).alias("back"),
            ).first()
            assert got["m"] == 589
            assert got["back"] == dt.datetime(2015, 3, 8, 2, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
