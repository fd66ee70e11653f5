"""Parsing never relies on casts failing or passing: results match with ANSI mode on and off."""

from __future__ import annotations

from velotags.plans import bikeshare, inputs, quality, reports


def test_same_results_without_ansi(spark, sf001):
    jobs = (
        lambda: inputs.trips(spark, sf001),
        lambda: inputs.stations(spark, sf001),
        lambda: quality.validate_trip_lines(spark, sf001),
        lambda: reports.top_languages_report(spark, sf001),
        lambda: bikeshare.trips_per_dock(spark, sf001),
        lambda: reports.tags_per_post(spark, sf001),
    )
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [sorted(tuple(r) for r in job().collect()) for job in jobs]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [sorted(tuple(r) for r in job().collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert on == off
