"""Typed inputs of the jobs, parsed from the line tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotags.sources.languages import ingest_language_lines, language_set
from velotags.sources.lines import (
    LANGUAGE_LINES,
    POST_LINES,
    STATION_LINES,
    TRIP_LINES,
    read_lines,
)
from velotags.sources.posts import parse_posts, tag_occurrences
from velotags.sources.stations import parse_stations
from velotags.sources.trips import parse_trips


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, one row per valid trip line, repeats included."""
    return parse_trips(read_lines(spark, data_dir, TRIP_LINES))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, one per station_id (lowest file and line wins)."""
    return parse_stations(read_lines(spark, data_dir, STATION_LINES))


def language_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_language_lines(read_lines(spark, data_dir, LANGUAGE_LINES))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct lower-cased language names of the dictionary."""
    return language_set(language_rows(spark, data_dir))


def posts(spark: SparkSession, data_dir: str, with_type: bool = False) -> DataFrame:
    """Well-formed posts, one per row line."""
    return parse_posts(read_lines(spark, data_dir, POST_LINES), with_type=with_type)


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences (file, line_no, year, tag) of all dated, tagged posts."""
    return tag_occurrences(posts(spark, data_dir))
