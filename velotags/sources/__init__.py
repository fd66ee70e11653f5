"""Readers, ingesters and writers of the four line-oriented inputs."""

from velotags.sources.languages import ingest_language_lines, language_set
from velotags.sources.lines import read_lines, read_table, read_text_files
from velotags.sources.posts import (
    classify_post_lines,
    ingest_post_lines,
    parse_posts,
    tag_occurrences,
)
from velotags.sources.sinks import (
    new_run_folder,
    publish_version,
    published_path,
    work_root,
    write_new_parquet,
)
from velotags.sources.stations import ingest_station_lines, parse_stations, unique_stations
from velotags.sources.trips import classify_trip_lines, ingest_trip_lines, parse_trips

__all__ = [
    "classify_post_lines",
    "classify_trip_lines",
    "ingest_language_lines",
    "ingest_post_lines",
    "ingest_station_lines",
    "ingest_trip_lines",
    "language_set",
    "new_run_folder",
    "parse_posts",
    "parse_stations",
    "parse_trips",
    "read_lines",
    "read_table",
    "read_text_files",
    "tag_occurrences",
    "unique_stations",
    "work_root",
    "write_new_parquet",
    "publish_version",
    "published_path",
]
