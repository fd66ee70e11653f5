"""Column expressions shared by the sources, operators and jobs."""

from velotags.functions.geo import planar_distance
from velotags.functions.tags import split_tags, year_prefix
from velotags.functions.text import (
    field,
    split_drop_trailing_empty,
    split_keep_empty,
    strict_decimal,
    strict_integer,
)
from velotags.functions.time import month_start, parse_local_minute, whole_minutes_between
from velotags.functions.xml import is_row_line, parse_line

__all__ = [
    "field",
    "is_row_line",
    "month_start",
    "parse_local_minute",
    "planar_distance",
    "split_drop_trailing_empty",
    "split_keep_empty",
    "split_tags",
    "strict_decimal",
    "strict_integer",
    "whole_minutes_between",
    "year_prefix",
]
