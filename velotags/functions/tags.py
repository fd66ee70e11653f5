"""Tag lists and years of posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One tag of a decoded list such as "<java><c#>": a non-empty run without angle brackets.
TAG_PATTERN = r"<([^<>]+)>"


def split_tags(tags: Column) -> Column:
    """Array of the tags of a decoded ``<a><b>`` list, in order, repeats kept."""
    return F.regexp_extract_all(tags, F.lit(TAG_PATTERN), 1)


def year_prefix(creation_date: Column) -> Column:
    """The first four characters as an integer, with no other date check.

    Null when those characters are not an integer.
    """
    prefix = F.substring(creation_date, 1, 4)
    return F.when(prefix.rlike(r"^-?[0-9]+\z"), prefix.try_cast("int"))
