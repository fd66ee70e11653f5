"""Column expressions for comma-separated text without quoting.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
runs inside whole-stage code generation; nothing here evaluates in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as written in the exports: an optional minus sign and digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal number: optional minus sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def split_keep_empty(col: Column | str) -> Column:
    """Split at every comma and keep empty fields, trailing ones included."""
    return F.split(F.col(col) if isinstance(col, str) else col, ",", -1)


def split_drop_trailing_empty(col: Column | str) -> Column:
    """Split at commas after removing trailing commas.

    A line ``a,b,,`` gives two fields and ``a,`` gives one, the way a split that
    drops trailing empty strings behaves.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, r",+\z", ""), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based element of a split line; null when the line is too short."""
    return F.try_element_at(fields, F.lit(index + 1))


def strict_integer(text: Column, type_name: str = "int") -> Column:
    """Parse ``-?[0-9]+`` into ``type_name``; null when malformed or out of range.

    Spark's casts accept padding and a plus sign, so the pattern gates the cast
    and ``try_cast`` turns overflow into null instead of wrapping.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def strict_decimal(text: Column) -> Column:
    """Parse a plain decimal number into a double; null when malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
