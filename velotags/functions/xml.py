"""Reading attributes of one-element-per-line XML dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row line is a line whose first non-blank characters are "<row " (with a space).
ROW_LINE_PATTERN = r"^\s*<row "
CORRUPT_COLUMN = "_malformed"
# Each line is parsed inside an element of this name, so that nothing after its own element is overlooked.
LINE_TAG = "dump-line"


def is_row_line(value: Column) -> Column:
    """True for element lines of the dump; declaration, root tags and blanks are framing."""
    return value.rlike(ROW_LINE_PATTERN)


def parse_line(value: Column, attributes: Sequence[str]) -> Column:
    """Parse one line of XML into its ``row`` elements and what else it holds.

    ``row`` is an array of structs of the attributes, which come back decoded (``&lt;`` becomes ``<``),
    untrimmed, as text; an absent attribute is null and an empty one the empty string. ``_VALUE`` is text
    beside the elements, ``xs_any`` stands for elements of other names, and ``_malformed`` is filled if the line isn't XML.
    """
    fields = ", ".join(f"`_{a}` STRING" for a in attributes)
    schema = f"`row` ARRAY<STRUCT<{fields}>>, `_VALUE` STRING, `xs_any` STRING, `{CORRUPT_COLUMN}` STRING"
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
        "ignoreSurroundingSpaces": "false",
        "rowTag": LINE_TAG,
        "attributePrefix": "_",
    }
    return F.from_xml(F.concat(F.lit(f"<{LINE_TAG}>"), value, F.lit(f"</{LINE_TAG}>")), schema, options)


def is_single_element(value: Column, parsed: Column) -> Column:
    """True if the line, parsed by :func:`parse_line`, is one well-formed row element with only blanks around it.

    The element may hold text, comments and elements of its own.
    """
    alone = parsed["_VALUE"].isNull() | (F.trim(parsed["_VALUE"]) == "")
    whole = parsed[CORRUPT_COLUMN].isNull() & ~value.contains(f"</{LINE_TAG}")
    return F.coalesce(whole & (F.size(parsed["row"]) == 1) & parsed["xs_any"].isNull() & alone, F.lit(False))
