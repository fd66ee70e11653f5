"""Language dictionary: ``name,link`` lines into lower-cased language names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.functions.text import split_drop_trailing_empty

# Lines 0 and 1 of each file are skipped by position: a header and, in the
# dictionaries this was written for, one more line.
SKIP_LINES = 2


def ingest_language_lines(lines: DataFrame, skip_lines: int = SKIP_LINES) -> DataFrame:
    """One row per kept line: (file, line_no, language).

    Trailing commas are removed, then the line must split into exactly two
    fields; the first, lower-cased and untrimmed, is the language. A name listed
    twice gives two rows.
    """
    fields = split_drop_trailing_empty("value")
    return (
        lines.filter(F.col("line_no") >= skip_lines)
        .select("file", "line_no", fields.alias("_f"))
        .filter(F.size("_f") == 2)
        .select("file", "line_no", F.lower(F.col("_f")[0]).alias("language"))
    )


def language_set(language_rows: DataFrame) -> DataFrame:
    """Distinct language names, so a repeated entry never multiplies a match."""
    return language_rows.select("language").distinct()


# What ingest_languages returns, in SQL over ``language_lines``.
LANGUAGE_ROWS_SQL = """
SELECT file, line_no, lower(f[1]) AS language
FROM (
  SELECT file, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM language_lines WHERE line_no >= 2
)
WHERE len(f) = 2
"""

# The distinct language set.
LANGUAGES_SQL = f"SELECT DISTINCT language FROM ({LANGUAGE_ROWS_SQL})"
