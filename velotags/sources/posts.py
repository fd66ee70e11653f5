"""Post dumps: one XML element per line into posts and tag occurrences.

Row lines are selected by content (first non-blank text ``<row``), so the XML
declaration, root tags and blank lines are skipped wherever they sit. Each row
line is parsed on its own with ``from_xml``; a line that is not one
well-formed element goes to the quarantine instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotags.functions.tags import split_tags, year_prefix
from velotags.functions.text import strict_integer
from velotags.functions.xml import is_row_line, is_single_element, parse_line

# Attributes the jobs read; every other attribute of a row is ignored.
POST_ATTRIBUTES = ("Id", "PostTypeId", "CreationDate", "Tags")
POST_COLUMNS = ("file", "line_no", "post_id", "creation_date", "tags")
# Columns that some jobs need besides: attribute and type.
DETAILS = {
    "parent_id": ("ParentId", "bigint"),
    "owner_id": ("OwnerUserId", "bigint"),
    "score": ("Score", "int"),
    "title": ("Title", "string"),
    "body": ("Body", "string"),
}


def classify_post_lines(lines: DataFrame, details: Collection[str] = ()) -> DataFrame:
    """Every line with ``row_line``, ``malformed`` and the decoded attributes, and those of ``DETAILS`` that are asked for.

    Numbers that are absent, not written as integers or out of range are null. The parse runs inside a
    generator (``explode``) so Catalyst keeps a single ``from_xml`` per line instead of copying it into
    pushed-down filters.
    """
    more = [(column, *DETAILS[column]) for column in details]
    marked = lines.select(
        "file", "line_no", "value", is_row_line(F.col("value")).alias("row_line")
    )
    attributes = (*POST_ATTRIBUTES, *(name for _, name, _ in more))
    parsed = marked.select(
        "file",
        "line_no",
        "value",
        "row_line",
        F.explode(F.array(parse_line(F.col("value"), attributes))).alias("_line"),
    )
    row = F.get("_line.row", 0)
    malformed = F.col("row_line") & ~is_single_element(F.col("value"), F.col("_line"))
    extra = [row[f"_{name}"] if kind == "string" else strict_integer(row[f"_{name}"], kind) for _, name, kind in more]
    return parsed.select(
        "file",
        "line_no",
        "value",
        "row_line",
        malformed.alias("malformed"),
        strict_integer(row["_Id"], "bigint").alias("post_id"),
        row["_PostTypeId"].alias("post_type"),
        row["_CreationDate"].alias("creation_date"),
        row["_Tags"].alias("tags"),
        *[value.alias(column) for value, (column, *_) in zip(extra, more, strict=True)],
    )


@dataclass(frozen=True)
class PostIngest:
    posts: DataFrame
    quarantine: DataFrame


def ingest_post_lines(lines: DataFrame) -> PostIngest:
    """Posts (file, line_no, post_id, creation_date, tags) and malformed row lines."""
    classified = classify_post_lines(lines)
    well_formed = classified.filter(F.col("row_line") & ~F.col("malformed"))
    return PostIngest(
        well_formed.select(*POST_COLUMNS),
        classified.filter("malformed").select("file", "line_no", "value"),
    )


def parse_posts(lines: DataFrame, with_type: bool = False) -> DataFrame:
    """Well-formed posts, one per row line, repeats included."""
    classified = classify_post_lines(lines)
    cols = list(POST_COLUMNS) + (["post_type"] if with_type else [])
    return classified.filter(F.col("row_line") & ~F.col("malformed")).select(*cols)


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """One (file, line_no, year, tag) row per tag of each dated, tagged post.

    The year is the first four characters of CreationDate; a post whose prefix
    is not an integer gives nothing. Repeated tags give repeated rows.
    """
    dated = posts.filter(F.col("creation_date").isNotNull() & F.col("tags").isNotNull()).select(
        "file", "line_no", year_prefix(F.col("creation_date")).alias("year"), "tags"
    )
    return dated.filter(F.col("year").isNotNull()).select(
        "file", "line_no", "year", F.explode(split_tags(F.col("tags"))).alias("tag")
    )


# Well-formed post rows in SQL over ``post_lines``. Without an XML parser the
# SQL recognises the shape the dump uses: a self-closing <row> element whose
# attributes are double-quoted and hold only the five named entities and
# character references. Attribute values are decoded the same way.
_ATTRIBUTE_VALUE = r"""([^"<&]|&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)*"""
_ROW_ELEMENT = r"""\s*<row(\s+[A-Za-z_:][A-Za-z0-9_:.-]*\s*=\s*"__VALUE__")*\s*/>\s*""".replace(
    "__VALUE__", _ATTRIBUTE_VALUE
)


def _attribute_sql(name: str) -> str:
    raw = f"""regexp_extract(value, '\\s{name}\\s*=\\s*"([^"]*)"', 1)"""
    decoded = (
        f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), "
        f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    )
    present = f"""regexp_matches(value, '\\s{name}\\s*=\\s*"')"""
    return f"CASE WHEN {present} THEN {decoded} END"


def integer_attribute_sql(name: str, type_name: str) -> str:
    """An attribute of a row line as an integer; null if absent, not an integer or out of range."""
    text = _attribute_sql(name)
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {type_name}) END"


POST_ROWS_SQL = f"""
SELECT file, line_no, value,
  regexp_matches(value, '^\\s*<row ') AS row_line,
  regexp_matches(value, '^\\s*<row ') AND NOT regexp_full_match(value, '{_ROW_ELEMENT}') AS malformed,
  CASE WHEN regexp_full_match({_attribute_sql('Id')}, '-?[0-9]+')
       THEN TRY_CAST({_attribute_sql('Id')} AS BIGINT) END AS post_id,
  {_attribute_sql('PostTypeId')} AS post_type,
  {_attribute_sql('CreationDate')} AS creation_date,
  {_attribute_sql('Tags')} AS tags
FROM post_lines
"""

# What ingest_posts returns.
POSTS_SQL = f"""
SELECT file, line_no, post_id, creation_date, tags
FROM ({POST_ROWS_SQL}) WHERE row_line AND NOT malformed
"""

# Tag occurrences (file, line_no, year, tag) of dated, tagged posts.
POST_TAGS_SQL = f"""
SELECT file, line_no, year, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag
FROM (
  SELECT file, line_no, tags,
    CASE WHEN regexp_full_match(substr(creation_date, 1, 4), '-?[0-9]+')
         THEN TRY_CAST(substr(creation_date, 1, 4) AS INTEGER) END AS year
  FROM ({POSTS_SQL})
  WHERE creation_date IS NOT NULL AND tags IS NOT NULL
)
WHERE year IS NOT NULL
"""
