"""Tag reports over the post dump and the language dictionary.

Tag occurrences are (year, tag) rows: one per tag of every dated, tagged,
well-formed post line, repeats included. Tags match languages exactly and
case-sensitively (the dictionary is lower-cased, tags are not), and a language
listed twice counts once. Malformed rows are quarantined, never fatal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotags.functions.tags import split_tags, year_prefix
from velotags.operators.joins import bounded_broadcast, semi_join
from velotags.operators.sampling import head_of_blocks
from velotags.operators.sketches import frequent_values
from velotags.operators.topk import top_k_per_group
from velotags.plans import inputs
from velotags.plans.loads import load_post_lines, read_loaded_posts
from velotags.sources.languages import (
    LANGUAGE_ROWS_SQL,
    LANGUAGES_SQL,
    ingest_language_lines,
    language_set,
)
from velotags.sources.lines import LANGUAGE_LINES, POST_LINES, read_lines
from velotags.sources.posts import (
    POST_ROWS_SQL,
    POST_TAGS_SQL,
    POSTS_SQL,
    classify_post_lines,
    parse_posts,
    tag_occurrences,
)
from velotags.sources.sinks import new_run_folder

REPORT_YEARS = (2010, 2020)
REPORT_TOP = 10
SAMPLED_YEARS = (2008, 2019)
SAMPLED_TOP = 5
REPORT_SCHEMA = "Year INT, Language STRING, Count BIGINT"


def language_counts(occurrences: DataFrame, languages: DataFrame) -> DataFrame:
    """(year, language, count) for occurrences whose tag is a listed language.

    The dictionary is small and broadcast into a semi join, so the filter runs
    in the scan's stage before the (year, tag) count.
    """
    listed = semi_join(occurrences, languages, "tag", "language")
    return listed.groupBy("year", F.col("tag").alias("language")).agg(F.count("*").alias("count"))


def yearly_top(counts: DataFrame, years: tuple[int, int], k: int) -> DataFrame:
    """Top ``k`` languages per year within ``years``, in report order."""
    lo, hi = years
    in_range = counts.filter(F.col("year").between(lo, hi))
    best = top_k_per_group(in_range, ["year"], [F.col("count").desc(), "language"], k)
    report = best.select(
        F.col("year").alias("Year"), F.col("language").alias("Language"), F.col("count").alias("Count")
    )
    return in_report_order(report)


def in_report_order(report: DataFrame) -> DataFrame:
    """Year ascending, Count descending, Language ascending.

    A report holds at most k rows per year, so it is sorted in a single
    partition rather than through a sampled range shuffle.
    """
    return report.coalesce(1).sortWithinPartitions("Year", F.col("Count").desc(), "Language")


def top_languages_of(
    occurrences: DataFrame, languages: DataFrame, years=REPORT_YEARS, k: int = REPORT_TOP
) -> DataFrame:
    lo, hi = years
    ranged = occurrences.filter(F.col("year").between(lo, hi))
    return yearly_top(language_counts(ranged, languages), years, k)


def top_languages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report without writing it: top 10 languages per year, 2010-2020."""
    return top_languages_of(inputs.post_tags(spark, data_dir), inputs.languages(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most tagged languages of each year 2010-2020, in report order.

    The dump is parsed once into ``posts`` under ``out_dir``, which also keeps
    the malformed rows (``read_post_quarantine``); the table goes to ``report``
    beside it and is returned read back in report order.
    """
    out = out_dir or new_run_folder(spark, "top_languages")
    posts_dir, report_dir = os.path.join(out, "posts"), os.path.join(out, "report")
    load_post_lines(read_lines(spark, data_dir, POST_LINES), posts_dir)
    occurrences = tag_occurrences(read_loaded_posts(spark, posts_dir))
    report = top_languages_of(occurrences, inputs.languages(spark, data_dir))
    report.coalesce(1).write.mode("errorifexists").parquet(report_dir)
    return in_report_order(spark.read.schema(REPORT_SCHEMA).parquet(report_dir))


def show_report(report: DataFrame, years: tuple[int, int] = REPORT_YEARS, k: int = REPORT_TOP) -> None:
    """Print a yearly report as a table: at most years x k rows, untruncated."""
    lo, hi = years
    report.show((hi - lo + 1) * k, truncate=False)


def top_languages_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """A faster report: top 5 per year 2008-2019 over the first 1,000 of every 10,000 lines."""
    sample = head_of_blocks(read_lines(spark, data_dir, POST_LINES), 1000, 10_000)
    occ = tag_occurrences(parse_posts(sample))
    return top_languages_of(occ, inputs.languages(spark, data_dir), SAMPLED_YEARS, SAMPLED_TOP)


def post_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 lines of every block of 10,000 lines of each dump file."""
    return head_of_blocks(read_lines(spark, data_dir, POST_LINES), 1000, 10_000)


def language_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every listed language per year, all years, no cut."""
    return language_counts(inputs.post_tags(spark, data_dir), inputs.languages(spark, data_dir))


def top_languages_for_year(
    spark: SparkSession, data_dir: str, year: int | None = None, k: int = REPORT_TOP
) -> DataFrame:
    """The top ``k`` languages of one year, ranked 1..k.

    Without ``year``, the latest year that has any listed language.
    """
    counts = language_counts(inputs.post_tags(spark, data_dir), inputs.languages(spark, data_dir))
    if year is None:
        # The counts have one row per year and language, so one task can hold them.
        chosen = F.max("year").over(Window.partitionBy())
    else:
        chosen = F.lit(year)
    of_year = counts.withColumn("_chosen", chosen).filter("year = _chosen")
    w = Window.orderBy(F.col("count").desc(), "language")
    top = of_year.orderBy(F.col("count").desc(), "language").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "language", "count")


def language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of all tag occurrences of its year.

    Tags are counted per (year, tag) and listed ones marked; the year totals
    come from a window over these counts, so the dump is parsed once.
    """
    tag_counts = inputs.post_tags(spark, data_dir).groupBy("year", "tag").agg(F.count("*").alias("count"))
    listed = bounded_broadcast(inputs.languages(spark, data_dir).select("language"))
    marked = tag_counts.join(listed, F.col("tag") == F.col("language"), "left")
    total = F.sum("count").over(Window.partitionBy("year")).cast("bigint")
    return marked.withColumn("year_tags", total).filter("language IS NOT NULL").select(
        "year",
        "language",
        "count",
        "year_tags",
        (F.col("count").cast("double") / F.col("year_tags")).alias("share"),
    )


def language_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of its year's tags next to its share the year before.

    Shares come from :func:`language_share_by_year`; the previous share is
    null when the language had no occurrence the year before. Each language's
    window holds one row per year, so it stays small however many posts there
    are.
    """
    shares = language_share_by_year(spark, data_dir).select("year", "language", "share")
    w = Window.partitionBy("language").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_share = F.lag("share").over(w)
    out = shares.select(
        "year",
        "language",
        "share",
        F.when(prev_year == F.col("year") - 1, prev_share).alias("prev_share"),
    )
    return out.withColumn("change", F.col("share") - F.col("prev_share"))


def language_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each yearly top-ten language, its rank the year before and the move.

    Full per-year rankings cover listed languages only, so each year's window
    holds at most the dictionary's size.
    """
    counts = language_counts(inputs.post_tags(spark, data_dir), inputs.languages(spark, data_dir))
    w = Window.partitionBy("year").orderBy(F.col("count").desc(), "language")
    ranked = counts.withColumn("rank", F.row_number().over(w))
    lo, hi = REPORT_YEARS
    by_language = Window.partitionBy("language").orderBy("year")
    year_before = F.lag("year").over(by_language) == F.col("year") - 1
    followed = ranked.withColumn("prev_rank", F.when(year_before, F.lag("rank").over(by_language)))
    top = followed.filter(F.col("year").between(lo, hi) & (F.col("rank") <= REPORT_TOP))
    return top.select(
        F.col("year").alias("Year"),
        F.col("language").alias("Language"),
        F.col("rank").cast("int").alias("rank"),
        F.col("prev_rank").cast("int").alias("prev_rank"),
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"),
    )


def language_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year each listed language was used, with its total use."""
    counts = language_counts(inputs.post_tags(spark, data_dir), inputs.languages(spark, data_dir))
    return counts.groupBy("language").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("count").cast("bigint").alias("occurrences"),
    )


def report_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report as numbered text lines "year language count".

    The report has at most ten rows per year, so numbering it in one window is
    bounded by the number of years.
    """
    report = top_languages_report(spark, data_dir)
    w = Window.orderBy("Year", F.col("Count").desc(), "Language")
    return report.select(
        F.row_number().over(w).cast("int").alias("pos"),
        F.concat_ws(" ", F.col("Year").cast("string"), "Language", F.col("Count").cast("string")).alias(
            "line"
        ),
    ).orderBy("pos")


# ---------------------------------------------------------------- all tags


def tag_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tag per year, exact text."""
    return inputs.post_tags(spark, data_dir).groupBy("year", "tag").agg(F.count("*").alias("count"))


def unmatched_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that match no listed language, with their use and year span."""
    occ = inputs.post_tags(spark, data_dir)
    other = semi_join(occ, inputs.languages(spark, data_dir), "tag", "language", anti=True)
    return other.groupBy("tag").agg(
        F.count("*").alias("occurrences"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def tag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags the report misses only through letter case: their lower case is a language."""
    occ = inputs.post_tags(spark, data_dir)
    langs = inputs.languages(spark, data_dir)
    counts = occ.groupBy("tag").agg(F.count("*").alias("occurrences"))
    unlisted = semi_join(counts, langs, "tag", "language", anti=True)
    lowered = unlisted.withColumn("language", F.lower("tag"))
    return semi_join(lowered, langs, "language", "language").select("tag", "language", "occurrences")


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per year carrying each unordered pair of distinct tags.

    Pairs are formed inside each post's own (small) sorted tag set with array
    functions, then counted with partial aggregation.
    """
    posts = inputs.posts(spark, data_dir)
    dated = posts.filter(F.col("creation_date").isNotNull() & F.col("tags").isNotNull()).select(
        year_prefix(F.col("creation_date")).alias("year"),
        F.array_sort(F.array_distinct(split_tags(F.col("tags")))).alias("t"),
    )
    pairs = dated.filter(F.col("year").isNotNull() & (F.size("t") >= 2)).select(
        "year",
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda a, i: F.transform(
                        F.slice("t", i + 2, F.size("t")),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy("year", F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count("*").alias("posts")
    )


def tags_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts of each year carry 0, 1, 2, ... tags."""
    posts = inputs.posts(spark, data_dir)
    dated = posts.filter(F.col("creation_date").isNotNull() & F.col("tags").isNotNull()).select(
        year_prefix(F.col("creation_date")).alias("year"),
        F.size(split_tags(F.col("tags"))).cast("int").alias("n_tags"),
    )
    return dated.filter(F.col("year").isNotNull()).groupBy("year", "n_tags").agg(
        F.count("*").alias("posts")
    )


def approx_top_tags(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tags making up at least ``min_share`` of all tag occurrences, with their counts."""
    occ = inputs.post_tags(spark, data_dir)
    found = frequent_values(occ, "tag", min_share)
    return found.select("tag", F.col("count").alias("approx_count"))


def approx_distinct_tags_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and an estimate of distinct tags per year."""
    occ = inputs.post_tags(spark, data_dir)
    return occ.groupBy("year").agg(
        F.count("*").alias("occurrences"),
        F.approx_count_distinct("tag", 0.01).cast("bigint").alias("approx_distinct_tags"),
    )


# ---------------------------------------------------------------- posts


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids on two or more row lines, and whether all copies are identical.

    Copies are compared through a SHA-256 digest of the line computed where
    the line is read, so the shuffle carries 32 bytes per line instead of
    whole post bodies; equal digests stand for equal text.
    """
    rows = classify_post_lines(read_lines(spark, data_dir, POST_LINES)).filter(
        F.col("row_line") & ~F.col("malformed") & F.col("post_id").isNotNull()
    )
    digest = F.unhex(F.sha2(F.col("value"), 256))
    grouped = rows.select("post_id", digest.alias("_digest")).groupBy("post_id").agg(
        F.count("*").alias("copies"),
        (F.min("_digest") == F.max("_digest")).alias("identical"),
    )
    return grouped.filter(F.col("copies") >= 2)


def posts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, questions and answers per creation month (yyyy-MM)."""
    posts = inputs.posts(spark, data_dir, with_type=True).filter(F.col("creation_date").isNotNull())
    return posts.groupBy(F.substring("creation_date", 1, 7).alias("month")).agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("post_type") == "1").alias("questions"),
        F.count_if(F.col("post_type") == "2").alias("answers"),
    )


# ---------------------------------------------------------------- dictionary


def ingest_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept dictionary lines: (file, line_no, lower-cased language)."""
    return ingest_language_lines(read_lines(spark, data_dir, LANGUAGE_LINES))


def language_list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages listed on two or more kept lines once lower-cased."""
    rows = ingest_languages(spark, data_dir)
    grouped = rows.groupBy("language").agg(
        F.count("*").alias("entries"), F.min("line_no").alias("first_line_no")
    )
    return grouped.filter(F.col("entries") >= 2)


def languages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct language set later jobs match tags against."""
    return language_set(ingest_languages(spark, data_dir))



# ---------------------------------------------------------------- SQL statements
# Each states in SQL (over the line tables) what the job of the same name returns.

_PL = f"WITH post_tags AS ({POST_TAGS_SQL}), languages AS ({LANGUAGES_SQL})"
_COUNTS = """
  SELECT year, tag AS language, count(*) AS count FROM post_tags
  WHERE tag IN (SELECT language FROM languages) GROUP BY 1, 2
"""


def _top_sql(counts: str, lo: int, hi: int, k: int) -> str:
    return f"""
SELECT year AS "Year", language AS "Language", count AS "Count" FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, language) AS rn
  FROM ({counts}) WHERE year BETWEEN {lo} AND {hi}
) WHERE rn <= {k}
ORDER BY "Year", "Count" DESC, "Language"
"""


LANGUAGE_COUNTS_BY_YEAR_SQL = f"{_PL} {_COUNTS}"

TOP_LANGUAGES_SQL = f"{_PL} {_top_sql(_COUNTS, 2010, 2020, 10)}"

_SAMPLED_POST_TAGS = POST_TAGS_SQL.replace(
    "FROM post_lines", "FROM (SELECT * FROM post_lines WHERE line_no % 10000 < 1000)"
)
TOP_LANGUAGES_SAMPLED_SQL = (
    f"WITH post_tags AS ({_SAMPLED_POST_TAGS}), languages AS ({LANGUAGES_SQL}) "
    f"{_top_sql(_COUNTS, 2008, 2019, 5)}"
)

POST_HEAD_SAMPLE_SQL = "SELECT file, line_no, value FROM post_lines WHERE line_no % 10000 < 1000"

EXPORT_POST_TAGS_SQL = f"SELECT year, tag FROM ({POST_TAGS_SQL})"

TAG_COUNTS_BY_YEAR_SQL = f"SELECT year, tag, count(*) AS count FROM ({POST_TAGS_SQL}) GROUP BY 1, 2"

TOP_LANGUAGES_FOR_LATEST_YEAR_SQL = f"""{_PL}, counts AS ({_COUNTS})
SELECT CAST(row_number() OVER (ORDER BY count DESC, language) AS INTEGER) AS rank, language, count
FROM counts WHERE year = (SELECT max(year) FROM counts)
ORDER BY count DESC, language LIMIT 10
"""

LANGUAGE_SHARE_BY_YEAR_SQL = f"""{_PL}, counts AS ({_COUNTS}),
totals AS (SELECT year, count(*) AS year_tags FROM post_tags GROUP BY year)
SELECT c.year, c.language, c.count, t.year_tags, CAST(c.count AS DOUBLE) / t.year_tags AS share
FROM counts c JOIN totals t USING (year)
"""

LANGUAGE_RANK_CHANGES_SQL = f"""{_PL}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, language) AS rank
  FROM ({_COUNTS})
)
SELECT a.year AS "Year", a.language AS "Language", CAST(a.rank AS INTEGER) AS rank,
       CAST(b.rank AS INTEGER) AS prev_rank, CAST(b.rank - a.rank AS INTEGER) AS change
FROM ranked a LEFT JOIN ranked b ON b.year = a.year - 1 AND b.language = a.language
WHERE a.year BETWEEN 2010 AND 2020 AND a.rank <= 10
"""

LANGUAGE_FIRST_YEAR_SQL = f"""{_PL}
SELECT language, min(year) AS first_year, max(year) AS last_year, CAST(sum(count) AS BIGINT) AS occurrences
FROM ({_COUNTS}) GROUP BY language
"""

REPORT_TEXT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "Year", "Count" DESC, "Language") AS INTEGER) AS pos,
       CAST("Year" AS VARCHAR) || ' ' || "Language" || ' ' || CAST("Count" AS VARCHAR) AS line
FROM ({TOP_LANGUAGES_SQL})
"""

UNMATCHED_TAGS_SQL = f"""{_PL}
SELECT tag, count(*) AS occurrences, min(year) AS first_year, max(year) AS last_year
FROM post_tags WHERE tag NOT IN (SELECT language FROM languages) GROUP BY tag
"""

TAG_CASE_VARIANTS_SQL = f"""{_PL}
SELECT tag, lower(tag) AS language, count(*) AS occurrences
FROM post_tags
WHERE tag NOT IN (SELECT language FROM languages) AND lower(tag) IN (SELECT language FROM languages)
GROUP BY tag
"""

TAG_COOCCURRENCE_SQL = f"""
WITH tags AS (SELECT DISTINCT file, line_no, year, tag FROM ({POST_TAGS_SQL}))
SELECT a.year, a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.file = b.file AND a.line_no = b.line_no AND a.tag < b.tag
GROUP BY 1, 2, 3
"""

TAGS_PER_POST_SQL = f"""
SELECT year, CAST(len(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS INTEGER) AS n_tags, count(*) AS posts
FROM (
  SELECT tags,
    CASE WHEN regexp_full_match(substr(creation_date, 1, 4), '-?[0-9]+')
         THEN TRY_CAST(substr(creation_date, 1, 4) AS INTEGER) END AS year
  FROM ({POSTS_SQL}) WHERE creation_date IS NOT NULL AND tags IS NOT NULL
) WHERE year IS NOT NULL GROUP BY 1, 2
"""

APPROX_DISTINCT_TAGS_EXACT_SQL = f"""
SELECT year, count(*) AS occurrences, count(DISTINCT tag) AS approx_distinct_tags
FROM ({POST_TAGS_SQL}) GROUP BY year
"""

DUPLICATE_POSTS_SQL = f"""
SELECT post_id, count(*) AS copies, min(value) = max(value) AS identical
FROM ({POST_ROWS_SQL}) WHERE row_line AND NOT malformed AND post_id IS NOT NULL
GROUP BY post_id HAVING count(*) >= 2
"""

POSTS_BY_MONTH_SQL = f"""
SELECT substr(creation_date, 1, 7) AS month, count(*) AS posts,
       count(*) FILTER (WHERE post_type = '1') AS questions,
       count(*) FILTER (WHERE post_type = '2') AS answers
FROM ({POST_ROWS_SQL}) WHERE row_line AND NOT malformed AND creation_date IS NOT NULL
GROUP BY 1
"""

INGEST_LANGUAGES_SQL = LANGUAGE_ROWS_SQL

INGEST_POSTS_SQL = POSTS_SQL

LANGUAGE_LIST_DUPLICATES_SQL = f"""
SELECT language, count(*) AS entries, min(line_no) AS first_line_no
FROM ({LANGUAGE_ROWS_SQL}) GROUP BY language HAVING count(*) >= 2
"""

LANGUAGE_GROWTH_SQL = f"""
WITH shares AS (SELECT year, language, share FROM ({LANGUAGE_SHARE_BY_YEAR_SQL}))
SELECT a.year, a.language, a.share, b.share AS prev_share, a.share - b.share AS change
FROM shares a LEFT JOIN shares b ON b.language = a.language AND b.year = a.year - 1
"""
