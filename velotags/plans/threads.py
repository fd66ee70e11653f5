"""Questions with their answers, and reports on who answers what and how fast."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotags.functions.tags import split_tags, year_prefix
from velotags.functions.time import parse_local_milliseconds
from velotags.operators.dedup import latest_per_key
from velotags.operators.joins import semi_join
from velotags.operators.topk import top_k_per_group
from velotags.plans import inputs
from velotags.plans.loads import QUARANTINE, ROW, read_kind
from velotags.sources.languages import LANGUAGES_SQL
from velotags.sources.lines import POST_LINES, read_lines
from velotags.sources.posts import POST_ROWS_SQL, classify_post_lines, integer_attribute_sql
from velotags.sources.sinks import new_run_folder, store

QUESTION, ANSWER = "1", "2"

# ---------------------------------------------------------------- export

_WHOLE_POSTS = (
    "file STRING, line_no BIGINT, value STRING, post_id BIGINT, post_type STRING, creation_date STRING, "
    "tags STRING, parent_id BIGINT, owner_id BIGINT, score INT, title STRING, body STRING"
)
_ANSWER_FIELDS = ("answer_id", "creation_date", "owner_id", "score", "body")
ANSWERS_SCHEMA = "answer_id BIGINT, creation_date STRING, owner_id BIGINT, score INT, body STRING"
THREADS_SCHEMA = (
    "question_id BIGINT, creation_date STRING, owner_id BIGINT, score INT, title STRING, body STRING, "
    "tags ARRAY<STRING>, answers ARRAY<STRUCT<answer_id: BIGINT, creation_date: STRING, "
    "owner_id: BIGINT, score: INT, body: STRING>>"
)
THREAD, NO_QUESTION = "thread", "no_question"


def load_whole_posts(lines: DataFrame, out_dir: str) -> None:
    """Parse the dump once into ``out_dir``: whole posts, and malformed row lines as raw text."""
    details = ("parent_id", "owner_id", "score", "title", "body")
    classified = classify_post_lines(lines, details).filter("row_line")
    bad = F.col("malformed")
    fields = ("post_id", "post_type", "creation_date", "tags", *details)
    stored = classified.select(
        "file",
        "line_no",
        F.when(bad, F.col("value")).alias("value"),
        *[F.when(~bad, F.col(c)).alias(c) for c in fields],
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(ROW)).alias("kind"),
    )
    stored.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)


def without_old_versions(posts: DataFrame) -> DataFrame:
    """Posts with an id, only the last line (by file, then line_no) of each id.

    Few ids come twice, so their last lines make a small table to join with, and
    the bodies of posts aren't shuffled for this.
    """
    place = F.struct("file", "line_no")
    named = posts.filter(F.col("post_id").isNotNull())
    last = named.groupBy("post_id").agg(F.max(place).alias("_last"), F.count("*").alias("_n"))
    repeated = last.filter("_n > 1").select("post_id", "_last")
    joined = named.join(repeated, "post_id", "left")
    return joined.filter(F.col("_last").isNull() | (F.col("_last") == place)).drop("_last")


def read_whole_posts(spark: SparkSession, data_dir: str, posts_dir: str) -> DataFrame:
    """Parse the dump into ``posts_dir`` and return its posts, one row per post id."""
    load_whole_posts(read_lines(spark, data_dir, POST_LINES), posts_dir)
    return without_old_versions(read_kind(spark, posts_dir, _WHOLE_POSTS, ROW))


def nest_answers(posts: DataFrame) -> DataFrame:
    """One row per question id with ``question`` (null if there is no such question) and its sorted answers.

    Questions and answers meet in one shuffle by question id, without a join. A record
    holds all answers of its question, so the longest thread must fit into one task.
    """
    is_question = F.col("post_type") == QUESTION
    question = F.struct("creation_date", "owner_id", "score", "title", "body", "tags")
    # The order of fields is the order of answers: dated ones first, by date text, then by id.
    answer = F.struct(
        F.col("creation_date").isNull().alias("undated"),
        "creation_date",
        F.col("post_id").alias("answer_id"),
        "owner_id",
        "score",
        "body",
    )
    grouped = posts.groupBy(
        F.when(is_question, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id")
    ).agg(
        F.any_value(F.when(is_question, question), ignoreNulls=F.lit(True)).alias("question"),
        F.array_sort(F.collect_list(F.when(~is_question, answer))).alias("answers"),
    )
    fields = F.transform("answers", lambda a: F.struct(*[a[c].alias(c) for c in _ANSWER_FIELDS]))
    return grouped.withColumn("answers", fields)


def export_question_threads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one record per question with all its answers nested in it, and return them.

    ``out_dir`` gets ``posts`` (the parsed dump, with malformed row lines set aside),
    ``threads`` (records by kind) and ``answers_without_question``.
    """
    out = out_dir or new_run_folder(spark, "question_threads")
    posts = read_whole_posts(spark, data_dir, os.path.join(out, "posts"))
    posts = posts.filter(F.col("post_type").isin(QUESTION, ANSWER))
    # Answers that name no question would all meet under one key.
    nameless = (F.col("post_type") == ANSWER) & F.col("parent_id").isNull()
    nested = nest_answers(posts.filter(~nameless))
    tags = F.coalesce(split_tags(F.col("question.tags")), F.array().cast("array<string>"))
    kind = F.when(F.col("question").isNull(), F.lit(NO_QUESTION)).otherwise(F.lit(THREAD))
    threads = nested.select(
        "question_id",
        *[F.col(f"question.{c}").alias(c) for c in ("creation_date", "owner_id", "score", "title", "body")],
        tags.alias("tags"),
        "answers",
        kind.alias("kind"),
    )
    threads_dir = os.path.join(out, "threads")
    threads.write.mode("errorifexists").partitionBy("kind").parquet(threads_dir)

    unasked = read_kind(spark, threads_dir, THREADS_SCHEMA, NO_QUESTION)
    unasked = unasked.select(F.col("question_id").alias("parent_id"), F.inline("answers"))
    columns = [F.col("post_id").alias("answer_id") if c == "answer_id" else F.col(c) for c in _ANSWER_FIELDS]
    nameless_answers = posts.filter(nameless).select("parent_id", *columns)
    unasked.unionByName(nameless_answers).write.mode("errorifexists").parquet(
        os.path.join(out, "answers_without_question")
    )
    return read_threads(spark, out)


def read_threads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported questions, one per row, with their answers."""
    return read_kind(spark, os.path.join(out_dir, "threads"), THREADS_SCHEMA, THREAD)


def read_answers_without_question(spark: SparkSession, out_dir: str) -> DataFrame:
    """Answers whose parent_id is null or no question's."""
    schema = f"parent_id BIGINT, {ANSWERS_SCHEMA}"
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "answers_without_question"))


# ---------------------------------------------------------------- reports


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answers without their texts, one row per post id, written once and reread."""
    details = ("parent_id", "owner_id", "score")
    rows = classify_post_lines(read_lines(spark, data_dir, POST_LINES), details)
    rows = rows.filter(F.col("row_line") & ~F.col("malformed") & F.col("post_id").isNotNull())
    columns = ["post_id", "file", "line_no", "post_type", "creation_date", "tags", *details]
    latest = latest_per_key(rows.select(*columns), ["post_id"], ["file", "line_no"])
    kept = latest.filter(F.col("post_type").isin(QUESTION, ANSWER)).drop("file", "line_no")
    return store(kept, "current_posts")


def questions_of(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("post_type") == QUESTION)


def answers_of(posts: DataFrame) -> DataFrame:
    """Answers that name a question."""
    return posts.filter((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull())


def question_languages(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """(question_id, language): each language that a question is tagged with, once."""
    tags = F.explode(F.array_distinct(split_tags(F.col("tags")))).alias("language")
    tagged = questions_of(posts).select(F.col("post_id").alias("question_id"), tags)
    return semi_join(tagged, languages, "language", "language")


def answer_times_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and language: questions, those answered, and the median minutes to the first answer."""
    return answer_times_of(current_posts(spark, data_dir), inputs.languages(spark, data_dir))


def answer_times_of(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """The waiting times of ``posts``.

    Only posts with a real date and time count, and no answer dated before its question. The
    median is read off the number of questions per waiting time, so no group of questions is gathered.
    """
    asked = questions_of(posts).select(
        F.col("post_id").alias("question_id"), parse_local_milliseconds(F.col("creation_date")).alias("asked"), "creation_date"
    )
    asked = asked.filter(F.col("asked").isNotNull())
    year = year_prefix(F.col("creation_date")).alias("year")
    answered = answers_of(posts).select(
        F.col("parent_id").alias("question_id"), parse_local_milliseconds(F.col("creation_date")).alias("answered")
    )
    waits = answered.join(asked.select("question_id", "asked"), "question_id").filter("answered >= asked")
    minutes = F.floor(F.min(F.col("answered") - F.col("asked")) / 60_000).alias("minutes")
    first = waits.groupBy("question_id").agg(minutes)

    tagged = question_languages(posts, languages).join(asked.select("question_id", year), "question_id")
    counts = tagged.join(first, "question_id", "left").groupBy("year", "language", "minutes").agg(F.count("*").alias("n"))
    group = Window.partitionBy("year", "language")
    known = F.when(F.col("minutes").isNotNull(), F.col("n"))
    summed = counts.select(
        "year",
        "language",
        "minutes",
        "n",
        F.coalesce(F.sum(known).over(group), F.lit(0)).alias("answered"),
        F.sum(known).over(group.orderBy(F.col("minutes").asc_nulls_last())).alias("so_far"),
    )
    middle = F.min(F.when(2 * F.col("so_far") >= F.col("answered"), F.col("minutes")))
    return summed.groupBy("year", "language").agg(
        F.sum("n").alias("questions"), F.max("answered").alias("answered"), middle.alias("median_minutes")
    )


def posts_by_language(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """(post_type, owner_id, creation_date, score, language) of questions and their answers.

    An answer has the languages of its question.
    """
    tagged = question_languages(posts, languages)
    columns = ("post_type", "owner_id", "creation_date", "score")
    asked = questions_of(posts).select(F.col("post_id").alias("question_id"), *columns)
    answered = answers_of(posts).select(F.col("parent_id").alias("question_id"), *columns)
    return asked.unionByName(answered).join(tagged, "question_id").select(*columns, "language")


def language_switches_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by their main language in one year and in the year before."""
    return language_switches_of(current_posts(spark, data_dir), inputs.languages(spark, data_dir))


def language_switches_of(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """How many users moved between main languages, or stayed, from each year to the next.

    A user's main language has most of the year's posts; the first in code-point order wins a tie.
    """
    year = year_prefix(F.col("creation_date")).alias("year")
    dated = posts_by_language(posts, languages).select("owner_id", year, "language")
    dated = dated.filter(F.col("owner_id").isNotNull() & F.col("year").isNotNull())
    counts = dated.groupBy("owner_id", "year", "language").agg(F.count("*").alias("n"))
    best = F.min(F.struct(-F.col("n"), "language"))["language"]
    main = counts.groupBy("owner_id", "year").agg(best.alias("language"))

    def seen(year: Column, column: str) -> DataFrame:
        names = {c: F.lit(None).cast("string") for c in ("from_language", "to_language")}
        names[column] = F.col("language")
        return main.select("owner_id", year.alias("year"), *[v.alias(c) for c, v in names.items()])

    both = seen(F.col("year") + 1, "from_language").unionByName(seen(F.col("year"), "to_language"))
    moves = both.groupBy("owner_id", "year").agg(F.max("from_language").alias("from_language"), F.max("to_language").alias("to_language"))
    return moves.dropna().groupBy("year", "from_language", "to_language").agg(F.count("*").alias("users"))


def language_experts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users per language whose answers are rated highest together."""
    return language_experts_of(current_posts(spark, data_dir), inputs.languages(spark, data_dir), k)


def language_experts_of(posts: DataFrame, languages: DataFrame, k: int = 10) -> DataFrame:
    """Users by the summed scores of their answers in each language; the smaller id wins a tie."""
    answers = posts_by_language(posts, languages).filter((F.col("post_type") == ANSWER) & F.col("owner_id").isNotNull())
    rated = answers.groupBy("language", F.col("owner_id").alias("user_id")).agg(
        F.count("*").alias("answers"), F.sum(F.coalesce("score", F.lit(0)).cast("long")).alias("total_score")
    )
    order = [F.col("total_score").desc(), F.col("user_id").asc()]
    return top_k_per_group(rated, ["language"], order, k, "rank").select("language", "rank", "user_id", "answers", "total_score")


# ---------------------------------------------------------------- the same in SQL

# The last line of each post id, over the dump's post_lines.
CURRENT_POSTS_SQL = f"""
SELECT post_id, post_type, creation_date, tags, {integer_attribute_sql("ParentId", "BIGINT")} AS parent_id,
  {integer_attribute_sql("OwnerUserId", "BIGINT")} AS owner_id, {integer_attribute_sql("Score", "INTEGER")} AS score
FROM ({POST_ROWS_SQL})
WHERE row_line AND NOT malformed AND post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY file DESC, line_no DESC) = 1
"""

_TAGGED_SQL = f"""
posts AS ({CURRENT_POSTS_SQL}),
tagged AS (
  SELECT DISTINCT post_id AS question_id, creation_date, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS language
  FROM posts WHERE post_type = '1'
),
questions AS (SELECT * FROM tagged WHERE language IN ({LANGUAGES_SQL}))
"""

_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}'"

ANSWER_TIMES_BY_LANGUAGE_SQL = f"""
WITH {_TAGGED_SQL},
asked AS (
  SELECT *, try_cast(creation_date AS TIMESTAMP) AS at FROM questions WHERE regexp_full_match(creation_date, {_TIME})
),
first AS (
  SELECT a.question_id, a.language, year(a.at) AS year,
    min(CASE WHEN regexp_full_match(p.creation_date, {_TIME}) AND try_cast(p.creation_date AS TIMESTAMP) >= a.at
        THEN epoch_ms(try_cast(p.creation_date AS TIMESTAMP)) - epoch_ms(a.at) END) // 60000 AS minutes
  FROM asked a LEFT JOIN posts p ON p.post_type = '2' AND p.parent_id = a.question_id
  WHERE a.at IS NOT NULL GROUP BY ALL
)
SELECT year::INTEGER AS year, language, count(*) AS questions, count(minutes) AS answered,
  quantile_disc(minutes, 0.5)::BIGINT AS median_minutes
FROM first GROUP BY year, language
"""

_POSTS_BY_LANGUAGE_SQL = f"""
{_TAGGED_SQL},
written AS (
  SELECT p.post_type, p.owner_id, p.score, q.language,
    CASE WHEN regexp_full_match(substr(p.creation_date, 1, 4), '-?[0-9]+')
         THEN TRY_CAST(substr(p.creation_date, 1, 4) AS INTEGER) END AS year
  FROM posts p JOIN questions q ON q.question_id = CASE p.post_type WHEN '1' THEN p.post_id WHEN '2' THEN p.parent_id END
  WHERE p.owner_id IS NOT NULL
)
"""

LANGUAGE_SWITCHES_BY_YEAR_SQL = f"""
WITH {_POSTS_BY_LANGUAGE_SQL},
main AS (
  SELECT owner_id, year, language FROM written WHERE year IS NOT NULL GROUP BY owner_id, year, language
  QUALIFY row_number() OVER (PARTITION BY owner_id, year ORDER BY count(*) DESC, language) = 1
)
SELECT b.year, a.language AS from_language, b.language AS to_language, count(*) AS users
FROM main a JOIN main b ON a.owner_id = b.owner_id AND b.year = a.year + 1 GROUP BY ALL
"""

LANGUAGE_EXPERTS_SQL = f"""
WITH {_POSTS_BY_LANGUAGE_SQL}
SELECT language, row_number() OVER (PARTITION BY language ORDER BY total_score DESC, user_id)::INTEGER AS rank,
  user_id, answers, total_score
FROM (
  SELECT language, owner_id AS user_id, count(*) AS answers, sum(coalesce(score, 0))::BIGINT AS total_score
  FROM written WHERE post_type = '2' GROUP BY ALL
)
QUALIFY rank <= 10
"""
