"""How long users keep posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotags.plans.threads import CURRENT_POSTS_SQL, current_posts
from velotags.sources.sinks import store

_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])"


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first posted in a month still post in each later month."""
    return retention_of(current_posts(spark, data_dir))


def retention_of(posts: DataFrame) -> DataFrame:
    """Active users by month of their first post and months since then, quiet months included.

    Posts without an owner or a month don't count. A user's months make one short set, so a user who posts
    a lot is no larger than others.
    """
    date = F.col("creation_date")
    number = F.substring(date, 1, 4).cast("int") * 12 + F.substring(date, 6, 2).cast("int") - 1
    dated = posts.filter(F.col("owner_id").isNotNull() & date.rlike(_MONTH)).select("owner_id", number.alias("month"))
    users = dated.groupBy("owner_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = users.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("users"))
    active = store(active, "active_users")

    last = active.agg(F.max("month")).first()[0] or 0
    cohorts = active.filter("first = month").select("first", F.col("users").alias("cohort_users"))
    grid = cohorts.select("*", F.explode(F.sequence("first", F.lit(last))).alias("month"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return grid.join(active, ["first", "month"], "left").select(
        cohort.alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_later"),
        "cohort_users",
        F.coalesce("users", F.lit(0)).alias("active_users"),
    )


# The same in SQL, over the dump's post_lines.
USER_RETENTION_SQL = f"""
WITH posts AS (
  SELECT DISTINCT owner_id, substr(creation_date, 1, 4)::INTEGER * 12 + substr(creation_date, 6, 2)::INTEGER - 1 AS month
  FROM ({CURRENT_POSTS_SQL})
  WHERE post_type IN ('1', '2') AND owner_id IS NOT NULL AND regexp_matches(creation_date, '^[0-9]{{4}}-(0[1-9]|1[0-2])')
),
users AS (SELECT owner_id, min(month) AS first FROM posts GROUP BY owner_id),
cohorts AS (SELECT first, count(*) AS cohort_users FROM users GROUP BY first),
grid AS (SELECT *, unnest(range(0, (SELECT max(month) FROM posts) - first + 1)) AS later FROM cohorts)
SELECT printf('%04d-%02d', g.first // 12, g.first % 12 + 1) AS cohort, later::INTEGER AS months_later, cohort_users,
  count(p.owner_id) AS active_users
FROM grid g JOIN users u ON u.first = g.first LEFT JOIN posts p ON p.owner_id = u.owner_id AND p.month = g.first + later
GROUP BY g.first, later, cohort_users
"""
