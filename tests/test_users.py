"""How long users keep posting."""

from __future__ import annotations

from tests.helpers import assert_same_rows
from velotags.plans import users


def test_retention_matches_sql(spark, sf001):
    assert_same_rows(users.user_retention(spark, sf001), users.USER_RETENTION_SQL, sf001)


def test_retention_counts_quiet_months_and_skips_bad_dates(spark):
    posts = [
        (1, "2014-12-31T23:59:59.000"),
        (1, "2014-12-01"),
        (1, "2015-02-01"),
        (2, "2014-12-05"),
        (3, "2015-01-01"),
        (3, "2015-13-01"),
        (4, "2015"),
        (4, None),
        (None, "2016-01-01"),
    ]
    found = users.retention_of(spark.createDataFrame(posts, "owner_id LONG, creation_date STRING"))
    assert sorted(map(tuple, found.collect())) == [
        ("2014-12", 0, 2, 2),
        ("2014-12", 1, 2, 0),
        ("2014-12", 2, 2, 1),
        ("2015-01", 0, 1, 1),
        ("2015-01", 1, 1, 0),
    ]


def test_no_posts_give_no_cohorts(spark):
    assert users.retention_of(spark.createDataFrame([], "owner_id LONG, creation_date STRING")).collect() == []
