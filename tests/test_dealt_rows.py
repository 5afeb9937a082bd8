"""Large tables are dealt to all shuffle partitions before their rows are combined or joined."""

import re

import pytest

from engagekit.operators import clean
from engagekit.operators.skew import HOT_ROWS_CONF
from engagekit.plans import content, prediction, reports
from engagekit.sources.dataset import SocialTables


@pytest.fixture
def tables(spark, sf0001):
    spark.conf.set(HOT_ROWS_CONF, "1000000000")
    yield SocialTables(spark, sf0001)
    spark.conf.unset(HOT_ROWS_CONF)


def dealt(df, key):
    """How often the plan deals rows by ``key`` to a fixed number of partitions."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"hashpartitioning\({key}#\d+L, 8\), REPARTITION_BY_NUM", plan))


def test_distinct_events(tables):
    assert dealt(clean.like_pairs(tables), "user_id") == 1
    assert dealt(clean.comment_rows(tables), "user_id") == 1
    assert dealt(clean.valid_follows(tables), "follower_id") == 1


def test_monthly_counts_of_photos(tables):
    assert dealt(content.tag_engagement_by_month(tables), "photo_id") == 1


def test_daily_counts_of_photos(tables):
    assert dealt(prediction._received(tables), "photo_id") == 1


def test_actions_of_users(tables, monkeypatch):
    monkeypatch.setattr(reports, "write_and_read", lambda df, *_: df)
    assert dealt(reports.weekly_kpi_report(tables), "user_id") == 3  # likes, comments, and all actions


def test_tags_of_liked_photos(tables):
    assert dealt(content.favourite_tags(tables), "user_id") == 2  # likes, and likes with tags
