"""The hot-key split gives exactly the plain join's rows, and hot keys get broadcast."""

import pytest
from pyspark.sql import functions as F

from engagekit.operators.skew import HOT_ROWS_CONF, MODE_CONF, find_hot_keys, split_join
from engagekit.plans import activity, content, creators
from engagekit.sources.dataset import SocialTables


@pytest.fixture
def low_threshold(spark):
    spark.conf.set(HOT_ROWS_CONF, "50")
    yield
    spark.conf.unset(HOT_ROWS_CONF)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("query", [activity.user_activity, activity.follower_counts,
                                   creators.top_engaged_creators, content.favourite_tags,
                                   creators.mutual_follow_engagement],
                         ids=lambda q: q.__name__)
def test_split_equals_plain_join(spark, sf0001, low_threshold, query):
    split = _rows(query(SocialTables(spark, sf0001)))
    spark.conf.set(MODE_CONF, "off")
    try:
        plain = _rows(query(SocialTables(spark, sf0001)))
    finally:
        spark.conf.unset(MODE_CONF)
    assert split == plain


def test_viral_photo_is_found_hot(spark, sf0001, low_threshold):
    likes = SocialTables(spark, sf0001).likes
    top = likes.groupBy("photo_id").count().orderBy(F.desc("count")).first()
    assert top.photo_id in find_hot_keys(likes, "photo_id")


def test_split_join_kinds(spark):
    big = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e"), (None, "f")],
                                "k long, v string")
    small = spark.createDataFrame([(1, "x"), (3, "z")], "k long, w string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert _rows(split_join(big, small, "k", how, hot=[1])) == _rows(big.join(small, "k", how))


def test_hot_keys_by_column_equal_one_column_at_a_time(spark, sf0001, low_threshold):
    from engagekit.operators.skew import find_hot_keys_by_column
    likes = SocialTables(spark, sf0001).likes
    together = find_hot_keys_by_column(likes, ["photo_id", "user_id"])
    assert together == {c: find_hot_keys(likes, c) for c in ("photo_id", "user_id")}
    assert together["photo_id"]


@pytest.mark.parametrize("query", [activity.user_activity, activity.follower_counts,
                                   creators.mutual_follow_engagement,
                                   activity.engagement_type_mix],
                         ids=lambda q: q.__name__)
def test_split_on_active_accounts_equals_plain_join(spark, sf0001, query):
    spark.conf.set(HOT_ROWS_CONF, "10")
    try:
        t = SocialTables(spark, sf0001)
        assert t.hot_keys("likes", "user_id") and t.hot_keys("follows", "follower_id")
        split = _rows(query(t))
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
    spark.conf.set(MODE_CONF, "off")
    try:
        plain = _rows(query(SocialTables(spark, sf0001)))
    finally:
        spark.conf.unset(MODE_CONF)
    assert split == plain
