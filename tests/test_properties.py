"""Laws the results obey whatever the data: totals balance, ranks agree, rewrites are stable."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from engagekit.operators.rank import rank_desc, top_share
from engagekit.operators.stats import photo_stats, user_stats
from engagekit.plans import activity, creators, maintenance, segments
from engagekit.sources.dataset import SocialTables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return SocialTables(spark, sf001)


def test_likes_given_equal_likes_received(t):
    s = user_stats(t, ["likes_given", "likes_received", "comments_given", "comments_received"])
    row = s.agg(*[F.sum(c).alias(c) for c in s.columns[1:]]).collect()[0]
    assert row.likes_given == row.likes_received
    assert row.comments_given == row.comments_received


def test_degrees_balance(t):
    s = activity.follower_counts(t).agg(F.sum("followers_count"), F.sum("followings_count"))
    a, b = s.collect()[0]
    assert a == b


def test_photo_stats_law(t):
    ps = photo_stats(t)
    assert ps.count() == ps.select("photo_id").distinct().count()
    valid_likes = t.likes.join(t.photos.select(F.col("id").alias("photo_id")), "photo_id",
                               "left_semi").select("user_id", "photo_id").distinct().count()
    assert ps.agg(F.sum("likes")).collect()[0][0] == valid_likes


def test_segments_cover_every_user(t):
    total = segments.inactivity_segments(t).agg(F.sum("Total_Users_in_Segment")).collect()[0][0]
    assert total == t.users.count()


def test_rank_matches_window_rank(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, 3, 0, 9, 5, 5, 0, 1, 12, 3])]
    df = spark.createDataFrame(rows, "id long, score long")
    ours = {r.id: r.rank for r in rank_desc(df, "score").collect()}
    ref = {r.id: r.rank for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("score").desc()))).collect()}
    assert ours == ref


def test_top_share_ignores_ties_at_the_cut(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10, 7, 7, 7, 1, 0, 0])],
                               "id long, v long")
    row = top_share(df, "v", 0.3).collect()[0]
    assert (row.rows, row.top_rows, row.top_sum, row.total) == (7, 3, 24, 32)


def test_rename_is_idempotent_and_keeps_rows(t):
    once = maintenance.rename_engagement_type(t)
    twice = maintenance.rename_values(once, "Engagement_Type", "Like", "Heart")
    assert once.count() == t.user_interactions.count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    kinds = {r[0] for r in once.select("Engagement_Type").distinct().collect()}
    assert not kinds & {"Like", "like", "LIKE", "Líke"}
    assert {" Like", "Like ", "Likes"} <= kinds


def test_dense_ids_are_one_to_n(t):
    out = maintenance.assign_dense_ids(t)
    n = t.comments.select("id").distinct().count()
    row = out.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id"), F.count("*")).collect()[0]
    assert tuple(row) == (1, n, n, n)


def test_repartitioning_changes_nothing(spark, sf001):
    base = SocialTables(spark, sf001)
    shuffled = SocialTables(spark, frames={
        name: base.table(name).repartition(13) for name in ("users", "photos", "likes", "comments")})
    a = sorted(map(tuple, creators.creator_overview_corrected(base, k=None).collect()))
    b = sorted(map(tuple, creators.creator_overview_corrected(shuffled, k=None).collect()))
    assert a == b


def test_approx_distinct_likers_within_five_percent(t):
    exact = {r.user_id: r.distinct_likers for r in user_stats(t, ["distinct_likers"]).collect()}
    approx = creators.approx_distinct_likers(t).collect()
    close = sum(1 for r in approx if abs(r.approx_likers - exact[r.user_id]) <= 0.05 * exact[r.user_id])
    assert len(approx) == sum(1 for v in exact.values() if v > 0)
    assert close >= 0.95 * len(approx)
