"""User activity, follow graph and engagement ranks.

As-written readings reproduce the service's legacy SQL reports, including their slips (the
month filter that keeps every timed row, the tag-id join); ``*_corrected``
functions answer the question the SQL meant to ask.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import fold_key, ratio
from engagekit.operators import clean
from engagekit.operators.rank import rank_desc
from engagekit.operators.skew import split_join
from engagekit.operators.stats import photo_stats, user_stats
from engagekit.sources.dataset import SocialTables, dataset_job


@dataset_job
def duplicate_usernames(t: SocialTables) -> DataFrame:
    """Usernames held by more than one account, ignoring case and accents.

    Spaces are significant. ``username`` is the group's smallest spelling by
    code point and ``n`` the number of accounts holding it.
    """
    return (t.users.groupBy(fold_key("username").alias("_key"))
            .agg(F.min("username").alias("username"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select("username", "n"))


@dataset_job
def user_activity(t: SocialTables) -> DataFrame:
    """Posts, likes given and comments written by every user, zeros included."""
    s = user_stats(t, ["posts", "likes_given", "comments_given"], keep=["username"])
    return s.select("user_id", "username", F.col("posts").alias("num_posts"),
                    F.col("likes_given").alias("num_likes"),
                    F.col("comments_given").alias("num_comments"))


@dataset_job
def follower_counts(t: SocialTables) -> DataFrame:
    """In-degree (followers) and out-degree (followings) of every user."""
    s = user_stats(t, ["followers", "followings"], keep=["username"])
    return s.select(F.col("user_id").alias("id"), "username",
                    F.col("followers").alias("followers_count"),
                    F.col("followings").alias("followings_count"))


def _rate_per_post(engagement, posts):
    return F.when(posts == 0, F.lit(0.0)).otherwise(ratio(engagement, posts))


@dataset_job
def avg_engagement_per_post(t: SocialTables) -> DataFrame:
    """(likes given + comments written) / photos posted; 0 for non-posters.

    As written, engagement *given* is divided by posts *made*.
    """
    s = user_stats(t, ["posts", "likes_given", "comments_given"], keep=["username"])
    return s.select("user_id", "username", F.col("posts").alias("num_posts"),
                    F.col("likes_given").alias("num_likes"),
                    F.col("comments_given").alias("num_comments"),
                    _rate_per_post(F.col("likes_given") + F.col("comments_given"),
                                   F.col("posts")).alias("avg_engagement_rate"))


@dataset_job
def avg_engagement_per_post_corrected(t: SocialTables) -> DataFrame:
    """(likes + comments received on own photos) / photos posted; 0 for non-posters."""
    s = user_stats(t, ["posts", "likes_received", "comments_received"], keep=["username"])
    return s.select("user_id", "username", F.col("posts").alias("num_posts"),
                    F.col("likes_received").alias("num_likes"),
                    F.col("comments_received").alias("num_comments"),
                    _rate_per_post(F.col("likes_received") + F.col("comments_received"),
                                   F.col("posts")).alias("avg_engagement_rate"))


@dataset_job
def users_never_liked(t: SocialTables) -> DataFrame:
    """Users with no like of an existing photo."""
    # One row per liker, partially aggregated before the anti-join's shuffle.
    likers = clean.valid_likes(t).select("user_id").distinct()
    return (t.users.select("id", "username")
            .join(likers, F.col("id") == F.col("user_id"), "left_anti"))


@dataset_job
def user_totals(t: SocialTables) -> DataFrame:
    """Likes given, comments written and, as written, uses of the tag whose id is the user's id."""
    s = user_stats(t, ["likes_given", "comments_given"], keep=["username"])
    uses = (clean.tag_pairs(t).groupBy("tag_id").agg(F.count(F.lit(1)).alias("total_photo_tags"))
            .withColumnRenamed("tag_id", "user_id"))
    return (s.join(uses, "user_id", "left")
            .select(F.col("user_id").alias("id"), "username",
                    F.col("likes_given").alias("total_likes"),
                    F.col("comments_given").alias("total_comments"),
                    F.coalesce("total_photo_tags", F.lit(0)).alias("total_photo_tags")))


@dataset_job
def user_totals_corrected(t: SocialTables) -> DataFrame:
    """Likes given, comments written and tags placed on the user's own photos."""
    s = user_stats(t, ["likes_given", "comments_given"], keep=["username"])
    tags = (photo_stats(t, ["tags"]).groupBy("user_id")
            .agg(F.sum("tags").alias("total_photo_tags")))
    return (s.join(tags, "user_id", "left")
            .select(F.col("user_id").alias("id"), "username",
                    F.col("likes_given").alias("total_likes"),
                    F.col("comments_given").alias("total_comments"),
                    F.coalesce("total_photo_tags", F.lit(0)).alias("total_photo_tags")))


def _to_ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _given_counts(t: SocialTables, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Per user: timed likes and comments with lo <= time < hi (bounds optional)."""
    def window(df):
        df = df.filter(F.col("created_at").isNotNull())
        if lo is not None:
            df = df.filter(F.col("created_at") >= F.lit(lo))
        if hi is not None:
            df = df.filter(F.col("created_at") < F.lit(hi))
        return df
    likes = (window(clean.valid_likes(t, before=hi)).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("total_likes")))
    comments = (window(clean.valid_comments(t, since=lo, before=hi)).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_comments")))
    users = t.users.select(F.col("id").alias("user_id"), "username")
    out = (users.join(likes, "user_id", "left").join(comments, "user_id", "left")
           .fillna(0, subset=["total_likes", "total_comments"]))
    return out.withColumn("total_engagement", F.col("total_likes") + F.col("total_comments"))


@dataset_job
def engagement_rank(t: SocialTables) -> DataFrame:
    """All users ranked by likes plus comments given.

    As written the month filter is ``date >= start OR date <= end``, which
    keeps every row with a time, so only untimed rows drop out.
    """
    out = _given_counts(t, None, None)
    return rank_desc(out, "total_engagement", "engagement_rank").select(
        "user_id", "username", "total_likes", "total_comments", "total_engagement",
        "engagement_rank")


def _month_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    lo = _to_ts(start)
    hi = _to_ts(end) + dt.timedelta(days=1)
    return lo, dt.datetime(hi.year, hi.month, hi.day)


@dataset_job
def engagement_rank_corrected(t: SocialTables, start="2024-07-01", end="2024-07-31") -> DataFrame:
    """All users ranked by likes plus comments given with calendar date in [start, end]."""
    lo, hi = _month_bounds(start, end)
    out = _given_counts(t, lo, hi)
    return rank_desc(out, "total_engagement", "engagement_rank").select(
        "user_id", "username", "total_likes", "total_comments", "total_engagement",
        "engagement_rank")


@dataset_job
def monthly_engagement_rank(t: SocialTables, start="2024-07-01", end="2024-07-31") -> DataFrame:
    """All users ranked by engagement given within an inclusive date range."""
    lo, hi = _month_bounds(start, end)
    out = _given_counts(t, lo, hi)
    return rank_desc(out, "total_engagement", "engagement_rank").select(
        "user_id", "username", "total_engagement", "engagement_rank")


@dataset_job
def follow_backs(t: SocialTables) -> DataFrame:
    """Edges created strictly later than their reverse edge.

    Equal or null times and self-follows give nothing. The self-join is on
    the (follower, followee) pair, which is unique, so no key is hot.
    """
    f = clean.valid_follows(t).filter(F.col("created_at").isNotNull())
    rev = f.select(F.col("followee_id").alias("follower_id"),
                   F.col("follower_id").alias("followee_id"),
                   F.col("created_at").alias("_rev_at"))
    return (f.join(rev, ["follower_id", "followee_id"])
            .filter(F.col("created_at") > F.col("_rev_at"))
            .select("follower_id", "followee_id"))


FOLLOWER_TIERS = (("mega", 100_000), ("macro", 10_000), ("micro", 1_000))


@dataset_job
def follower_tiers(t: SocialTables, cutoffs=FOLLOWER_TIERS, base_tier="nano") -> DataFrame:
    """Users per follower tier, with the follower range inside each tier."""
    s = user_stats(t, ["followers"])
    tier = F.lit(base_tier)
    for name, floor in sorted(cutoffs, key=lambda c: c[1]):
        tier = F.when(F.col("followers") >= floor, F.lit(name)).otherwise(tier)
    return (s.withColumn("tier", tier).groupBy("tier")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.min("followers").alias("min_followers"),
                 F.max("followers").alias("max_followers")))


@dataset_job
def engagement_type_mix(t: SocialTables) -> DataFrame:
    """Events, distinct users and distinct photos per engagement type of the interaction log.

    Spellings of one type (``Like``, ``like``, ``Líke``) are compared as the
    service compares them: case and accents ignored, spaces kept. A type is
    shown by its most frequent spelling, ties to the least by code point.
    The log has no key, so every row counts as an event; rows naming a
    missing user or photo are ignored, with the hot-key split on both
    references. Counts are partially aggregated per spelling, so the
    result's few rows never gather the log in one task.
    """
    log = t.user_interactions
    valid = split_join(
        split_join(log, clean.user_keys(t), "user_id", "left_semi",
                   t.hot_keys("user_interactions", "user_id")),
        clean.photo_keys(t), "photo_id", "left_semi",
        t.hot_keys("user_interactions", "photo_id"))
    key = fold_key("Engagement_Type")
    spellings = (valid.groupBy(key.alias("_key"), F.col("Engagement_Type"))
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("_key")
                 .agg(F.min(F.struct((-F.col("_n")).alias("neg"),
                                     F.col("Engagement_Type").alias("spelling"))).alias("_s")))
    counts = (valid.groupBy(key.alias("_key"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct("user_id").alias("users"),
                   F.count_distinct("photo_id").alias("photos")))
    return (counts.join(spellings, "_key")
            .select(F.col("_s.spelling").alias("engagement_type"), "events", "users", "photos"))
