"""The shared count tables: one row per photo, per user and per used tag.

Counts are aggregated per key *before* any join (partial aggregation absorbs
popular keys map-side), then joined on unique keys. Each builder computes
only the measures asked for, so a question about follows never reads likes.

Per photo: ``likes`` (distinct likers, l), ``comments`` (comment ids, c),
``tags`` (distinct existing tags, t).

Per user: ``posts`` (P), ``last_post_at``, ``likes_given`` (Lg),
``comments_given`` (Cg), ``photos_commented`` (Cd), ``likes_received``
(sum of l), ``comments_received`` (sum of c), ``followers``, ``followings``,
``distinct_likers`` and ``distinct_tags``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators import clean
from engagekit.sources.dataset import SocialTables

PHOTO_MEASURES = ("likes", "comments", "tags")
USER_MEASURES = ("posts", "last_post_at", "likes_given", "comments_given", "photos_commented",
                 "likes_received", "comments_received", "followers", "followings",
                 "distinct_likers", "distinct_tags")


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def photo_stats(t: SocialTables, measures=PHOTO_MEASURES) -> DataFrame:
    """photo_id, user_id, created_dat and the requested per-photo counts (0 if none)."""
    measures = tuple(m for m in PHOTO_MEASURES if m in set(measures))

    def build() -> DataFrame:
        out = clean.valid_photos(t).select(F.col("id").alias("photo_id"), "user_id", "created_dat")
        parts = {
            "likes": lambda: _count_by(clean.like_pairs(t), "photo_id", "likes"),
            "comments": lambda: _count_by(clean.comment_rows(t), "photo_id", "comments"),
            "tags": lambda: _count_by(clean.tag_pairs(t), "photo_id", "tags"),
        }
        for m in measures:
            out = out.join(parts[m](), "photo_id", "left")
        return out.fillna(0, subset=list(measures))
    return t.derived(f"photo_stats:{measures}", build)


def user_stats(t: SocialTables, measures=USER_MEASURES, keep=()) -> DataFrame:
    """user_id, the ``keep`` columns of users and the requested measures.

    Measures are zero when there is nothing to count; ``last_post_at`` stays
    null for users without timed photos. One row per user.
    """
    want = set(measures)
    unknown = want - set(USER_MEASURES)
    if unknown:
        raise ValueError(f"unknown user measures {sorted(unknown)}")
    key = tuple(m for m in USER_MEASURES if m in want)
    keep = tuple(keep)

    def build() -> DataFrame:
        parts: list[DataFrame] = []
        if want & {"posts", "last_post_at"}:
            aggs = []
            if "posts" in want:
                aggs.append(F.count(F.lit(1)).alias("posts"))
            if "last_post_at" in want:
                aggs.append(F.max("created_dat").alias("last_post_at"))
            parts.append(clean.valid_photos(t).groupBy("user_id").agg(*aggs))
        if "likes_given" in want:
            parts.append(_count_by(clean.valid_likes(t), "user_id", "likes_given"))
        if want & {"comments_given", "photos_commented"}:
            aggs = []
            if "comments_given" in want:
                aggs.append(F.count(F.lit(1)).alias("comments_given"))
            if "photos_commented" in want:
                aggs.append(F.count_distinct("photo_id").alias("photos_commented"))
            parts.append(clean.valid_comments(t).groupBy("user_id").agg(*aggs))
        received = [m for m in ("likes_received", "comments_received") if m in want]
        if received:
            ps = photo_stats(t, [m.split("_")[0] for m in received])
            parts.append(ps.groupBy("user_id").agg(
                *[F.sum(m.split("_")[0]).alias(m) for m in received]))
        if "followers" in want:
            parts.append(_count_by(clean.valid_follows(t), "followee_id", "followers")
                         .withColumnRenamed("followee_id", "user_id"))
        if "followings" in want:
            parts.append(_count_by(clean.valid_follows(t), "follower_id", "followings")
                         .withColumnRenamed("follower_id", "user_id"))
        if "distinct_likers" in want:
            # (photo, liker) pairs are already distinct; (owner, liker) pairs are
            # not, so de-duplicate them before counting per owner.
            pairs = clean.likes_with_owner(t).select("owner_id", "user_id").distinct()
            parts.append(_count_by(pairs, "owner_id", "distinct_likers")
                         .withColumnRenamed("owner_id", "user_id"))
        if "distinct_tags" in want:
            owned = clean.tag_pairs(t).join(clean.photo_owners(t), "photo_id")
            pairs = owned.select(F.col("owner_id").alias("user_id"), "tag_id").distinct()
            parts.append(_count_by(pairs, "user_id", "distinct_tags"))
        base = t.users.select(F.col("id").alias("user_id"), *keep)
        out = reduce(lambda acc, p: acc.join(p, "user_id", "left"), parts, base)
        zeros = [m for m in key if m != "last_post_at"]
        return out.fillna(0, subset=zeros).select("user_id", *keep, *key)
    return t.derived(f"user_stats:{key}:{keep}", build)


def tag_stats(t: SocialTables, measures=("photos", "likes", "comments")) -> DataFrame:
    """tag_id, tag_name and, over the tag's existing photos, photos, likes and comments."""
    want = tuple(m for m in ("photos", "likes", "comments") if m in set(measures))
    photo_measures = [m for m in want if m != "photos"]

    def build() -> DataFrame:
        pairs = clean.tag_pairs(t)
        if photo_measures:
            ps = photo_stats(t, photo_measures).select("photo_id", *photo_measures)
            pairs = pairs.join(ps, "photo_id")
        aggs = [F.count(F.lit(1)).alias("photos")] + [F.sum(m).alias(m) for m in photo_measures]
        per_tag = pairs.groupBy("tag_id").agg(*aggs)
        names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
        return per_tag.join(names, "tag_id").select("tag_id", "tag_name", *want)
    return t.derived(f"tag_stats:{want}", build)
