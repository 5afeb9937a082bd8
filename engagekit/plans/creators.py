"""Creator leaderboards, influence measures and audience timing.

Leaderboards are top-k reports: ``orderBy(...).limit(k)`` runs as a
distributed top-k (each task keeps k rows), with the user id as the last
sort key so that ties resolve the same way every time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import at_least_one, exact, ratio
from engagekit.operators import clean
from engagekit.operators.rank import rank_desc, top_share
from engagekit.operators.stats import photo_stats, user_stats
from engagekit.sources.dataset import SocialTables, dataset_job


def _top(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    out = df.orderBy(*order, F.col("user_id"))
    return out if k is None else out.limit(k)


def _engaged_creators(t: SocialTables, likes_measure: str) -> DataFrame:
    s = user_stats(t, ["posts", likes_measure, "comments_received"], keep=["username"])
    s = s.filter(F.col("posts") > 0).select(
        "user_id", "username", F.col("posts").alias("total_posts"),
        F.col(likes_measure).alias("total_likes_received"),
        F.col("comments_received").alias("total_comments_received"))
    s = s.withColumn("total_engagement",
                     F.col("total_likes_received") + F.col("total_comments_received"))
    return s.withColumn("engagement_rate_per_post", ratio("total_engagement", "total_posts"))


_ENGAGED_COLS = ("username", "total_posts", "total_likes_received", "total_comments_received",
                 "total_engagement", "engagement_rate_per_post")


@dataset_job
def top_engaged_creators(t: SocialTables, k: int = 10) -> DataFrame:
    """The k creators with most engagement per post: distinct likers plus comments received."""
    s = _engaged_creators(t, "distinct_likers")
    return _top(s, k, F.col("engagement_rate_per_post").desc()).select(*_ENGAGED_COLS)


@dataset_job
def top_engaged_creators_brief(t: SocialTables, k: int = 10) -> DataFrame:
    """``top_engaged_creators`` without the total_engagement column."""
    s = _engaged_creators(t, "distinct_likers")
    return (_top(s, k, F.col("engagement_rate_per_post").desc())
            .select(*[c for c in _ENGAGED_COLS if c != "total_engagement"]))


@dataset_job
def top_engaged_creators_corrected(t: SocialTables, k: int = 10) -> DataFrame:
    """The k creators with most likes plus comments received per post."""
    s = _engaged_creators(t, "likes_received")
    return _top(s, k, F.col("engagement_rate_per_post").desc()).select(*_ENGAGED_COLS)


@dataset_job
def loyal_users(t: SocialTables, k: int = 10) -> DataFrame:
    """The k posting users with most likes given plus photos commented on."""
    s = user_stats(t, ["posts", "likes_given", "photos_commented", "followers", "distinct_tags"],
                   keep=["username"])
    s = s.filter(F.col("posts") > 0).select(
        "user_id", "username", F.col("likes_given").alias("total_likes"),
        F.col("photos_commented").alias("total_comments"),
        F.col("posts").alias("total_photos_posted"),
        F.col("followers").alias("total_followers"),
        F.col("distinct_tags").alias("unique_tags_used"),
        (F.col("likes_given") + F.col("photos_commented")).alias("total_engagement"))
    return _top(s, k, F.col("total_engagement").desc(), F.col("total_followers").desc(),
                F.col("total_photos_posted").desc())


def _influencers(t: SocialTables, likes: str, comments: str, k: int | None) -> DataFrame:
    s = user_stats(t, ["posts", likes, comments, "followers"], keep=["username"])
    s = s.filter((F.col("posts") > 0) & (F.col("followers") > 0)).select(
        "user_id", "username", F.col(likes).alias("total_likes"),
        F.col(comments).alias("total_comments"), F.col("posts").alias("total_photos_posted"),
        F.col("followers").alias("total_followers"),
        ratio(F.col(likes) + F.col(comments), F.col("posts")).alias("engagement_rate"))
    return _top(s, k, F.col("engagement_rate").desc(), F.col("total_followers").desc(),
                F.col("total_photos_posted").desc())


@dataset_job
def influencer_candidates(t: SocialTables, k: int = 10) -> DataFrame:
    """The k users with posts and followers giving most engagement per post (as written)."""
    return _influencers(t, "likes_given", "photos_commented", k)


@dataset_job
def influencer_candidates_corrected(t: SocialTables, k: int = 10) -> DataFrame:
    """The k users with posts and followers receiving most likes plus comments per post."""
    return _influencers(t, "likes_received", "comments_received", k)


@dataset_job
def influencers_by_likes(t: SocialTables, k: int = 10) -> DataFrame:
    """The k users with posts and followers giving most likes per post."""
    s = user_stats(t, ["posts", "likes_given", "followers"], keep=["username"])
    s = s.filter((F.col("posts") > 0) & (F.col("followers") > 0)).select(
        "user_id", "username", F.col("likes_given").alias("total_likes"),
        F.col("followers").alias("total_followers"),
        ratio("likes_given", "posts").alias("engagement_rate"))
    return (_top(s, k, F.col("engagement_rate").desc(), F.col("total_followers").desc())
            .select("username", "total_likes", "total_followers", "engagement_rate"))


@dataset_job
def creator_overview(t: SocialTables, k: int = 10) -> DataFrame:
    """As written: posts, likes and comments counted over the multiplying join.

    Joining a photo to its l likes and c comments emits g(l)*g(c) rows, of
    which l*g(c) carry a like and c*g(l) a comment; the sums are taken in
    that closed form instead of materialising the product. The order is that
    of the exact sums; one of the k rows that passes BIGINT is an error.
    """
    ps = photo_stats(t, ["likes", "comments"])
    l, c = exact("likes"), exact("comments")
    per = ps.groupBy("user_id").agg(
        F.sum(at_least_one(l) * at_least_one(c)).alias("total_posts_made"),
        F.sum(l * at_least_one(c)).alias("total_likes_received"),
        F.sum(c * at_least_one(l)).alias("total_comments_received"))
    names = t.users.select(F.col("id").alias("user_id"), "username")
    return (_top(per.join(names, "user_id"), k, F.col("total_posts_made").desc(),
                 F.col("total_likes_received").desc())
            .select("username", *[F.col(c).cast("long").alias(c) for c in (
                "total_posts_made", "total_likes_received", "total_comments_received")]))


@dataset_job
def creator_overview_corrected(t: SocialTables, k: int = 10) -> DataFrame:
    """The k creators with most posts, with true likes and comments received."""
    s = user_stats(t, ["posts", "likes_received", "comments_received"], keep=["username"])
    s = s.filter(F.col("posts") > 0).select(
        "user_id", "username", F.col("posts").alias("total_posts_made"),
        F.col("likes_received").alias("total_likes_received"),
        F.col("comments_received").alias("total_comments_received"))
    return (_top(s, k, F.col("total_posts_made").desc(), F.col("total_likes_received").desc())
            .drop("user_id"))


def _received(t: SocialTables) -> DataFrame:
    """Creators (P > 0) with received = sum of likes + comments on their photos."""
    s = user_stats(t, ["posts", "likes_received", "comments_received"], keep=["username"])
    return (s.filter(F.col("posts") > 0)
            .withColumn("received", F.col("likes_received") + F.col("comments_received")))


@dataset_job
def engagement_concentration(t: SocialTables, fraction: float = 0.2) -> DataFrame:
    """Share of all received engagement that goes to the top ``fraction`` of creators."""
    share = top_share(_received(t), "received", fraction)
    return share.select(F.col("rows").alias("creators"), F.col("top_rows").alias("top_creators"),
                        ratio("top_sum", "total").alias("top_share"))


RECOGNITION_TIERS = (("gold", 0.10), ("silver", 0.25), ("bronze", 0.50))


@dataset_job
def recognition_tiers(t: SocialTables, tiers=RECOGNITION_TIERS, base_tier="rising") -> DataFrame:
    """Creators in recognition tiers by the percentile of engagement received.

    A creator's position is the share of creators with strictly more
    engagement, ``(rank - 1) / creators``; ``gold`` is the top tenth,
    ``silver`` the top quarter, ``bronze`` the top half, the rest ``rising``.
    Ties share a tier.
    """
    r = rank_desc(_received(t), "received", "engagement_rank")
    creators = _received(t).agg(F.count(F.lit(1))).scalar()
    pos = (F.col("engagement_rank") - 1).cast("double") / creators.cast("double")
    tier = F.lit(base_tier)
    for name, cut in sorted(tiers, key=lambda x: -x[1]):
        tier = F.when(pos < F.lit(cut), F.lit(name)).otherwise(tier)
    return r.select("user_id", "username", "received", "engagement_rank",
                    pos.alias("percentile"), tier.alias("tier"))


@dataset_job
def approx_distinct_likers(t: SocialTables, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct likers of each creator's photos (HyperLogLog).

    One sketch per photo is built where the likes are (partially aggregated,
    so the viral photo is merged map-side), the sketches are joined to their
    photo's author on the unique photo id and unioned per author. No like
    row is joined to photos. lgConfigK=12 gives about 1.6% standard error.
    """
    sketches = (clean.like_pairs(t).groupBy("photo_id")
                .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_sk")))
    per_owner = (sketches.join(clean.photo_owners(t), "photo_id")
                 .groupBy("owner_id").agg(F.hll_union_agg("_sk").alias("_sk")))
    return per_owner.select(F.col("owner_id").alias("user_id"),
                            F.hll_sketch_estimate("_sk").cast("double").alias("approx_likers"))


def _timed_events_per_photo(t: SocialTables, bucket: Column, name: str) -> DataFrame:
    """(photo_id, name, likes, comments) for timed likes and comments, grouped by ``bucket``."""
    likes = (clean.like_pairs(t).filter(F.col("created_at").isNotNull())
             .groupBy("photo_id", bucket.alias(name)).agg(F.count(F.lit(1)).alias("likes")))
    comments = (clean.comment_rows(t).filter(F.col("created_at").isNotNull())
                .groupBy("photo_id", bucket.alias(name)).agg(F.count(F.lit(1)).alias("comments")))
    return (likes.join(comments, ["photo_id", name], "full")
            .fillna(0, subset=["likes", "comments"]))


@dataset_job
def best_posting_hour_per_creator(t: SocialTables) -> DataFrame:
    """For each creator, the hour of day when their audience likes and comments most.

    Events are counted per (photo, hour) before the join to authors, so the
    viral photo contributes at most 24 rows to that join. Ties go to the
    smallest hour.
    """
    per = _timed_events_per_photo(t, F.hour("created_at"), "hour")
    per_owner = (per.join(clean.photo_owners(t), "photo_id")
                 .groupBy("owner_id", "hour")
                 .agg(F.sum(F.col("likes") + F.col("comments")).alias("events")))
    best = per_owner.groupBy("owner_id").agg(
        F.min(F.struct((-F.col("events")).alias("neg"), F.col("hour"))).alias("_b"))
    return best.select(F.col("owner_id").alias("user_id"), F.col("_b.hour").alias("best_hour"),
                       (-F.col("_b.neg")).alias("events"))


@dataset_job
def decline_alerts(t: SocialTables, as_of="2025-01-01", days: int = 14,
                   drop: float = 0.2) -> DataFrame:
    """Creators whose received engagement fell by at least ``drop`` in the last
    ``days`` versus the ``days`` before.

    recent = events in [as_of - days, as_of), previous = events in
    [as_of - 2 days, as_of - days). Rows at or after ``as_of`` cannot be the
    earliest copy of a like inside the windows, so they are pruned at the scan.
    """
    end = dt.datetime.fromisoformat(str(as_of))
    mid, start = end - dt.timedelta(days=days), end - dt.timedelta(days=2 * days)
    ts = F.col("created_at")
    period = (F.when((ts >= F.lit(mid)) & (ts < F.lit(end)), F.lit("recent"))
              .when((ts >= F.lit(start)) & (ts < F.lit(mid)), F.lit("previous")))

    def counted(df: DataFrame) -> DataFrame:
        return (df.withColumn("_p", period).filter(F.col("_p").isNotNull())
                .groupBy("photo_id").agg(
                    F.count_if(F.col("_p") == "recent").alias("recent"),
                    F.count_if(F.col("_p") == "previous").alias("previous")))

    likes = counted(clean.like_pairs(t, before=end))
    comments = counted(clean.comment_rows(t, since=start, before=end))
    per_photo = likes.unionByName(comments)
    per_owner = (per_photo.join(clean.photo_owners(t), "photo_id")
                 .groupBy("owner_id").agg(F.sum("previous").alias("previous"),
                                          F.sum("recent").alias("recent")))
    keep_num, keep_den = _fraction(1.0 - drop)
    return (per_owner.filter((F.col("previous") > 0) &
                             (F.col("recent") * keep_den <= F.col("previous") * keep_num))
            .select(F.col("owner_id").alias("user_id"), "previous", "recent",
                    (ratio("recent", "previous") - F.lit(1.0)).alias("change")))


def _fraction(x: float) -> tuple[int, int]:
    """x as a small exact fraction (num, den), for integer comparisons."""
    from fractions import Fraction
    f = Fraction(str(x)).limit_denominator(10_000)
    return f.numerator, f.denominator


@dataset_job
def mutual_follow_engagement(t: SocialTables) -> DataFrame:
    """Likes per follow edge, for mutual versus one-way follows.

    Per edge (a, b): likes by a on photos authored by b. Likes are counted
    per (liker, author) first; edges and counts then meet on that unique pair.
    """
    edges = (clean.valid_follows(t).filter(F.col("follower_id") != F.col("followee_id"))
             .select("follower_id", "followee_id"))
    reverse = edges.select(F.col("followee_id").alias("follower_id"),
                           F.col("follower_id").alias("followee_id"),
                           F.lit(True).alias("_mutual"))
    likes = (clean.likes_with_owner(t)
             .groupBy(F.col("user_id").alias("follower_id"), F.col("owner_id").alias("followee_id"))
             .agg(F.count(F.lit(1)).alias("_likes")))
    e = (edges.join(reverse, ["follower_id", "followee_id"], "left")
         .join(likes, ["follower_id", "followee_id"], "left"))
    kind = F.when(F.col("_mutual"), F.lit("mutual")).otherwise(F.lit("one_way"))
    return (e.groupBy(kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.coalesce(F.sum("_likes"), F.lit(0)).alias("likes"))
            .withColumn("likes_per_edge", ratio("likes", "edges")))


@dataset_job
def engagement_by_hour(t: SocialTables) -> DataFrame:
    """Likes and comments by hour of day of the event, with each hour's share."""
    likes = (clean.valid_likes(t).filter(F.col("created_at").isNotNull())
             .groupBy(F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("likes")))
    comments = (clean.valid_comments(t).filter(F.col("created_at").isNotNull())
                .groupBy(F.hour("created_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("comments")))
    per = likes.join(comments, "hour", "full").fillna(0, subset=["likes", "comments"])
    # At most 24 rows: the total over them is a window on a tiny table.
    total = F.sum(F.col("likes") + F.col("comments")).over(Window.partitionBy())
    return per.withColumn("share", ratio(F.col("likes") + F.col("comments"), total))


@dataset_job
def engagement_spikes(t: SocialTables, trailing_days: int = 28, deviations: float = 4.0) -> DataFrame:
    """Days whose likes plus comments lie far above what the days before would explain.

    A day is held against the ``trailing_days`` calendar days before it, days
    without events included, once that many lie inside the data. It is
    reported when it exceeds their mean by more than ``deviations`` standard
    deviations, which are taken as at least those of random arrivals at that
    mean, so steady traffic gives nothing and a jump after silence is found.
    """
    def daily(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("day"))
                .agg(F.count(F.lit(1)).alias(name)))
    likes = daily(t.likes.groupBy("user_id", "photo_id").agg(F.min("created_at").alias("created_at")), "likes")
    comments = daily(t.comments.select("id", "created_at").distinct(), "comments")
    days = (likes.join(comments, "day", "full").fillna(0, subset=["likes", "comments"])
            .withColumn("events", F.col("likes") + F.col("comments")).withColumn("_d", F.unix_date("day")))
    # One row per day: these windows run on a small table.
    before = Window.orderBy("_d").rangeBetween(-trailing_days, -1)
    mean = F.coalesce(F.sum("events").over(before), F.lit(0)) / F.lit(float(trailing_days))
    square = F.coalesce(F.sum(F.col("events") * F.col("events")).over(before), F.lit(0)) / F.lit(float(trailing_days))
    days = days.select("day", "likes", "comments", "events", mean.alias("trailing_mean"), square.alias("_square"),
                       (F.col("_d") - F.min("_d").over(Window.partitionBy())).alias("_age"))
    spread = F.sqrt(F.greatest(F.col("_square") - F.col("trailing_mean") ** 2, F.col("trailing_mean"), F.lit(1.0)))
    return (days.withColumn("deviations", (F.col("events") - F.col("trailing_mean")) / spread)
            .filter((F.col("_age") >= trailing_days) & (F.col("deviations") > deviations))
            .select("day", "likes", "comments", "events", "trailing_mean", "deviations"))
