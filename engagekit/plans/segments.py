"""User segments and ambassador scores.

The as-written readings count over joins that multiply rows (a user's likes
times their comments, a photo's likes times its comments times its tags).
Those counts are computed in closed form from per-key counts: with ``l``
likes, ``c`` comments and ``t`` tags on a photo, a left join emits
``g(l) g(c) g(t)`` rows, where ``g(x) = greatest(x, 1)``; ``l g(c) g(t)`` of
them carry a like and ``c g(l) g(t)`` a comment. A photo with a million likes
and fifty thousand comments therefore costs one row, not 5 x 10^10. The products
are exact decimals: labels, rates and order hold beyond 64 bits, and only a
BIGINT column that cannot hold its value is an error.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions import at_least_one as g
from engagekit.functions import exact, ratio
from engagekit.operators.stats import photo_stats, user_stats
from engagekit.sources.dataset import SocialTables, dataset_job


@dataclass(frozen=True)
class SegmentThresholds:
    """Label cut-offs: influencers post more than ``creator_posts`` photos and
    receive more than ``creator_received``; lurkers post at most
    ``lurker_posts`` and give more than ``lurker_given``."""
    creator_posts: int = 4
    creator_received: int = 160
    lurker_posts: int = 1
    lurker_given: int = 450


def _date(value) -> dt.datetime:
    d = dt.date.fromisoformat(str(value)[:10]) if not isinstance(value, dt.date) else value
    return dt.datetime(d.year, d.month, d.day)


def _minus_months(d: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    import calendar
    day = min(d.day, calendar.monthrange(y, m + 1)[1])
    return dt.datetime(y, m + 1, day)


def _label(posts: Column, received: Column, given: Column, dormant: Column,
           th: SegmentThresholds) -> Column:
    return (F.when((posts > th.creator_posts) & (received > th.creator_received),
                   F.lit("Influencer/Creator"))
            .when((posts <= th.lurker_posts) & (given > th.lurker_given),
                  F.lit("Heavy Lurker/Socializer"))
            .when(dormant, F.lit("Dormant User"))
            .otherwise(F.lit("Casual/General User")))


def _received_multiplied(t: SocialTables) -> DataFrame:
    ps = photo_stats(t, ["likes", "comments"])
    l, c = exact("likes"), exact("comments")
    return ps.groupBy("user_id").agg(F.sum(l * g(c) + c * g(l)).alias("_recv"))


@dataset_job
def inactivity_segments(t: SocialTables, as_of="2025-01-01", days: int = 90) -> DataFrame:
    """Users per segment by time of last post: inactive creator, never posted, active.

    Posters whose photos all lack a time count as active, as in the legacy report.
    """
    cutoff = _date(as_of) - dt.timedelta(days=days)
    s = user_stats(t, ["posts", "last_post_at"])
    seg = (F.when((F.col("posts") > 0) & (F.col("last_post_at") < F.lit(cutoff)),
                  F.lit("Inactive Creator"))
           .when(F.col("posts") == 0, F.lit("Never Posted"))
           .otherwise(F.lit("Active User")))
    return (s.groupBy(seg.alias("User_Category"))
            .agg(F.count(F.lit(1)).alias("Total_Users_in_Segment")))


@dataset_job
def user_segments(t: SocialTables, as_of="2025-01-01",
                  thresholds: SegmentThresholds = SegmentThresholds(),
                  k: int | None = None) -> DataFrame:
    """As written: labels from join-multiplied engagement.

    received = sum over own photos of l g(c) + c g(l); given counts only for
    users who never posted: Lg g(Cg) + Cg g(Lg), else 0. The legacy report ends
    with an unordered LIMIT; by default every user is returned, and ``k``
    keeps the k lowest user ids, a repeatable stand-in for that limit.
    """
    s = user_stats(t, ["posts", "likes_given", "comments_given"], keep=["username", "created_at"])
    s = s.join(_received_multiplied(t), "user_id", "left")
    lg, cg, p = exact("likes_given"), exact("comments_given"), F.col("posts")
    given = F.when(p == 0, lg * g(cg) + cg * g(lg)).otherwise(F.lit(0))
    s = s.select("user_id", "username", "created_at", p.alias("posts_made"),
                 F.coalesce("_recv", F.lit(0)).alias("engagement_received"),
                 given.alias("engagement_given"))
    year_ago = _minus_months(_date(as_of), 12)
    dormant = ((F.col("posts_made") == 0) & (F.col("engagement_given") == 0)
               & (F.col("created_at") < F.lit(year_ago)))
    if k is not None:
        s = s.orderBy("user_id").limit(k)
    return s.select("username", "posts_made", F.col("engagement_received").cast("long").alias("engagement_received"),
                    F.col("engagement_given").cast("long").alias("engagement_given"),
                    _label(F.col("posts_made"), F.col("engagement_received"),
                           F.col("engagement_given"), F.coalesce(dormant, F.lit(False)),
                           thresholds).alias("user_segment"))


def _true_engagement(t: SocialTables, keep) -> DataFrame:
    s = user_stats(t, ["posts", "likes_given", "comments_given", "likes_received",
                       "comments_received"], keep=keep)
    return s.select("user_id", *keep, F.col("posts").alias("posts_made"),
                    (F.col("likes_received") + F.col("comments_received"))
                    .alias("engagement_received"),
                    (F.col("likes_given") + F.col("comments_given")).alias("engagement_given"))


@dataset_job
def user_segments_corrected(t: SocialTables, as_of="2025-01-01",
                            thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Labels from true engagement received and given, with the account-age rule."""
    s = _true_engagement(t, ["username", "created_at"])
    year_ago = _minus_months(_date(as_of), 12)
    dormant = ((F.col("posts_made") == 0) & (F.col("engagement_given") == 0)
               & (F.col("created_at") < F.lit(year_ago)))
    return s.select("user_id", "username", "posts_made", "engagement_received",
                    "engagement_given",
                    _label(F.col("posts_made"), F.col("engagement_received"),
                           F.col("engagement_given"), F.coalesce(dormant, F.lit(False)),
                           thresholds).alias("user_segment"))


@dataset_job
def user_segments_simple(t: SocialTables,
                         thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Labels from true engagement, with no account-age rule."""
    s = _true_engagement(t, ["username"])
    dormant = (F.col("posts_made") == 0) & (F.col("engagement_given") == 0)
    return s.select("username",
                    _label(F.col("posts_made"), F.col("engagement_received"),
                           F.col("engagement_given"), dormant, thresholds).alias("user_segment"))


_AMBASSADOR_COLS = ("username", "Content_Volume", "Engagement_Rate", "Participation_Score",
                    "Total_Followers", "Ambassador_Score")


def _ambassador_top(s: DataFrame, k: int | None) -> DataFrame:
    # 0.3 R + 0.2 G + 0.1 V evaluated as one exact integer over 10.
    s = s.withColumn("Ambassador_Score",
                     (F.lit(3) * F.col("_R") + F.lit(2) * F.col("Participation_Score")
                      + F.col("Content_Volume")).cast("double") / F.lit(10.0))
    s = s.withColumn("Engagement_Rate", ratio("_R", "Content_Volume"))
    out = s.orderBy(F.col("Ambassador_Score").desc(), F.col("user_id"))
    whole = ("Content_Volume", "Participation_Score")
    return (out if k is None else out.limit(k)).select(
        *[F.col(c).cast("long").alias(c) if c in whole else c for c in _AMBASSADOR_COLS])


@dataset_job
def ambassador_scores(t: SocialTables, k: int = 10) -> DataFrame:
    """As written: ambassador score from join-multiplied volume, engagement, participation.

    V = sum g(l) g(c) g(t); R = sum (l g(c) + c g(l)) g(t);
    G = Lg g(Cg) + Cg g(Lg); score = 0.3 R + 0.2 G + 0.1 V. Followers are shown.
    """
    ps = photo_stats(t, ["likes", "comments", "tags"])
    l, c, tg = exact("likes"), exact("comments"), exact("tags")
    per = ps.groupBy("user_id").agg(
        F.sum(g(l) * g(c) * g(tg)).alias("Content_Volume"),
        F.sum((l * g(c) + c * g(l)) * g(tg)).alias("_R"))
    s = user_stats(t, ["likes_given", "comments_given", "followers"], keep=["username"])
    lg, cg = exact("likes_given"), exact("comments_given")
    s = s.select("user_id", "username", (lg * g(cg) + cg * g(lg)).alias("Participation_Score"),
                 F.col("followers").alias("Total_Followers"))
    return _ambassador_top(per.join(s, "user_id"), k)


@dataset_job
def ambassador_scores_corrected(t: SocialTables, k: int = 10) -> DataFrame:
    """Ambassador score from true volume (posts), engagement received and given."""
    s = user_stats(t, ["posts", "likes_given", "comments_given", "likes_received",
                       "comments_received", "followers"], keep=["username"])
    s = s.filter(F.col("posts") > 0).select(
        "user_id", "username", F.col("posts").alias("Content_Volume"),
        (F.col("likes_received") + F.col("comments_received")).alias("_R"),
        (F.col("likes_given") + F.col("comments_given")).alias("Participation_Score"),
        F.col("followers").alias("Total_Followers"))
    return _ambassador_top(s, k)


@dataset_job
def ambassador_score_weighted(t: SocialTables, k: int = 10,
                              weights=(0.4, 0.3, 0.3)) -> DataFrame:
    """Ambassador score weighting engagement, participation and volume 40/30/30.

    Each true measure (engagement received, engagement given, posts) is
    divided by its maximum over creators, so the weights compare like with
    like; score = w_e E/max E + w_p G/max G + w_v V/max V, between 0 and 1.
    """
    s = user_stats(t, ["posts", "likes_given", "comments_given", "likes_received",
                       "comments_received"], keep=["username"])
    s = s.filter(F.col("posts") > 0).select(
        "user_id", "username", F.col("posts").alias("volume"),
        (F.col("likes_received") + F.col("comments_received")).alias("engagement"),
        (F.col("likes_given") + F.col("comments_given")).alias("participation"))
    top = s.agg(*[F.max(c).alias(c) for c in ("engagement", "participation", "volume")])
    we, wp, wv = weights

    def norm(name: str) -> Column:
        return F.coalesce(ratio(F.col(name), top.select(name).scalar()), F.lit(0.0))
    score = F.lit(we) * norm("engagement") + F.lit(wp) * norm("participation") \
        + F.lit(wv) * norm("volume")
    out = s.withColumn("ambassador_score", score).orderBy(
        F.col("ambassador_score").desc(), F.col("user_id"))
    return out if k is None else out.limit(k)
