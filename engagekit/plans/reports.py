"""Standing reports: weekly key figures, monthly creator dashboards, sign-up retention.

Events are counted per user or photo and period before they meet another table, so a viral photo or a
very active account is one row per period there. Each like and follow counts at its earliest time;
rows without a time count in no period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import ratio
from engagekit.operators import clean
from engagekit.operators.skew import deal
from engagekit.sources.dataset import SocialTables, dataset_job
from engagekit.sources.writer import write_and_read


def _actions(t: SocialTables) -> DataFrame:
    """(user_id, day, kind) for every timed post, like and comment."""
    def of(df: DataFrame, time: str, kind: str) -> DataFrame:
        return (df.filter(F.col(time).isNotNull())
                .select("user_id", F.to_date(time).alias("day"), F.lit(kind).alias("kind")))
    return (of(clean.valid_photos(t), "created_dat", "photo").unionByName(of(clean.valid_likes(t), "created_at", "like"))
            .unionByName(of(clean.valid_comments(t), "created_at", "comment")))


def _week(day: Column) -> Column:
    return F.trunc(day, "week")


@dataset_job
def weekly_kpi_report(t: SocialTables, silent_days: int = 90, out_path: str | None = None) -> DataFrame:
    """Write the weekly key figures: growth, content, engagement, active and reactivated users.

    A user is active in a week (from Monday on) they posted, liked or commented in, and reactivated if
    their last action before it lies more than ``silent_days`` before its start.
    """
    hot = {**t.hot_keys("likes", "user_id"), **t.hot_keys("comments", "user_id")}
    per_user = deal(_actions(t), "user_id", hot).groupBy("user_id", _week(F.col("day")).alias("week_start")).agg(
        F.count_if(F.col("kind") == "photo").alias("photos"), F.count_if(F.col("kind") == "like").alias("likes"),
        F.count_if(F.col("kind") == "comment").alias("comments"), F.max("day").alias("last_day"))
    earlier = F.lag("last_day").over(Window.partitionBy("user_id").orderBy("week_start"))  # a row per active week
    returned = F.col("earlier") < F.date_sub("week_start", silent_days)
    active = per_user.withColumn("earlier", earlier).groupBy("week_start").agg(
        *[F.sum(c).alias(c) for c in ("photos", "likes", "comments")],
        F.count(F.lit(1)).alias("active_users"), F.count_if(returned).alias("reactivated_users"))

    def started(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("created_at").isNotNull())
                .groupBy(_week(F.to_date("created_at")).alias("week_start")).agg(F.count(F.lit(1)).alias(name)))
    weeks = (active.join(started(t.users, "new_users"), "week_start", "full")
             .join(started(clean.valid_follows(t), "follows"), "week_start", "full").fillna(0))
    return write_and_read(weeks.select("week_start", "new_users", "photos", "likes", "comments", "follows",
                                 "active_users", "reactivated_users"), "weekly_kpi_report", out_path)


@dataset_job
def creator_monthly_report(t: SocialTables, out_path: str | None = None) -> DataFrame:
    """Write each creator's months: photos, engagement received, new followers and the best photo.

    The best photo received most likes plus comments in the month; ties go to the smaller id.
    """
    def monthly(df: DataFrame, time: str, *keys: Column | str) -> DataFrame:
        return df.filter(F.col(time).isNotNull()).groupBy(*keys, F.trunc(time, "month").alias("month"))

    counted = F.count(F.lit(1))
    events = (monthly(clean.like_pairs(t), "created_at", "photo_id").agg(counted.alias("likes"))
              .unionByName(monthly(clean.comment_rows(t), "created_at", "photo_id").agg(counted.alias("comments")),
                           allowMissingColumns=True)
              .groupBy("photo_id", "month").agg(F.coalesce(F.sum("likes"), F.lit(0)).alias("likes"),
                                                F.coalesce(F.sum("comments"), F.lit(0)).alias("comments")))
    place = F.struct((F.col("likes") + F.col("comments")).alias("events"), (-F.col("photo_id")).alias("least_id"))
    received = (events.join(clean.photo_owners(t), "photo_id")
                .select(F.col("owner_id").alias("user_id"), "month", "likes", "comments", place.alias("best")))
    posted = monthly(clean.valid_photos(t), "created_dat", "user_id").agg(counted.alias("photos"))
    creators = clean.valid_photos(t).select("user_id").distinct()
    followed = (monthly(clean.valid_follows(t), "created_at", F.col("followee_id").alias("user_id"))
                .agg(counted.alias("new_followers")).join(creators, "user_id", "left_semi"))
    rows = (received.unionByName(posted, allowMissingColumns=True)
            .unionByName(followed, allowMissingColumns=True).groupBy("user_id", "month"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("photos", "likes", "comments", "new_followers")]
    report = rows.agg(*sums, (-F.max("best")["least_id"]).alias("top_photo_id"))
    return write_and_read(report, "creator_monthly_report", out_path)


@dataset_job
def signup_retention(t: SocialTables) -> DataFrame:
    """Users of each sign-up month who are active in the months that follow, and their share of the cohort."""
    joined = t.users.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), F.trunc("created_at", "month").alias("cohort_month"))
    active = _actions(t).select("user_id", F.trunc("day", "month").alias("month")).distinct()
    since = F.months_between("month", "cohort_month").cast("int")  # both are first days
    kept = (active.join(joined, "user_id").select("cohort_month", since.alias("months_since"))
            .filter(F.col("months_since") >= 0)
            .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return kept.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "cohort_users", "active_users",
        ratio("active_users", "cohort_users").alias("retention"))
