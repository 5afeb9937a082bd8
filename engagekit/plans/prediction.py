"""What a photo will get: likes and comments predicted from what is known on the day it is posted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators import clean
from engagekit.operators.skew import deal
from engagekit.sources.dataset import SocialTables, dataset_job
from engagekit.sources.writer import write_and_read

#: Photos an author or tag is given on top of their own, each with the average engagement.
PRIOR_PHOTOS = 5.0
KINDS = ("likes", "comments")


def _posts(t: SocialTables) -> DataFrame:
    """Photos with a time: ``(photo_id, user_id, posted_at, day)``."""
    return (clean.valid_photos(t).filter(F.col("created_dat").isNotNull())
            .select(F.col("id").alias("photo_id"), "user_id", F.col("created_dat").alias("posted_at"),
                    F.to_date("created_dat").alias("day")))


def _received(t: SocialTables) -> DataFrame:
    """``(photo_id, day, likes, comments)`` of every day on which a photo got any; a viral photo is a row a day."""
    timed = [clean.like_pairs(t).select("photo_id", "created_at", F.lit(1).alias("likes"), F.lit(0).alias("comments")),
             clean.comment_rows(t).select("photo_id", "created_at", F.lit(0).alias("likes"), F.lit(1).alias("comments"))]
    daily = (timed[0].unionByName(timed[1]).filter(F.col("created_at").isNotNull())
             .groupBy("photo_id", F.to_date("created_at").alias("day")).agg(*[F.sum(kind).alias(kind) for kind in KINDS]))
    return deal(daily, "photo_id", {})


def _before_each_day(daily: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Per ``key`` and day the sums of ``measures`` over all earlier days; a key has at most a row a day."""
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    summed = daily.groupBy(key, "day").agg(*[F.sum(name).alias(name) for name in measures])
    return summed.select(key, "day", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in measures])


def known_when_posted(t: SocialTables) -> DataFrame:
    """Every timed photo with what was known before its day.

    ``posts``, ``likes``, ``comments`` and ``followers`` are its author's until then, ``account_days`` the
    account's age. ``tags`` counts the photo's tags; ``tag_posts``, ``tag_likes`` and ``tag_comments`` sum up the earlier
    photos of these tags. Nothing that happened on the day itself or later enters.
    """
    posts, received = _posts(t), _received(t)
    got = received.join(posts.select("photo_id", "user_id"), "photo_id")
    none = {name: F.lit(0) for name in ("posts", "followers", *KINDS)}
    history = (got.select("user_id", "day", *KINDS).withColumns({"posts": F.lit(0), "followers": F.lit(0)})
               .unionByName(posts.select("user_id", "day").withColumns({**none, "posts": F.lit(1)}))
               .unionByName(clean.valid_follows(t).filter(F.col("created_at").isNotNull())
                            .select(F.col("followee_id").alias("user_id"), F.to_date("created_at").alias("day"))
                            .withColumns({**none, "followers": F.lit(1)})))
    authors = _before_each_day(history, "user_id", ["posts", "followers", *KINDS])

    pairs = clean.tag_pairs(t)
    tagged = (received.join(pairs, "photo_id").select("tag_id", "day", *KINDS).withColumn("posts", F.lit(0))
              .unionByName(posts.join(pairs, "photo_id").select("tag_id", "day").withColumns(
                  {name: F.lit(int(name == "posts")) for name in ("posts", *KINDS)})))
    tags = _before_each_day(tagged, "tag_id", ["posts", *KINDS])
    of_tags = (posts.select("photo_id", "day").join(pairs, "photo_id").join(tags, ["tag_id", "day"]).groupBy("photo_id")
               .agg(F.count(F.lit(1)).alias("tags"), *[F.sum(name).alias(f"tag_{name}") for name in ("posts", *KINDS)]))
    joined = t.users.select(F.col("id").alias("user_id"), F.to_date("created_at").alias("joined"))
    age = F.greatest(F.coalesce(F.datediff("day", "joined"), F.lit(0)), F.lit(0))
    return (posts.join(authors, ["user_id", "day"]).join(joined, "user_id").withColumn("account_days", age).drop("joined")
            .join(of_tags, "photo_id", "left").fillna(0, ["tags", "tag_posts", "tag_likes", "tag_comments"]))


def outcomes(t: SocialTables, days: int) -> DataFrame:
    """``(photo_id, got_likes, got_comments)`` in the ``days`` days from the day of posting on."""
    age = F.datediff("day", "posted")
    posted = _posts(t).select("photo_id", F.col("day").alias("posted"))
    return (_received(t).join(posted, "photo_id").filter((age >= 0) & (age < days)).groupBy("photo_id")
            .agg(*[F.sum(kind).alias(f"got_{kind}") for kind in KINDS]))


def _features(average: dict[str, float]) -> Column:
    """One vector of what is known; authors and tags with few photos are taken for near average."""
    from pyspark.ml.functions import array_to_vector
    per_photo = [F.log((F.col(f"{of}{kind}") + average[kind] * PRIOR_PHOTOS + 0.1) / (F.col(f"{of}posts") + PRIOR_PHOTOS))
                 for of in ("", "tag_") for kind in KINDS]
    counts = [F.log1p(F.col(name).cast("double")) for name in ("posts", "followers", "account_days", "tags")]
    hour = F.hour("posted_at") * 3.141592653589793 / 12
    times = [F.sin(hour), F.cos(hour), (F.dayofweek("posted_at").isin(1, 7)).cast("double")]
    return array_to_vector(F.array(*per_photo, *counts, *times))


@dataset_job
def photo_engagement_prediction(t: SocialTables, learn_until="2024-01-01", days: int = 30) -> DataFrame:
    """Likes and comments that each photo posted from ``learn_until`` on will get in its first ``days`` days.

    Learned from photos whose first ``days`` days were over by then, each described by what was known
    before its own day. ``expected_likes`` and ``expected_comments`` are typical counts (means on a log scale), so a
    few viral photos don't raise them for all. Both are null where there is no earlier photo to learn from.
    """
    from pyspark.ml.regression import LinearRegression
    start = dt.date.fromisoformat(str(learn_until))
    known = write_and_read(known_when_posted(t).join(outcomes(t, days), "photo_id", "left")
                           .fillna(0, [f"got_{kind}" for kind in KINDS]), "prediction")
    past = known.filter(F.col("day") <= F.lit(start - dt.timedelta(days=days)))
    average = past.agg(*[F.avg(f"got_{kind}").alias(kind) for kind in KINDS]).first().asDict()
    new = known.filter(F.col("day") >= F.lit(start))
    if average["likes"] is None:
        return new.select("photo_id", "user_id", "posted_at",
                          *[F.lit(None).cast("double").alias(f"expected_{kind}") for kind in KINDS])
    past, new = (part.withColumn("features", _features(average)) for part in (past, new))
    for kind in KINDS:
        model = LinearRegression(regParam=1e-3, solver="normal", labelCol="label", predictionCol=f"log_{kind}")
        new = model.fit(past.select("features", F.log1p(F.col(f"got_{kind}").cast("double")).alias("label"))).transform(new)
    return new.select("photo_id", "user_id", "posted_at",
                      *[F.greatest(F.expm1(f"log_{kind}"), F.lit(0.0)).alias(f"expected_{kind}") for kind in KINDS])


#: Hours of a week, and weeks of history that the hourly forecast looks at.
WEEK, PAST_WEEKS = 168, 8


@dataset_job
def hourly_engagement_forecast(t: SocialTables, start="2024-12-01") -> DataFrame:
    """Likes plus comments each creator can expect in every hour of the week from ``start`` on.

    A creator's own mean of an hour over the last ``PAST_WEEKS`` weeks is drawn towards the creator's weekly
    total spread like everyone's engagement, the more so the less the weeks agree: with few events the
    own means are mostly chance, with steady weeks they are kept as they are. Only events before
    ``start`` are read. A creator is one row from the second grouping on, however popular.
    """
    begin = dt.datetime.fromisoformat(str(start))
    start_at, first_at = (F.lit(str(time)).cast("timestamp_ntz") for time in (begin, begin - dt.timedelta(weeks=PAST_WEEKS)))
    events = (clean.like_pairs(t, before=begin).select("photo_id", "created_at")
              .unionByName(clean.comment_rows(t, before=begin).select("photo_id", "created_at")))
    # Older events only tell that the creator exists: they share one row without an hour.
    hour = F.when(F.col("created_at") >= first_at, F.timestamp_diff("HOUR", first_at, "created_at"))
    hourly = (events.groupBy("photo_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))
              .join(clean.photo_owners(t), "photo_id")
              .groupBy("owner_id", "hour").agg(F.sum("events").cast("double").alias("events")))
    own = write_and_read(hourly.groupBy("owner_id", (F.col("hour") % WEEK).cast("int").alias("slot")).agg(
        (F.sum("events") / PAST_WEEKS).alias("mean"), F.sum(F.col("events") * F.col("events")).alias("squares")), "forecast")

    timed = own.filter("slot IS NOT NULL")
    everyone = dict(timed.groupBy("slot").agg(F.sum("mean")).collect())  # at most 168 rows
    total = sum(everyone.values()) or 1.0
    shares = [everyone.get(slot, 0.0) / total for slot in range(WEEK)]
    shape, mean = F.array(*map(F.lit, shares)), F.when(F.col("slot").isNotNull(), F.col("mean")).otherwise(0.0)
    sums = own.groupBy("owner_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("slot").isNotNull(), F.struct("slot", "mean")))).alias("means"),
        F.sum(mean).alias("weekly"), F.sum(mean * mean).alias("own_squares"),
        F.sum(F.when(F.col("slot").isNotNull(), F.col("squares")).otherwise(0.0)).alias("squares"),
        F.sum(mean * F.coalesce(F.get(shape, F.col("slot")), F.lit(0.0))).alias("shared"))
    # Squared errors of the own means by chance, and their squared distance from the usual course, all hours together.
    chance = (F.col("squares") - PAST_WEEKS * F.col("own_squares")) / (PAST_WEEKS * (PAST_WEEKS - 1))
    apart = (F.col("own_squares") - 2 * F.col("weekly") * F.col("shared")
             + F.col("weekly") * F.col("weekly") * sum(share * share for share in shares))
    pull = F.when((chance > 1e-9) & (apart > 0), F.least(F.try_divide(chance, apart), F.lit(1.0))).otherwise(0.0)
    hours = (sums.select("owner_id", "means", "weekly", pull.alias("pull"), F.posexplode(shape).alias("slot", "share"))
             .withColumn("mean", F.coalesce(F.try_element_at("means", "slot"), F.lit(0.0))))
    return hours.select(F.col("owner_id").alias("user_id"), F.timestamp_add("HOUR", "slot", start_at).alias("hour"),
                        (F.col("mean") + F.col("pull") * (F.col("weekly") * F.col("share") - F.col("mean"))).alias("expected"))
