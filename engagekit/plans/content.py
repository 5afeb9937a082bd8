"""Hashtags, content and posting times.

Tag questions start from ``tag_stats`` (per-photo counts summed per tag) so
no query joins likes row by row to tags; posting-time questions group the
per-photo counts by the hour and weekday the photo was posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import ratio, round_half_even
from engagekit.operators import clean
from engagekit.operators.skew import deal, split_join
from engagekit.operators.stats import photo_stats, tag_stats
from engagekit.sources.dataset import SocialTables, dataset_job


@dataset_job
def avg_tags_per_post(t: SocialTables) -> DataFrame:
    """Mean tags per photo, untagged photos counting 0; null with no photos."""
    ps = photo_stats(t, ["tags"])
    return ps.agg(ratio(F.sum("tags"), F.count(F.lit(1))).alias("avg_tags_per_post"))


@dataset_job
def hashtag_avg_likes(t: SocialTables) -> DataFrame:
    """Average likes per photo of each tag in use (unliked photos count 0)."""
    ts = tag_stats(t, ["photos", "likes"])
    return ts.select("tag_name", ratio("likes", "photos").alias("avg_likes_per_post"))


@dataset_job
def content_type_engagement(t: SocialTables) -> DataFrame:
    """Average likes per photo by content type, where a tag stands for a type.

    The same numbers as ``hashtag_avg_likes``; no correlation is computed.
    """
    return hashtag_avg_likes(t)


@dataset_job
def top_hashtags_by_likes(t: SocialTables, k: int = 10) -> DataFrame:
    """The k tags with most likes per photo, rounded to 2 places (halves to even)."""
    ts = tag_stats(t, ["photos", "likes"])
    out = ts.select("tag_name", round_half_even(ratio("likes", "photos"), 2).alias("avg_Likes"))
    return out.orderBy(F.col("avg_Likes").desc(), F.col("tag_name")).limit(k)


@dataset_job
def hashtag_engagement(t: SocialTables, k: int = 10) -> DataFrame:
    """As written: the k most used tags, engagement counted as tagged photos (rate 1.0)."""
    ts = tag_stats(t, ["photos"])
    out = ts.select("tag_name", F.col("photos").alias("total_photos"),
                    F.col("photos").alias("total_engagement"),
                    ratio("photos", "photos").alias("engagement_rate"))
    return out.orderBy(F.col("total_engagement").desc(), F.col("tag_name")).limit(k)


@dataset_job
def hashtag_engagement_corrected(t: SocialTables, k: int = 10) -> DataFrame:
    """The k tags with most likes plus comments per tagged photo."""
    ts = tag_stats(t, ["photos", "likes", "comments"])
    out = ts.select("tag_name", F.col("photos").alias("total_photos"),
                    (F.col("likes") + F.col("comments")).alias("total_engagement"))
    out = out.withColumn("engagement_rate", ratio("total_engagement", "total_photos"))
    return out.orderBy(F.col("engagement_rate").desc(), F.col("tag_name")).limit(k)


def _posting_slot(df: DataFrame) -> DataFrame:
    return (df.withColumn("post_hour", F.hour("created_dat"))
            .withColumn("post_day", F.dayofweek("created_dat")))


@dataset_job
def posting_time_engagement(t: SocialTables) -> DataFrame:
    """As written: photos with likes and comments by hour and weekday of posting.

    The "likes" column repeats the photo count, as the legacy report does.
    """
    ps = photo_stats(t, ["likes", "comments"]).filter((F.col("likes") > 0) & (F.col("comments") > 0))
    return (_posting_slot(ps).groupBy("post_hour", "post_day")
            .agg(F.count(F.lit(1)).alias("total_photos_posted"),
                 F.count(F.lit(1)).alias("total_likes_received"),
                 F.sum("comments").alias("total_comments_made")))


@dataset_job
def posting_time_engagement_corrected(t: SocialTables) -> DataFrame:
    """Likes and comments received by all photos, by hour and weekday of posting."""
    ps = photo_stats(t, ["likes", "comments"])
    return (_posting_slot(ps).groupBy("post_hour", "post_day")
            .agg(F.count(F.lit(1)).alias("total_photos_posted"),
                 F.sum("likes").alias("total_likes_received"),
                 F.sum("comments").alias("total_comments_made")))


@dataset_job
def posting_time_likes(t: SocialTables) -> DataFrame:
    """As written: liked photos by hour and weekday of posting; both counts are photos."""
    ps = photo_stats(t, ["likes"]).filter(F.col("likes") > 0)
    return (_posting_slot(ps).groupBy("post_hour", "post_day")
            .agg(F.count(F.lit(1)).alias("total_photos_posted"),
                 F.count(F.lit(1)).alias("total_likes_received")))


@dataset_job
def weighted_engagement(t: SocialTables, comment_weight: int = 3) -> DataFrame:
    """Per photo: likes + comment_weight x comments."""
    ps = photo_stats(t, ["likes", "comments"])
    return ps.select("photo_id", "user_id", "likes", "comments",
                     (F.col("likes") + F.lit(comment_weight) * F.col("comments"))
                     .alias("weighted_engagement"))


@dataset_job
def breakout_tags(t: SocialTables, factor: float = 2.5) -> DataFrame:
    """Tags whose likes per photo exceed ``factor`` x the platform-wide likes per photo."""
    platform = photo_stats(t, ["likes"]).agg(
        ratio(F.sum("likes"), F.count(F.lit(1))).alias("platform_rate"))
    ts = tag_stats(t, ["photos", "likes"]).select(
        "tag_name", ratio("likes", "photos").alias("tag_rate"))
    out = ts.withColumn("platform_rate", platform.scalar())
    return out.filter(F.col("tag_rate") > F.lit(factor) * F.col("platform_rate"))


@dataset_job
def monthly_trending_tags(t: SocialTables, top: int = 5) -> DataFrame:
    """For each month, the tags placed on most photos posted that month (rank <= top)."""
    photos = (clean.valid_photos(t).filter(F.col("created_dat").isNotNull())
              .select(F.col("id").alias("photo_id"),
                      F.trunc("created_dat", "month").alias("month")))
    per = (clean.tag_pairs(t).join(photos, "photo_id")
           .groupBy("month", "tag_id").agg(F.count(F.lit(1)).alias("photos")))
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    w = Window.partitionBy("month").orderBy(F.col("photos").desc())
    return (per.join(names, "tag_id")
            .withColumn("rank", F.rank().over(w))
            .filter(F.col("rank") <= top)
            .select("month", "tag_name", "photos", "rank"))


@dataset_job
def related_tags(t: SocialTables) -> DataFrame:
    """Pairs of distinct tags sharing photos, with the number of photos carrying both.

    Each photo's tags become one sorted array (bounded by the tag
    dictionary); photos are then counted per distinct tag set, partially
    aggregated, so a set used by many photos is one row per map task. Only
    the pairs a < b of each distinct set are formed, by an array expression,
    weighted by the set's photo count and summed per pair.
    """
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    sets = (clean.tag_pairs(t).join(names, "tag_id")
            .groupBy("photo_id").agg(F.array_sort(F.collect_list("tag_name")).alias("_tags"))
            .filter(F.size("_tags") > 1)
            .groupBy("_tags").agg(F.count(F.lit(1)).alias("_photos")))
    tags = F.col("_tags")
    pairs = F.flatten(F.transform(tags, lambda a, i: F.transform(
        F.slice(tags, i + 2, F.size(tags)),
        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (sets.select(F.explode(pairs).alias("_pair"), "_photos")
            .groupBy(F.col("_pair.tag_a").alias("tag_a"), F.col("_pair.tag_b").alias("tag_b"))
            .agg(F.sum("_photos").alias("photos")))


@dataset_job
def favourite_tags(t: SocialTables) -> DataFrame:
    """Each user's most liked tag: the tag on most of the photos they liked.

    Ties go to the smallest tag name. Each photo's tags are first gathered
    into one array row (bounded by the tag dictionary), so likes join them
    on a unique key and the viral photo can take the hot-key split.
    """
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    photo_tags = (clean.tag_pairs(t).join(names, "tag_id")
                  .groupBy("photo_id").agg(F.collect_list("tag_name").alias("_tags")))
    liked = split_join(clean.like_pairs(t).select("user_id", "photo_id"), photo_tags,
                       "photo_id", "inner", t.hot_keys("likes", "photo_id"))
    liked = deal(liked.select("user_id", "_tags"), "user_id", t.hot_keys("likes", "user_id"))
    per = (liked.select("user_id", F.explode("_tags").alias("tag_name"))
           .groupBy("user_id", "tag_name").agg(F.count(F.lit(1)).alias("liked_photos")))
    best = per.groupBy("user_id").agg(
        F.min(F.struct((-F.col("liked_photos")).alias("neg"), F.col("tag_name"))).alias("_b"))
    return best.select("user_id", F.col("_b.tag_name").alias("tag_name"),
                       (-F.col("_b.neg")).alias("liked_photos"))


@dataset_job
def tag_engagement_by_month(t: SocialTables) -> DataFrame:
    """Likes and comments received per hashtag per calendar month of the event.

    Shows whether a tag keeps drawing engagement after the month its photos
    were posted. A like counts in the month of its earliest time; untimed
    likes and comments count in no month. Events are first counted per
    (photo, month), partially aggregated before the shuffle, so the viral
    photo becomes one row per month; only those counts meet the photo's
    tags, and a photo's rows are bounded by the months the data spans.
    """
    likes = clean.like_pairs(t).select("photo_id", "created_at",
                                       F.lit(1).alias("l"), F.lit(0).alias("c"))
    comments = clean.comment_rows(t).select("photo_id", "created_at",
                                            F.lit(0).alias("l"), F.lit(1).alias("c"))
    per_photo = (likes.unionByName(comments)
                 .filter(F.col("created_at").isNotNull())
                 .groupBy("photo_id", F.trunc("created_at", "month").alias("month"))
                 .agg(F.sum("l").alias("likes"), F.sum("c").alias("comments")))
    per_tag = (clean.tag_pairs(t).join(deal(per_photo, "photo_id", {}), "photo_id")  # a row a month, so no photo is hot
               .groupBy("tag_id", "month")
               .agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments")))
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    return per_tag.join(names, "tag_id").select("tag_name", "month", "likes", "comments")


@dataset_job
def tag_count_engagement(t: SocialTables) -> DataFrame:
    """Mean likes and comments per photo, by the number of tags on the photo."""
    ps = photo_stats(t, ["likes", "comments", "tags"])
    return (ps.groupBy(F.col("tags").alias("tag_count"))
            .agg(F.count(F.lit(1)).alias("photos"),
                 ratio(F.sum("likes"), F.count(F.lit(1))).alias("avg_likes"),
                 ratio(F.sum("comments"), F.count(F.lit(1))).alias("avg_comments")))


@dataset_job
def niche_tags(t: SocialTables) -> DataFrame:
    """Hashtags on few photos whose photos draw more engagement than the platform's average photo.

    Few means at most the median number of photos over all tags in use.
    """
    platform = photo_stats(t, ["likes", "comments"]).agg(
        ratio(F.sum(F.col("likes") + F.col("comments")), F.count(F.lit(1)))).scalar()
    tags = tag_stats(t, ["photos", "likes", "comments"])
    rated = tags.select("tag_name", "photos", (F.col("likes") + F.col("comments")).alias("engagement"))
    rated = (rated.withColumn("engagement_rate", ratio("engagement", "photos"))
             .withColumn("platform_rate", platform).withColumn("_median", tags.agg(F.median("photos")).scalar()))
    return (rated.filter((F.col("engagement_rate") > F.col("platform_rate")) & (F.col("photos") <= F.col("_median")))
            .drop("_median"))


@dataset_job
def posting_vs_engagement_hours(t: SocialTables) -> DataFrame:
    """Photos posted against likes and comments made, by weekday and hour, with their shares of all."""
    def slots(df: DataFrame, time: str, name: str) -> DataFrame:
        return (df.filter(F.col(time).isNotNull())
                .groupBy(F.dayofweek(time).alias("day"), F.hour(time).alias("hour")).agg(F.count(F.lit(1)).alias(name)))
    per = (slots(clean.valid_photos(t), "created_dat", "photos")
           .join(slots(clean.valid_likes(t), "created_at", "likes"), ["day", "hour"], "full")
           .join(slots(clean.valid_comments(t), "created_at", "comments"), ["day", "hour"], "full")
           .fillna(0, subset=["photos", "likes", "comments"]))
    whole = Window.partitionBy()  # at most 168 rows
    made = F.col("likes") + F.col("comments")
    return per.select("day", "hour", "photos", "likes", "comments",
                      ratio("photos", F.sum("photos").over(whole)).alias("post_share"),
                      ratio(made, F.sum(made).over(whole)).alias("engagement_share"))


#: Tags on a photo: the least and the most of each band (untagged photos first).
TAG_BANDS = {"0": (0, 0), "1-2": (1, 2), "3-5": (3, 5), "6+": (6, None)}


@dataset_job
def hashtag_effect(t: SocialTables) -> DataFrame:
    """What hashtags add to the likes plus comments of a photo, by band of tags on it.

    ``plain_difference`` compares with all untagged photos, so it also shows that busy authors tag more.
    ``matched_difference`` compares each photo only with the untagged ones of its author and calendar
    year, if there are any. One pass counts photos and engagement per author, year and band; no photo
    meets another.
    """
    photos = photo_stats(t, ["likes", "comments", "tags"]).filter(F.col("created_dat").isNotNull())
    engagement, sums, totals, rows = F.col("likes") + F.col("comments"), [], [], []
    for n, (least, most) in enumerate(TAG_BANDS.values()):
        inside = F.col("tags") >= least if most is None else F.col("tags").between(least, most)
        sums += [F.count_if(inside).alias(f"photos_{n}"), F.sum(F.when(inside, engagement).otherwise(0)).alias(f"got_{n}")]
    for n, band in enumerate(TAG_BANDS):
        matched = F.when(F.col("photos_0") > 0, F.col(f"photos_{n}")).otherwise(0)
        usual = ratio("got_0", "photos_0") * F.col(f"photos_{n}")  # null where the author has no untagged photo
        totals += [F.sum(f"photos_{n}").alias(f"photos_{n}"), F.sum(f"got_{n}").alias(f"got_{n}"),
                   F.sum(matched).alias(f"matched_{n}"), F.sum(F.col(f"got_{n}") - usual).alias(f"gain_{n}")]
        rows.append(F.struct(F.lit(band).alias("band"), F.col(f"photos_{n}").alias("photos"),
                             F.col(f"matched_{n}").alias("matched_photos"),
                             (ratio(f"got_{n}", f"photos_{n}") - ratio("got_0", "photos_0")).alias("plain_difference"),
                             ratio(f"gain_{n}", f"matched_{n}").alias("matched_difference")))
    per_author = photos.groupBy("user_id", F.year("created_dat").alias("year")).agg(*sums)
    return per_author.agg(*totals).select(F.inline(F.array(*rows[1:]))).filter("photos > 0")
