"""What to show to whom: home feeds, photos by favourite tags or by users of similar taste, and influence in the follow graph."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from engagekit.operators import clean
from engagekit.operators.skew import split_join
from engagekit.operators.stats import photo_stats
from engagekit.operators.tables import assign_dense_ids
from engagekit.session import ensure_checkpoint_dir
from engagekit.sources.dataset import SocialTables, dataset_job
from engagekit.sources.writer import write_and_read

#: Places of a tag that nearly every user of the tag looks up, and the salts that spread those rows.
HEAD_PLACES, HEAD_SALTS = 64, 32
#: Directions in which tastes are told apart, and how often each is averaged over the likes.
TASTES, TASTE_PASSES = 3, 8
#: One in so many likes plays no part in finding tastes and judges them.
JUDGED = 5
LIST_FOLLOWS = 1000
#: Results of the last passes that the next one starts from.
MIXED = 3


def _first_unseen(lists: DataFrame, readers: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """At least ``k`` unseen photos for each reader of a list: ``(user_id, list_id, photo_id, likes)``.

    ``lists`` has ``(list_id, photo_id, likes)``, most liked first; ``readers`` has ``(user_id, list_id,
    seen)``, with at least as many ``seen`` as ``known`` pairs in the list. So the first k + seen places do.
    """
    ranked = assign_dense_ids(lists, [F.col("list_id"), F.col("likes").desc(), F.col("photo_id")], "position")
    sizes = ranked.groupBy("list_id").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("photos"))
    places = ranked.join(sizes, "list_id").select(
        "list_id", "photo_id", "likes", (F.col("position") - F.col("first") + 1).alias("place"))
    head = F.col("place") <= HEAD_PLACES
    salts = F.when(head, F.sequence(F.lit(0), F.lit(HEAD_SALTS - 1))).otherwise(F.array(F.lit(0)))
    wanted = (readers.join(sizes, "list_id")
              .select("user_id", "list_id", F.explode(F.sequence(
                  F.lit(1).cast("long"), F.least(F.col("seen") + k, F.col("photos")))).alias("place"))
              .withColumn("salt", F.when(head, F.pmod(F.xxhash64("user_id"), F.lit(HEAD_SALTS)).cast("int"))
                          .otherwise(0)))
    return (wanted.join(places.withColumn("salt", F.explode(salts)), ["list_id", "place", "salt"])
            .select("user_id", "list_id", "photo_id", "likes")
            .join(known, ["user_id", "photo_id"], "left_anti"))


def _best_photos(found: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` most liked photos of ``found``, where a photo under several tags is there several times.

    Its copies share a rank and lie side by side in the order of ranks, so one sort finds and removes them.
    """
    best = Window.partitionBy("user_id").orderBy(F.col("likes").desc(), "photo_id")
    return (found.withColumn("rank", F.dense_rank().over(best)).filter(F.col("rank") <= k)
            .withColumn("before", F.lag("photo_id").over(best)).filter("before IS NULL OR before <> photo_id")
            .select("user_id", "rank", "photo_id", "likes"))


@dataset_job
def recommend_photos(t: SocialTables, k: int = 10, tags: int = 3) -> DataFrame:
    """For each user the ``k`` most liked photos under their ``tags`` favourite tags that are new to them.

    Photos are placed by likes within each tag once. A user who liked or posted n photos of a tag needs
    only its first k + n places to find k others, so the places looked up grow with the likes, never
    with users times photos.
    """
    names = t.tags.select(F.col("id").alias("tag_id"), "tag_name")
    tagged = clean.tag_pairs(t)
    sets = tagged.groupBy("photo_id").agg(F.collect_list("tag_id").alias("tag_ids"))
    likes = clean.valid_likes(t).select("user_id", "photo_id")
    own = clean.photo_owners(t).select(F.col("owner_id").alias("user_id"), "photo_id")

    seen = (split_join(likes.withColumn("liked", F.lit(1)), sets, "photo_id", "inner", t.hot_keys("likes", "photo_id"))
            .unionByName(own.withColumn("liked", F.lit(0)).join(sets, "photo_id")))
    per = (seen.select("user_id", "liked", F.explode("tag_ids").alias("tag_id")).groupBy("user_id", "tag_id")
           .agg(F.sum("liked").alias("liked"), F.count(F.lit(1)).alias("seen")).filter("liked > 0"))
    preferred = Window.partitionBy("user_id").orderBy(F.col("liked").desc(), "tag_name")  # at most all tags
    favourites = (per.join(names, "tag_id").withColumn("_n", F.row_number().over(preferred))
                  .filter(F.col("_n") <= tags).select("user_id", "tag_id", "seen"))

    lists = (tagged.join(photo_stats(t, ["likes"]).select("photo_id", "likes"), "photo_id")
             .select(F.col("tag_id").alias("list_id"), "photo_id", "likes"))
    found = _first_unseen(lists, favourites.withColumnRenamed("tag_id", "list_id"), likes.unionByName(own), k)
    return _best_photos(found, k)


def _taste_groups(t: SocialTables, likes: DataFrame) -> DataFrame:
    """``(user_id, taste)``: users who like the same photos, or photos of the same users, share a group.

    Each user starts with ``TASTES`` pseudo-random numbers. A photo takes the mean of its likers, a user
    the mean of the liked photos, again and again: numbers even out among users connected by many
    likes and stay apart between others. Lying above or below the mean of all users halves them in
    each direction. Groups are numbered as a binary tree: 1 holds everyone, and ``taste // 2`` is the
    group around a group.
    """
    names = [f"x{n}" for n in range(TASTES)]
    means = [F.avg(name).alias(name) for name in names]
    hot = {column: t.hot_keys("likes", column) for column in ("user_id", "photo_id")}
    users = likes.select("user_id").distinct().select(
        "user_id", *[(F.xxhash64("user_id", F.lit(n)) / float(1 << 63)).alias(f"x{n}") for n in range(TASTES)])
    for _ in range(TASTE_PASSES):
        photos = split_join(likes, users, "user_id", "inner", hot["user_id"]).groupBy("photo_id").agg(*means)
        users = (split_join(likes, photos, "photo_id", "inner", hot["photo_id"])
                 .groupBy("user_id").agg(*means).checkpoint())
    centre = users.agg(*means).first()
    taste = F.lit(1)
    for name in names:
        taste = taste * 2 + (F.col(name) > F.lit(centre[name])).cast("int")
    return users.select("user_id", taste.alias("taste"))


def _trust(groups: dict[int, Row]) -> dict[int, float]:
    """Groups whose likes truly differ from those around them, each with the weight of the likes around it.

    ``groups`` are numbered as in ``_taste_groups`` and hold sums over photos: ``learned`` and ``judged``
    likes, their product and that product times ``learned``. The judged likes played no part in forming the
    groups: only where they agree with the learned ones more often than in the group around, beyond what
    chance explains, is there a taste. The more they do, the less a photo's likes outside the group count.
    """
    trusted, agreement = {}, {}
    for number in sorted(groups):
        row = groups[number]
        if not row.learned or not row.judged:
            continue
        agreement[number] = mean = row.both / row.learned / row.judged
        error = math.sqrt(max(row.spread / row.learned ** 2 / row.judged - mean ** 2, 0.0) / row.judged)
        around = agreement.get(number // 2)
        if around is not None and mean - around > 2 * error + 1e-9:
            trusted[number] = max((1 - around) / (mean - around) - 1, 0.0)
    return trusted


@dataset_job
def collaborative_recommendations(t: SocialTables, k: int = 10, withheld: int = 10) -> DataFrame:
    """For each user the ``k`` photos that users of similar taste like most and that are new to them.

    ``score`` is the chance that a like in the user's taste group goes to the photo. It is estimated from the
    group's likes and, where those say little, from the likes around the group, in the end from all: where
    tastes don't differ, everyone gets what is popular. One in ``withheld`` likes, chosen by its ids, is left
    out and may be recommended again, to measure how many are found; 0 uses all likes.
    """
    ensure_checkpoint_dir(t.spark)
    likes = clean.valid_likes(t).select("user_id", "photo_id")
    if withheld:
        likes = likes.filter(F.pmod(F.col("user_id") + F.col("photo_id"), F.lit(withheld)) != 0)
    judged = F.pmod(F.xxhash64("user_id", "photo_id"), F.lit(JUDGED)) == 0
    likes = write_and_read(likes.withColumn("judged", judged.cast("long")), "tastes")
    own = clean.photo_owners(t).select(F.col("owner_id").alias("user_id"), "photo_id")
    known = likes.select("user_id", "photo_id").unionByName(own)
    found = _taste_groups(t, likes.filter("judged = 0").select("user_id", "photo_id"))
    seen = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
    groups = write_and_read(likes.select("user_id").distinct().join(found, "user_id", "left").join(seen, "user_id")
                            .fillna(1 << TASTES, ["taste"]), "tastes")

    around = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TASTES)),
                                   lambda up: F.call_function("shiftright", F.col("taste"), up)))
    lists = write_and_read(
        split_join(likes, groups.drop("seen"), "user_id", "inner", t.hot_keys("likes", "user_id"))
        .groupBy("taste", "photo_id").agg(F.count(F.lit(1)).alias("likes"), F.sum("judged").alias("judged"))
        .select(around.alias("list_id"), "photo_id", "likes", "judged")
        .groupBy("list_id", "photo_id").agg(F.sum("likes").alias("likes"), F.sum("judged").alias("judged")), "tastes")
    learned, judged = (F.col("likes") - F.col("judged")).cast("double"), F.col("judged")
    sums = {row.list_id: row for row in lists.groupBy("list_id").agg(
        F.sum("likes").alias("likes"), F.sum(learned).alias("learned"), F.sum(judged).alias("judged"),
        F.sum(learned * judged).alias("both"), F.sum(learned * learned * judged).alias("spread")).collect()}
    if not sums:
        return t.spark.createDataFrame([], "user_id long, rank int, photo_id long, score double")
    trusted = _trust(sums)

    # From all users down: a group's chances are its own likes plus the chances around it, by weight.
    chances = {1: lists.filter("list_id = 1").select("list_id", "photo_id", (F.col("likes") / sums[1].likes).alias("likes"))}
    places = [[taste, 1, 1.0] for taste in range(1 << TASTES, 2 << TASTES)]  # taste, list to read, weight of its chances
    for number in sorted(trusted):
        outer = next(n for n in (number >> up for up in range(1, TASTES + 1)) if n in chances)
        weight, size = trusted[number], sums[number].likes
        before = chances[outer].select("photo_id", F.col("likes").alias("around"))
        chances[number] = (lists.filter(F.col("list_id") == number).join(before, "photo_id")
                           .select("list_id", "photo_id", ((F.col("likes") + weight * F.col("around")) / (size + weight)).alias("likes")))
        inside = [taste for taste in range(1 << TASTES, 2 << TASTES) if number in [taste >> up for up in range(TASTES + 1)]]
        for place in places:
            if place[0] in inside:
                place[2] *= weight / (size + weight)
        places += [[taste, number, 1.0] for taste in inside]
    read = t.spark.createDataFrame([tuple(place) for place in places], "taste int, list_id int, weight double")
    read = F.broadcast(read)  # at most a row per taste and group around it
    readers = groups.join(read, "taste")
    scored = (_first_unseen(reduce(DataFrame.union, chances.values()), readers.select("user_id", "list_id", "seen"), known, k)
              .join(groups.select("user_id", "taste"), "user_id").join(read, ["taste", "list_id"])
              .groupBy("user_id", "photo_id").agg(F.max(F.col("likes") * F.col("weight")).alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "photo_id")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "photo_id", "score"))


@dataset_job
def influence_rank(t: SocialTables, damping: float = 0.85, tolerance: float = 1.5e-3) -> DataFrame:
    """Every user's influence: follows count by the influence of the follower, shared among whom they follow.

    The scores sum to one. They are improved until none changes by more than ``tolerance`` of its size,
    which leaves them within ``damping / (1 - damping)`` times that of the solution. A pass starts from the mix of the
    last three results that changes least (Anderson acceleration), which takes half as many passes as starting from the last.
    Every user's follows are grouped in lists of about ``LIST_FOLLOWS`` and dealt by user once, so a pass
    moves scores only. Each pass is stored in the shared folder, and a lost executor repeats at most one.
    Only a few sums over all users pass through the driver.
    """
    edges = clean.valid_follows(t).filter("follower_id <> followee_id").select("follower_id", "followee_id")
    edges = write_and_read(edges, "influence")
    followings = edges.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("followings"))
    users = t.users.count()
    scores = write_and_read(t.users.select(F.col("id").alias("user_id")).join(followings, "user_id", "left")
                            .withColumn("score0", F.lit(1.0 / max(users, 1))), "influence")
    part = F.pmod(F.xxhash64("followee_id"), F.ceil(F.col("followings") / LIST_FOLLOWS))
    lists = (edges.withColumnRenamed("follower_id", "user_id").join(followings, "user_id")
             .groupBy("user_id", part.alias("part")).agg(F.collect_list("followee_id").alias("followees"))
             .select("user_id", "followees").repartition("user_id").persist())
    least = (1 - damping) / max(users, 1)  # no solution is below
    size = F.greatest("score0", F.lit(least))
    changes = F.max(F.abs("change0") / size).alias("most")
    idle_scores = lambda kept: [F.coalesce(F.sum(F.when(F.col("followings").isNull(), F.col(f"score{n}"))), F.lit(0.0))
                                .alias(f"idle{n}") for n in range(kept)]
    start, idle, most, kept = F.col("score0"), scores.agg(*idle_scores(1)).first().idle0, 1.0, 0
    while users and most > tolerance:
        begun = scores.withColumn("start", start)
        given = begun.filter("followings > 0").select("user_id", (F.col("start") / F.col("followings")).alias("given"))
        received = (lists.join(given, "user_id").select(F.explode("followees").alias("user_id"), "given")
                    .groupBy("user_id").agg(F.sum("given").alias("received")))
        score = (1 - damping + damping * idle) / users + damping * F.coalesce("received", F.lit(0.0))
        older = [F.col(f"{name}{n}").alias(f"{name}{n + 1}") for n in range(min(kept, MIXED - 1)) for name in ("score", "change")]
        scores = write_and_read(begun.join(received, "user_id", "left").select(
            "user_id", "followings", score.alias("score0"), (score - F.col("start")).alias("change0"), *older), "influence")
        kept = min(kept + 1, MIXED)
        # The mix that changes least solves equations in the products of how the changes differ.
        apart = [F.col("change0") - F.col(f"change{n}") for n in range(1, kept)]
        products = [F.sum(a * b / size) for a in apart for b in [*apart, F.col("change0")]]
        found = scores.agg(changes, *idle_scores(kept), *products).first()
        most, start, idle = found.most, F.col("score0"), found.idle0
        if apart:
            table = np.array(found[1 + kept:]).reshape(len(apart), -1)
            for n, share in enumerate(np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0].tolist(), 1):
                start = start - share * (F.col("score0") - F.col(f"score{n}"))
                idle -= share * (found.idle0 - found[f"idle{n}"])
    lists.unpersist()
    return scores.select("user_id", F.col("score0").alias("score"))


@dataset_job
def home_feed(t: SocialTables, as_of="2025-01-01", days: int = 30, k: int = 20) -> DataFrame:
    """The first ``k`` photos in every user's feed: those of accounts they follow, mutual follows first, then the latest.

    A feed has photos of the ``days`` days before ``as_of`` that the user hasn't liked yet. Follows and likes meet
    only these photos; the followers of a celebrity are spread over tasks.
    """
    end = dt.datetime.fromisoformat(str(as_of))
    recent = (clean.valid_photos(t)
              .filter((F.col("created_dat") < F.lit(end)) & (F.col("created_dat") >= F.lit(end - dt.timedelta(days=days))))
              .select(F.col("id").alias("photo_id"), F.col("user_id").alias("author_id"), "created_dat"))
    follows = clean.valid_follows(t).filter("follower_id <> followee_id")
    # Both directions of a follow meet in one group, which has two rows at most.
    pair = Window.partitionBy(F.least("follower_id", "followee_id"), F.greatest("follower_id", "followee_id"))
    follows = follows.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("author_id"),
                             (F.count(F.lit(1)).over(pair) == 2).alias("mutual"))
    offered = split_join(follows, recent, "author_id", "inner", t.hot_keys("follows", "followee_id"))
    liked = split_join(clean.like_pairs(t).select("user_id", "photo_id"), recent.select("photo_id"), "photo_id", "left_semi",
                       t.hot_keys("likes", "photo_id"))
    order = Window.partitionBy("user_id").orderBy(F.col("mutual").desc(), F.col("created_dat").desc(), "photo_id")
    return (offered.join(liked, ["user_id", "photo_id"], "left_anti").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("user_id", "rank", "photo_id", "author_id", "mutual"))
