"""Recommendations learned from likes: how many withheld likes they find, and that separate tastes stay apart."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators import clean
from engagekit.plans import discovery
from engagekit.sources.dataset import SocialTables


def made_up(spark, users, photos, likes):
    """Tables made up for the test: photos as (id, author)."""
    return SocialTables(spark, frames={
        "users": spark.createDataFrame([(u, f"u{u}", None) for u in users], schemas.USERS),
        "photos": spark.createDataFrame([(p, f"url/{p}", author, None) for p, author in photos], schemas.PHOTOS),
        "likes": spark.createDataFrame([(u, p, None) for u, p in likes], schemas.LIKES)})


def test_finds_withheld_likes(spark, sf001):
    t = SocialTables(spark, sf001)
    rows = discovery.collaborative_recommendations(t).persist()
    likes = clean.valid_likes(t).select("user_id", "photo_id")
    withheld = F.pmod(F.col("user_id") + F.col("photo_id"), F.lit(10)) == 0
    known = likes.filter(~withheld)
    users = known.select("user_id").distinct().count()
    assert rows.count() == 10 * users == rows.select("user_id", "photo_id").distinct().count()
    assert rows.join(known, ["user_id", "photo_id"]).isEmpty()
    assert rows.join(clean.photo_owners(t).withColumnRenamed("owner_id", "user_id"), ["user_id", "photo_id"]).isEmpty()
    assert rows.join(known, "photo_id", "left_anti").isEmpty()
    found = rows.join(likes.filter(withheld), ["user_id", "photo_id"]).count()
    by_chance = rows.count() * likes.filter(withheld).count() / (users * clean.valid_photos(t).count())
    assert found > 50 * by_chance
    # In these tables likes follow no taste, so nothing can beat the photos everyone likes.
    unseen = known.unionByName(clean.photo_owners(t).select(F.col("owner_id").alias("user_id"), "photo_id"))
    popular = known.groupBy("photo_id").count().orderBy(F.desc("count"), "photo_id").limit(100).collect()
    own = {r.user_id: set(r.photos) for r in unseen.groupBy("user_id").agg(F.collect_set("photo_id").alias("photos")).collect()}
    wanted = {(r.user_id, r.photo_id) for r in likes.filter(withheld).collect()}
    plain = sum((user, photo) in wanted for user in {r.user_id for r in known.select("user_id").distinct().collect()}
                for photo in [r.photo_id for r in popular if r.photo_id not in own[user]][:10])
    assert found >= 0.97 * plain, (found, plain)


def test_learned_tastes_beat_popularity(spark):
    """Made-up users of four tastes; most likes go to photos of their own taste, some to a few popular ones."""
    draw = random.Random(2)
    like = lambda u: draw.randrange(20) if draw.random() < .3 else 20 + 4 * int(60 * draw.random() ** 2) + u % 4
    likes = {(u, like(u)) for u in range(600) for _ in range(14)}
    t = made_up(spark, range(600), [(p, 1) for p in range(260)], likes)
    rows = discovery.collaborative_recommendations(t).collect()
    wanted = {(u, p) for u, p in likes if (u + p) % 10 == 0}
    seen, counts = likes - wanted, Counter(p for u, p in likes - wanted)
    popular = [p for p, _ in counts.most_common()]
    plain = sum((u, p) in wanted for u in range(600) for p in [p for p in popular if (u, p) not in seen and u != 1][:10])
    found = sum((r.user_id, r.photo_id) in wanted for r in rows)
    assert found > 1.3 * plain, (found, plain)


@pytest.mark.parametrize("size,photos,each", [(40, 60, 12), (150, 300, 8)])
def test_separate_tastes_stay_apart(spark, size, photos, each):
    draw = random.Random(5)
    likes = [(u, 1 + 2 * p + u % 2) for u in range(1, 2 * size + 1) for p in draw.sample(range(photos), each)]
    t = made_up(spark, range(1, 2 * size + 1), [(p, 1) for p in range(1, 2 * photos + 1)], likes)
    rows = discovery.collaborative_recommendations(t).collect()
    own = sum((r.photo_id - 1) % 2 == r.user_id % 2 for r in rows)
    print("own group", own, len(rows))
    assert own > 0.7 * len(rows) > 0


def test_few_photos_and_no_likes(spark):
    likes = [(1, 10), (1, 10), (2, 10), (2, 11), (3, 12), (3, 99), (9, 11)]
    t = made_up(spark, [1, 2, 3, 4], [(10, 4), (11, 1), (12, 4), (13, 4), (14, 8)], likes)
    rows = discovery.collaborative_recommendations(t, withheld=0).collect()
    got = {u: {r.photo_id for r in rows if r.user_id == u} for u in (1, 2, 3, 4)}
    assert got == {1: {12}, 2: {12}, 3: {10, 11}, 4: set()}
    for u in got:
        ranked = sorted((r for r in rows if r.user_id == u), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r.score for r in ranked] == sorted((r.score for r in ranked), reverse=True)
    assert discovery.collaborative_recommendations(made_up(spark, [1], [(10, 1)], [])).count() == 0
