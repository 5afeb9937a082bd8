"""Churn risk checked on held-out time; comment sentiment checked against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.functions import fold_key
from engagekit.plans import community, creators
from engagekit.sources.dataset import SocialTables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return SocialTables(spark, sf001)


def _auc(scored, score):
    """Share of (silent, active) pairs that the score puts in the right order; ties count half."""
    rows = scored.select("silent", score).toPandas()
    ranks = rows[score].rank()
    silent = rows.silent == 1
    n, m = silent.sum(), (~silent).sum()
    return (ranks[silent].sum() - n * (n + 1) / 2) / (n * m)


def test_churn_risk_predicts_held_out_silence(t):
    # Learned from what was known on 2024-10-03; judged by the 90 days that followed.
    as_of = dt.datetime(2024, 10, 3)
    risk = community.churn_risk(t, as_of=as_of.isoformat())
    later = community._activity(t, dt.datetime(2025, 1, 1)).filter(F.col("at") >= F.lit(as_of))
    stayed = later.select("user_id").distinct().withColumn("silent", F.lit(0))
    scored = (risk.join(stayed, "user_id", "left").fillna(1, subset=["silent"])
              .withColumn("quiet_month", -F.least("actions_30_days", F.lit(1))).persist())
    learned, simple = _auc(scored, "risk_score"), _auc(scored, "quiet_month")
    print("AUC", learned, simple)
    assert learned > 0.65 and learned > simple + 0.05
    assert scored.filter("risk_score BETWEEN 0 AND 1").count() == scored.count() > 0


def test_churn_risk_without_earlier_activity(t):
    first = t.photos.agg(F.min("created_dat")).first()[0]
    rows = community.churn_risk(t, as_of=(first + dt.timedelta(days=1)).isoformat()).collect()
    assert rows and all(r.risk_score is None and r.risk is None for r in rows)


def test_comment_sentiment(spark, t):
    """Labelled by hand; the comments are made up for the test."""
    said = [("So good!", 1), ("not good", -1), ("I don\u2019t love it", -1), ("😍😍", 2), ("👍🏽", 1), ("meh", -1),
            ("never boring", 1), ("", 0), ("LOVE ❤️ it", 2), ("a photo of a tree", 0), ("not here. yesterday we met, good", 1)]
    rows = [(k, text, 1, 1, None) for k, (text, _) in enumerate(said)] * 2
    frames = {"comments": spark.createDataFrame(rows, "id long, comment_text string, user_id long, photo_id long, created_at timestamp_ntz")}
    got = {r.id: r.score for r in community.comment_sentiment(SocialTables(spark, frames=frames)).collect()}
    assert got == {k: score for k, (_, score) in enumerate(said)}
    assert community.comment_sentiment(t).count() == t.comments.select("id").distinct().count()


def test_comment_sentiment_with_a_table_of_words(spark):
    """Made-up words: weights add up, a negation turns the next words, a repeated word has its largest weight."""
    words = spark.createDataFrame([("fine", 1, False), ("Superb", 3, False), ("dull", -2, False), ("don't", 0, True), ("fine", 1, False),
                                   (None, 5, False), ("odd", None, None)], "word string, weight long, negates boolean")
    said = [("fine, SUPERB!", 4), ("don\u2019t find it dull", 2), ("dull but fine", -1), ("odd", 0), ("good", 0)]
    frames = {"comments": spark.createDataFrame([(k, text, 1, 1, None) for k, (text, _) in enumerate(said)], schemas.COMMENTS)}
    got = community.comment_sentiment(SocialTables(spark, frames=frames), words=words).collect()
    assert {r.id: r.score for r in got} == {k: score for k, (_, score) in enumerate(said)}


def test_words_beside_the_comments_are_used(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/comments.parquet").write.parquet(str(tmp_path / "comments.parquet"))
    plain = community.comment_sentiment(spark, str(tmp_path)).filter("score <> 0").count()
    spark.createDataFrame([("nothing", 1, False)], "word string, weight long, negates boolean").write.parquet(
        str(tmp_path / "sentiment_words.parquet"))
    assert plain > 0 == community.comment_sentiment(spark, str(tmp_path)).filter("score <> 0").count()


@pytest.mark.parametrize("extra,found", [({}, set()), ({60: 60}, {60}), ({d: -10 for d in range(40, 70)} | {75: 5}, {70, 71})])
def test_engagement_spikes(spark, extra, found):
    """Ten likes a day; with a planted jump; and going on after a month of silence."""
    first = dt.datetime(2024, 1, 1)
    likes = [(d * 1000 + k, 1, first + dt.timedelta(days=d)) for d in range(90) for k in range(10 + extra.get(d, 0))]
    frames = {"likes": spark.createDataFrame(likes, "user_id long, photo_id long, created_at timestamp_ntz"),
              "comments": spark.createDataFrame([], "id long, created_at timestamp_ntz")}
    days = {(r.day - first.date()).days for r in creators.engagement_spikes(SocialTables(spark, frames=frames)).collect()}
    assert days == found


def test_names_fold_accents_and_case_only(spark):
    pairs = [("é", "E", True), ("ß", "SS", True), ("ø", "o", False), ("ł", "l", False), ("²", "2", False), ("Ａ", "a", False), ("a ", "a", False)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert all(r.got == r.same for r in rows.select("same", (fold_key("a") == fold_key("b")).alias("got")).collect())


def rings_by_brute_force(likes, users, photos):
    first = {}
    for user, photo, at in likes:
        if user in users and photo in photos and at is not None:
            first[user, photo] = min(at, first.get((user, photo), at))
    liked = defaultdict(dict)
    for (user, photo), at in first.items():
        liked[user][photo] = at
    partners, ring = Counter(), {}
    for a, b in combinations(sorted(liked), 2):
        shared = sum(abs(liked[a][p] - liked[b][p]) <= dt.timedelta(minutes=10) for p in liked[a].keys() & liked[b].keys())
        if shared >= 5 and 2 * shared >= max(len(liked[a]), len(liked[b])):
            partners.update((a, b))
            old, new = sorted((ring.setdefault(a, a), ring.setdefault(b, b)), reverse=True)
            ring = {user: new if name == old else name for user, name in ring.items()}
    return {(user, ring[user], count) for user, count in partners.items()}


@pytest.mark.parametrize("hot", [None, "20"])
def test_like_rings(spark, hot):
    """Made-up likes: rings of accounts among honest ones, a photo that everybody likes at once, and odd rows."""
    rng, start, minute = random.Random(4), dt.datetime(2024, 3, 1), dt.timedelta(minutes=1)
    likes = [(u, 0, start + rng.random() * 5 * minute) for u in range(90)]
    likes += [(u, rng.randrange(60), start + rng.randrange(3000) * minute) for u in range(90) for _ in range(rng.randint(0, 7))]
    for ring in (range(10, 14), range(13, 17), range(40, 42), (60, 61, 89)):
        for photo in rng.sample(range(1, 60), 14):
            at = start + rng.randrange(3000) * minute
            likes += [(u, photo, at + rng.choice((0, 3, 10)) * minute) for u in ring if rng.random() < .9]
    # Two accounts with exactly five photos in step, ten minutes apart, and exactly five more each.
    likes += [(u, p, start + (u - 95) * 10 * minute) for u in (95, 96) for p in range(20, 25)]
    likes += [(u, (u - 94) * 5 + p, start + u * 60 * minute) for u in (95, 96) for p in range(25, 30)]
    likes += [(u, p, at + 900 * minute) for u, p, at in likes[::9]] + [(999, 1, start), (1, 999, start), (2, 3, None)]
    users, photos = set(range(100)), set(range(60))
    frames = {"users": [(u, f"u{u}", None) for u in users], "photos": [(p, "x", p, None) for p in photos], "likes": likes}
    t = SocialTables(spark, frames={name: spark.createDataFrame(rows, schemas.SCHEMAS[name]) for name, rows in frames.items()})
    want = rings_by_brute_force(likes, users, photos)
    if hot:
        spark.conf.set("engagekit.skew.hotKeyRows", hot)
    try:
        got = [tuple(r) for r in community.like_rings(t).collect()]
    finally:
        spark.conf.unset("engagekit.skew.hotKeyRows")
    assert len(got) == len(set(got)) and set(got) == want
    assert {95, 96} <= {row[0] for row in want} and 10 < len(want) < 40


def test_no_rings(spark):
    frames = {"users": [(1, "a", None)], "photos": [(1, "x", 1, None)], "likes": []}
    t = SocialTables(spark, frames={name: spark.createDataFrame(rows, schemas.SCHEMAS[name]) for name, rows in frames.items()})
    assert community.like_rings(t).collect() == []
