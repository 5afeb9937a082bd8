"""Engagement prediction: features hold nothing from later, and later photos are predicted better than by habit."""

import datetime as dt
import random

from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators import clean
from engagekit.plans import prediction
from engagekit.sources.dataset import SocialTables

DAY = dt.timedelta(days=1)
FIRST = dt.datetime(2023, 1, 1, 12)


def invented(spark, seed=5, authors=30, photos=900):
    """Made-up tables in which photos of popular authors and of one tag get more likes."""
    rng = random.Random(seed)
    posts = [(n, "x", rng.randrange(authors), FIRST + rng.random() * 600 * DAY) for n in range(photos)]
    tags = [(n, 1 + rng.randrange(3)) for n in range(photos) if rng.random() < .8]
    loved = {n for n, tag in tags if tag == 1}
    likes = [(1000 + k, n, at + rng.random() * 20 * DAY) for n, _, author, at in posts
             for k in range(int((1 + author % 6) * (4 if n in loved else 1) * rng.uniform(.6, 1.4)))]
    comments = [(10_000 + k, "hm", user, n, at) for k, (user, n, at) in enumerate(likes[::3])]
    frames = {"users": [(u, f"u{u}", FIRST) for u in [*range(authors), *range(1000, 1040)]], "photos": posts,
              "likes": likes, "comments": comments, "photo_tags": tags, "tags": [(k, f"t{k}", None) for k in (1, 2, 3)],
              "follows": [(1000 + k, rng.randrange(authors), FIRST + rng.random() * 600 * DAY) for k in range(40) for _ in range(5)]}
    return frames, SocialTables(spark, frames={name: spark.createDataFrame(rows, schemas.SCHEMAS[name]) for name, rows in frames.items()})


def test_only_earlier_days_are_known(spark):
    frames, t = invented(spark, photos=120)
    author = {n: user for n, _, user, _ in frames["photos"]}
    tags = {n: {tag for m, tag in frames["photo_tags"] if m == n} for n in author}
    rows = prediction.known_when_posted(t).collect()
    assert len(rows) == 120
    for r in rows:
        early = lambda rows, at: [row for row in rows if row[at].date() < r.posted_at.date()]
        posts, likes, comments = early(frames["photos"], 3), early(frames["likes"], 2), early(frames["comments"], 4)
        assert r.posts == sum(row[2] == r.user_id for row in posts)
        assert r.likes == sum(author[row[1]] == r.user_id for row in likes)
        assert r.comments == sum(author[row[3]] == r.user_id for row in comments)
        assert r.followers == len({row[0] for row in early(frames["follows"], 2) if row[1] == r.user_id
                                   and min(f[2] for f in frames["follows"] if f[:2] == row[:2]) == row[2]})
        assert r.tags == len(tags[r.photo_id])
        assert r.tag_likes == sum(len(tags[row[1]] & tags[r.photo_id]) for row in likes)
        assert r.tag_posts == sum(len(tags[row[0]] & tags[r.photo_id]) for row in posts)


def errors(t, learn_until):
    """Mean absolute errors of the prediction and of the author's own past mean on later photos."""
    history = (prediction.known_when_posted(t).select("photo_id", F.try_divide("likes", "posts").alias("habit")))
    found = (prediction.photo_engagement_prediction(t, learn_until=learn_until).join(history, "photo_id")
             .join(prediction.outcomes(t, 30), "photo_id", "left").fillna(0, ["got_likes", "habit"]))
    gap = lambda name: F.avg(F.abs(F.col(name) - F.col("got_likes")))
    return found.agg(gap("expected_likes"), gap("habit")).first()


def test_beats_the_authors_past_mean(spark, sf0001):
    learned, habit = errors(invented(spark)[1], "2024-03-01")
    assert learned < .8 * habit, (learned, habit)
    learned, habit = errors(SocialTables(spark, sf0001), "2024-01-01")
    assert learned < habit, (learned, habit)


def test_nothing_to_learn_from(spark):
    _, t = invented(spark, photos=20)
    rows = prediction.photo_engagement_prediction(t, learn_until="2022-06-01").collect()
    assert len(rows) == 20 and all(r.expected_likes is None for r in rows)


def test_steady_hours_are_forecast_as_they_are(spark):
    """Made up: author 0 gets the same likes every week, author 1 had its only like long ago, author 2 none."""
    start = dt.datetime(2024, 12, 1)
    likes = [(user, 0, start - week * 7 * DAY + dt.timedelta(hours=hour, minutes=user % 60))
             for week in range(1, 9) for hour, count in ((0, 3), (50, 1), (167, 12))
             for user in range(week * 10_000 + hour * 20, week * 10_000 + hour * 20 + count)]
    likes += [(5, 1, dt.datetime(2020, 1, 1)), (6, 2, start), (7, 0, None), (8, 0, start + DAY)]
    frames = {"users": [(u, f"u{u}", None) for u in {0, 1, 2, *(row[0] for row in likes)}], "likes": likes, "comments": [],
              "photos": [(n, "x", n, None) for n in range(3)]}
    t = SocialTables(spark, frames={name: spark.createDataFrame(rows, schemas.SCHEMAS[name]) for name, rows in frames.items()})
    got = {(r.user_id, r.hour): r.expected for r in prediction.hourly_engagement_forecast(t).collect()}
    want = {(user, start + n * dt.timedelta(hours=1)): 0.0 for user in (0, 1) for n in range(168)}
    want |= {(0, start + n * dt.timedelta(hours=1)): float(count) for n, count in ((0, 3), (50, 1), (167, 12))}
    assert got.keys() == want.keys() and all(abs(got[key] - want[key]) < 1e-6 for key in want)


def test_hourly_forecast_beats_the_week_before(spark, sf001):
    t, start = SocialTables(spark, sf001), dt.datetime(2024, 12, 1)
    past = clean.valid_likes(t).select("photo_id", "created_at").unionByName(clean.valid_comments(t).select("photo_id", "created_at"))
    hours = (past.join(clean.photo_owners(t), "photo_id")
             .groupBy(F.col("owner_id").alias("user_id"), F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"))
             .agg(F.count(F.lit(1)).alias("events")))
    week_before = hours.select("user_id", F.timestamp_add("DAY", F.lit(7), "hour").alias("hour"), F.col("events").alias("before"))
    both = (prediction.hourly_engagement_forecast(t, start=start).join(hours, ["user_id", "hour"], "left")
            .join(week_before, ["user_id", "hour"], "left").fillna(0))
    miss = lambda name: F.sum(F.pow(F.col(name) - F.col("events"), F.lit(2)))
    learned, naive, expected, true, least = both.agg(miss("expected"), miss("before"), F.sum("expected"), F.sum("events"),
                                                     F.min("expected")).first()
    assert learned < naive and true / 2 < expected < 2 * true and least >= 0
