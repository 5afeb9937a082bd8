"""Streaming jobs: resumed runs over files that arrive in pieces equal the batch counts."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators.stats import photo_stats
from engagekit.sources.dataset import SocialTables, read_table
from engagekit.streaming import live


def _write(df, path):
    df.write.mode("errorifexists").parquet(path)


@pytest.fixture
def arriving(spark, sf0001, tmp_path):
    """A folder whose likes and comments arrive in two waves, out of order, some before their photo and user."""
    src = tmp_path / "src"
    parents = {name: read_table(spark, sf0001, name) for name in ("users", "photos")}
    for name, df in parents.items():
        _write(df.filter("id % 3 > 0"), str(src / f"{name}.parquet"))
    likes = read_table(spark, sf0001, "likes").withColumn("_h", F.abs(F.hash("user_id", "photo_id")) % 3)
    comments = read_table(spark, sf0001, "comments").withColumn("_h", F.abs(F.hash("id")) % 2)
    # Made up for the test: a late copy of an existing like, timed earlier than every other row.
    first = likes.filter("_h = 0").drop("_h").limit(1).collect()[0]
    early = spark.createDataFrame([(first.user_id, first.photo_id, dt.datetime(2016, 5, 1, 0, 0, 1))],
                                  schemas.LIKES)

    def first_wave():
        _write(likes.filter("_h = 2").drop("_h"), str(src / "likes" / "a"))
        _write(likes.filter("_h = 1").drop("_h"), str(src / "likes" / "b"))
        _write(comments.filter("_h = 1").drop("_h"), str(src / "comments" / "a"))

    def second_wave():
        for name, df in parents.items():
            df.filter("id % 3 = 0").write.mode("append").parquet(str(src / f"{name}.parquet"))
        _write(likes.filter("_h = 0").drop("_h"), str(src / "likes" / "c"))
        _write(likes.filter("_h = 1").drop("_h"), str(src / "likes" / "d"))  # replayed export
        _write(early, str(src / "likes" / "e"))
        _write(comments.filter("_h = 0").drop("_h"), str(src / "comments" / "b"))

    return str(src), first_wave, second_wave, (first.user_id, first.photo_id)


def test_photo_engagement_resumes_without_double_counting(spark, sf0001, tmp_path, arriving):
    src, first_wave, second_wave, _ = arriving
    work = str(tmp_path / "work")
    first_wave()
    live.live_photo_engagement(spark, src, work_dir=work, max_files_per_trigger=1, merge_every=2).count()
    second_wave()
    got = live.live_photo_engagement(spark, src, work_dir=work, max_files_per_trigger=1, merge_every=2)
    want = (photo_stats(SocialTables(spark, sf0001), ["likes", "comments"])
            .filter("likes > 0 OR comments > 0").select("photo_id", "likes", "comments"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hourly_engagement_moves_a_like_to_its_earliest_hour(spark, sf0001, tmp_path, arriving):
    src, first_wave, second_wave, pair = arriving
    work = str(tmp_path / "work")
    first_wave()
    live.live_hourly_engagement(spark, src, work_dir=work, max_files_per_trigger=2, merge_every=2).count()
    second_wave()
    got = {r.window_start: (r.likes, r.comments)
           for r in live.live_hourly_engagement(spark, src, work_dir=work,
                                                max_files_per_trigger=2, merge_every=2).collect()}
    t = SocialTables(spark, sf0001)
    from engagekit.operators import clean
    likes = clean.valid_likes(t)
    extra = spark.createDataFrame([(pair[0], pair[1], dt.datetime(2016, 5, 1, 0, 0, 1))], schemas.LIKES)
    likes = (likes.unionByName(extra).groupBy("user_id", "photo_id")
             .agg(F.min("created_at").alias("created_at")))
    want_l = {r[0]: r[1] for r in likes.filter("created_at IS NOT NULL")
              .groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz")).count().collect()}
    want_c = {r[0]: r[1] for r in clean.valid_comments(t).filter("created_at IS NOT NULL")
              .groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz")).count().collect()}
    want = {h: (want_l.get(h, 0), want_c.get(h, 0)) for h in set(want_l) | set(want_c)}
    assert got == want
    assert got[dt.datetime(2016, 5, 1, 0, 0)][0] >= 1


def test_late_actions_join_visits(spark, tmp_path, arriving):
    src, first_wave, second_wave, _ = arriving
    work = str(tmp_path / "work")
    first_wave()
    before = live.live_user_visits(spark, src, work_dir=work, max_files_per_trigger=1, merge_every=2).count()
    second_wave()
    # Made up for the test: one user acts every 20 minutes; the action in the middle comes last.
    user, start = 1, dt.datetime(2016, 5, 2, 8, 50)
    steps = [(user, -n, start + n * dt.timedelta(minutes=20)) for n in range(5)]
    for n, part in enumerate((steps[:2] + steps[3:], steps[2:3], steps[1:3])):
        _write(spark.createDataFrame(part, schemas.LIKES), str(Path(src) / "likes" / f"step{n}"))
        got = live.live_user_visits(spark, src, work_dir=work, max_files_per_trigger=1, merge_every=2).collect()
        ends = {r.visit_end for r in got if r.user_id == user and r.visit_start == start}
        assert ends == {start + dt.timedelta(minutes=20 if n == 0 else 80)}
    stored = spark.read.option("recursiveFileLookup", "true")
    tables = [stored.schema(schemas.SCHEMAS[name]).parquet(live.table_path(src, name)) for name in ("photos", "likes", "comments")]
    users = {r.id for r in read_table(spark, src, "users").collect()}
    actions = sorted((r.user_id, r["at"], r.kind) for r in live.user_actions(*tables).distinct().collect() if r.user_id in users)
    want = []
    for who, at, kind in actions:
        if not want or want[-1][0] != who or at - want[-1][2] >= dt.timedelta(minutes=30):
            want.append([who, at, at, 0, 0, 0])
        want[-1][2] = at
        want[-1][3 + ("posts", "likes", "comments").index(kind)] += 1
    assert sorted(map(list, got)) == want and len(want) > before


def test_visits_are_joined_by_one_sort(spark):
    day = dt.datetime(2016, 5, 2)
    at = lambda minutes: day + dt.timedelta(minutes=minutes)
    # Made up for the test: a long visit spans two short ones, and two visits are equal.
    parts = [(1, at(0), at(50), 1, 2, 3), (1, at(5), at(6), 0, 1, 0), (1, at(79), at(80), 1, 0, 0),
             (1, at(110), at(110), 0, 0, 1), (1, at(110), at(110), 0, 0, 1), (2, at(90), at(95), 0, 4, 0)]
    joined = live.join_visits(spark.createDataFrame(parts[::-1], live.VISITS))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Sort [") == 1
    assert sorted(map(tuple, joined.select(*[c.split()[0] for c in live.VISITS.split(", ")]).collect())) == [
        (1, at(0), at(80), 2, 3, 3), (1, at(110), at(110), 0, 0, 2), (2, at(90), at(95), 0, 4, 0)]
