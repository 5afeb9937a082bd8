"""Loading, constraint checks, table changes and atomic replacement on small made-up tables."""

import datetime as dt
import os

import pytest
from conftest import assert_same_rows, data_root
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators import quality
from engagekit.operators.skew import HOT_ROWS_CONF
from engagekit.operators.tables import append_new_rows, fill_default, insert_rows
from engagekit.plans import campaigns, maintenance, maintenance_sql
from engagekit.sources.dataset import SocialTables, conform, read_table


def test_conform_rejects_uncastable_column(spark):
    df = spark.createDataFrame([("x", "bob", None)], "id string, username string, created_at timestamp_ntz")
    with pytest.raises(ValueError, match="not readable"):
        conform(df, schemas.USERS, "users")


def test_conform_rejects_missing_column(spark):
    df = spark.createDataFrame([(1, "bob")], "id long, username string")
    with pytest.raises(ValueError, match="missing column"):
        conform(df, schemas.USERS, "users")


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "users").count()


def test_campaign_figures(spark):
    # Four sample campaigns, made up for the test, with their known ratios.
    rows = [("BCH-RETARGET", "Retarget", "Static", 15000, 270, 23, "135.00", "800.00"),
            ("FOODIE-AFF", "Affinity", "Video", 22000, 440, 31, "286.00", "1100.00"),
            ("GENERAL-FEED", "General", "Carousel", 100000, 300, 15, "330.00", "450.00"),
            ("DORMANT-REAC", "Dormant", "Static", 50000, 200, 4, "150.00", "50.00")]
    from decimal import Decimal
    df = spark.createDataFrame([r[:6] + (Decimal(r[6]), Decimal(r[7])) for r in rows],
                               schemas.AD_CAMPAIGNS)
    t = SocialTables(spark, frames={"ad_campaigns": df})
    out = campaigns.campaign_kpis(t).collect()
    assert [r.campaign_id for r in out] == ["BCH-RETARGET", "FOODIE-AFF", "GENERAL-FEED",
                                            "DORMANT-REAC"]
    best, worst = out[0], out[-1]
    assert (round(best.CPA, 2), round(best.ROAS, 2)) == (5.87, 5.93)
    assert (round(worst.CPA, 2), round(worst.ROAS, 2)) == (37.5, 0.33)
    assert round(out[1].CTR_percent, 4) == 2.0 and round(out[0].CVR_percent, 4) == 8.5185


def _frames(spark):
    ts = dt.datetime
    rows = {
        "users": [(1, "a", ts(2020, 1, 1)), (1, "a2", ts(2019, 1, 1)), (2, "x" * 300, None),
                  (3, "c", None)],
        "photos": [(10, "u", 1, None), (11, "u", 2, None), (12, "u", 9, None)],
        "follows": [(1, 3, None), (1, 3, None), (3, 2, None)],
        "comments": [(5, "hi", 1, 10, None), (5, "hi", 1, 10, None), (6, "yo", 3, 11, None)],
        "likes": [(1, 10, ts(2024, 1, 2)), (1, 10, ts(2024, 1, 1)), (3, 12, None)],
        "tags": [(1, "Sun", None), (2, "sun", ts(2020, 1, 1)), (3, "sea", None)],
        "photo_tags": [(10, 1), (10, 1), (10, 4)],
        "ad_campaigns": [],
        "user_interactions": [(1, 10, "Like"), (1, 10, "L" * 60)],
    }
    return {n: spark.createDataFrame(r, schemas.SCHEMAS[n]) for n, r in rows.items()}


def test_duplicate_keys_and_orphans(spark):
    f = _frames(spark)
    dups = {(r.constraint_name, r.key_value): r.n for r in quality.duplicate_keys(f).collect()}
    assert dups == {("users.pk", "1"): 2, ("follows.pk", "1|3"): 2, ("comments.pk", "5"): 2,
                    ("likes.pk", "1|10"): 2, ("photo_tags.pk", "10|1"): 2}
    orphans = {(r.fk, r.missing_id): r.n for r in quality.orphan_rows(f).collect()}
    # Photo 12 is stored (its author is missing), so likes of it are not orphans here.
    assert orphans == {("photos.user_id", 9): 1, ("photo_tags.tag_id", 4): 1}


def test_column_violations(spark):
    got = {(r.table_name, r.column_name, r.rule): r.n
           for r in quality.column_violations(_frames(spark)).collect()}
    assert got == {("users", "username", "max_length"): 1,
                   ("user_interactions", "Engagement_Type", "max_length"): 1}


def test_load_with_constraints(spark, tmp_path):
    t = SocialTables(spark, frames=_frames(spark))
    out = {r.table_name: (r.accepted, r.rejected)
           for r in maintenance.load_with_constraints(t, out_dir=str(tmp_path)).collect()}
    # users: id 1 keeps its earliest row, the 300-character name is rejected.
    assert out["users"] == (2, 2)
    # photos: author 2 was rejected and author 9 never existed.
    assert out["photos"] == (1, 2)
    assert out["follows"] == (1, 2)
    assert out["comments"] == (1, 2)
    assert out["likes"] == (1, 2)
    # tags: "sun" repeats "Sun" ignoring case; the untimed "Sun" sorts after it.
    assert out["tags"] == (2, 1)
    # photo_tags: tag 1 ("Sun") lost to the timed "sun", tag 4 never existed.
    assert out["photo_tags"] == (0, 3)
    assert out["user_interactions"] == (1, 1)
    users = spark.read.parquet(str(tmp_path / "users" / "status=accepted")).collect()
    assert sorted((r.id, r.username) for r in users) == [(1, "a2"), (3, "c")]
    rules = {r.rule for r in spark.read.parquet(str(tmp_path / "photos" / "status=rejected")).collect()}
    assert rules == {"foreign_key"}


def test_append_new_rows(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, v string")
    batch = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c"), (4, "d")], "id long, v string")
    combined, rejected = append_new_rows(target, batch, ["id"])
    assert sorted(map(tuple, combined.collect())) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert sorted(r.reason for r in rejected.collect()) == ["key_exists", "repeated_in_batch"]


def test_fill_default(spark):
    df = spark.createDataFrame([(1,)], "id long")
    now = dt.datetime(2025, 1, 1)
    assert fill_default(df, "created_dat", now, "timestamp_ntz").collect()[0].created_dat == now
    kept = spark.createDataFrame([(1, None)], "id long, created_dat timestamp_ntz")
    assert fill_default(kept, "created_dat", now, "timestamp_ntz").collect()[0].created_dat is None


def test_build_stats_tables_are_written(spark, sf0001, tmp_path):
    t = SocialTables(spark, sf0001)
    out = maintenance.build_tag_stats(t, out_path=str(tmp_path / "tag_stats"))
    assert out.count() == spark.read.parquet(str(tmp_path / "tag_stats")).count() > 0
    assert out.agg(F.count_distinct("tag_id")).collect()[0][0] == out.count()


def test_insert_rows_with_a_column_list(spark):
    target = spark.createDataFrame([(1, "a", dt.datetime(2020, 1, 1))], schemas.USERS)
    rows = spark.createDataFrame([(2, "b")], "id int, username string")
    out = insert_rows(target, rows, {"created_at": dt.datetime(2025, 1, 1)})
    assert out.schema.simpleString() == target.schema.simpleString()
    assert sorted(map(tuple, out.collect())) == [(1, "a", dt.datetime(2020, 1, 1)),
                                                 (2, "b", dt.datetime(2025, 1, 1))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_constraint_load_with_every_repeated_key_hot(spark, folder):
    path = os.path.join(data_root(), folder)
    spark.conf.set(HOT_ROWS_CONF, "2")
    try:
        assert_same_rows(maintenance.load_with_constraints(SocialTables(spark, path)), path,
                         maintenance_sql.LOAD_WITH_CONSTRAINTS)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
