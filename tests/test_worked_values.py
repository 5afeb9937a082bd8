"""Results worked out by hand on the five-user data set of ``edge_data``."""

import datetime as dt
from decimal import Decimal

import pytest
from edge_data import edge_tables

from engagekit import schemas
from engagekit.plans import activity, campaigns, content, creators, segments
from engagekit.sources.dataset import SocialTables

JULY, AUGUST = dt.date(2024, 7, 1), dt.date(2024, 8, 1)


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_weighted_engagement(t):
    assert rows(content.weighted_engagement(t)) == [(10, 1, 2, 3, 11), (11, 1, 1, 0, 1), (12, 2, 0, 0, 0)]


def test_breakout_tags(t):
    # Three likes on three photos: one per photo over the whole platform, two for "sea", 1.5 for "sun".
    assert rows(content.breakout_tags(t)) == []
    assert rows(content.breakout_tags(t, factor=1.6)) == [("sea", 2.0, 1.0)]
    assert rows(content.breakout_tags(t, factor=1.5)) == [("sea", 2.0, 1.0)]


def test_tags_by_month(t):
    assert rows(content.monthly_trending_tags(t)) == [(JULY, "sea", 1, 2), (JULY, "sun", 2, 1)]
    assert rows(content.monthly_trending_tags(t, top=1)) == [(JULY, "sun", 2, 1)]
    assert rows(content.tag_engagement_by_month(t)) == [
        ("sea", JULY, 2, 1), ("sea", AUGUST, 0, 1), ("sun", JULY, 2, 1), ("sun", AUGUST, 1, 1)]


def test_tags_of_photos_and_users(t):
    assert rows(content.related_tags(t)) == [("sea", "sun", 1)]
    # User 2 liked one photo with both tags: the first name wins.
    assert rows(content.favourite_tags(t)) == [(2, "sea", 1), (3, "sun", 2)]
    assert rows(content.tag_count_engagement(t)) == [(0, 1, 0.0, 0.0), (1, 1, 1.0, 0.0), (2, 1, 2.0, 3.0)]


def test_hours(t):
    assert rows(content.posting_time_likes(t)) == [(9, 1, 1, 1), (20, 2, 1, 1)]
    assert rows(creators.best_posting_hour_per_creator(t)) == [(1, 0, 3)]
    assert rows(creators.engagement_by_hour(t)) == [(0, 1, 2, 0.6), (10, 1, 0, 0.2), (23, 1, 0, 0.2)]


def test_decline_alerts(t):
    # A like and a comment from 1 to 14 July, nothing in the two weeks after.
    assert rows(creators.decline_alerts(t, as_of="2024-07-29")) == [(1, 2, 0, -1.0)]
    assert rows(creators.decline_alerts(t, as_of="2024-08-14")) == []


def test_mutual_follow_engagement(t):
    assert rows(creators.mutual_follow_engagement(t)) == [("mutual", 4, 3, 0.75)]


def test_monthly_engagement_rank(t):
    got = {r.user_id: (r.total_engagement, r.engagement_rank) for r in activity.monthly_engagement_rank(t).collect()}
    assert got[3] == (2, 1) and got[2] == (1, 2) and got[4] == (0, 3)


def test_follower_tiers(t):
    assert rows(activity.follower_tiers(t)) == [("nano", 5, 0, 2)]
    assert rows(activity.follower_tiers(t, cutoffs=(("known", 2),))) == [("known", 1, 2, 2), ("nano", 4, 0, 1)]


def test_engagement_type_mix(t):
    assert rows(activity.engagement_type_mix(t)) == [(" Like", 1, 1, 1), ("Like", 3, 3, 2), ("Share", 2, 1, 1)]


def test_creator_rankings(t):
    assert [tuple(r) for r in creators.influencers_by_likes(t).collect()] == [("bob", 1, 1, 1.0), ("ann", 0, 2, 0.0)]
    assert rows(creators.recognition_tiers(t)) == [(1, "ann", 6, 1, 0.0, "gold"), (2, "bob", 0, 2, 0.5, "rising")]
    scores = {r.username: r.ambassador_score for r in segments.ambassador_score_weighted(t).collect()}
    assert scores == pytest.approx({"ann": 0.7, "bob": 0.45})


def test_campaigns_to_pause(spark):
    ads = [("a", "all", "video", 1, 1, 10, Decimal(100), Decimal(100)), ("b", "all", "video", 1, 1, 10, Decimal(400), Decimal(400)),
           ("c", "all", "video", 1, 1, 10, Decimal(100), Decimal(1000))]
    t = SocialTables(spark, frames={"ad_campaigns": spark.createDataFrame(ads, schemas.AD_CAMPAIGNS)})
    assert rows(campaigns.campaigns_to_pause(t)) == [("b", 1.0, 40.0, 20.0)]


def test_user_segments_simple(t):
    # Whoever neither posted nor engaged is dormant, however new the account.
    casual, dormant = "Casual/General User", "Dormant User"
    assert rows(segments.user_segments_simple(t)) == [
        ("Ann", casual), ("ann", casual), ("bob", casual), ("dee", dormant), ("eve", dormant)]
