"""Hand-worked results on the five-user data set, as written and corrected."""

import pytest
from edge_data import edge_tables

from engagekit.plans import activity, content, creators, segments


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_duplicate_usernames(t):
    assert [tuple(r) for r in activity.duplicate_usernames(t).collect()] == [("Ann", 2)]


def test_user_activity(t):
    got = {r.user_id: (r.num_posts, r.num_likes, r.num_comments)
           for r in activity.user_activity(t).collect()}
    assert got == {1: (2, 0, 0), 2: (1, 1, 1), 3: (0, 2, 2), 4: (0, 0, 0), 5: (0, 0, 0)}


def test_avg_tags_per_post(t):
    assert content.avg_tags_per_post(t).collect()[0][0] == 1.0


def test_top_engaged_creators(t):
    u1 = by(creators.top_engaged_creators(t), "username")["ann"]
    assert tuple(u1)[1:] == (2, 2, 3, 5, 2.5)
    u1c = by(creators.top_engaged_creators_corrected(t), "username")["ann"]
    assert tuple(u1c)[1:] == (2, 3, 3, 6, 3.0)


def test_follower_counts(t):
    got = {r.id: (r.followers_count, r.followings_count) for r in activity.follower_counts(t).collect()}
    assert got == {1: (2, 2), 2: (1, 1), 3: (1, 1), 4: (0, 0), 5: (0, 0)}


def test_avg_engagement_per_post(t):
    got = {r.user_id: r.avg_engagement_rate for r in activity.avg_engagement_per_post(t).collect()}
    assert got == {1: 0.0, 2: 2.0, 3: 0.0, 4: 0.0, 5: 0.0}
    got = {r.user_id: r.avg_engagement_rate
           for r in activity.avg_engagement_per_post_corrected(t).collect()}
    assert got == {1: 3.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: 0.0}


def test_users_never_liked(t):
    assert sorted(r.id for r in activity.users_never_liked(t).collect()) == [1, 4, 5]


def test_hashtag_averages(t):
    got = {r.tag_name: r.avg_likes_per_post for r in content.hashtag_avg_likes(t).collect()}
    assert got == {"sea": 2.0, "sun": 1.5}
    top = [tuple(r) for r in content.top_hashtags_by_likes(t).collect()]
    assert top == [("sea", 2.0), ("sun", 1.5)]


def test_user_totals(t):
    got = {r.id: r.total_photo_tags for r in activity.user_totals(t).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0}
    got = {r.id: r.total_photo_tags for r in activity.user_totals_corrected(t).collect()}
    assert got == {1: 3, 2: 0, 3: 0, 4: 0, 5: 0}


def test_engagement_rank(t):
    got = {r.user_id: (r.total_engagement, r.engagement_rank)
           for r in activity.engagement_rank(t).collect()}
    assert got == {3: (4, 1), 2: (1, 2), 1: (0, 3), 4: (0, 3), 5: (0, 3)}
    got = {r.user_id: (r.total_engagement, r.engagement_rank)
           for r in activity.engagement_rank_corrected(t).collect()}
    assert got == {3: (2, 1), 2: (1, 2), 1: (0, 3), 4: (0, 3), 5: (0, 3)}


def test_follow_backs(t):
    assert [tuple(r) for r in activity.follow_backs(t).collect()] == [(2, 1)]


def test_loyal_users(t):
    got = {r.user_id: r.total_engagement for r in creators.loyal_users(t).collect()}
    assert got == {2: 2, 1: 0}


def test_inactivity_segments(t):
    got = {r[0]: r[1] for r in segments.inactivity_segments(t).collect()}
    assert got == {"Never Posted": 3, "Active User": 1, "Inactive Creator": 1}


def test_hashtag_engagement(t):
    rows = [tuple(r) for r in content.hashtag_engagement(t).collect()]
    assert rows == [("sun", 2, 2, 1.0), ("sea", 1, 1, 1.0)]
    rows = [tuple(r) for r in content.hashtag_engagement_corrected(t).collect()]
    assert rows == [("sea", 1, 5, 5.0), ("sun", 2, 6, 3.0)]


def test_posting_time(t):
    rows = [tuple(r) for r in content.posting_time_engagement(t).collect()]
    assert rows == [(9, 1, 1, 1, 3)]
    rows = sorted(tuple(r) for r in content.posting_time_engagement_corrected(t).collect())
    assert rows == [(9, 1, 2, 2, 3), (20, 2, 1, 1, 0)]


def test_influencer_candidates(t):
    rows = [(r.user_id, r.engagement_rate) for r in creators.influencer_candidates(t).collect()]
    assert rows == [(2, 2.0), (1, 0.0)]
    rows = [(r.user_id, r.engagement_rate)
            for r in creators.influencer_candidates_corrected(t).collect()]
    assert rows == [(1, 3.0), (2, 0.0)]


def test_user_segments(t):
    rows = {r.username: (r.engagement_received, r.engagement_given, r.user_segment)
            for r in segments.user_segments(t).collect()}
    assert rows["ann"] == (13, 0, "Casual/General User")
    assert rows["bob"] == (0, 0, "Casual/General User")
    assert rows["Ann"] == (0, 8, "Casual/General User")
    assert rows["dee"][2] == "Dormant User"
    assert rows["eve"][2] == "Casual/General User"
    rows = {r.user_id: (r.engagement_received, r.engagement_given, r.user_segment)
            for r in segments.user_segments_corrected(t).collect()}
    assert rows[1][:2] == (6, 0) and rows[2][:2] == (0, 2) and rows[3][:2] == (0, 4)
    assert rows[4][2] == "Dormant User" and rows[5][2] == "Casual/General User"


def test_ambassador_scores(t):
    rows = {r.username: (r.Content_Volume, r.Participation_Score, r.Ambassador_Score)
            for r in segments.ambassador_scores(t).collect()}
    assert rows == {"ann": (13, 0, 8.8), "bob": (1, 2, 0.5)}
    rows = {r.username: (r.Content_Volume, r.Participation_Score, r.Ambassador_Score)
            for r in segments.ambassador_scores_corrected(t).collect()}
    assert rows == {"ann": (2, 0, 2.0), "bob": (1, 2, 0.5)}


def test_creator_overview(t):
    rows = [tuple(r) for r in creators.creator_overview(t).collect()]
    assert rows == [("ann", 7, 7, 6), ("bob", 1, 0, 0)]
    rows = [tuple(r) for r in creators.creator_overview_corrected(t).collect()]
    assert rows == [("ann", 2, 3, 3), ("bob", 1, 0, 0)]


def test_user_segments_limit_keeps_lowest_ids(t):
    rows = [r.username for r in segments.user_segments(t, k=2).collect()]
    assert rows == ["ann", "bob"]


def test_viral_photo_multiplied_counts_in_closed_form(spark):
    """A photo with 300 likers, 200 comments and 3 tags (made up for the test)."""
    from engagekit import schemas
    from engagekit.sources.dataset import SocialTables
    users = [(i, f"u{i}", None) for i in range(1, 302)]
    frames = {
        "users": spark.createDataFrame(users, schemas.USERS),
        "photos": spark.createDataFrame([(1, "p/1", 1, None)], schemas.PHOTOS),
        "likes": spark.createDataFrame([(i, 1, None) for i in range(2, 302)], schemas.LIKES),
        "comments": spark.createDataFrame([(i, "c", 2 + i % 50, 1, None) for i in range(200)],
                                          schemas.COMMENTS),
        "follows": spark.createDataFrame([], schemas.FOLLOWS),
        "tags": spark.createDataFrame([(t, f"t{t}", None) for t in (1, 2, 3)], schemas.TAGS),
        "photo_tags": spark.createDataFrame([(1, 1), (1, 2), (1, 3)], schemas.PHOTO_TAGS),
    }
    t = SocialTables(spark, frames=frames)
    assert tuple(creators.creator_overview(t).collect()[0]) == ("u1", 60000, 60000, 60000)
    amb = segments.ambassador_scores(t).collect()[0]
    assert (amb.Content_Volume, amb.Participation_Score) == (180000, 0)
    assert amb.Ambassador_Score == (3 * 360000 + 180000) / 10


def test_products_beyond_64_bits_still_label_and_rank(spark):
    """Photo 1 has four billion likes and comments, made up as ready counts."""
    t = edge_tables(spark)
    counts = spark.createDataFrame([(p, u, 4 * 10 ** 9 if p == 1 else 1, 4 * 10 ** 9 if p == 1 else 1, 1)
                                    for p, u in [(1, 2), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2), (7, 2)]],
                                   "photo_id long, user_id long, likes long, comments long, tags long")
    for measures in (("likes", "comments"), ("likes", "comments", "tags")):
        t.derived(f"photo_stats:{measures}", lambda: counts)
    assert by(segments.user_segments(t).select("username", "user_segment"), "username").keys() == {
        "ann", "bob", "Ann", "dee", "eve"}
    assert [r.username for r in creators.creator_overview(t).select("username").collect()] == ["bob", "ann"]
    best = segments.ambassador_scores(t).select("username", "Engagement_Rate").collect()
    assert best[0].username == "bob" and best[0].Engagement_Rate == pytest.approx(2.0)
