"""Every analysis with reference SQL returns the same rows as DuckDB on the given tables."""

import os

import pytest
from conftest import assert_same_rows, data_root

from engagekit.plans import (activity, activity_sql, campaigns, campaigns_sql, content,
                             content_sql, creators, creators_sql, discovery, discovery_sql,
                             maintenance, maintenance_sql, reports, reports_sql, segments,
                             segments_sql)
from engagekit.sources.dataset import SocialTables
from engagekit.streaming import live, live_sql

CASES = [
    (activity.duplicate_usernames, activity_sql.DUPLICATE_USERNAMES),
    (activity.user_activity, activity_sql.USER_ACTIVITY),
    (activity.follower_counts, activity_sql.FOLLOWER_COUNTS),
    (activity.avg_engagement_per_post, activity_sql.AVG_ENGAGEMENT_PER_POST),
    (activity.avg_engagement_per_post_corrected, activity_sql.AVG_ENGAGEMENT_PER_POST_CORRECTED),
    (activity.user_totals, activity_sql.USER_TOTALS),
    (activity.user_totals_corrected, activity_sql.USER_TOTALS_CORRECTED),
    (activity.engagement_rank, activity_sql.ENGAGEMENT_RANK),
    (activity.engagement_rank_corrected, activity_sql.ENGAGEMENT_RANK_CORRECTED),
    (activity.monthly_engagement_rank, activity_sql.MONTHLY_ENGAGEMENT_RANK),
    (activity.follower_tiers, activity_sql.FOLLOWER_TIERS),
    (activity.engagement_type_mix, activity_sql.ENGAGEMENT_TYPE_MIX),
    (content.avg_tags_per_post, content_sql.AVG_TAGS_PER_POST),
    (content.hashtag_avg_likes, content_sql.HASHTAG_AVG_LIKES),
    (content.content_type_engagement, content_sql.CONTENT_TYPE_ENGAGEMENT),
    (content.top_hashtags_by_likes, content_sql.TOP_HASHTAGS_BY_LIKES),
    (content.hashtag_engagement, content_sql.HASHTAG_ENGAGEMENT),
    (content.hashtag_engagement_corrected, content_sql.HASHTAG_ENGAGEMENT_CORRECTED),
    (content.posting_time_engagement, content_sql.POSTING_TIME_ENGAGEMENT),
    (content.posting_time_engagement_corrected, content_sql.POSTING_TIME_ENGAGEMENT_CORRECTED),
    (content.posting_time_likes, content_sql.POSTING_TIME_LIKES),
    (content.weighted_engagement, content_sql.WEIGHTED_ENGAGEMENT),
    (content.breakout_tags, content_sql.BREAKOUT_TAGS),
    (content.monthly_trending_tags, content_sql.MONTHLY_TRENDING_TAGS),
    (content.related_tags, content_sql.RELATED_TAGS),
    (content.favourite_tags, content_sql.FAVOURITE_TAGS),
    (content.tag_count_engagement, content_sql.TAG_COUNT_ENGAGEMENT),
    (content.tag_engagement_by_month, content_sql.TAG_ENGAGEMENT_BY_MONTH),
    (creators.top_engaged_creators, creators_sql.TOP_ENGAGED_CREATORS),
    (creators.top_engaged_creators_brief, creators_sql.TOP_ENGAGED_CREATORS_BRIEF),
    (creators.top_engaged_creators_corrected, creators_sql.TOP_ENGAGED_CREATORS_CORRECTED),
    (creators.loyal_users, creators_sql.LOYAL_USERS),
    (creators.influencer_candidates, creators_sql.INFLUENCER_CANDIDATES),
    (creators.influencer_candidates_corrected, creators_sql.INFLUENCER_CANDIDATES_CORRECTED),
    (creators.influencers_by_likes, creators_sql.INFLUENCERS_BY_LIKES),
    (creators.creator_overview, creators_sql.CREATOR_OVERVIEW),
    (creators.creator_overview_corrected, creators_sql.CREATOR_OVERVIEW_CORRECTED),
    (creators.engagement_concentration, creators_sql.ENGAGEMENT_CONCENTRATION),
    (creators.best_posting_hour_per_creator, creators_sql.BEST_POSTING_HOUR_PER_CREATOR),
    (creators.decline_alerts, creators_sql.DECLINE_ALERTS),
    (creators.mutual_follow_engagement, creators_sql.MUTUAL_FOLLOW_ENGAGEMENT),
    (creators.engagement_by_hour, creators_sql.ENGAGEMENT_BY_HOUR),
    (creators.recognition_tiers, creators_sql.RECOGNITION_TIERS),
    (segments.ambassador_score_weighted, segments_sql.AMBASSADOR_SCORE_WEIGHTED),
    (segments.inactivity_segments, segments_sql.INACTIVITY_SEGMENTS),
    (segments.user_segments_corrected, segments_sql.USER_SEGMENTS_CORRECTED),
    (segments.user_segments_simple, segments_sql.USER_SEGMENTS_SIMPLE),
    (segments.ambassador_scores_corrected, segments_sql.AMBASSADOR_SCORES_CORRECTED),
    (campaigns.campaign_kpis, campaigns_sql.CAMPAIGN_KPIS),
    (campaigns.campaign_kpis_brief, campaigns_sql.CAMPAIGN_KPIS_BRIEF),
    (campaigns.audience_segment_results, campaigns_sql.AUDIENCE_SEGMENT_RESULTS),
    (content.niche_tags, content_sql.NICHE_TAGS),
    (content.hashtag_effect, content_sql.HASHTAG_EFFECT),
    (content.posting_vs_engagement_hours, content_sql.POSTING_VS_ENGAGEMENT_HOURS),
    (campaigns.campaigns_to_pause, campaigns_sql.CAMPAIGNS_TO_PAUSE),
    (reports.weekly_kpi_report, reports_sql.WEEKLY_KPI_REPORT),
    (reports.creator_monthly_report, reports_sql.CREATOR_MONTHLY_REPORT),
    (reports.signup_retention, reports_sql.SIGNUP_RETENTION),
    (discovery.recommend_photos, discovery_sql.RECOMMEND_PHOTOS),
    (discovery.home_feed, discovery_sql.HOME_FEED),
    (maintenance.load_dataset, maintenance_sql.LOAD_DATASET),
    (maintenance.load_with_constraints, maintenance_sql.LOAD_WITH_CONSTRAINTS),
    (maintenance.duplicate_keys, maintenance_sql.DUPLICATE_KEYS),
    (maintenance.orphan_rows, maintenance_sql.ORPHAN_ROWS),
    (maintenance.column_violations, maintenance_sql.COLUMN_VIOLATIONS),
    (maintenance.assign_dense_ids, maintenance_sql.ASSIGN_DENSE_IDS),
    (maintenance.rename_engagement_type, maintenance_sql.RENAME_ENGAGEMENT_TYPE),
    (maintenance.build_photo_stats, maintenance_sql.BUILD_PHOTO_STATS),
    (maintenance.build_user_stats, maintenance_sql.BUILD_USER_STATS),
    (maintenance.build_tag_stats, maintenance_sql.BUILD_TAG_STATS),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference(spark, folder, query, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} is absent")
    assert_same_rows(query(SocialTables(spark, path)), path, sql)


@pytest.mark.parametrize("query,sql", [
    (live.live_photo_engagement, live_sql.LIVE_PHOTO_ENGAGEMENT),
    (live.live_hourly_engagement, live_sql.LIVE_HOURLY_ENGAGEMENT),
    (live.live_trending_tags, live_sql.LIVE_TRENDING_TAGS),
    (live.live_user_visits, live_sql.LIVE_USER_VISITS),
], ids=["live_photo_engagement", "live_hourly_engagement", "live_trending_tags", "live_user_visits"])
def test_stream_final_state_matches_reference(spark, sf0001, query, sql):
    assert_same_rows(query(spark, sf0001), sf0001, sql)
