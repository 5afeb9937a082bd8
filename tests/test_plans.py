"""Physical plans stay on the JVM and never form a Cartesian product."""

import re

import pytest

from engagekit.plans import activity, content, creators, segments
from engagekit.sources.dataset import SocialTables

QUERIES = [activity.user_activity, activity.engagement_rank, activity.follow_backs,
           content.related_tags, content.favourite_tags, content.breakout_tags,
           creators.top_engaged_creators, creators.engagement_concentration,
           creators.mutual_follow_engagement, segments.ambassador_scores,
           segments.user_segments, creators.creator_overview]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, sf0001, query):
    df = query(SocialTables(spark, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf0001):
    df = activity.follower_counts(SocialTables(spark, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<id:bigint,username:string>", "struct<id:bigint>",
                       "struct<follower_id:bigint,followee_id:bigint>"}
    assert "likes.parquet" not in plan and "comments.parquet" not in plan


def test_date_range_reaches_the_scan(spark, sf0001):
    df = activity.monthly_engagement_rank(SocialTables(spark, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at" in plan
    assert re.search(r"comments\.parquet.*PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at[^\]]*LessThan\(created_at", plan)


@pytest.mark.parametrize("query", [activity.user_activity, segments.user_segments, activity.follower_counts],
                         ids=lambda q: q.__name__)
def test_hot_keys_do_not_multiply_scans(spark, sf0001, query):
    def scans(forced):
        if forced:
            spark.conf.set("engagekit.skew.hotKeyRows", "10")
        try:
            plan = query(SocialTables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
        finally:
            spark.conf.unset("engagekit.skew.hotKeyRows")
        return {c: len(re.findall(rf"Relation \[[^\]]*{c}#", plan)) for c in ("created_at", "comment_text", "follower_id")}, "_salt" in plan
    (plain, _), (hot, salted) = scans(False), scans(True)
    assert salted and hot == plain and any(plain.values())
