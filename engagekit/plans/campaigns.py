"""Ad campaign measures: click-through, conversion, cost per acquisition, ROAS.

Sums are exact (BIGINT counts, DECIMAL money) and each ratio divides two
sums once, as doubles; a zero divisor or an all-null sum gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions import ratio
from engagekit.sources.dataset import SocialTables, dataset_job


def campaign_ratios(ads: DataFrame, by=("campaign_id", "ad_format")) -> DataFrame:
    """Per group: summed measures and CTR_percent, CVR_percent, CPA and ROAS."""
    s = ads.groupBy(*by).agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("_conv"),
        F.sum("spend").alias("_spend"),
        F.sum("revenue").alias("_revenue"))
    return (s.withColumn("CTR_percent", ratio("total_clicks", "total_impressions") * F.lit(100.0))
            .withColumn("CVR_percent", ratio("_conv", "total_clicks") * F.lit(100.0))
            .withColumn("CPA", ratio("_spend", "_conv"))
            .withColumn("ROAS", ratio("_revenue", "_spend")))


@dataset_job
def campaign_kpis(t: SocialTables) -> DataFrame:
    """Per (campaign, format): CTR, CVR, CPA and ROAS; CPA ascending, ROAS descending."""
    r = campaign_ratios(t.ad_campaigns)
    return (r.select("campaign_id", "ad_format", "total_impressions", "total_clicks",
                     "CTR_percent", "CVR_percent", "CPA", "ROAS")
            .orderBy(F.col("CPA").asc_nulls_first(), F.col("ROAS").desc_nulls_last(),
                     "campaign_id", "ad_format"))


@dataset_job
def campaign_kpis_brief(t: SocialTables) -> DataFrame:
    """Per campaign: CTR, CVR, CPA and ROAS."""
    r = campaign_ratios(t.ad_campaigns, by=("campaign_id",))
    return r.select("campaign_id", "CTR_percent", "CVR_percent", "CPA", "ROAS")


@dataset_job
def campaigns_to_pause(t: SocialTables, min_roas: float = 1.5) -> DataFrame:
    """Campaigns with ROAS below ``min_roas`` and CPA above the mean CPA of campaigns.

    The mean adds the CPAs as exact decimals (18 places), so it does not
    depend on the order in which partitions are summed.
    """
    r = campaign_ratios(t.ad_campaigns, by=("campaign_id",))
    avg_cpa = r.agg(ratio(F.sum(F.col("CPA").cast("decimal(38,18)")),
                          F.count("CPA"))).scalar()
    return (r.withColumn("avg_cpa", avg_cpa)
            .filter((F.col("ROAS") < F.lit(min_roas)) & (F.col("CPA") > F.col("avg_cpa")))
            .select("campaign_id", "ROAS", "CPA", "avg_cpa"))


@dataset_job
def audience_segment_results(t: SocialTables) -> DataFrame:
    """Campaign results per audience segment, to move budget towards the segments that pay back."""
    ads = t.ad_campaigns
    money = [F.sum(c).cast("decimal(20,2)").alias(f"total_{c}") for c in ("spend", "revenue")]
    sums = ads.groupBy("audience_segment").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("conversions").alias("total_conversions"), *money)
    ratios = campaign_ratios(ads, by=("audience_segment",))
    return sums.join(ratios, "audience_segment").select(
        "audience_segment", "campaigns", "total_impressions", "total_clicks", "total_conversions",
        "total_spend", "total_revenue", "CTR_percent", "CVR_percent", "CPA", "ROAS")
