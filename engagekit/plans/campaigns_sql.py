"""Reference SQL (DuckDB) for the questions in ``plans.campaigns``."""

_SUMS = """
SUM(impressions) AS imp, SUM(clicks) AS clk, SUM(conversions) AS conv,
SUM(spend) AS spend, SUM(revenue) AS revenue
"""

CAMPAIGN_KPIS = f"""
WITH s AS (SELECT campaign_id, ad_format, {_SUMS} FROM ad_campaigns GROUP BY 1, 2)
SELECT campaign_id, ad_format, CAST(imp AS BIGINT) AS total_impressions,
       CAST(clk AS BIGINT) AS total_clicks,
       CAST(clk AS DOUBLE) / NULLIF(CAST(imp AS DOUBLE), 0) * 100.0 AS CTR_percent,
       CAST(conv AS DOUBLE) / NULLIF(CAST(clk AS DOUBLE), 0) * 100.0 AS CVR_percent,
       CAST(spend AS DOUBLE) / NULLIF(CAST(conv AS DOUBLE), 0) AS CPA,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(spend AS DOUBLE), 0) AS ROAS
FROM s ORDER BY CPA ASC NULLS FIRST, ROAS DESC NULLS LAST
"""

CAMPAIGN_KPIS_BRIEF = f"""
WITH s AS (SELECT campaign_id, {_SUMS} FROM ad_campaigns GROUP BY 1)
SELECT campaign_id,
       CAST(clk AS DOUBLE) / NULLIF(CAST(imp AS DOUBLE), 0) * 100.0 AS CTR_percent,
       CAST(conv AS DOUBLE) / NULLIF(CAST(clk AS DOUBLE), 0) * 100.0 AS CVR_percent,
       CAST(spend AS DOUBLE) / NULLIF(CAST(conv AS DOUBLE), 0) AS CPA,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(spend AS DOUBLE), 0) AS ROAS
FROM s
"""

CAMPAIGNS_TO_PAUSE = f"""
WITH s AS (SELECT campaign_id, {_SUMS} FROM ad_campaigns GROUP BY 1),
r AS (SELECT campaign_id,
             CAST(spend AS DOUBLE) / NULLIF(CAST(conv AS DOUBLE), 0) AS CPA,
             CAST(revenue AS DOUBLE) / NULLIF(CAST(spend AS DOUBLE), 0) AS ROAS FROM s),
a AS (SELECT CAST(SUM(CAST(CPA AS DECIMAL(38, 18))) AS DOUBLE) / CAST(COUNT(CPA) AS DOUBLE)
      AS avg_cpa FROM r)
SELECT r.campaign_id, r.ROAS, r.CPA, a.avg_cpa FROM r, a
WHERE r.ROAS < 1.5 AND r.CPA > a.avg_cpa
"""

AUDIENCE_SEGMENT_RESULTS = """
WITH s AS (
  SELECT audience_segment, COUNT(*) AS n, SUM(impressions)::BIGINT AS i, SUM(clicks)::BIGINT AS c,
         SUM(conversions)::BIGINT AS v, SUM(spend) AS cost, SUM(revenue) AS won
  FROM ad_campaigns GROUP BY ALL)
SELECT audience_segment, n AS campaigns, i AS total_impressions, c AS total_clicks, v AS total_conversions,
       cost AS total_spend, won AS total_revenue, c::DOUBLE / NULLIF(i, 0) * 100 AS CTR_percent,
       v::DOUBLE / NULLIF(c, 0) * 100 AS CVR_percent, cost::DOUBLE / NULLIF(v, 0) AS CPA,
       won::DOUBLE / NULLIF(cost::DOUBLE, 0) AS ROAS
FROM s
"""
