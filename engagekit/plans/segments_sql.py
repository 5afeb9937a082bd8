"""Reference SQL (DuckDB) for the questions in ``plans.segments``."""

from engagekit.plans.clean_sql import reference

INACTIVITY_SEGMENTS = reference("""
SELECT CASE WHEN p > 0 AND last_post < TIMESTAMP '2024-10-03 00:00:00' THEN 'Inactive Creator'
            WHEN p = 0 THEN 'Never Posted' ELSE 'Active User' END AS User_Category,
       COUNT(*) AS Total_Users_in_Segment
FROM v_user_stats GROUP BY 1
""")

USER_SEGMENTS_CORRECTED = reference("""
SELECT user_id, username, p AS posts_made, CAST(lr + cr AS BIGINT) AS engagement_received,
       lg + cg AS engagement_given,
       CASE WHEN p > 4 AND lr + cr > 160 THEN 'Influencer/Creator'
            WHEN p <= 1 AND lg + cg > 450 THEN 'Heavy Lurker/Socializer'
            WHEN p = 0 AND lg + cg = 0 AND created_at < TIMESTAMP '2024-01-01 00:00:00'
              THEN 'Dormant User'
            ELSE 'Casual/General User' END AS user_segment
FROM v_user_stats
""")

USER_SEGMENTS_SIMPLE = reference("""
SELECT username,
       CASE WHEN p > 4 AND lr + cr > 160 THEN 'Influencer/Creator'
            WHEN p <= 1 AND lg + cg > 450 THEN 'Heavy Lurker/Socializer'
            WHEN p = 0 AND lg + cg = 0 THEN 'Dormant User'
            ELSE 'Casual/General User' END AS user_segment
FROM v_user_stats
""")

AMBASSADOR_SCORES_CORRECTED = reference("""
SELECT username, p AS Content_Volume, CAST(lr + cr AS DOUBLE) / CAST(p AS DOUBLE) AS Engagement_Rate,
       lg + cg AS Participation_Score, followers AS Total_Followers,
       CAST(3 * (lr + cr) + 2 * (lg + cg) + p AS DOUBLE) / 10.0 AS Ambassador_Score
FROM v_user_stats WHERE p > 0
ORDER BY Ambassador_Score DESC, user_id LIMIT 10
""")

AMBASSADOR_SCORE_WEIGHTED = reference("""
, creators AS (
  SELECT user_id, username, p AS volume, CAST(lr + cr AS BIGINT) AS engagement,
         lg + cg AS participation
  FROM v_user_stats WHERE p > 0),
top AS (SELECT MAX(engagement) AS e, MAX(participation) AS g, MAX(volume) AS v FROM creators)
SELECT c.user_id, c.username, c.volume, c.engagement, c.participation,
       CAST(0.4 AS DOUBLE) * COALESCE(CAST(c.engagement AS DOUBLE) / NULLIF(CAST(top.e AS DOUBLE), 0), 0.0)
       + CAST(0.3 AS DOUBLE) * COALESCE(CAST(c.participation AS DOUBLE) / NULLIF(CAST(top.g AS DOUBLE), 0), 0.0)
       + CAST(0.3 AS DOUBLE) * COALESCE(CAST(c.volume AS DOUBLE) / NULLIF(CAST(top.v AS DOUBLE), 0), 0.0)
         AS ambassador_score
FROM creators c, top
ORDER BY ambassador_score DESC, c.user_id LIMIT 10
""")
