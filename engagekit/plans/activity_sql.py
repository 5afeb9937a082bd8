"""Reference SQL (DuckDB) for the questions in ``plans.activity``."""

from engagekit.plans.clean_sql import reference

DUPLICATE_USERNAMES = """
SELECT MIN(username) AS username, COUNT(*) AS n
FROM users GROUP BY lower(strip_accents(username)) HAVING COUNT(*) > 1
"""

USER_ACTIVITY = reference("""
SELECT user_id, username, p AS num_posts, lg AS num_likes, cg AS num_comments FROM v_user_stats
""")

FOLLOWER_COUNTS = reference("""
SELECT user_id AS id, username, followers AS followers_count, followings AS followings_count
FROM v_user_stats
""")

AVG_ENGAGEMENT_PER_POST = reference("""
SELECT user_id, username, p AS num_posts, lg AS num_likes, cg AS num_comments,
       CASE WHEN p = 0 THEN 0.0 ELSE CAST(lg + cg AS DOUBLE) / CAST(p AS DOUBLE) END
         AS avg_engagement_rate
FROM v_user_stats
""")

AVG_ENGAGEMENT_PER_POST_CORRECTED = reference("""
SELECT user_id, username, p AS num_posts, CAST(lr AS BIGINT) AS num_likes,
       CAST(cr AS BIGINT) AS num_comments,
       CASE WHEN p = 0 THEN 0.0 ELSE CAST(lr + cr AS DOUBLE) / CAST(p AS DOUBLE) END
         AS avg_engagement_rate
FROM v_user_stats
""")

USER_TOTALS = reference("""
SELECT s.user_id AS id, s.username, s.lg AS total_likes, s.cg AS total_comments,
       (SELECT COUNT(*) FROM v_photo_tags pt WHERE pt.tag_id = s.user_id) AS total_photo_tags
FROM v_user_stats s
""")

USER_TOTALS_CORRECTED = reference("""
SELECT s.user_id AS id, s.username, s.lg AS total_likes, s.cg AS total_comments,
       (SELECT COUNT(*) FROM v_photo_tags pt JOIN v_photos p ON p.id = pt.photo_id
        WHERE p.user_id = s.user_id) AS total_photo_tags
FROM v_user_stats s
""")

ENGAGEMENT_RANK = reference("""
, counted AS (
  SELECT u.id AS user_id, u.username,
         (SELECT COUNT(*) FROM v_likes l WHERE l.user_id = u.id
            AND (CAST(l.created_at AS DATE) >= DATE '2024-07-01'
                 OR CAST(l.created_at AS DATE) <= DATE '2024-07-31')) AS total_likes,
         (SELECT COUNT(*) FROM v_comments c WHERE c.user_id = u.id
            AND (CAST(c.created_at AS DATE) >= DATE '2024-07-01'
                 OR CAST(c.created_at AS DATE) <= DATE '2024-07-31')) AS total_comments
  FROM v_users u)
SELECT user_id, username, total_likes, total_comments,
       total_likes + total_comments AS total_engagement,
       CAST(RANK() OVER (ORDER BY total_likes + total_comments DESC) AS INTEGER)
         AS engagement_rank
FROM counted
""")

ENGAGEMENT_RANK_CORRECTED = reference("""
, counted AS (
  SELECT u.id AS user_id, u.username,
         (SELECT COUNT(*) FROM v_likes l WHERE l.user_id = u.id
            AND CAST(l.created_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
           AS total_likes,
         (SELECT COUNT(*) FROM v_comments c WHERE c.user_id = u.id
            AND CAST(c.created_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
           AS total_comments
  FROM v_users u)
SELECT user_id, username, total_likes, total_comments,
       total_likes + total_comments AS total_engagement,
       CAST(RANK() OVER (ORDER BY total_likes + total_comments DESC) AS INTEGER)
         AS engagement_rank
FROM counted
""")

MONTHLY_ENGAGEMENT_RANK = reference("""
, counted AS (
  SELECT u.id AS user_id, u.username,
         (SELECT COUNT(*) FROM v_likes l WHERE l.user_id = u.id
            AND CAST(l.created_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
         + (SELECT COUNT(*) FROM v_comments c WHERE c.user_id = u.id
            AND CAST(c.created_at AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-07-31')
           AS total_engagement
  FROM v_users u)
SELECT user_id, username, total_engagement,
       CAST(RANK() OVER (ORDER BY total_engagement DESC) AS INTEGER) AS engagement_rank
FROM counted
""")

FOLLOWER_TIERS = reference("""
, tiered AS (
  SELECT followers,
         CASE WHEN followers >= 100000 THEN 'mega' WHEN followers >= 10000 THEN 'macro'
              WHEN followers >= 1000 THEN 'micro' ELSE 'nano' END AS tier
  FROM v_user_stats)
SELECT tier, COUNT(*) AS users, MIN(followers) AS min_followers, MAX(followers) AS max_followers
FROM tiered GROUP BY tier
""")

ENGAGEMENT_TYPE_MIX = reference("""
, v AS (
  SELECT user_id, photo_id, Engagement_Type, lower(strip_accents(Engagement_Type)) AS k
  FROM user_interactions
  WHERE user_id IN (SELECT id FROM users) AND photo_id IN (SELECT id FROM v_photos)),
spelled AS (
  SELECT k, Engagement_Type AS spelling,
         ROW_NUMBER() OVER (PARTITION BY k ORDER BY COUNT(*) DESC, Engagement_Type) AS rn
  FROM v GROUP BY k, Engagement_Type),
counted AS (
  SELECT k, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users,
         COUNT(DISTINCT photo_id) AS photos
  FROM v GROUP BY k)
SELECT s.spelling AS engagement_type, c.events, c.users, c.photos
FROM counted c JOIN spelled s ON s.k = c.k AND s.rn = 1
""")
