"""Reference SQL (DuckDB) for the questions in ``plans.creators``."""

from engagekit.plans.clean_sql import reference

_ENGAGED = """
, engaged AS (
  SELECT s.user_id, s.username, s.p AS total_posts,
         (SELECT COUNT(DISTINCT l.user_id) FROM v_likes l JOIN v_photos p ON p.id = l.photo_id
          WHERE p.user_id = s.user_id) AS likers,
         CAST(s.lr AS BIGINT) AS likes_sum, CAST(s.cr AS BIGINT) AS total_comments_received
  FROM v_user_stats s WHERE s.p > 0)
"""

TOP_ENGAGED_CREATORS = reference(_ENGAGED + """
SELECT username, total_posts, likers AS total_likes_received, total_comments_received,
       likers + total_comments_received AS total_engagement,
       CAST(likers + total_comments_received AS DOUBLE) / CAST(total_posts AS DOUBLE)
         AS engagement_rate_per_post
FROM engaged ORDER BY engagement_rate_per_post DESC, user_id LIMIT 10
""")

TOP_ENGAGED_CREATORS_BRIEF = reference(_ENGAGED + """
SELECT username, total_posts, likers AS total_likes_received, total_comments_received,
       CAST(likers + total_comments_received AS DOUBLE) / CAST(total_posts AS DOUBLE)
         AS engagement_rate_per_post
FROM engaged ORDER BY engagement_rate_per_post DESC, user_id LIMIT 10
""")

TOP_ENGAGED_CREATORS_CORRECTED = reference(_ENGAGED + """
SELECT username, total_posts, likes_sum AS total_likes_received, total_comments_received,
       likes_sum + total_comments_received AS total_engagement,
       CAST(likes_sum + total_comments_received AS DOUBLE) / CAST(total_posts AS DOUBLE)
         AS engagement_rate_per_post
FROM engaged ORDER BY engagement_rate_per_post DESC, user_id LIMIT 10
""")

LOYAL_USERS = reference("""
SELECT s.user_id, s.username, s.lg AS total_likes, s.cd AS total_comments,
       s.p AS total_photos_posted, s.followers AS total_followers,
       (SELECT COUNT(DISTINCT pt.tag_id) FROM v_photo_tags pt JOIN v_photos p ON p.id = pt.photo_id
        WHERE p.user_id = s.user_id) AS unique_tags_used,
       s.lg + s.cd AS total_engagement
FROM v_user_stats s WHERE s.p > 0
ORDER BY total_engagement DESC, total_followers DESC, total_photos_posted DESC, s.user_id
LIMIT 10
""")

INFLUENCER_CANDIDATES = reference("""
SELECT user_id, username, lg AS total_likes, cd AS total_comments, p AS total_photos_posted,
       followers AS total_followers,
       CAST(lg + cd AS DOUBLE) / CAST(p AS DOUBLE) AS engagement_rate
FROM v_user_stats WHERE p > 0 AND followers > 0
ORDER BY engagement_rate DESC, total_followers DESC, total_photos_posted DESC, user_id
LIMIT 10
""")

INFLUENCER_CANDIDATES_CORRECTED = reference("""
SELECT user_id, username, CAST(lr AS BIGINT) AS total_likes, CAST(cr AS BIGINT) AS total_comments,
       p AS total_photos_posted, followers AS total_followers,
       CAST(lr + cr AS DOUBLE) / CAST(p AS DOUBLE) AS engagement_rate
FROM v_user_stats WHERE p > 0 AND followers > 0
ORDER BY engagement_rate DESC, total_followers DESC, total_photos_posted DESC, user_id
LIMIT 10
""")

INFLUENCERS_BY_LIKES = reference("""
SELECT username, lg AS total_likes, followers AS total_followers,
       CAST(lg AS DOUBLE) / CAST(p AS DOUBLE) AS engagement_rate
FROM v_user_stats WHERE p > 0 AND followers > 0
ORDER BY engagement_rate DESC, total_followers DESC, user_id
LIMIT 10
""")

# The multiplying join itself, materialised, as the legacy report runs it.
CREATOR_OVERVIEW = reference("""
, joined AS (
  SELECT p.user_id, p.id AS photo_id, l.user_id AS liker, c.id AS comment_id
  FROM v_photos p
  LEFT JOIN v_likes l ON l.photo_id = p.id
  LEFT JOIN v_comments c ON c.photo_id = p.id)
SELECT u.username, COUNT(j.photo_id) AS total_posts_made, COUNT(j.liker) AS total_likes_received,
       COUNT(j.comment_id) AS total_comments_received
FROM joined j JOIN v_users u ON u.id = j.user_id
GROUP BY u.id, u.username
ORDER BY total_posts_made DESC, total_likes_received DESC, u.id LIMIT 10
""")

CREATOR_OVERVIEW_CORRECTED = reference("""
SELECT username, p AS total_posts_made, CAST(lr AS BIGINT) AS total_likes_received,
       CAST(cr AS BIGINT) AS total_comments_received
FROM v_user_stats WHERE p > 0
ORDER BY total_posts_made DESC, total_likes_received DESC, user_id LIMIT 10
""")

ENGAGEMENT_CONCENTRATION = reference("""
, creators AS (
  SELECT user_id, lr + cr AS received,
         ROW_NUMBER() OVER (ORDER BY lr + cr DESC, user_id) AS pos
  FROM v_user_stats WHERE p > 0),
sizes AS (SELECT COUNT(*) AS n, CAST(ceil(0.2 * COUNT(*)) AS BIGINT) AS top_n FROM creators)
SELECT sizes.n AS creators, sizes.top_n AS top_creators,
       CAST((SELECT SUM(received) FROM creators WHERE pos <= sizes.top_n) AS DOUBLE)
       / NULLIF(CAST((SELECT SUM(received) FROM creators) AS DOUBLE), 0) AS top_share
FROM sizes
""")

BEST_POSTING_HOUR_PER_CREATOR = reference("""
, events AS (
  SELECT p.user_id, CAST(hour(l.created_at) AS INTEGER) AS hr
  FROM v_likes l JOIN v_photos p ON p.id = l.photo_id WHERE l.created_at IS NOT NULL
  UNION ALL
  SELECT p.user_id, CAST(hour(c.created_at) AS INTEGER)
  FROM v_comments c JOIN v_photos p ON p.id = c.photo_id WHERE c.created_at IS NOT NULL),
per AS (SELECT user_id, hr, COUNT(*) AS events FROM events GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY events DESC, hr) AS rn FROM per)
SELECT user_id, hr AS best_hour, events FROM ranked WHERE rn = 1
""")

DECLINE_ALERTS = reference("""
, events AS (
  SELECT p.user_id, l.created_at AS ts FROM v_likes l JOIN v_photos p ON p.id = l.photo_id
  UNION ALL
  SELECT p.user_id, c.created_at FROM v_comments c JOIN v_photos p ON p.id = c.photo_id),
per AS (
  SELECT user_id,
         COUNT(*) FILTER (WHERE ts >= TIMESTAMP '2024-12-04' AND ts < TIMESTAMP '2024-12-18')
           AS previous,
         COUNT(*) FILTER (WHERE ts >= TIMESTAMP '2024-12-18' AND ts < TIMESTAMP '2025-01-01')
           AS recent
  FROM events GROUP BY user_id)
SELECT user_id, previous, recent,
       CAST(recent AS DOUBLE) / CAST(previous AS DOUBLE) - 1.0 AS change
FROM per WHERE previous > 0 AND 5 * recent <= 4 * previous
""")

MUTUAL_FOLLOW_ENGAGEMENT = reference("""
, edges AS (
  SELECT f.follower_id, f.followee_id,
         EXISTS (SELECT 1 FROM v_follows r
                 WHERE r.follower_id = f.followee_id AND r.followee_id = f.follower_id) AS mutual
  FROM v_follows f WHERE f.follower_id <> f.followee_id),
per_edge AS (
  SELECT e.mutual,
         (SELECT COUNT(*) FROM v_likes l JOIN v_photos p ON p.id = l.photo_id
          WHERE l.user_id = e.follower_id AND p.user_id = e.followee_id) AS likes
  FROM edges e)
SELECT CASE WHEN mutual THEN 'mutual' ELSE 'one_way' END AS kind, COUNT(*) AS edges,
       CAST(SUM(likes) AS BIGINT) AS likes,
       CAST(SUM(likes) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS likes_per_edge
FROM per_edge GROUP BY 1
""")

ENGAGEMENT_BY_HOUR = reference("""
, per AS (
  SELECT hr, COUNT(*) FILTER (WHERE kind = 'l') AS likes, COUNT(*) FILTER (WHERE kind = 'c') AS comments
  FROM (SELECT CAST(hour(created_at) AS INTEGER) AS hr, 'l' AS kind FROM v_likes
        WHERE created_at IS NOT NULL
        UNION ALL
        SELECT CAST(hour(created_at) AS INTEGER), 'c' FROM v_comments
        WHERE created_at IS NOT NULL) e
  GROUP BY hr)
SELECT hr AS hour, likes, comments,
       CAST(likes + comments AS DOUBLE) / CAST(SUM(likes + comments) OVER () AS DOUBLE) AS share
FROM per
""")

RECOGNITION_TIERS = reference("""
, creators AS (
  SELECT user_id, username, CAST(lr + cr AS BIGINT) AS received FROM v_user_stats WHERE p > 0),
ranked AS (
  SELECT *, CAST(RANK() OVER (ORDER BY received DESC) AS INTEGER) AS engagement_rank,
         COUNT(*) OVER () AS n
  FROM creators)
SELECT user_id, username, received, engagement_rank,
       CAST(engagement_rank - 1 AS DOUBLE) / CAST(n AS DOUBLE) AS percentile,
       CASE WHEN CAST(engagement_rank - 1 AS DOUBLE) / CAST(n AS DOUBLE) < 0.10 THEN 'gold'
            WHEN CAST(engagement_rank - 1 AS DOUBLE) / CAST(n AS DOUBLE) < 0.25 THEN 'silver'
            WHEN CAST(engagement_rank - 1 AS DOUBLE) / CAST(n AS DOUBLE) < 0.50 THEN 'bronze'
            ELSE 'rising' END AS tier
FROM ranked
""")

