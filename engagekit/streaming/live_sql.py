"""Reference SQL (DuckDB) for the final state of the streaming jobs."""

from engagekit.plans.clean_sql import reference

LIVE_PHOTO_ENGAGEMENT = reference("""
SELECT photo_id, l AS likes, c AS comments FROM v_photo_stats WHERE l > 0 OR c > 0
""")

LIVE_HOURLY_ENGAGEMENT = reference("""
, events AS (
  SELECT date_trunc('hour', created_at) AS h, 1 AS is_like FROM v_likes WHERE created_at IS NOT NULL
  UNION ALL
  SELECT date_trunc('hour', created_at), 0 FROM v_comments WHERE created_at IS NOT NULL)
SELECT CAST(h AS TIMESTAMP) AS window_start, CAST(SUM(is_like) AS BIGINT) AS likes,
       CAST(SUM(1 - is_like) AS BIGINT) AS comments
FROM events GROUP BY h
""")

LIVE_TRENDING_TAGS = reference("""
, events AS (
  SELECT photo_id, created_at, 1 AS is_like FROM v_likes WHERE created_at IS NOT NULL
  UNION ALL
  SELECT photo_id, created_at, 0 FROM v_comments WHERE created_at IS NOT NULL)
SELECT CAST(e.created_at AS DATE) AS day, t.tag_name, CAST(SUM(is_like) AS BIGINT) AS likes,
       CAST(SUM(1 - is_like) AS BIGINT) AS comments,
       CAST(rank() OVER (PARTITION BY CAST(e.created_at AS DATE) ORDER BY COUNT(*) DESC) AS INTEGER) AS rank
FROM events e JOIN v_photo_tags pt ON pt.photo_id = e.photo_id JOIN tags t ON t.id = pt.tag_id
GROUP BY CAST(e.created_at AS DATE), t.tag_name QUALIFY rank <= 10
""")

LIVE_USER_VISITS = """
WITH actions AS (
  SELECT user_id, created_dat AS acted, 'post' AS kind FROM photos
  UNION ALL SELECT user_id, created_at, 'like' FROM (SELECT DISTINCT user_id, photo_id, created_at FROM likes)
  UNION ALL SELECT user_id, created_at, 'comment' FROM (SELECT DISTINCT id, user_id, created_at FROM comments)),
known AS (SELECT * FROM actions WHERE acted IS NOT NULL AND user_id IN (SELECT id FROM users)),
started AS (
  SELECT *, COALESCE(acted - lag(acted) OVER (PARTITION BY user_id ORDER BY acted) >= INTERVAL 30 MINUTE, TRUE) AS new FROM known),
numbered AS (
  SELECT *, SUM(CAST(new AS INTEGER)) OVER (PARTITION BY user_id ORDER BY acted RANGE UNBOUNDED PRECEDING) AS visit FROM started)
SELECT user_id, MIN(acted) AS visit_start, MAX(acted) AS visit_end, COUNT(*) FILTER (kind = 'post') AS posts,
       COUNT(*) FILTER (kind = 'like') AS likes, COUNT(*) FILTER (kind = 'comment') AS comments
FROM numbered GROUP BY user_id, visit
"""
