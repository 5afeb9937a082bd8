"""Reference SQL (DuckDB) for the questions in ``plans.content``."""

from engagekit.plans.clean_sql import reference

AVG_TAGS_PER_POST = reference("""
SELECT CAST((SELECT COUNT(*) FROM v_photo_tags) AS DOUBLE)
       / NULLIF(CAST((SELECT COUNT(*) FROM v_photos) AS DOUBLE), 0) AS avg_tags_per_post
""")

_TAG_LIKES = """
, per_tag AS (
  SELECT pt.tag_id, COUNT(*) AS photos, SUM(s.l) AS likes, SUM(s.c) AS comments
  FROM v_photo_tags pt JOIN v_photo_stats s ON s.photo_id = pt.photo_id
  GROUP BY pt.tag_id)
"""

HASHTAG_AVG_LIKES = reference(_TAG_LIKES + """
SELECT t.tag_name, CAST(p.likes AS DOUBLE) / CAST(p.photos AS DOUBLE) AS avg_likes_per_post
FROM per_tag p JOIN tags t ON t.id = p.tag_id
""")

CONTENT_TYPE_ENGAGEMENT = HASHTAG_AVG_LIKES

TOP_HASHTAGS_BY_LIKES = reference(_TAG_LIKES + """
SELECT t.tag_name,
       round_even(CAST(p.likes AS DOUBLE) / CAST(p.photos AS DOUBLE) * 100.0, 0) / 100.0
         AS avg_Likes
FROM per_tag p JOIN tags t ON t.id = p.tag_id
ORDER BY avg_Likes DESC, t.tag_name LIMIT 10
""")

HASHTAG_ENGAGEMENT = reference(_TAG_LIKES + """
SELECT t.tag_name, p.photos AS total_photos, p.photos AS total_engagement,
       CAST(p.photos AS DOUBLE) / CAST(p.photos AS DOUBLE) AS engagement_rate
FROM per_tag p JOIN tags t ON t.id = p.tag_id
ORDER BY total_engagement DESC, t.tag_name LIMIT 10
""")

HASHTAG_ENGAGEMENT_CORRECTED = reference(_TAG_LIKES + """
SELECT t.tag_name, p.photos AS total_photos, CAST(p.likes + p.comments AS BIGINT) AS total_engagement,
       CAST(p.likes + p.comments AS DOUBLE) / CAST(p.photos AS DOUBLE) AS engagement_rate
FROM per_tag p JOIN tags t ON t.id = p.tag_id
ORDER BY engagement_rate DESC, t.tag_name LIMIT 10
""")

POSTING_TIME_ENGAGEMENT = reference("""
SELECT CAST(hour(created_dat) AS INTEGER) AS post_hour,
       CAST(dayofweek(created_dat) + 1 AS INTEGER) AS post_day,
       COUNT(*) AS total_photos_posted, COUNT(*) AS total_likes_received,
       CAST(SUM(c) AS BIGINT) AS total_comments_made
FROM v_photo_stats WHERE l > 0 AND c > 0 GROUP BY 1, 2
""")

POSTING_TIME_ENGAGEMENT_CORRECTED = reference("""
SELECT CAST(hour(created_dat) AS INTEGER) AS post_hour,
       CAST(dayofweek(created_dat) + 1 AS INTEGER) AS post_day,
       COUNT(*) AS total_photos_posted, CAST(SUM(l) AS BIGINT) AS total_likes_received,
       CAST(SUM(c) AS BIGINT) AS total_comments_made
FROM v_photo_stats GROUP BY 1, 2
""")

POSTING_TIME_LIKES = reference("""
SELECT CAST(hour(created_dat) AS INTEGER) AS post_hour,
       CAST(dayofweek(created_dat) + 1 AS INTEGER) AS post_day,
       COUNT(*) AS total_photos_posted, COUNT(*) AS total_likes_received
FROM v_photo_stats WHERE l > 0 GROUP BY 1, 2
""")

WEIGHTED_ENGAGEMENT = reference("""
SELECT photo_id, user_id, l AS likes, c AS comments, l + 3 * c AS weighted_engagement
FROM v_photo_stats
""")

BREAKOUT_TAGS = reference(_TAG_LIKES + """
, platform AS (
  SELECT CAST(SUM(l) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS platform_rate
  FROM v_photo_stats)
SELECT t.tag_name, CAST(p.likes AS DOUBLE) / CAST(p.photos AS DOUBLE) AS tag_rate,
       platform.platform_rate
FROM per_tag p JOIN tags t ON t.id = p.tag_id, platform
WHERE CAST(p.likes AS DOUBLE) / CAST(p.photos AS DOUBLE) > 2.5 * platform.platform_rate
""")

MONTHLY_TRENDING_TAGS = reference("""
, per_month AS (
  SELECT CAST(date_trunc('month', p.created_dat) AS DATE) AS month, pt.tag_id,
         COUNT(DISTINCT p.id) AS photos
  FROM v_photo_tags pt JOIN v_photos p ON p.id = pt.photo_id
  WHERE p.created_dat IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT month, tag_id, photos,
         CAST(RANK() OVER (PARTITION BY month ORDER BY photos DESC) AS INTEGER) AS rank
  FROM per_month)
SELECT r.month, t.tag_name, r.photos, r.rank
FROM ranked r JOIN tags t ON t.id = r.tag_id WHERE r.rank <= 5
""")

RELATED_TAGS = reference("""
, named AS (SELECT pt.photo_id, t.tag_name FROM v_photo_tags pt JOIN tags t ON t.id = pt.tag_id)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, COUNT(*) AS photos
FROM named a JOIN named b ON a.photo_id = b.photo_id AND a.tag_name < b.tag_name
GROUP BY 1, 2
""")

FAVOURITE_TAGS = reference("""
, per AS (
  SELECT l.user_id, t.tag_name, COUNT(DISTINCT l.photo_id) AS liked_photos
  FROM v_likes l JOIN v_photo_tags pt ON pt.photo_id = l.photo_id JOIN tags t ON t.id = pt.tag_id
  GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY liked_photos DESC, tag_name) AS rn
  FROM per)
SELECT user_id, tag_name, liked_photos FROM ranked WHERE rn = 1
""")

TAG_COUNT_ENGAGEMENT = reference("""
SELECT t AS tag_count, COUNT(*) AS photos,
       CAST(SUM(l) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_likes,
       CAST(SUM(c) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_comments
FROM v_photo_stats GROUP BY t
""")

TAG_ENGAGEMENT_BY_MONTH = reference("""
, events AS (
  SELECT photo_id, CAST(date_trunc('month', created_at) AS DATE) AS month, 1 AS l, 0 AS c
  FROM v_likes WHERE created_at IS NOT NULL
  UNION ALL
  SELECT photo_id, CAST(date_trunc('month', created_at) AS DATE) AS month, 0 AS l, 1 AS c
  FROM v_comments WHERE created_at IS NOT NULL)
SELECT t.tag_name, e.month, CAST(SUM(e.l) AS BIGINT) AS likes, CAST(SUM(e.c) AS BIGINT) AS comments
FROM events e JOIN v_photo_tags pt ON pt.photo_id = e.photo_id JOIN tags t ON t.id = pt.tag_id
GROUP BY t.tag_name, e.month
""")

NICHE_TAGS = reference("""
, drawn AS (
  SELECT p.id, (SELECT COUNT(*) FROM v_likes l WHERE l.photo_id = p.id)
             + (SELECT COUNT(*) FROM v_comments c WHERE c.photo_id = p.id) AS e
  FROM v_photos p),
per_tag AS (
  SELECT tag_id, COUNT(*) AS photos, SUM(e)::BIGINT AS engagement FROM v_photo_tags JOIN drawn ON photo_id = drawn.id GROUP BY 1)
SELECT tag_name, photos, engagement, engagement / photos::DOUBLE AS engagement_rate,
       (SELECT SUM(e)::DOUBLE / COUNT(*) FROM drawn) AS platform_rate
FROM per_tag JOIN tags ON tags.id = tag_id
WHERE engagement_rate > platform_rate AND photos <= (SELECT median(photos) FROM per_tag)
""")

POSTING_VS_ENGAGEMENT_HOURS = reference("""
, acts AS (
  SELECT created_dat AS moment, 1 AS p, 0 AS l, 0 AS c FROM v_photos
  UNION ALL SELECT l.created_at, 0, 1, 0 FROM v_likes l SEMI JOIN v_photos p ON p.id = l.photo_id
  UNION ALL SELECT c.created_at, 0, 0, 1 FROM v_comments c SEMI JOIN v_photos p ON p.id = c.photo_id),
slots AS (
  SELECT (dayofweek(moment) + 1)::INT AS day, hour(moment)::INT AS hour, SUM(p)::BIGINT AS photos, SUM(l)::BIGINT AS likes, SUM(c)::BIGINT AS comments
  FROM acts WHERE moment IS NOT NULL GROUP BY 1, 2)
SELECT *, photos / NULLIF(SUM(photos) OVER (), 0)::DOUBLE AS post_share,
       (likes + comments) / NULLIF(SUM(likes + comments) OVER (), 0)::DOUBLE AS engagement_share
FROM slots
""")

HASHTAG_EFFECT = reference("""
, timed AS (
  SELECT user_id, year(created_dat) AS y, l + c AS e,
         CASE WHEN t = 0 THEN '0' WHEN t <= 2 THEN '1-2' WHEN t <= 5 THEN '3-5' ELSE '6+' END AS band
  FROM v_photo_stats WHERE created_dat IS NOT NULL),
untagged AS (SELECT user_id, y, AVG(e) AS usual FROM timed WHERE band = '0' GROUP BY user_id, y)
SELECT p.band, COUNT(*) AS photos, COUNT(u.usual) AS matched_photos,
       AVG(p.e) - (SELECT AVG(e) FROM timed WHERE band = '0') AS plain_difference,
       AVG(p.e - u.usual) AS matched_difference
FROM timed p LEFT JOIN untagged u ON u.user_id = p.user_id AND u.y = p.y
WHERE p.band <> '0' GROUP BY p.band
""")
