"""Reference SQL (DuckDB dialect) for the cleaned tables.

``CLEAN_TABLES`` opens a ``WITH`` clause that states, independently of the
DataFrame code, how the raw exports are counted: one row per comment id,
like pair, follow edge and photo-tag pair; rows naming missing users, photos
or tags dropped; a repeated like or follow keeps its earliest non-null time.
Each reference query appends its own CTEs (``, name AS (...)``) and a final
``SELECT``. The tests run these over the same Parquet files with DuckDB and
compare the rows with the Spark results.
"""

CLEAN_TABLES = """
WITH
v_users AS (SELECT id, username, created_at FROM users),
v_photos AS (
  SELECT id, image_url, user_id, created_dat FROM photos
  WHERE user_id IN (SELECT id FROM users)),
v_likes AS (
  SELECT user_id, photo_id, MIN(created_at) AS created_at FROM likes
  WHERE user_id IN (SELECT id FROM users) AND photo_id IN (SELECT id FROM v_photos)
  GROUP BY user_id, photo_id),
v_comments AS (
  SELECT DISTINCT id, comment_text, user_id, photo_id, created_at FROM comments
  WHERE user_id IN (SELECT id FROM users) AND photo_id IN (SELECT id FROM v_photos)),
v_follows AS (
  SELECT follower_id, followee_id, MIN(created_at) AS created_at FROM follows
  WHERE follower_id IN (SELECT id FROM users) AND followee_id IN (SELECT id FROM users)
  GROUP BY follower_id, followee_id),
v_photo_tags AS (
  SELECT DISTINCT photo_id, tag_id FROM photo_tags
  WHERE photo_id IN (SELECT id FROM v_photos) AND tag_id IN (SELECT id FROM tags)),
v_photo_stats AS (
  SELECT p.id AS photo_id, p.user_id, p.created_dat,
         (SELECT COUNT(*) FROM v_likes l WHERE l.photo_id = p.id) AS l,
         (SELECT COUNT(*) FROM v_comments c WHERE c.photo_id = p.id) AS c,
         (SELECT COUNT(*) FROM v_photo_tags t WHERE t.photo_id = p.id) AS t
  FROM v_photos p),
v_user_stats AS (
  SELECT u.id AS user_id, u.username, u.created_at,
         (SELECT COUNT(*) FROM v_photos p WHERE p.user_id = u.id) AS p,
         (SELECT MAX(created_dat) FROM v_photos p WHERE p.user_id = u.id) AS last_post,
         (SELECT COUNT(*) FROM v_likes l WHERE l.user_id = u.id) AS lg,
         (SELECT COUNT(*) FROM v_comments c WHERE c.user_id = u.id) AS cg,
         (SELECT COUNT(DISTINCT photo_id) FROM v_comments c WHERE c.user_id = u.id) AS cd,
         (SELECT COALESCE(SUM(l), 0) FROM v_photo_stats s WHERE s.user_id = u.id) AS lr,
         (SELECT COALESCE(SUM(c), 0) FROM v_photo_stats s WHERE s.user_id = u.id) AS cr,
         (SELECT COUNT(*) FROM v_follows f WHERE f.followee_id = u.id) AS followers,
         (SELECT COUNT(*) FROM v_follows f WHERE f.follower_id = u.id) AS followings
  FROM v_users u)
"""


def reference(body: str) -> str:
    """A complete reference query: the cleaned tables followed by ``body``."""
    return CLEAN_TABLES + body
