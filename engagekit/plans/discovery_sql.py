"""Reference SQL (DuckDB) for ``plans.discovery``."""

from engagekit.plans.clean_sql import reference

RECOMMEND_PHOTOS = reference("""
, favourites AS (
  SELECT l.user_id, pt.tag_id FROM v_likes l JOIN v_photo_tags pt ON pt.photo_id = l.photo_id
  JOIN tags t ON t.id = pt.tag_id GROUP BY l.user_id, pt.tag_id, t.tag_name
  QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY COUNT(*) DESC, t.tag_name) <= 3),
popular AS (
  SELECT p.id AS photo_id, p.user_id AS owner_id, COUNT(l.user_id) AS likes
  FROM v_photos p LEFT JOIN v_likes l ON l.photo_id = p.id GROUP BY p.id, p.user_id),
candidates AS (SELECT DISTINCT f.user_id, pt.photo_id FROM favourites f JOIN v_photo_tags pt ON pt.tag_id = f.tag_id)
SELECT c.user_id, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY p.likes DESC, p.photo_id) AS INTEGER) AS rank,
       p.photo_id, p.likes
FROM candidates c JOIN popular p ON p.photo_id = c.photo_id
ANTI JOIN v_likes l ON l.user_id = c.user_id AND l.photo_id = c.photo_id
WHERE p.owner_id <> c.user_id
QUALIFY rank <= 10
""")

HOME_FEED = reference("""
, edges AS (SELECT follower_id, followee_id FROM v_follows WHERE follower_id <> followee_id)
SELECT f.follower_id AS user_id,
       CAST(row_number() OVER (PARTITION BY f.follower_id
                               ORDER BY b.follower_id IS NOT NULL DESC, p.created_dat DESC, p.id) AS INTEGER) AS rank,
       p.id AS photo_id, p.user_id AS author_id, b.follower_id IS NOT NULL AS mutual
FROM edges f JOIN v_photos p ON p.user_id = f.followee_id
LEFT JOIN edges b ON b.follower_id = f.followee_id AND b.followee_id = f.follower_id
ANTI JOIN v_likes l ON l.user_id = f.follower_id AND l.photo_id = p.id
WHERE p.created_dat < TIMESTAMP '2025-01-01' AND p.created_dat >= TIMESTAMP '2024-12-02'
QUALIFY rank <= 20
""")
