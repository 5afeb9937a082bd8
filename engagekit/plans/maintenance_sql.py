"""Reference SQL (DuckDB) for the table jobs in ``plans.maintenance``."""

from engagekit.plans.clean_sql import reference

LOAD_DATASET = """
SELECT 'users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'photos', COUNT(*) FROM photos
UNION ALL SELECT 'follows', COUNT(*) FROM follows
UNION ALL SELECT 'comments', COUNT(*) FROM comments
UNION ALL SELECT 'likes', COUNT(*) FROM likes
UNION ALL SELECT 'tags', COUNT(*) FROM tags
UNION ALL SELECT 'photo_tags', COUNT(*) FROM photo_tags
UNION ALL SELECT 'ad_campaigns', COUNT(*) FROM ad_campaigns
UNION ALL SELECT 'user_interactions', COUNT(*) FROM user_interactions
"""

DUPLICATE_KEYS = """
SELECT 'users.pk' AS constraint_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS n
  FROM users GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'photos.pk', CAST(id AS VARCHAR), COUNT(*) FROM photos GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'comments.pk', CAST(id AS VARCHAR), COUNT(*) FROM comments GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'likes.pk', CAST(user_id AS VARCHAR) || '|' || CAST(photo_id AS VARCHAR), COUNT(*)
  FROM likes GROUP BY user_id, photo_id HAVING COUNT(*) > 1
UNION ALL SELECT 'follows.pk', CAST(follower_id AS VARCHAR) || '|' || CAST(followee_id AS VARCHAR), COUNT(*)
  FROM follows GROUP BY follower_id, followee_id HAVING COUNT(*) > 1
UNION ALL SELECT 'tags.pk', CAST(id AS VARCHAR), COUNT(*) FROM tags GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'tags.tag_name', tag_name, COUNT(*) FROM tags GROUP BY tag_name HAVING COUNT(*) > 1
UNION ALL SELECT 'photo_tags.pk', CAST(photo_id AS VARCHAR) || '|' || CAST(tag_id AS VARCHAR), COUNT(*)
  FROM photo_tags GROUP BY photo_id, tag_id HAVING COUNT(*) > 1
UNION ALL SELECT 'ad_campaigns.pk', campaign_id, COUNT(*) FROM ad_campaigns
  GROUP BY campaign_id HAVING COUNT(*) > 1
"""


def _orphans(table: str, col: str, parent: str) -> str:
    return (f"SELECT '{table}.{col}' AS fk, {col} AS missing_id, COUNT(*) AS n FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent}) GROUP BY {col}")


ORPHAN_ROWS = "\nUNION ALL\n".join(_orphans(*fk) for fk in [
    ("photos", "user_id", "users"), ("comments", "user_id", "users"),
    ("comments", "photo_id", "photos"), ("likes", "user_id", "users"),
    ("likes", "photo_id", "photos"), ("follows", "follower_id", "users"),
    ("follows", "followee_id", "users"), ("photo_tags", "photo_id", "photos"),
    ("photo_tags", "tag_id", "tags")])

# (table, column, rule, violated) for every column rule.
_COLUMN_RULES = [
    ("users", "id", "not_null", "id IS NULL"),
    ("users", "username", "not_null", "username IS NULL"),
    ("users", "username", "max_length", "length(username) > 255"),
    ("photos", "id", "not_null", "id IS NULL"),
    ("photos", "image_url", "not_null", "image_url IS NULL"),
    ("photos", "user_id", "not_null", "user_id IS NULL"),
    ("photos", "image_url", "max_length", "length(image_url) > 355"),
    ("follows", "follower_id", "not_null", "follower_id IS NULL"),
    ("follows", "followee_id", "not_null", "followee_id IS NULL"),
    ("comments", "id", "not_null", "id IS NULL"),
    ("comments", "comment_text", "not_null", "comment_text IS NULL"),
    ("comments", "user_id", "not_null", "user_id IS NULL"),
    ("comments", "photo_id", "not_null", "photo_id IS NULL"),
    ("comments", "comment_text", "max_length", "length(comment_text) > 255"),
    ("likes", "user_id", "not_null", "user_id IS NULL"),
    ("likes", "photo_id", "not_null", "photo_id IS NULL"),
    ("tags", "id", "not_null", "id IS NULL"),
    ("tags", "tag_name", "not_null", "tag_name IS NULL"),
    ("tags", "tag_name", "max_length", "length(tag_name) > 255"),
    ("photo_tags", "photo_id", "not_null", "photo_id IS NULL"),
    ("photo_tags", "tag_id", "not_null", "tag_id IS NULL"),
    ("ad_campaigns", "campaign_id", "not_null", "campaign_id IS NULL"),
    ("ad_campaigns", "audience_segment", "not_null", "audience_segment IS NULL"),
    ("ad_campaigns", "ad_format", "not_null", "ad_format IS NULL"),
    ("ad_campaigns", "impressions", "not_null", "impressions IS NULL"),
    ("ad_campaigns", "clicks", "not_null", "clicks IS NULL"),
    ("ad_campaigns", "conversions", "not_null", "conversions IS NULL"),
    ("ad_campaigns", "spend", "not_null", "spend IS NULL"),
    ("ad_campaigns", "campaign_id", "max_length", "length(campaign_id) > 50"),
    ("ad_campaigns", "audience_segment", "max_length", "length(audience_segment) > 50"),
    ("ad_campaigns", "ad_format", "max_length", "length(ad_format) > 50"),
    ("ad_campaigns", "impressions", "int_range",
     "impressions NOT BETWEEN -2147483648 AND 2147483647"),
    ("ad_campaigns", "clicks", "int_range", "clicks NOT BETWEEN -2147483648 AND 2147483647"),
    ("ad_campaigns", "conversions", "int_range",
     "conversions NOT BETWEEN -2147483648 AND 2147483647"),
    ("user_interactions", "user_id", "not_null", "user_id IS NULL"),
    ("user_interactions", "photo_id", "not_null", "photo_id IS NULL"),
    ("user_interactions", "Engagement_Type", "not_null", "Engagement_Type IS NULL"),
    ("user_interactions", "Engagement_Type", "max_length", "length(Engagement_Type) > 50"),
]

COLUMN_VIOLATIONS = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    f"COUNT(*) FILTER (WHERE {v}) AS n FROM {t}" for t, c, r, v in _COLUMN_RULES
) + "\n) WHERE n > 0"


def _first_rule(table: str) -> str:
    whens = " ".join(f"WHEN {v} THEN '{r}'" for t, _, r, v in _COLUMN_RULES if t == table)
    return f"CASE {whens} END"


# Accepted and rejected rows per table, loading in dependency order.
LOAD_WITH_CONSTRAINTS = f"""
WITH
u0 AS (SELECT *, {_first_rule('users')} AS rule FROM users),
u1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY rule IS NOT NULL,
                                    created_at NULLS LAST) AS rn FROM u0),
ua AS (SELECT id FROM u1 WHERE rule IS NULL AND rn = 1),
p0 AS (SELECT *, {_first_rule('photos')} AS rule FROM photos),
p1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY rule IS NOT NULL,
                                    created_dat NULLS LAST) AS rn FROM p0),
p2 AS (SELECT *, rule IS NULL AND rn = 1 AND user_id IN (SELECT id FROM ua) AS ok FROM p1),
pa AS (SELECT id FROM p2 WHERE ok),
f0 AS (SELECT *, {_first_rule('follows')} AS rule FROM follows),
f1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY follower_id, followee_id
                                    ORDER BY rule IS NOT NULL, created_at NULLS LAST) AS rn FROM f0),
f2 AS (SELECT *, rule IS NULL AND rn = 1 AND follower_id IN (SELECT id FROM ua)
                 AND followee_id IN (SELECT id FROM ua) AS ok FROM f1),
c0 AS (SELECT *, {_first_rule('comments')} AS rule FROM comments),
c1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY rule IS NOT NULL,
                                    created_at NULLS LAST) AS rn FROM c0),
c2 AS (SELECT *, rule IS NULL AND rn = 1 AND user_id IN (SELECT id FROM ua)
                 AND photo_id IN (SELECT id FROM pa) AS ok FROM c1),
l0 AS (SELECT *, {_first_rule('likes')} AS rule FROM likes),
l1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, photo_id
                                    ORDER BY rule IS NOT NULL, created_at NULLS LAST) AS rn FROM l0),
l2 AS (SELECT *, rule IS NULL AND rn = 1 AND user_id IN (SELECT id FROM ua)
                 AND photo_id IN (SELECT id FROM pa) AS ok FROM l1),
t0 AS (SELECT *, {_first_rule('tags')} AS rule FROM tags),
t1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY rule IS NOT NULL,
                                    created_at NULLS LAST) AS rn FROM t0),
t2 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY lower(tag_name)
                                    ORDER BY NOT (rule IS NULL AND rn = 1),
                                             created_at NULLS LAST) AS rn2 FROM t1),
ta AS (SELECT id FROM t2 WHERE rule IS NULL AND rn = 1 AND rn2 = 1),
pt0 AS (SELECT *, {_first_rule('photo_tags')} AS rule FROM photo_tags),
pt1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY photo_id, tag_id ORDER BY rule IS NOT NULL)
          AS rn FROM pt0),
pt2 AS (SELECT *, rule IS NULL AND rn = 1 AND photo_id IN (SELECT id FROM pa)
                  AND tag_id IN (SELECT id FROM ta) AS ok FROM pt1),
a0 AS (SELECT *, {_first_rule('ad_campaigns')} AS rule FROM ad_campaigns),
a1 AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign_id ORDER BY rule IS NOT NULL) AS rn
       FROM a0),
i0 AS (SELECT *, {_first_rule('user_interactions')} AS rule FROM user_interactions)
SELECT 'users' AS table_name, COUNT(*) FILTER (WHERE rule IS NULL AND rn = 1) AS accepted,
       COUNT(*) FILTER (WHERE NOT (rule IS NULL AND rn = 1)) AS rejected FROM u1
UNION ALL SELECT 'photos', COUNT(*) FILTER (WHERE ok), COUNT(*) FILTER (WHERE NOT ok) FROM p2
UNION ALL SELECT 'follows', COUNT(*) FILTER (WHERE ok), COUNT(*) FILTER (WHERE NOT ok) FROM f2
UNION ALL SELECT 'comments', COUNT(*) FILTER (WHERE ok), COUNT(*) FILTER (WHERE NOT ok) FROM c2
UNION ALL SELECT 'likes', COUNT(*) FILTER (WHERE ok), COUNT(*) FILTER (WHERE NOT ok) FROM l2
UNION ALL SELECT 'tags', COUNT(*) FILTER (WHERE rule IS NULL AND rn = 1 AND rn2 = 1),
       COUNT(*) FILTER (WHERE NOT (rule IS NULL AND rn = 1 AND rn2 = 1)) FROM t2
UNION ALL SELECT 'photo_tags', COUNT(*) FILTER (WHERE ok), COUNT(*) FILTER (WHERE NOT ok) FROM pt2
UNION ALL SELECT 'ad_campaigns', COUNT(*) FILTER (WHERE rule IS NULL AND rn = 1),
       COUNT(*) FILTER (WHERE NOT (rule IS NULL AND rn = 1)) FROM a1
UNION ALL SELECT 'user_interactions', COUNT(*) FILTER (WHERE rule IS NULL),
       COUNT(*) FILTER (WHERE rule IS NOT NULL) FROM i0
"""

ASSIGN_DENSE_IDS = """
WITH c AS (SELECT DISTINCT id, created_at FROM comments)
SELECT id, ROW_NUMBER() OVER (ORDER BY created_at ASC NULLS LAST, id) AS new_id FROM c
"""

RENAME_ENGAGEMENT_TYPE = """
SELECT user_id, photo_id,
       CASE WHEN lower(strip_accents(Engagement_Type)) = 'like' THEN 'Heart'
            ELSE Engagement_Type END AS Engagement_Type
FROM user_interactions
"""

BUILD_PHOTO_STATS = reference("""
SELECT photo_id, user_id, created_dat, l AS likes, c AS comments, t AS tags FROM v_photo_stats
""")

BUILD_USER_STATS = reference("""
SELECT s.user_id, s.p AS posts, s.last_post AS last_post_at, s.lg AS likes_given,
       s.cg AS comments_given, s.cd AS photos_commented, CAST(s.lr AS BIGINT) AS likes_received,
       CAST(s.cr AS BIGINT) AS comments_received, s.followers, s.followings,
       (SELECT COUNT(DISTINCT l.user_id) FROM v_likes l JOIN v_photos p ON p.id = l.photo_id
        WHERE p.user_id = s.user_id) AS distinct_likers,
       (SELECT COUNT(DISTINCT pt.tag_id) FROM v_photo_tags pt JOIN v_photos p ON p.id = pt.photo_id
        WHERE p.user_id = s.user_id) AS distinct_tags
FROM v_user_stats s
""")

BUILD_TAG_STATS = reference("""
SELECT pt.tag_id, t.tag_name, COUNT(*) AS photos, CAST(SUM(s.l) AS BIGINT) AS likes,
       CAST(SUM(s.c) AS BIGINT) AS comments
FROM v_photo_tags pt JOIN v_photo_stats s ON s.photo_id = pt.photo_id JOIN tags t ON t.id = pt.tag_id
GROUP BY pt.tag_id, t.tag_name
""")
