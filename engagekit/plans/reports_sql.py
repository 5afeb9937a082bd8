"""Reference SQL (DuckDB) for the reports in ``plans.reports``."""

from engagekit.plans.clean_sql import reference

_ACTS = """
, acts AS (
  SELECT user_id, created_dat AS moment, 'p' AS kind FROM v_photos WHERE created_dat IS NOT NULL
  UNION ALL SELECT user_id, created_at, 'l' FROM v_likes WHERE created_at IS NOT NULL
  UNION ALL SELECT user_id, created_at, 'c' FROM v_comments WHERE created_at IS NOT NULL)
"""

WEEKLY_KPI_REPORT = reference(_ACTS + """
, active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', moment) AS DATE) AS w FROM acts),
figures AS (
  SELECT CAST(date_trunc('week', moment) AS DATE) AS w, kind, 1 AS n FROM acts
  UNION ALL SELECT CAST(date_trunc('week', created_at) AS DATE), 'u', 1 FROM users WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', created_at) AS DATE), 'f', 1 FROM v_follows WHERE created_at IS NOT NULL
  UNION ALL SELECT w, 'a', 1 FROM active
  UNION ALL
  SELECT w, 'r', 1 FROM active a
  WHERE EXISTS (SELECT 1 FROM acts b WHERE b.user_id = a.user_id AND b.moment < a.w - INTERVAL 90 DAY)
    AND NOT EXISTS (SELECT 1 FROM acts b WHERE b.user_id = a.user_id AND b.moment < a.w AND b.moment >= a.w - INTERVAL 90 DAY))
SELECT w AS week_start, COUNT(*) FILTER (kind = 'u') AS new_users, COUNT(*) FILTER (kind = 'p') AS photos,
       COUNT(*) FILTER (kind = 'l') AS likes, COUNT(*) FILTER (kind = 'c') AS comments,
       COUNT(*) FILTER (kind = 'f') AS follows, COUNT(*) FILTER (kind = 'a') AS active_users,
       COUNT(*) FILTER (kind = 'r') AS reactivated_users
FROM figures GROUP BY w
""")

CREATOR_MONTHLY_REPORT = reference("""
, events AS (
  SELECT p.user_id, p.id AS photo_id, CAST(date_trunc('month', e.created_at) AS DATE) AS m, e.kind
  FROM (SELECT photo_id, created_at, 'l' AS kind FROM v_likes
        UNION ALL SELECT photo_id, created_at, 'c' FROM v_comments) e JOIN v_photos p ON p.id = e.photo_id
  WHERE e.created_at IS NOT NULL),
best AS (
  SELECT user_id, m, photo_id FROM events GROUP BY user_id, m, photo_id
  QUALIFY row_number() OVER (PARTITION BY user_id, m ORDER BY COUNT(*) DESC, photo_id) = 1),
figures AS (
  SELECT user_id, m, kind FROM events
  UNION ALL SELECT user_id, CAST(date_trunc('month', created_dat) AS DATE), 'p' FROM v_photos WHERE created_dat IS NOT NULL
  UNION ALL SELECT followee_id, CAST(date_trunc('month', created_at) AS DATE), 'f' FROM v_follows
  WHERE created_at IS NOT NULL AND followee_id IN (SELECT user_id FROM v_photos))
SELECT f.user_id, f.m AS month, COUNT(*) FILTER (kind = 'p') AS photos, COUNT(*) FILTER (kind = 'l') AS likes,
       COUNT(*) FILTER (kind = 'c') AS comments, COUNT(*) FILTER (kind = 'f') AS new_followers,
       ANY_VALUE(b.photo_id) AS top_photo_id
FROM figures f LEFT JOIN best b ON b.user_id = f.user_id AND b.m = f.m GROUP BY f.user_id, f.m
""")

SIGNUP_RETENTION = reference(_ACTS + """
, cohorts AS (SELECT id, date_trunc('month', created_at) AS m FROM users WHERE created_at IS NOT NULL),
sizes AS (SELECT m, COUNT(*) AS n FROM cohorts GROUP BY m)
SELECT CAST(c.m AS DATE) AS cohort_month, CAST(date_diff('month', c.m, a.moment) AS INTEGER) AS months_since,
       ANY_VALUE(s.n) AS cohort_users, COUNT(DISTINCT a.user_id) AS active_users,
       CAST(COUNT(DISTINCT a.user_id) AS DOUBLE) / ANY_VALUE(s.n) AS retention
FROM acts a JOIN cohorts c ON c.id = a.user_id JOIN sizes s ON s.m = c.m
WHERE a.moment >= c.m GROUP BY c.m, date_diff('month', c.m, a.moment)
""")
