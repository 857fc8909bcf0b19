"""DuckDB reference SQL for the audits, validation and the course merge."""

from eventlytics.functions.sqltext import VALID_CTE_SQL, kst_day_sql, kst_midnight_sql, pct_sql, seconds_sql

_COLS8 = "event_id, event_type, event_time, user_id, session_id, course_id, amount, error_code"

DUPLICATE_ACTIONS_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT 'signup' AS event_type, user_id, CAST(NULL AS VARCHAR) AS course_id, count(*) AS cnt, min(event_time) AS first_time
FROM v WHERE event_type = 'signup' GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'enroll', user_id, course_id, count(*), min(event_time)
FROM v WHERE event_type = 'enroll' GROUP BY user_id, course_id HAVING count(*) > 1
"""

PRICE_AUDIT_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT p.event_id, p.course_id, p.amount,
       CASE WHEN c.course_id IS NULL THEN NULL ELSE coalesce(nullif(c.discount_price, 0), c.price) END AS expected,
       CASE WHEN c.course_id IS NULL THEN 'unknown_course' WHEN c.is_free THEN 'free_course'
            WHEN p.amount IS NULL OR p.amount <> coalesce(nullif(c.discount_price, 0), c.price) THEN 'wrong_amount'
            ELSE 'ok' END AS status
FROM v p LEFT JOIN courses c ON c.course_id = p.course_id WHERE p.event_type = 'purchase'
"""

FIELD_AUDIT_SQL = f"""
WITH {VALID_CTE_SQL},
r AS (
  SELECT event_type, 'course_id_missing' AS rule FROM v WHERE event_type IN ('enroll', 'purchase', 'refund') AND course_id IS NULL
  UNION ALL SELECT event_type, 'course_id_unexpected' FROM v WHERE event_type = 'signup' AND course_id IS NOT NULL
  UNION ALL SELECT event_type, 'amount_missing' FROM v WHERE event_type IN ('purchase', 'refund') AND amount IS NULL
  UNION ALL SELECT event_type, 'amount_unexpected' FROM v
            WHERE event_type IN ('page_view', 'signup', 'enroll', 'error') AND amount IS NOT NULL
  UNION ALL SELECT event_type, 'error_code_missing' FROM v WHERE event_type = 'error' AND error_code IS NULL
  UNION ALL SELECT event_type, 'error_code_unexpected' FROM v WHERE event_type <> 'error' AND error_code IS NOT NULL)
SELECT event_type, rule, count(*) AS violations FROM r GROUP BY 1, 2 ORDER BY 1, 2
"""

SKEW_PROFILE_SQL = f"""
WITH {VALID_CTE_SQL},
c AS (SELECT user_id AS k, count(*) AS cnt FROM v WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT k, cnt, row_number() OVER (ORDER BY cnt DESC, k) AS rk FROM c),
s AS (SELECT (SELECT count(*) FROM c) AS keys, (SELECT CAST(sum(cnt) AS BIGINT) FROM c) AS total,
             (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM r WHERE rk <= 10) AS top10,
             (SELECT regr_slope(ln(cnt), ln(rk)) FROM r WHERE rk <= 10000) AS slope)
SELECT 'user_id' AS key_column, keys, {pct_sql('top10', 'total', 2, 5)} AS top10_share_pct,
       CASE WHEN keys >= 2 THEN -slope END AS zipf_exponent
FROM s
"""

COLUMN_PROFILE_SQL = f"""
WITH {VALID_CTE_SQL},
p AS (
  SELECT 1 AS pos, 'event_id' AS column_name, count(*) AS n, count(*) - count(event_id) AS nulls, count(DISTINCT event_id) AS d FROM v
  UNION ALL SELECT 2, 'event_type', count(*), count(*) - count(event_type), count(DISTINCT event_type) FROM v
  UNION ALL SELECT 3, 'event_time', count(*), count(*) - count(event_time), count(DISTINCT event_time) FROM v
  UNION ALL SELECT 4, 'user_id', count(*), count(*) - count(user_id), count(DISTINCT user_id) FROM v
  UNION ALL SELECT 5, 'session_id', count(*), count(*) - count(session_id), count(DISTINCT session_id) FROM v
  UNION ALL SELECT 6, 'course_id', count(*), count(*) - count(course_id), count(DISTINCT course_id) FROM v
  UNION ALL SELECT 7, 'amount', count(*), count(*) - count(amount), count(DISTINCT amount) FROM v
  UNION ALL SELECT 8, 'error_code', count(*), count(*) - count(error_code), count(DISTINCT error_code) FROM v)
SELECT column_name, {pct_sql('nulls', 'n', 2, 5)} AS null_pct, d AS distinct_cnt FROM p ORDER BY pos
"""

ORPHAN_COURSE_REFS_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT course_id, event_type, count(*) AS cnt, min(event_time) AS first_time, max(event_time) AS last_time
FROM v WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
GROUP BY 1, 2
"""

DUPLICATE_EVENT_IDS_SQL = f"""
WITH g AS (SELECT {_COLS8}, count(*) AS n FROM event_log WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants,
       CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS status
FROM g GROUP BY event_id HAVING sum(n) >= 2
"""

CLOCK_AUDIT_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT event_id, user_id, event_time, ingested_at, {seconds_sql('event_time', 'ingested_at')} AS ahead_seconds
FROM v WHERE event_time > ingested_at
"""

FUNNEL_ORDER_AUDIT_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT 'purchase_without_enroll' AS rule, p.event_id, p.user_id, p.course_id, p.event_time FROM v p
WHERE p.event_type = 'purchase' AND NOT EXISTS (
  SELECT 1 FROM v e WHERE e.event_type = 'enroll' AND e.user_id = p.user_id AND e.course_id = p.course_id
    AND e.event_time <= p.event_time)
UNION ALL
SELECT 'enroll_without_view', e.event_id, e.user_id, e.course_id, e.event_time FROM v e
WHERE e.event_type = 'enroll' AND NOT EXISTS (
  SELECT 1 FROM v w WHERE w.event_type = 'page_view' AND w.user_id = e.user_id AND w.course_id = e.course_id
    AND w.event_time <= e.event_time)
"""

SESSION_INTEGRITY_SQL = f"""
WITH {VALID_CTE_SQL},
u AS (SELECT session_id, count(DISTINCT user_id) AS users FROM v GROUP BY 1),
f AS (SELECT session_id, event_type AS first_type,
             row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS n
      FROM v WHERE event_type <> 'refund'),
s AS (SELECT u.session_id, u.users, f.first_type FROM u LEFT JOIN f ON f.session_id = u.session_id AND f.n = 1)
SELECT session_id, 'many_users' AS issue, users, first_type FROM s WHERE users > 1
UNION ALL
SELECT session_id, 'no_entry_view', users, first_type FROM s WHERE first_type IS NULL OR first_type <> 'page_view'
"""

LATE_ARRIVALS_SQL = f"""
WITH {VALID_CTE_SQL},
d AS (SELECT *, {kst_day_sql()} AS event_date FROM v)
SELECT event_date, count(*) AS late_rows, max(ingested_at) AS last_arrival FROM d
WHERE ingested_at > {kst_midnight_sql('event_date + 1')} + INTERVAL 1 HOUR
GROUP BY 1 ORDER BY 1
"""

DEDUPE_EVENTS_SQL = f"""
WITH {VALID_CTE_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, event_time) AS n FROM v)
SELECT {_COLS8}, ingested_at FROM r WHERE n = 1
"""

IGNORED_COURSE_CHANGES_SQL = """
WITH u AS (SELECT * FROM course_updates WHERE course_id IS NOT NULL AND title IS NOT NULL
           AND category IS NOT NULL AND price IS NOT NULL AND is_free IS NOT NULL),
j AS (SELECT u.course_id, u.received_at, c.price AS stored_price, u.price AS new_price,
             concat_ws(',',
               CASE WHEN u.title IS DISTINCT FROM c.title THEN 'title' END,
               CASE WHEN u.category IS DISTINCT FROM c.category THEN 'category' END,
               CASE WHEN u.price IS DISTINCT FROM c.price THEN 'price' END,
               CASE WHEN u.discount_price IS DISTINCT FROM c.discount_price THEN 'discount_price' END,
               CASE WHEN u.is_free IS DISTINCT FROM c.is_free THEN 'is_free' END) AS changed
      FROM u JOIN courses c ON c.course_id = u.course_id)
SELECT course_id, received_at, changed, stored_price, new_price FROM j WHERE changed <> ''
"""

VALIDATE_EVENTS_SQL = r"""
WITH r AS (
  SELECT *, 1 AS o, 'event_id_null' AS rule FROM event_log WHERE event_id IS NULL
  UNION ALL SELECT *, 2, 'event_type_null' FROM event_log WHERE event_type IS NULL
  UNION ALL SELECT *, 3, 'event_time_null' FROM event_log WHERE event_time IS NULL
  UNION ALL SELECT *, 4, 'user_id_null' FROM event_log WHERE user_id IS NULL
  UNION ALL SELECT *, 5, 'session_id_null' FROM event_log WHERE session_id IS NULL
  UNION ALL SELECT *, 6, 'event_type_unknown' FROM event_log
            WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error')
  UNION ALL SELECT *, 7, 'event_id_format' FROM event_log
            WHERE event_id IS NOT NULL AND NOT regexp_full_match(event_id,
              '([0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}\})'))
SELECT event_id, event_type, event_time, user_id, session_id, ingested_at, rule FROM r
"""

VALIDATE_COURSES_SQL = """
WITH r AS (
  SELECT course_id, title, received_at, 'course_id_null' AS rule FROM course_updates WHERE course_id IS NULL
  UNION ALL SELECT course_id, title, received_at, 'title_null' FROM course_updates WHERE title IS NULL
  UNION ALL SELECT course_id, title, received_at, 'category_null' FROM course_updates WHERE category IS NULL
  UNION ALL SELECT course_id, title, received_at, 'price_null' FROM course_updates WHERE price IS NULL
  UNION ALL SELECT course_id, title, received_at, 'is_free_null' FROM course_updates WHERE is_free IS NULL)
SELECT * FROM r
"""

UPSERT_COURSES_SQL = """
WITH u AS (SELECT * FROM course_updates WHERE course_id IS NOT NULL AND title IS NOT NULL
           AND category IS NOT NULL AND price IS NOT NULL AND is_free IS NOT NULL
           AND course_id NOT IN (SELECT course_id FROM courses)),
f AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY received_at) AS n FROM u)
SELECT course_id, title, category, price, discount_price, is_free FROM courses
UNION ALL
SELECT course_id, title, category, price, discount_price, is_free FROM f WHERE n = 1
"""

COURSE_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM course_updates WHERE course_id IS NOT NULL AND title IS NOT NULL
             AND category IS NOT NULL AND price IS NOT NULL AND is_free IS NOT NULL),
r AS (SELECT course_id, NULL AS received_at, title, category, price, discount_price, is_free FROM courses
      UNION ALL SELECT course_id, received_at, title, category, price, discount_price, is_free
      FROM u QUALIFY count(*) OVER (PARTITION BY course_id, received_at) = 1),
l AS (SELECT *, row(title, category, price, discount_price, is_free) AS vals FROM r),
c AS (SELECT * FROM l QUALIFY vals IS DISTINCT FROM lag(vals) OVER (PARTITION BY course_id ORDER BY received_at NULLS FIRST))
SELECT course_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       title, category, price, discount_price, is_free
FROM c WINDOW w AS (PARTITION BY course_id ORDER BY received_at NULLS FIRST)
"""
