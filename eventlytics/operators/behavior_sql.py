"""DuckDB reference SQL for the behaviour analyses."""

from eventlytics.functions.sqltext import VALID_CTE_SQL, kst_day_sql, pct_sql, seconds_sql

_DAY = kst_day_sql()

DAILY_TRAFFIC_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT {_DAY} AS day,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS visitors,
       count(*) FILTER (WHERE event_type = 'signup') AS signups,
       count(*) FILTER (WHERE event_type = 'enroll') AS enrolls
FROM v GROUP BY 1 ORDER BY 1
"""

USER_TIMELINE_SQL = f"""
WITH {VALID_CTE_SQL},
t AS (SELECT *, row_number() OVER w AS seq, lag(event_type) OVER w AS prev_type, lag(event_time) OVER w AS prev_time
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id, ingested_at))
SELECT user_id, CAST(seq AS INTEGER) AS seq, event_id, event_type, event_time, session_id, course_id, amount,
       error_code, prev_type, {seconds_sql('event_time', 'prev_time')} AS gap_seconds
FROM t
"""

SESSION_ROLLUP_SQL = f"""
WITH {VALID_CTE_SQL},
s AS (SELECT session_id, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
             count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount
      FROM v WHERE event_type <> 'refund' GROUP BY session_id, user_id)
SELECT session_id, user_id, session_start, session_end,
       {seconds_sql('session_end', 'session_start')} AS duration_seconds, events, page_views, purchase_amount
FROM s
"""

FUNNEL_CONVERSION_SQL = f"""
WITH {VALID_CTE_SQL},
t1 AS (SELECT session_id, min(event_time) AS t FROM v WHERE event_type = 'page_view' GROUP BY 1),
t2 AS (SELECT v.session_id, min(v.event_time) AS t FROM v JOIN t1 ON t1.session_id = v.session_id
       WHERE v.event_type = 'enroll' AND v.event_time > t1.t GROUP BY 1),
t3 AS (SELECT v.session_id, min(v.event_time) AS t FROM v JOIN t2 ON t2.session_id = v.session_id
       WHERE v.event_type = 'purchase' AND v.event_time > t2.t GROUP BY 1),
c AS (SELECT (SELECT count(*) FROM t1) AS r1, (SELECT count(*) FROM t2) AS r2, (SELECT count(*) FROM t3) AS r3)
SELECT 1 AS step_no, 'page_view' AS step, r1 AS reached, CAST(NULL AS DECIMAL(5,1)) AS pct_of_previous FROM c
UNION ALL SELECT 2, 'enroll', r2, {pct_sql('r2', 'r1', 1, 5)} FROM c
UNION ALL SELECT 3, 'purchase', r3, {pct_sql('r3', 'r2', 1, 5)} FROM c
ORDER BY step_no
"""

REFUND_MATCH_SQL = f"""
WITH {VALID_CTE_SQL},
r AS (SELECT row_number() OVER () AS rk, * FROM v WHERE event_type = 'refund'),
p AS (SELECT * FROM v WHERE event_type = 'purchase'),
c AS (SELECT r.rk, p.event_id AS pid, p.event_time AS pt, p.amount AS pa,
             row_number() OVER (PARTITION BY r.rk ORDER BY p.event_time DESC, p.event_id DESC) AS n
      FROM r JOIN p ON p.user_id = r.user_id AND p.course_id = r.course_id
       AND p.event_time BETWEEN r.event_time - INTERVAL 72 HOUR AND r.event_time - INTERVAL 1 HOUR),
b AS (SELECT * FROM c WHERE n = 1)
SELECT r.event_id AS refund_id, r.user_id, r.course_id, b.pid AS purchase_id,
       {seconds_sql('r.event_time', 'b.pt')} AS lag_seconds,
       CASE WHEN b.pid IS NULL THEN 'unmatched'
            WHEN r.amount IS NULL OR b.pa IS NULL OR r.amount <> b.pa THEN 'amount_mismatch' ELSE 'ok' END AS status
FROM r LEFT JOIN b ON b.rk = r.rk
"""

ERROR_CONTEXT_SQL = f"""
WITH {VALID_CTE_SQL},
t AS (SELECT event_type, error_code,
             last_value(CASE WHEN event_type <> 'error' THEN event_type END IGNORE NULLS) OVER (
               PARTITION BY session_id ORDER BY event_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS trigger_type
      FROM v)
SELECT error_code, trigger_type, count(*) AS cnt FROM t WHERE event_type = 'error' GROUP BY 1, 2
ORDER BY cnt DESC, error_code, trigger_type
"""

USER_ROLLUP_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount,
       bool_or(event_type = 'signup') AS signed_up
FROM v GROUP BY user_id
"""


def daily_metrics_sql(source: str) -> str:
    """Daily metrics over the rows of relation ``source`` (valid rows)."""
    return f"""
  (SELECT d.day, d.total, d.errors, {pct_sql('d.errors', 'd.total', 2, 5)} AS error_rate_pct, d.page_views,
          d.visitors, CAST(coalesce(n.new_visitors, 0) AS BIGINT) AS new_visitors,
          d.purchase_amount, d.refund_amount, d.purchase_amount - d.refund_amount AS net_amount
   FROM (SELECT {_DAY} AS day, count(*) AS total, count(*) FILTER (WHERE event_type = 'error') AS errors,
                count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
                count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS visitors,
                CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
                CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
         FROM {source} GROUP BY 1) d
   LEFT JOIN (SELECT {kst_day_sql('fv')} AS day, count(*) AS new_visitors
              FROM (SELECT user_id, min(event_time) AS fv FROM {source} WHERE event_type = 'page_view'
                    GROUP BY user_id) GROUP BY 1) n ON n.day = d.day)
"""


DAILY_METRICS_SQL = f"WITH {VALID_CTE_SQL} SELECT * FROM {daily_metrics_sql('v')} m ORDER BY day"

VISITOR_RETENTION_SQL = f"""
WITH {VALID_CTE_SQL},
pv AS (SELECT user_id, event_time FROM v WHERE event_type = 'page_view'),
c AS (SELECT user_id, {kst_day_sql('min(event_time)')} AS cohort_day FROM pv GROUP BY user_id),
a AS (SELECT DISTINCT user_id, {_DAY} AS active_day FROM pv),
g AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY 1),
o AS (SELECT cohort_day, cohort_size, CAST(unnest(range(0, 8)) AS INTEGER) AS day_offset FROM g),
b AS (SELECT c.cohort_day, CAST(a.active_day - c.cohort_day AS INTEGER) AS day_offset, count(*) AS users
      FROM a JOIN c ON c.user_id = a.user_id WHERE a.active_day - c.cohort_day BETWEEN 0 AND 7 GROUP BY 1, 2)
SELECT o.cohort_day, o.day_offset, o.cohort_size, coalesce(b.users, 0) AS users
FROM o LEFT JOIN b ON b.cohort_day = o.cohort_day AND b.day_offset = o.day_offset
ORDER BY 1, 2
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {VALID_CTE_SQL},
a AS (SELECT DISTINCT user_id, {_DAY} AS active_day FROM v),
d AS (SELECT DISTINCT active_day AS day FROM a)
SELECT d.day, count(DISTINCT a.user_id) AS active_users
FROM d JOIN a ON a.active_day BETWEEN d.day - 6 AND d.day
GROUP BY d.day ORDER BY d.day
"""

FUNNEL_BY_ENTRY_COURSE_SQL = f"""
WITH {VALID_CTE_SQL},
t1 AS (SELECT session_id, min(event_time) AS t FROM v WHERE event_type = 'page_view' GROUP BY 1),
t2 AS (SELECT v.session_id, min(v.event_time) AS t FROM v JOIN t1 ON t1.session_id = v.session_id
       WHERE v.event_type = 'enroll' AND v.event_time > t1.t GROUP BY 1),
t3 AS (SELECT v.session_id, min(v.event_time) AS t FROM v JOIN t2 ON t2.session_id = v.session_id
       WHERE v.event_type = 'purchase' AND v.event_time > t2.t GROUP BY 1),
e AS (SELECT session_id, arg_min(course_id, (event_time, event_id)) AS entry_course_id FROM v
      WHERE event_type = 'page_view' AND course_id IS NOT NULL GROUP BY 1),
s AS (SELECT e.entry_course_id, count(t1.t) AS r1, count(t2.t) AS r2, count(t3.t) AS r3
      FROM t1 LEFT JOIN t2 ON t2.session_id = t1.session_id LEFT JOIN t3 ON t3.session_id = t1.session_id
      LEFT JOIN e ON e.session_id = t1.session_id GROUP BY 1)
SELECT entry_course_id, 1 AS step_no, 'page_view' AS step, r1 AS reached, CAST(NULL AS DECIMAL(5,1)) AS pct_of_previous FROM s
UNION ALL SELECT entry_course_id, 2, 'enroll', r2, {pct_sql('r2', 'r1', 1, 5)} FROM s
UNION ALL SELECT entry_course_id, 3, 'purchase', r3, {pct_sql('r3', 'r2', 1, 5)} FROM s
"""

COURSE_SUGGESTIONS_SQL = f"""
WITH {VALID_CTE_SQL},
e AS (SELECT DISTINCT user_id, course_id FROM v WHERE event_type = 'enroll' AND course_id IN (SELECT course_id FROM courses)),
t AS (SELECT a.course_id AS a, b.course_id AS b, count(*) AS n
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2),
s AS (SELECT e.user_id, t.b AS course_id, CAST(sum(n) AS BIGINT) AS score FROM e JOIN t ON t.a = e.course_id GROUP BY 1, 2),
k AS (SELECT s.*, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, course_id) AS rank
      FROM s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = s.user_id AND e.course_id = s.course_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, course_id, score FROM k WHERE rank <= 5
"""

CREATOR_DASHBOARD_SQL = f"""
WITH {VALID_CTE_SQL},
m AS (SELECT v.*, {_DAY} AS day FROM v WHERE course_id IN (SELECT course_id FROM courses)),
f AS (SELECT course_id, user_id, min(day) AS day FROM m WHERE event_type = 'page_view' GROUP BY 1, 2),
n AS (SELECT course_id, day, count(*) AS new_visitors FROM f GROUP BY 1, 2
      UNION ALL SELECT course_id, NULL, count(*) FROM f GROUP BY 1),
k AS (SELECT DISTINCT course_id, day FROM m UNION ALL SELECT course_id, NULL FROM courses),
g AS (SELECT k.course_id, k.day, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS visitors,
             count(*) FILTER (WHERE event_type = 'enroll') AS enrolls,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
      FROM k LEFT JOIN m ON m.course_id = k.course_id AND (k.day IS NULL OR m.day = k.day) GROUP BY 1, 2)
SELECT g.course_id, g.day, page_views, visitors, coalesce(new_visitors, 0) AS new_visitors, enrolls,
       purchase_amount, refund_amount, purchase_amount - refund_amount AS net_amount
FROM g LEFT JOIN n ON n.course_id = g.course_id AND n.day IS NOT DISTINCT FROM g.day
"""

# Sessions end after 30 minutes without an event.
REBUILD_SESSIONS_SQL = f"""
WITH {VALID_CTE_SQL},
o AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER u) >= 1800000000, true) AS opens
      FROM v WHERE event_type <> 'refund' WINDOW u AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_time) AS BIGINT) AS session_no FROM o)
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       {seconds_sql('max(event_time)', 'min(event_time)')} AS duration_seconds, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
       count(DISTINCT session_id) AS producer_sessions
FROM s GROUP BY 1, 2
"""

# Every path of every session is listed, by the earliest time at which the session completes it.
COURSE_PATHS_SQL = f"""
WITH RECURSIVE {VALID_CTE_SQL},
w AS (SELECT DISTINCT session_id, user_id, course_id, event_time FROM v WHERE event_type = 'page_view' AND course_id IS NOT NULL),
p AS (SELECT session_id, user_id, [course_id] AS path, min(event_time) AS t FROM w GROUP BY 1, 2, 3
      UNION ALL
      SELECT p.session_id, p.user_id, list_append(p.path, w.course_id), min(w.event_time)
      FROM p JOIN w ON w.session_id = p.session_id AND w.user_id = p.user_id AND w.event_time > p.t AND NOT list_contains(p.path, w.course_id)
      GROUP BY 1, 2, 3),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT session_id, user_id FROM w))
SELECT path, count(*) AS sessions, count(*) / any_value(total) AS share
FROM p, n WHERE len(path) > 1 GROUP BY path HAVING count(*) * 1000 >= any_value(total)
"""

REFUND_LAG_PROFILE_SQL = f"""
SELECT category, count(*) AS refunds, quantile_cont(lag_seconds, 0.5) AS median_seconds, quantile_cont(lag_seconds, 0.9) AS p90_seconds
FROM ({REFUND_MATCH_SQL}) r JOIN courses USING (course_id) WHERE status <> 'unmatched' GROUP BY category
"""
