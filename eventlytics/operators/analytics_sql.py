"""DuckDB reference SQL for the whole-log analyses (tables registered as views)."""

from eventlytics.functions.sqltext import hour_start_sql, VALID_CTE_SQL, kst_day_sql, pct_sql

_DAY = kst_day_sql()

EVENT_TYPE_SHARE_SQL = f"""
WITH {VALID_CTE_SQL},
c AS (SELECT event_type, count(*) AS cnt FROM v GROUP BY event_type),
t AS (SELECT *, CAST(sum(cnt) OVER () AS BIGINT) AS total FROM c)
SELECT event_type, cnt, {pct_sql('cnt', 'total', 1, 4)} AS pct FROM t ORDER BY cnt DESC, event_type
"""

TOP_USERS_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT user_id, count(*) AS event_cnt FROM v GROUP BY user_id ORDER BY event_cnt DESC, user_id LIMIT 10
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT CAST(hour(timezone('Asia/Seoul', event_time)) AS INTEGER) AS hour_of_day, count(*) AS cnt
FROM v GROUP BY 1 ORDER BY 1
"""

DAILY_ERROR_RATE_SQL = f"""
WITH {VALID_CTE_SQL},
d AS (SELECT {_DAY} AS day, count(*) FILTER (WHERE event_type = 'error') AS errors, count(*) AS total
      FROM v GROUP BY 1)
SELECT day, errors, total, {pct_sql('errors', 'total', 2, 5)} AS error_rate_pct FROM d ORDER BY day
"""

DAILY_REVENUE_SQL = f"""
WITH {VALID_CTE_SQL},
d AS (SELECT {_DAY} AS day,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
      FROM v GROUP BY 1)
SELECT day, purchase_amount, refund_amount, purchase_amount - refund_amount AS net_amount FROM d ORDER BY day
"""

DAILY_NEW_VISITORS_SQL = f"""
WITH {VALID_CTE_SQL},
f AS (SELECT user_id, min(event_time) AS first_visit FROM v WHERE event_type = 'page_view' GROUP BY user_id)
SELECT {kst_day_sql('first_visit')} AS day, count(*) AS new_visitors FROM f GROUP BY 1 ORDER BY 1
"""

TOP_COURSES_SQL = f"""
WITH {VALID_CTE_SQL},
p AS (SELECT course_id, count(*) AS purchase_cnt, CAST(sum(amount) AS BIGINT) AS revenue
      FROM v WHERE event_type = 'purchase' AND course_id IS NOT NULL GROUP BY course_id)
SELECT p.course_id, c.title, c.category, p.purchase_cnt, p.revenue
FROM p JOIN courses c ON c.course_id = p.course_id
ORDER BY p.revenue DESC NULLS FIRST, p.course_id LIMIT 10
"""

RECENT_EVENT_COUNT_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT count(*) AS cnt FROM v WHERE event_time >= TIMESTAMPTZ '2026-11-25 15:00:00+00'
"""

DAILY_ERROR_CODES_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT {_DAY} AS day, error_code, count(*) AS cnt FROM v WHERE event_type = 'error'
GROUP BY 1, 2 ORDER BY 1, 2
"""

_COURSE_MONEY = f"""
m AS (SELECT course_id,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             count(*) FILTER (WHERE event_type = 'refund') AS refunds,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS gross_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
      FROM v WHERE event_type IN ('purchase', 'refund') AND course_id IS NOT NULL GROUP BY course_id)
"""

CATEGORY_REVENUE_SQL = f"""
WITH {VALID_CTE_SQL}, {_COURSE_MONEY}
SELECT c.category, CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(refunds) AS BIGINT) AS refunds,
       CAST(sum(gross_amount) AS BIGINT) AS gross_amount, CAST(sum(refund_amount) AS BIGINT) AS refund_amount,
       CAST(sum(gross_amount) - sum(refund_amount) AS BIGINT) AS net_amount
FROM m JOIN courses c ON c.course_id = m.course_id GROUP BY c.category ORDER BY c.category
"""

REFUND_RATE_BY_COURSE_SQL = f"""
WITH {VALID_CTE_SQL}, {_COURSE_MONEY}
SELECT m.course_id, purchases, refunds, {pct_sql('refunds', 'purchases', 2, 7)} AS refund_rate_pct
FROM m WHERE purchases > 0 AND m.course_id IN (SELECT course_id FROM courses) ORDER BY m.course_id
"""

TOP_COURSES_BY_CATEGORY_SQL = f"""
WITH {VALID_CTE_SQL},
p AS (SELECT course_id, CAST(sum(amount) AS BIGINT) AS revenue FROM v
      WHERE event_type = 'purchase' AND course_id IS NOT NULL GROUP BY course_id HAVING count(amount) > 0),
r AS (SELECT c.category, p.course_id, p.revenue,
             CAST(row_number() OVER (PARTITION BY c.category ORDER BY p.revenue DESC, p.course_id) AS INTEGER) AS rank
      FROM p JOIN courses c ON c.course_id = p.course_id)
SELECT category, rank, course_id, revenue FROM r WHERE rank <= 3 ORDER BY category, rank
"""

COURSE_CONVERSION_SQL = f"""
WITH {VALID_CTE_SQL},
f AS (SELECT course_id,
             count(*) FILTER (WHERE event_type = 'page_view') AS views,
             count(*) FILTER (WHERE event_type = 'enroll') AS enrolls,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
             count(*) FILTER (WHERE event_type = 'refund') AS refunds,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS gross_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
      FROM v WHERE course_id IS NOT NULL GROUP BY course_id),
j AS (SELECT c.course_id, coalesce(views, 0) AS views, coalesce(enrolls, 0) AS enrolls,
             coalesce(purchases, 0) AS purchases, coalesce(refunds, 0) AS refunds,
             coalesce(gross_amount, 0) AS gross_amount, coalesce(refund_amount, 0) AS refund_amount
      FROM courses c LEFT JOIN f ON f.course_id = c.course_id)
SELECT course_id, views, enrolls, purchases, refunds, gross_amount, refund_amount,
       {pct_sql('enrolls', 'views', 1, 7)} AS view_to_enroll_pct,
       {pct_sql('purchases', 'enrolls', 1, 7)} AS enroll_to_purchase_pct
FROM j ORDER BY course_id
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT CAST(isodow(timezone('Asia/Seoul', event_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('Asia/Seoul', event_time)) AS INTEGER) AS hour_of_day, count(*) AS cnt
FROM v GROUP BY 1, 2 ORDER BY 1, 2
"""

TRAFFIC_BASELINE_SQL = f"""
WITH {VALID_CTE_SQL},
c AS (SELECT {hour_start_sql()} AS time, count(*) AS n FROM v GROUP BY 1),
g AS (SELECT unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM c HAVING count(*) > 0),
h AS (SELECT g.time, coalesce(n, 0) AS events FROM g LEFT JOIN c ON c.time = g.time),
u AS (SELECT a.time, CASE WHEN count(b.time) = 7 THEN CAST(median(b.events) AS BIGINT) END AS usual
      FROM h a LEFT JOIN h b ON (epoch_us(a.time) - epoch_us(b.time)) IN (SELECT 86400000000 * unnest(range(1, 8))) GROUP BY 1)
SELECT h.time, h.events, u.usual, CASE WHEN u.usual > 0 THEN h.events / u.usual END AS ratio
FROM h JOIN u ON u.time = h.time ORDER BY 1
"""
