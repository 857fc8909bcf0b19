"""DuckDB reference SQL for the dashboard over the standard range."""

from eventlytics.functions.sqltext import (
    RANGE_END_SQL,
    RANGE_SQL,
    RANGE_START_SQL,
    VALID_CTE_SQL,
    hour_start_sql,
    kst_day_sql,
    kst_midnight_sql,
    pct_sql,
    status_sql,
)

_IN = f"{VALID_CTE_SQL}, r AS (SELECT * FROM v WHERE {RANGE_SQL})"
_RATE = pct_sql("count(*) FILTER (WHERE event_type = 'error')", "count(*)", 2, 5)
_NET = ("CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount WHEN event_type = 'refund' "
        "THEN -amount END), 0) AS BIGINT)")
_NEW = (f"(SELECT count(*) FROM (SELECT user_id, min(event_time) AS fv FROM v WHERE event_type = 'page_view' "
        f"GROUP BY user_id) WHERE fv BETWEEN {RANGE_START_SQL} AND {RANGE_END_SQL})")

KPI_TOTAL_EVENTS_SQL = f"WITH {_IN} SELECT count(*) AS total_events FROM r"

KPI_ERROR_RATE_SQL = f"WITH {_IN} SELECT {_RATE} AS error_rate_pct FROM r"

KPI_NEW_VISITORS_SQL = f"WITH {VALID_CTE_SQL} SELECT {_NEW} AS new_visitors"

KPI_NET_REVENUE_SQL = f"WITH {_IN} SELECT {_NET} AS net_amount FROM r"

HOURLY_SERIES_SQL = f"""
WITH {_IN}
SELECT {hour_start_sql()} AS time, event_type AS metric, count(*) AS value FROM r GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_REVENUE_BARS_SQL = f"""
WITH {_IN},
d AS (SELECT {kst_day_sql()} AS day,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
      FROM r GROUP BY 1)
SELECT day, strftime(day, '%m-%d') AS day_label, purchase_amount, refund_amount FROM d ORDER BY day
"""

EVENT_TYPE_COUNTS_SQL = f"""
WITH {_IN} SELECT event_type, count(*) AS cnt FROM r GROUP BY 1 ORDER BY cnt DESC, event_type
"""

TOP_USERS_IN_RANGE_SQL = f"""
WITH {_IN} SELECT user_id, count(*) AS event_cnt FROM r GROUP BY 1 ORDER BY event_cnt DESC, user_id LIMIT 10
"""

ERROR_RATE_STATUS_SQL = f"""
WITH {_IN}, k AS (SELECT {_RATE} AS error_rate_pct FROM r)
SELECT error_rate_pct, {status_sql('error_rate_pct')} AS status FROM k
"""

DASHBOARD_KPIS_SQL = f"""
WITH {_IN},
k AS (SELECT count(*) AS total_events, {_RATE} AS error_rate_pct, {_NET} AS net_amount FROM r)
SELECT total_events, error_rate_pct, {status_sql('error_rate_pct')} AS status, {_NEW} AS new_visitors, net_amount
FROM k
"""

HOURLY_ERROR_STATUS_SQL = f"""
WITH {_IN},
h AS (SELECT {hour_start_sql()} AS time, count(*) FILTER (WHERE event_type = 'error') AS errors,
             count(*) AS total FROM r GROUP BY 1),
k AS (SELECT *, {pct_sql('errors', 'total', 2, 5)} AS error_rate_pct FROM h)
SELECT time, errors, total, error_rate_pct, {status_sql('error_rate_pct')} AS status FROM k ORDER BY time
"""

# All panels for the KST week from 2026-11-16 to 2026-11-23.
DASHBOARD_REFRESH_SQL = f"""
WITH {VALID_CTE_SQL}, r AS (SELECT * FROM v WHERE event_time BETWEEN TIMESTAMPTZ '2026-11-15 15:00:00+00' AND TIMESTAMPTZ '2026-11-22 15:00:00+00'),
f AS (SELECT min(event_time) AS first_visit FROM v WHERE event_type = 'page_view' GROUP BY user_id),
b AS (SELECT {kst_day_sql()} AS day, coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS p,
             coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS r FROM r GROUP BY 1),
u AS (SELECT user_id, count(*) AS n FROM r GROUP BY 1 ORDER BY n DESC, user_id LIMIT 10),
k(panel, time, label, value) AS (
  SELECT 'kpi_total_events', NULL::TIMESTAMPTZ, NULL::VARCHAR, count(*)::DECIMAL(22,2) FROM r
  UNION ALL SELECT 'kpi_error_rate', NULL, NULL, {_RATE} FROM r
  UNION ALL SELECT 'kpi_net_revenue', NULL, NULL, {_NET} FROM r
  UNION ALL SELECT 'kpi_new_visitors', NULL, NULL, count(*) FROM f
            WHERE first_visit BETWEEN TIMESTAMPTZ '2026-11-15 15:00:00+00' AND TIMESTAMPTZ '2026-11-22 15:00:00+00'
  UNION ALL SELECT 'hourly_series', {hour_start_sql()}, event_type, count(*) FROM r GROUP BY 2, 3
  UNION ALL SELECT 'daily_revenue_bars', {kst_midnight_sql('day')}, 'purchase_amount', p FROM b
  UNION ALL SELECT 'daily_revenue_bars', {kst_midnight_sql('day')}, 'refund_amount', r FROM b
  UNION ALL SELECT 'event_type_counts', NULL, event_type, count(*) FROM r GROUP BY 3
  UNION ALL SELECT 'top_users_in_range', NULL, user_id, n FROM u)
SELECT * FROM k
"""
