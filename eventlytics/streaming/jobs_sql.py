"""DuckDB reference SQL for the final results of the streaming jobs."""

from eventlytics.functions.sqltext import VALID_CTE_SQL, hour_start_sql, kst_day_sql, kst_midnight_sql, pct_sql, status_sql
from eventlytics.operators.behavior_sql import REFUND_MATCH_SQL, SESSION_ROLLUP_SQL

_COUNTED_HOURS = f"h AS (SELECT *, {hour_start_sql()} AS time FROM v), c AS (SELECT * FROM h WHERE ingested_at <= time + INTERVAL 3 HOUR)"

STREAM_INGEST_EVENTS_SQL = f"""
WITH {VALID_CTE_SQL}
SELECT 'events_' || strftime({kst_day_sql()}, '%Y%m%d') AS partition_name, {kst_day_sql()} AS event_date,
       count(*) AS rows
FROM v GROUP BY 1, 2 ORDER BY 1
"""

STREAM_HOURLY_SERIES_SQL = f"""
WITH {VALID_CTE_SQL}, {_COUNTED_HOURS}
SELECT time, event_type AS metric, count(*) AS value FROM c GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_DAILY_REVENUE_SQL = f"""
WITH {VALID_CTE_SQL},
d AS (SELECT *, {kst_day_sql()} AS day FROM v),
c AS (SELECT * FROM d WHERE ingested_at <= {kst_midnight_sql('day + 1')} + INTERVAL 6 HOUR),
s AS (SELECT day, CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_amount,
             CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refund_amount
      FROM c GROUP BY day)
SELECT day, purchase_amount, refund_amount, purchase_amount - refund_amount AS net_amount FROM s ORDER BY day
"""

STREAM_ERROR_ALERTS_SQL = f"""
WITH {VALID_CTE_SQL}, {_COUNTED_HOURS},
t AS (SELECT time, count(*) FILTER (WHERE event_type = 'error') AS errors, count(*) AS total FROM c GROUP BY time),
r AS (SELECT *, {pct_sql('errors', 'total', 2, 5)} AS error_rate_pct FROM t)
SELECT time, errors, total, error_rate_pct, {status_sql('error_rate_pct')} AS status FROM r
WHERE error_rate_pct >= 2 ORDER BY time
"""

_ONE_HOUR_LATE = "ingested_at <= event_time + INTERVAL 1 HOUR"
STREAM_SESSION_ROLLUP_SQL = SESSION_ROLLUP_SQL.replace(
    "FROM v WHERE event_type <> 'refund'", f"FROM v WHERE event_type <> 'refund' AND {_ONE_HOUR_LATE}"
)

STREAM_REFUND_MATCH_SQL = REFUND_MATCH_SQL.replace(
    "r AS (SELECT row_number() OVER () AS rk, * FROM v WHERE event_type = 'refund'),",
    "r AS (SELECT row_number() OVER () AS rk, * FROM v WHERE event_type = 'refund'"
    " AND ingested_at <= event_time + INTERVAL 24 HOUR),",
).replace(
    "p AS (SELECT * FROM v WHERE event_type = 'purchase'),",
    "p AS (SELECT * FROM v WHERE event_type = 'purchase' AND ingested_at <= event_time + INTERVAL 24 HOUR),",
)

STREAM_NEW_VISITORS_SQL = f"""
WITH {VALID_CTE_SQL},
f AS (SELECT user_id, arg_min(event_time, (ingested_at, event_time)) AS first_time
      FROM v WHERE event_type = 'page_view' GROUP BY user_id)
SELECT {kst_day_sql('first_time')} AS day, count(*) AS new_visitors FROM f GROUP BY 1 ORDER BY 1
"""
