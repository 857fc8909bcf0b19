"""DuckDB reference SQL for the table jobs: loads, calendar, archive checks and the metrics merge."""

from eventlytics.functions.sqltext import (
    RANGE_SQL,
    VALID_CTE_SQL,
    VALID_ROW_SQL,
    kst_day_sql,
    kst_midnight_sql,
)
from eventlytics.operators.behavior_sql import daily_metrics_sql

_COLS8 = "event_id, event_type, event_time, user_id, session_id, course_id, amount, error_code"
_STORED = f"{VALID_CTE_SQL}, s AS (SELECT {_COLS8}, {kst_day_sql()} AS event_date FROM v)"
_CALENDAR = """
cal AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date
        FROM s HAVING count(*) > 0)
"""
_DAY_COUNTS = f"""
WITH {_STORED}, {_CALENDAR}, n AS (SELECT event_date, count(*) AS rows FROM s GROUP BY 1)
SELECT 'events_' || strftime(cal.event_date, '%Y%m%d') AS partition_name, cal.event_date,
       coalesce(n.rows, 0) AS rows
FROM cal LEFT JOIN n ON n.event_date = cal.event_date
"""

LOAD_EVENTS_SQL = _DAY_COUNTS + " ORDER BY 1"

LOAD_EVENTS_ATOMIC_SQL = (
    _DAY_COUNTS + f" WHERE NOT EXISTS (SELECT 1 FROM event_log WHERE NOT ({VALID_ROW_SQL})) ORDER BY 1"
)

PARTITION_CALENDAR_SQL = f"""
WITH {_STORED}, {_CALENDAR}
SELECT 'events_' || strftime(event_date, '%Y%m%d') AS partition_name, {kst_midnight_sql('event_date')} AS day_start,
       {kst_midnight_sql('event_date + 1')} AS day_end
FROM cal ORDER BY 1
"""

LOAD_SUMMARY_SQL = f"""
WITH {VALID_CTE_SQL} SELECT count(*) AS total, min(event_time) AS first_time, max(event_time) AS last_time FROM v
"""

SCAN_EVENTS_SQL = f"WITH {_STORED} SELECT * FROM s"

RELOAD_DAY_SQL = f"""
WITH {_STORED}
SELECT 'events_20261115' AS partition_name, DATE '2026-11-15' AS event_date, count(*) AS rows
FROM s WHERE event_date = DATE '2026-11-15'
"""

EVENTS_IN_RANGE_SQL = f"WITH {_STORED} SELECT * FROM s WHERE {RANGE_SQL}"

ARCHIVE_EVENTS_SQL = f"""
WITH {_STORED}
SELECT 'events_' || strftime(event_date, '%Y%m%d') AS partition_name, event_date, count(*) AS rows
FROM s GROUP BY event_date ORDER BY 1
"""

_VERIFY = f"""
{_STORED},
u AS (SELECT *, 1 AS h, 0 AS a FROM s WHERE event_date IN (SELECT event_date FROM event_archive)
      UNION ALL SELECT {_COLS8}, event_date, 0, 1 FROM event_archive),
g AS (SELECT {_COLS8}, event_date, sum(h) AS h, sum(a) AS a FROM u GROUP BY ALL),
ver AS (SELECT event_date, CAST(sum(h) AS BIGINT) AS hot_rows, CAST(sum(a) AS BIGINT) AS archive_rows,
               CAST(sum(greatest(h - a, 0)) AS BIGINT) AS missing, CAST(sum(greatest(a - h, 0)) AS BIGINT) AS extra
        FROM g GROUP BY event_date)
"""

ARCHIVE_VERIFY_SQL = f"""
WITH {_VERIFY}
SELECT event_date, hot_rows, archive_rows, missing, extra, missing = 0 AND extra = 0 AS ok FROM ver ORDER BY 1
"""

EXPIRE_PARTITIONS_SQL = f"""
WITH {_VERIFY}
SELECT event_date, hot_rows AS rows FROM ver
WHERE missing = 0 AND extra = 0 AND event_date < DATE '2026-11-13' ORDER BY 1
"""

SCAN_HISTORY_SQL = f"""
WITH {_STORED}
SELECT * FROM s WHERE event_date >= DATE '2026-11-12'
UNION ALL
SELECT {_COLS8}, event_date FROM event_archive WHERE event_date < DATE '2026-11-12'
"""

LOAD_AND_ARCHIVE_SQL = f"""
WITH {_STORED}, {_CALENDAR}, n AS (SELECT event_date, count(*) AS rows FROM s GROUP BY 1)
SELECT 'events_' || strftime(cal.event_date, '%Y%m%d') AS partition_name, coalesce(n.rows, 0) AS hot_rows,
       coalesce(n.rows, 0) AS archived_rows
FROM cal LEFT JOIN n ON n.event_date = cal.event_date ORDER BY 1
"""

MERGE_DAILY_METRICS_SQL = f"""
WITH {VALID_CTE_SQL},
old AS (SELECT * FROM v WHERE ingested_at <= TIMESTAMPTZ '2026-11-19 15:00:00+00'),
a AS (SELECT * FROM {daily_metrics_sql('v')} x),
b AS (SELECT * FROM {daily_metrics_sql('old')} y)
SELECT a.*, (b.day IS NULL OR a.total <> b.total OR a.errors <> b.errors
             OR a.error_rate_pct IS DISTINCT FROM b.error_rate_pct OR a.page_views <> b.page_views
             OR a.visitors <> b.visitors OR a.new_visitors <> b.new_visitors
             OR a.purchase_amount <> b.purchase_amount OR a.refund_amount <> b.refund_amount) AS touched
FROM a LEFT JOIN b ON b.day = a.day ORDER BY a.day
"""

# The batch of one nightly run: rows that arrived on 2026-11-24 KST.
NIGHTLY_UPDATE_SQL = f"""
WITH {VALID_CTE_SQL}, d AS (SELECT *, {kst_day_sql()} AS event_date FROM v WHERE ingested_at <= TIMESTAMPTZ '2026-11-24 15:00:00+00')
SELECT event_date, count(*) FILTER (WHERE ingested_at > TIMESTAMPTZ '2026-11-23 15:00:00+00') AS added_rows,
       count(*) AS hot_rows, count(*) AS archived_rows
FROM d GROUP BY 1 HAVING added_rows > 0 ORDER BY 1
"""

ERASE_USERS_SQL = f"""
WITH {_STORED}, t AS (SELECT 'hot' AS tier, event_date, user_id FROM s UNION ALL SELECT 'archive', event_date, user_id FROM event_archive)
SELECT tier, event_date, count(*) FILTER (WHERE user_id IN ('u00000000', 'u00000007', 'u00000042')) AS erased_rows,
       count(*) FILTER (WHERE user_id NOT IN ('u00000000', 'u00000007', 'u00000042')) AS kept_rows
FROM t GROUP BY 1, 2 HAVING erased_rows > 0 ORDER BY 1, 2
"""

# Days before 2026-11-23 move to the archive; those that it lacks or holds otherwise are exported anew.
RETENTION_RUN_SQL = f"""
WITH {_VERIFY},
e AS (SELECT DISTINCT event_date AS day FROM s WHERE event_date < DATE '2026-11-23'),
x AS (SELECT day FROM e WHERE day NOT IN (SELECT event_date FROM ver WHERE missing = 0 AND extra = 0)),
live AS (SELECT DISTINCT event_date AS day FROM s),
h AS (SELECT {_COLS8} FROM s UNION ALL SELECT {_COLS8} FROM event_archive WHERE event_date NOT IN (SELECT day FROM live))
SELECT m.day, CASE WHEN m.day IN (SELECT day FROM live) AND m.day >= DATE '2026-11-23' THEN 'hot' ELSE 'archive' END AS tier,
       m.day IN (SELECT day FROM x) AS exported, m.* EXCLUDE (day)
FROM {daily_metrics_sql('h')} m ORDER BY m.day
"""

# Rows of days before 2026-11-12 that arrived from 2026-11-20 01:00 to 2026-11-30 00:00 KST.
ARCHIVE_LATE_ROWS_SQL = f"""
WITH {VALID_CTE_SQL},
b AS (SELECT {kst_day_sql()} AS event_date, count(*) AS added_rows FROM v
      WHERE ingested_at > TIMESTAMPTZ '2026-11-19 16:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-11-29 15:00:00+00' GROUP BY 1),
a AS (SELECT event_date, count(*) AS held FROM event_archive GROUP BY 1)
SELECT event_date, added_rows, added_rows + coalesce(held, 0) AS archived_rows
FROM b LEFT JOIN a USING (event_date) WHERE event_date < DATE '2026-11-12'
"""
