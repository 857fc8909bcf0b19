"""Building blocks of the DuckDB reference SQL that the tests compare queries with.

The SQL restates each query's definition independently of the Spark code: the
valid-row rule, the KST day and exact half-up percentages on integers.
"""

from __future__ import annotations

# A valid log row: no NULL key column, a known type, an event id that is a UUID.
VALID_ROW_SQL = (
    "event_id IS NOT NULL AND event_type IN ('page_view', 'signup', 'enroll', 'purchase', 'refund', 'error') "
    "AND event_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL "
    r"AND regexp_full_match(event_id, '([0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}\})')"
)

# Common table expression ``v``: the valid rows of event_log.
VALID_CTE_SQL = f"v AS (SELECT * FROM event_log WHERE {VALID_ROW_SQL})"


def kst_day_sql(col: str = "event_time") -> str:
    """The KST calendar date of an instant column."""
    return f"CAST(timezone('Asia/Seoul', {col}) AS DATE)"


def kst_midnight_sql(day: str) -> str:
    """00:00 KST of a date expression, as an instant."""
    return f"timezone('Asia/Seoul', CAST({day} AS TIMESTAMP))"


def hour_start_sql(col: str = "event_time") -> str:
    """An instant floored to a whole epoch hour."""
    return f"to_timestamp(CAST(floor(epoch_us({col}) / 3600000000) AS BIGINT) * 3600)"


def pct_sql(n: str, d: str, scale: int, precision: int) -> str:
    """``100 * n / d`` rounded half up to ``scale`` places on integers; NULL when ``d`` is 0."""
    factor = 2 * 10 ** (scale + 2)
    step = "0." + "0" * (scale - 1) + "1"
    return (
        f"CASE WHEN ({d}) > 0 THEN CAST(CAST(({factor} * CAST({n} AS BIGINT) + CAST({d} AS BIGINT)) "
        f"// (2 * CAST({d} AS BIGINT)) AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{scale})) END"
    )


def seconds_sql(later: str, earlier: str) -> str:
    """``later - earlier`` in seconds with fractions."""
    return f"(epoch_us({later}) - epoch_us({earlier})) / 1000000.0"


def status_sql(rate: str) -> str:
    """Alert colour of a rounded rate."""
    return (
        f"CASE WHEN {rate} >= 5 THEN 'red' WHEN {rate} >= 2 THEN 'yellow' "
        f"WHEN {rate} IS NOT NULL THEN 'green' END"
    )


# The standard dashboard range (both ends inclusive): 2026-11-10 00:00 to 2026-11-17 00:00 KST.
RANGE_SQL = "event_time BETWEEN TIMESTAMPTZ '2026-11-09 15:00:00+00' AND TIMESTAMPTZ '2026-11-16 15:00:00+00'"
RANGE_START_SQL = "TIMESTAMPTZ '2026-11-09 15:00:00+00'"
RANGE_END_SQL = "TIMESTAMPTZ '2026-11-16 15:00:00+00'"
