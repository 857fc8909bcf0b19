"""Dashboard tiles and charts over a time range ``start <= event_time <= end``.

Ranges are instants, inclusive at both ends.  When the input is a stored table
with an ``event_date`` column, :func:`in_range` also bounds ``event_date`` by
the business days the range can touch, so only those day partitions are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlytics.functions.numeric import pct
from eventlytics.functions.time import DEFAULT_TZ, day_bounds, day_start, hour_start, local_day, signed_amount, status_colour
from eventlytics.operators.analytics import first_visits, top_users

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def in_range(ev: DataFrame, start: dt.datetime, end: dt.datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows with ``start <= event_time <= end``; prunes day partitions when it can."""
    cond = F.col("event_time").between(F.lit(start), F.lit(end))
    if "event_date" in ev.columns:
        lo, hi = day_bounds(start, end, tz)
        cond = F.col("event_date").between(F.lit(lo), F.lit(hi)) & cond
    return ev.filter(cond)


def _error_rate(errors: F.Column, total: F.Column) -> F.Column:
    return pct(errors, total, 2, 5)


def kpi_total_events(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Number of rows in range; 0 for an empty range."""
    return in_range(ev, start, end).agg(F.count(F.lit(1)).alias("total_events"))


def kpi_error_rate(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Error rows over all rows in range, to two places; NULL for an empty range."""
    return in_range(ev, start, end).agg(
        _error_rate(F.count_if(F.col("event_type") == "error"), F.count(F.lit(1))).alias("error_rate_pct")
    )


def kpi_new_visitors(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Users whose first page view in all history lies in range.

    The first visit is aggregated over the whole history and filtered after;
    only ``end`` may bound the scan (a first visit after ``end`` never counts,
    and removing later rows cannot change an earlier minimum).
    """
    upto = ev.filter(F.col("event_time") <= F.lit(end))
    if "event_date" in ev.columns:
        upto = upto.filter(F.col("event_date") <= F.lit(day_bounds(start, end)[1]))
    return (
        first_visits(upto)
        .filter(F.col("first_visit") >= F.lit(start))
        .agg(F.count(F.lit(1)).alias("new_visitors"))
    )


def kpi_net_revenue(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Purchase amounts minus refund amounts in range; 0 when there are none."""
    return in_range(ev, start, end).agg(
        F.coalesce(F.sum(signed_amount()), _zero()).alias("net_amount")
    )


def hourly_series(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows per epoch hour and event type in range; empty hours get no row."""
    return (
        in_range(ev, start, end)
        .groupBy(hour_start("event_time").alias("time"), F.col("event_type").alias("metric"))
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy("time", "metric")
    )


def daily_revenue_bars(
    ev: DataFrame, start: dt.datetime, end: dt.datetime, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Purchase and refund amounts per business day in range, labelled MM-dd.

    Grouped and ordered by the full date, so equal labels of different years
    stay apart.
    """
    return (
        in_range(ev, start, end, tz)
        .groupBy(local_day("event_time", tz).alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount").cast("bigint"))), _zero())
            .alias("purchase_amount"),
            F.coalesce(F.sum(F.when(F.col("event_type") == "refund", F.col("amount").cast("bigint"))), _zero())
            .alias("refund_amount"),
        )
        .select("day", F.date_format("day", "MM-dd").alias("day_label"), "purchase_amount", "refund_amount")
        .orderBy("day")
    )


def event_type_counts(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows per event type in range, largest first."""
    return (
        in_range(ev, start, end)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc("event_type"))
    )


def top_users_in_range(ev: DataFrame, start: dt.datetime, end: dt.datetime, n: int = 10) -> DataFrame:
    """The ``n`` most active users in range."""
    return top_users(in_range(ev, start, end), n)


def error_rate_status(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The range's rounded error rate and its colour (NULL for an empty range)."""
    return kpi_error_rate(ev, start, end).withColumn("status", status_colour(F.col("error_rate_pct")))


def dashboard_kpis(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The headline row: events, error rate and colour, new visitors, net revenue.

    One scan: rows up to ``end`` are combined per user (partial aggregation
    keeps the heaviest user cheap), carrying the in-range tallies and the
    user's first visit; one global aggregate then sums them.  No join.
    """
    upto = ev.filter(F.col("event_time") <= F.lit(end))
    if "event_date" in ev.columns:
        upto = upto.filter(F.col("event_date") <= F.lit(day_bounds(start, end)[1]))
    inside = F.col("event_time") >= F.lit(start)
    per_user = upto.groupBy("user_id").agg(
        F.count_if(inside).alias("n"),
        F.count_if(inside & (F.col("event_type") == "error")).alias("e"),
        F.sum(F.when(inside, signed_amount())).alias("net"),
        F.min(F.when(F.col("event_type") == "page_view", F.col("event_time"))).alias("first_visit"),
    )
    totals = per_user.agg(
        F.coalesce(F.sum("n"), _zero()).alias("total_events"),
        F.coalesce(F.sum("e"), _zero()).alias("errors"),
        F.count_if(F.col("first_visit") >= F.lit(start)).alias("new_visitors"),
        F.coalesce(F.sum("net"), _zero()).alias("net_amount"),
    )
    rate = _error_rate(F.col("errors"), F.col("total_events"))
    return totals.select(
        "total_events",
        rate.alias("error_rate_pct"),
        status_colour(rate).alias("status"),
        "new_visitors",
        "net_amount",
    )


def hourly_error_status(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Error rate and colour for every epoch hour in range that has rows."""
    rate = _error_rate(F.col("errors"), F.col("total"))
    return (
        in_range(ev, start, end)
        .groupBy(hour_start("event_time").alias("time"))
        .agg(F.count_if(F.col("event_type") == "error").alias("errors"), F.count(F.lit(1)).alias("total"))
        .select("time", "errors", "total", rate.alias("error_rate_pct"), status_colour(rate).alias("status"))
        .orderBy("time")
    )


def dashboard(ev: DataFrame, start: dt.datetime, end: dt.datetime) -> dict[str, DataFrame]:
    """Every tile and chart of one dashboard refresh for ``[start, end]``, by name."""
    return {
        "kpi_total_events": kpi_total_events(ev, start, end),
        "kpi_error_rate": kpi_error_rate(ev, start, end),
        "kpi_new_visitors": kpi_new_visitors(ev, start, end),
        "kpi_net_revenue": kpi_net_revenue(ev, start, end),
        "hourly_series": hourly_series(ev, start, end),
        "daily_revenue_bars": daily_revenue_bars(ev, start, end),
        "event_type_counts": event_type_counts(ev, start, end),
        "top_users_in_range": top_users_in_range(ev, start, end),
        "error_rate_status": error_rate_status(ev, start, end),
        "hourly_error_status": hourly_error_status(ev, start, end),
        "dashboard_kpis": dashboard_kpis(ev, start, end),
    }


def dashboard_refresh(stored: DataFrame, start: dt.datetime, end: dt.datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """All eight panels for one range as (panel, time, label, value), from a stored table with day partitions.

    The range is read twice: once counted per hour, day and event type, which feeds six panels, and once per
    user.  Only first visits look at days before it.  Headline panels have a row for an empty range too.
    """
    rows = in_range(stored, start, end, tz)
    amount = F.col("amount").cast("bigint")
    cells = rows.groupBy(hour_start("event_time").alias("hour"), local_day("event_time", tz).alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(amount).alias("amount"))
    paid, refunded = (F.coalesce(F.sum(F.when(F.col("event_type") == t, F.col("amount"))), _zero()) for t in ("purchase", "refund"))
    nothing = F.lit(None)

    def panel(name: str, df: DataFrame, value: F.Column, time: F.Column = nothing, label: F.Column = nothing) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), time.cast("timestamp").alias("time"), label.cast("string").alias("label"),
                         value.cast("decimal(22,2)").alias("value"))

    total = F.coalesce(F.sum("cnt"), _zero())
    errors = F.coalesce(F.sum(F.when(F.col("event_type") == "error", F.col("cnt"))), _zero())
    headline = cells.agg(F.map_from_arrays(
        F.array(F.lit("kpi_total_events"), F.lit("kpi_error_rate"), F.lit("kpi_net_revenue")),
        F.array(*[v.cast("decimal(22,2)") for v in (total, _error_rate(errors, total), paid - refunded)])).alias("tiles"))
    bars = cells.groupBy("day").agg(paid.alias("purchase_amount"), refunded.alias("refund_amount")).unpivot(
        "day", ["purchase_amount", "refund_amount"], "label", "amount")
    panels = [
        headline.select(F.explode("tiles").alias("panel", "value")).select("panel", nothing.cast("timestamp").alias("time"), nothing.cast("string").alias("label"), "value"),
        panel("kpi_new_visitors", kpi_new_visitors(stored, start, end), F.col("new_visitors")),
        panel("hourly_series", cells.groupBy("hour", "event_type").agg(F.sum("cnt").alias("cnt")), F.col("cnt"), F.col("hour"), F.col("event_type")),
        panel("daily_revenue_bars", bars, F.col("amount"), day_start("day", tz), F.col("label")),
        panel("event_type_counts", cells.groupBy("event_type").agg(F.sum("cnt").alias("cnt")), F.col("cnt"), label=F.col("event_type")),
        panel("top_users_in_range", top_users(rows, 10), F.col("event_cnt"), label=F.col("user_id")),
    ]
    out = panels[0]
    for other in panels[1:]:
        out = out.unionByName(other)
    return out
