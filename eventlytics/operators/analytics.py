"""Whole-log analyses: type shares, heavy users, daily curves, revenue and courses.

Every function takes valid log rows (``valid_events``) and, where courses are
involved, the catalogue.  Aggregations run as partial + final hash aggregates,
so a hot key (the heaviest user holds about a tenth of the log) is combined on
the map side before it is shuffled.  Course facts are aggregated per course
before they meet the catalogue, so the join sees one row per course id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.functions.numeric import pct
from eventlytics.functions.time import DEFAULT_TZ, hour_start, local_day, local_hour

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _sum_amount(event_type: str) -> F.Column:
    """Sum of ``amount`` over rows of one type, 0 when there are none."""
    return F.coalesce(
        F.sum(F.when(F.col("event_type") == event_type, F.col("amount").cast("bigint"))), _zero()
    )


def event_type_share(ev: DataFrame) -> DataFrame:
    """Count per event type and its share of all rows, to one place, largest first.

    The grand total is a window over the (at most a handful of) grouped rows,
    never over raw events.
    """
    counts = ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return (
        counts.select("event_type", "cnt", pct(F.col("cnt"), total, 1, 4).alias("pct"))
        .orderBy(F.desc("cnt"), F.asc("event_type"))
    )


def top_users(ev: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most rows, ties by user id (a top-k, not a full sort)."""
    return (
        ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_cnt"))
        .orderBy(F.desc("event_cnt"), F.asc("user_id"))
        .limit(n)
    )


def hour_of_day_profile(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows per local hour of the day, all days pooled; empty hours absent."""
    return (
        ev.groupBy(local_hour("event_time", tz).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("hour_of_day")
    )


def daily_error_rate(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per business day: error rows, all rows and the error share to two places."""
    return (
        ev.groupBy(local_day("event_time", tz).alias("day"))
        .agg(
            F.count_if(F.col("event_type") == "error").alias("errors"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("error_rate_pct", pct(F.col("errors"), F.col("total"), 2, 5))
        .orderBy("day")
    )


def daily_revenue(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per business day: purchase and refund amounts and their difference.

    A refund counts on its own day, so the net can be negative.
    """
    return (
        ev.groupBy(local_day("event_time", tz).alias("day"))
        .agg(_sum_amount("purchase").alias("purchase_amount"), _sum_amount("refund").alias("refund_amount"))
        .withColumn("net_amount", F.col("purchase_amount") - F.col("refund_amount"))
        .orderBy("day")
    )


def first_visits(ev: DataFrame) -> DataFrame:
    """Each user's first visit: the earliest ``event_time`` of its page views."""
    return (
        ev.filter(F.col("event_type") == "page_view")
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_visit"))
    )


def daily_new_visitors(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per business day, the users whose first page view in all history falls on it."""
    return (
        first_visits(ev)
        .groupBy(local_day("first_visit", tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_visitors"))
        .orderBy("day")
    )


def course_purchase_totals(ev: DataFrame) -> DataFrame:
    """Per course id: purchase rows and their gross amount (NULL when all amounts are)."""
    return (
        ev.filter((F.col("event_type") == "purchase") & F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_cnt"),
            F.sum(F.col("amount").cast("bigint")).alias("revenue"),
        )
    )


def top_courses(ev: DataFrame, courses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalogue courses with the highest gross purchase revenue.

    Refunds are not subtracted.  NULL revenue (all amounts NULL) sorts first.
    """
    return (
        course_purchase_totals(ev)
        .join(courses.select("course_id", "title", "category"), "course_id")
        .select("course_id", "title", "category", "purchase_cnt", "revenue")
        .orderBy(F.desc_nulls_first("revenue"), F.asc("course_id"))
        .limit(n)
    )


def recent_event_count(ev: DataFrame, now: dt.datetime, days: int = 2) -> DataFrame:
    """Rows at or after ``now - days * 24 h``, with no upper bound."""
    since = now - dt.timedelta(days=days)
    return ev.filter(F.col("event_time") >= F.lit(since)).agg(F.count(F.lit(1)).alias("cnt"))


def daily_error_codes(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per business day and error code, the number of error rows (NULL code is a group)."""
    return (
        ev.filter(F.col("event_type") == "error")
        .groupBy(local_day("event_time", tz).alias("day"), "error_code")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("day", "error_code")
    )


def _course_money(ev: DataFrame) -> DataFrame:
    """Per course id: purchase and refund rows and amounts, pre-aggregated."""
    return (
        ev.filter(F.col("event_type").isin("purchase", "refund") & F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_if(F.col("event_type") == "refund").alias("refunds"),
            _sum_amount("purchase").alias("gross_amount"),
            _sum_amount("refund").alias("refund_amount"),
        )
    )


def category_revenue(ev: DataFrame, courses: DataFrame) -> DataFrame:
    """Per catalogue category: purchases, refunds and gross, refunded and net amounts."""
    return (
        _course_money(ev)
        .join(courses.select("course_id", "category"), "course_id")
        .groupBy("category")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("refunds").alias("refunds"),
            F.sum("gross_amount").alias("gross_amount"),
            F.sum("refund_amount").alias("refund_amount"),
        )
        .withColumn("net_amount", F.col("gross_amount") - F.col("refund_amount"))
        .orderBy("category")
    )


def refund_rate_by_course(ev: DataFrame, courses: DataFrame) -> DataFrame:
    """Per catalogue course with purchases: refunds against purchases, to two places."""
    return (
        _course_money(ev)
        .filter(F.col("purchases") > 0)
        .join(courses.select("course_id"), "course_id", "left_semi")
        .select(
            "course_id", "purchases", "refunds",
            pct(F.col("refunds"), F.col("purchases"), 2, 7).alias("refund_rate_pct"),
        )
        .orderBy("course_id")
    )


def top_courses_by_category(ev: DataFrame, courses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` courses with the highest gross revenue in each category.

    Ranking runs over one row per course, so the window is as small as the catalogue.
    """
    ranked = (
        course_purchase_totals(ev)
        .filter(F.col("revenue").isNotNull())
        .join(courses.select("course_id", "category"), "course_id")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("course_id"))
            ),
        )
    )
    return (
        ranked.filter(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "course_id", "revenue")
        .orderBy("category", "rank")
    )


def course_conversion(ev: DataFrame, courses: DataFrame) -> DataFrame:
    """Per catalogue course, events included or not: funnel counts, amounts and rates."""
    facts = (
        ev.filter(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.count_if(F.col("event_type") == "page_view").alias("views"),
            F.count_if(F.col("event_type") == "enroll").alias("enrolls"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_if(F.col("event_type") == "refund").alias("refunds"),
            _sum_amount("purchase").alias("gross_amount"),
            _sum_amount("refund").alias("refund_amount"),
        )
    )
    counts = ["views", "enrolls", "purchases", "refunds", "gross_amount", "refund_amount"]
    joined = courses.select("course_id").join(facts, "course_id", "left")
    return (
        joined.select(
            "course_id",
            *[F.coalesce(F.col(c), _zero()).alias(c) for c in counts],
        )
        .withColumn("view_to_enroll_pct", pct(F.col("enrolls"), F.col("views"), 1, 7))
        .withColumn("enroll_to_purchase_pct", pct(F.col("purchases"), F.col("enrolls"), 1, 7))
        .orderBy("course_id")
    )


def weekday_hour_profile(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rows per local weekday (1 = Monday .. 7 = Sunday) and hour of the day, all weeks pooled.

    The daily traffic curve split by weekday: one aggregate with at most 168 groups.
    """
    local = F.convert_timezone(None, F.lit(tz), F.col("event_time"))
    return (
        ev.groupBy(
            (F.pmod(F.dayofweek(local) + 5, F.lit(7)) + 1).cast("int").alias("weekday"),
            F.hour(local).alias("hour_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("weekday", "hour_of_day")
    )


def traffic_baseline(ev: DataFrame, days: int = 7) -> DataFrame:
    """Every hour's rows against the median of the same hour on the ``days`` (an odd number) days before.

    The grid has every hour from the first to the last row, empty ones included, so it grows with the
    time span alone.  ``usual`` is NULL while the log is too young, and ``ratio`` also where it is 0.
    """
    counts = ev.groupBy(hour_start("event_time").alias("time")).agg(F.count(F.lit(1)).alias("events"))
    grid = counts.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).filter("lo IS NOT NULL").select(
        F.explode(F.sequence(F.unix_micros("lo"), F.unix_micros("hi"), F.lit(3_600_000_000))).alias("us")).select(F.timestamp_micros("us").alias("time"))
    hours = grid.join(counts, "time", "left").select("time", F.coalesce("events", F.lit(0).cast("bigint")).alias("events"))
    # Each hour lends its count to the same hour of the following days.
    later = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days")
    lent = hours.select("time", "events", later).groupBy(
        F.timestamp_micros(F.unix_micros("time") + F.col("days") * 86_400_000_000).alias("time")).agg(F.sort_array(F.collect_list("events")).alias("before"))
    usual = F.when(F.size("before") == days, F.get("before", F.lit(days // 2)))
    return hours.join(lent, "time", "left").select("time", "events", usual.alias("usual")).withColumn(
        "ratio", F.when(F.col("usual") > 0, F.col("events") / F.col("usual"))).orderBy("time")
