"""Approximate profiles for very large logs: sketches instead of exact distincts.

Distinct counts use HyperLogLog sketches, quantiles ``percentile_approx``, and heavy
users a frequent-items sketch.  Each task sends one small sketch per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlytics.functions.numeric import pct
from eventlytics.functions.time import DEFAULT_TZ, local_day
from eventlytics.operators.audit import _distinct_key
from eventlytics.operators.behavior import session_rollup
from eventlytics.schema import LOG_COLUMNS

# A sketch of 2^14 registers has a relative standard error of about 0.8%.
SKETCH_BITS = 14


def approx_distinct(c: F.Column) -> F.Column:
    """Estimated distinct non-NULL values; the sketch counts small groups exactly."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)), F.lit(0)).cast("bigint")


def approx_daily_visitors(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Estimated distinct users with any row, per business day."""
    return (
        ev.groupBy(local_day("event_time", tz).alias("day"))
        .agg(approx_distinct(F.col("user_id")).alias("users"))
        .orderBy("day")
    )


def approx_course_reach(ev: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimated distinct viewers per catalogue course with at least one view."""
    reach = (
        ev.filter((F.col("event_type") == "page_view") & F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(approx_distinct(F.col("user_id")).alias("viewers"))
    )
    return reach.join(courses.select("course_id"), "course_id", "left_semi").orderBy("course_id")


def approx_column_profile(ev: DataFrame, columns=LOG_COLUMNS) -> DataFrame:
    """Per log column: exact NULL share and estimated distinct count.

    One pass over the rows, see :func:`column_sketch`.
    """
    return column_sketch(ev, list(columns)).select(
        "column_name", pct(F.col("nulls"), F.col("rows"), 2, 5).alias("null_pct"), "distinct_cnt"
    ).orderBy("pos").drop("pos")


def column_sketch(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: position, name, rows, NULL count (exact) and estimated distinct count.

    Every task keeps one small sketch for each column, so a row is read once and never
    multiplied by the number of columns.  A table without rows gives no rows.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.count(c).alias("filled"), approx_distinct(_distinct_key(c)).alias("distinct_cnt")).alias(f"_{i}") for i, c in enumerate(columns)],
    ).filter("rows > 0")
    facts = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"_{i}.filled").alias("filled"),
                               F.col(f"_{i}.distinct_cnt").alias("distinct_cnt")) for i, c in enumerate(columns)])
    return counts.select("rows", F.inline(facts)).select("pos", "column_name", "rows", (F.col("rows") - F.col("filled")).alias("nulls"), "distinct_cnt")


def session_length_quantiles(ev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sessions and the approximate median, 90th and 99th percentile of their length.

    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the sessions.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        session_rollup(ev)
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "sessions",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


# The frequent-items sketch misjudges a count by at most 3.5 / TRACKED_ITEMS of all rows.
TRACKED_ITEMS = 32_768


def approx_top_users(ev: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all rows, with estimated row counts.

    Users within the sketch's error below ``share`` may be listed too; none at or above it is missed.
    """
    least = share - 3.5 / TRACKED_ITEMS
    if least <= 0:
        raise ValueError(f"share must be above {3.5 / TRACKED_ITEMS:.5f}")
    # At most 1 / least users can hold such a share; the sketch's error admits a few more.
    k = min(math.ceil(2 / least), TRACKED_ITEMS)
    found = ev.agg(F.expr(f"approx_top_k(user_id, {k}, {TRACKED_ITEMS})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select("n", F.inline("top"))
        .filter(F.col("count") >= F.lit(least) * F.col("n"))
        .select(F.col("item").alias("user_id"), F.col("count").alias("est_count"))
        .orderBy(F.desc("est_count"), "user_id")
    )
