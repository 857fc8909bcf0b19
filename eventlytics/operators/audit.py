"""Data-quality audits of the log: business rules the producer should keep.

Each audit reports the rows or groups that break a rule.  Group facts are
pre-aggregated before any join, so joins see one row per key on one side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.functions.numeric import pct
from eventlytics.functions.time import DEFAULT_TZ, day_start, local_day, seconds_between
from eventlytics.schema import LOG_COLUMNS

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def duplicate_actions(ev: DataFrame) -> DataFrame:
    """Users with more than one signup, and (user, course) pairs with more than one enroll."""
    signups = (
        ev.filter(F.col("event_type") == "signup")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("event_time").alias("first_time"))
        .select(F.lit("signup").alias("event_type"), "user_id",
                F.lit(None).cast("string").alias("course_id"), "cnt", "first_time")
    )
    enrolls = (
        ev.filter(F.col("event_type") == "enroll")
        .groupBy("user_id", "course_id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("event_time").alias("first_time"))
        .select(F.lit("enroll").alias("event_type"), "user_id", "course_id", "cnt", "first_time")
    )
    return signups.unionByName(enrolls).filter(F.col("cnt") > 1)


def effective_price(discount: F.Column, price: F.Column) -> F.Column:
    """The price charged: the discount unless it is NULL or 0, else the list price."""
    return F.coalesce(F.nullif(discount, F.lit(0)), price)


def price_audit(ev: DataFrame, courses: DataFrame) -> DataFrame:
    """Per purchase row: its amount, the catalogue's effective price and a status."""
    cat = courses.select(
        "course_id", "is_free",
        effective_price(F.col("discount_price"), F.col("price")).alias("expected"),
        F.lit(True).alias("_known"),
    )
    joined = ev.filter(F.col("event_type") == "purchase").select("event_id", "course_id", "amount").join(
        cat, "course_id", "left"
    )
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_course"))
        .when(F.col("is_free"), F.lit("free_course"))
        .when(F.col("amount").isNull() | (F.col("amount") != F.col("expected")), F.lit("wrong_amount"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("event_id", "course_id", "amount", "expected", status.alias("status"))


def _field_rules() -> list[tuple[str, F.Column]]:
    t = F.col("event_type")
    course, amount, code = F.col("course_id"), F.col("amount"), F.col("error_code")
    return [
        ("course_id_missing", t.isin("enroll", "purchase", "refund") & course.isNull()),
        ("course_id_unexpected", (t == "signup") & course.isNotNull()),
        ("amount_missing", t.isin("purchase", "refund") & amount.isNull()),
        ("amount_unexpected", t.isin("page_view", "signup", "enroll", "error") & amount.isNotNull()),
        ("error_code_missing", (t == "error") & code.isNull()),
        ("error_code_unexpected", (t != "error") & code.isNotNull()),
    ]


def field_audit(ev: DataFrame) -> DataFrame:
    """Per (event type, rule): rows whose type-specific columns break the rule.

    All rules are counted in one aggregate per type, then unpivoted.
    """
    rules = _field_rules()
    counts = ev.groupBy("event_type").agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    return (
        counts.unpivot("event_type", [name for name, _ in rules], "rule", "violations")
        .filter(F.col("violations") > 0)
        .orderBy("event_type", "rule")
    )


def skew_profile(ev: DataFrame, key_column: str = "user_id", max_ranks: int = 10_000) -> DataFrame:
    """How concentrated rows are on one key: key count, top-ten share, power-law exponent.

    Only the ``max_ranks`` busiest keys are ranked (a bounded top-k), and the
    exponent is minus the least-squares slope of ln(count) on ln(rank) over them.
    """
    counts = (
        ev.filter(F.col(key_column).isNotNull())
        .groupBy(F.col(key_column).alias("k"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    order = [F.desc("cnt"), F.asc("k")]
    ranked = counts.orderBy(*order).limit(max_ranks).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )
    head = ranked.agg(
        F.sum(F.when(F.col("rank") <= 10, F.col("cnt"))).alias("top10"),
        F.regr_slope(F.ln("cnt"), F.ln("rank")).alias("slope"),
    )
    whole = counts.agg(F.count(F.lit(1)).alias("keys"), F.sum("cnt").alias("rows"))
    both = whole.unionByName(head, allowMissingColumns=True).agg(
        F.max("keys").alias("keys"), F.max("rows").alias("rows"),
        F.max("top10").alias("top10"), F.max("slope").alias("slope"),
    )
    return both.select(
        F.lit(key_column).alias("key_column"),
        F.coalesce(F.col("keys"), _zero()).alias("keys"),
        pct(F.coalesce(F.col("top10"), _zero()), F.col("rows"), 2, 5).alias("top10_share_pct"),
        F.when(F.col("keys") >= 2, -F.col("slope")).cast("double").alias("zipf_exponent"),
    )


def _distinct_key(name: str) -> F.Column:
    """A column's value as text for exact distinct counting (instants as epoch micros)."""
    if name == "event_time":
        return F.unix_micros(F.col(name)).cast("string")
    return F.col(name).cast("string")


def column_profile(ev: DataFrame, columns=LOG_COLUMNS) -> DataFrame:
    """Per log column: NULL share (two places) and the exact number of distinct values.

    The columns are unpivoted into (column, value) pairs and de-duplicated in
    two stages (per partition, then per key), the plan Spark uses for several
    exact distinct counts at once, written out so the NULL counts ride along.
    """
    cols = list(columns)
    pairs = ev.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), _distinct_key(c).alias("v")) for i, c in enumerate(cols)])
        ).alias("p")
    ).select("p.pos", "p.v")
    distinct = (
        pairs.filter(F.col("v").isNotNull()).distinct()
        .groupBy("pos").agg(F.count(F.lit(1)).alias("distinct_cnt"))
    )
    nulls = ev.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    null_rows = nulls.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("n"))
                            for i, c in enumerate(cols)])).alias("q"),
    ).select("rows", "q.*")
    return (
        null_rows.join(distinct, "pos", "left")
        .select(
            "column_name",
            pct(F.col("n"), F.col("rows"), 2, 5).alias("null_pct"),
            F.coalesce(F.col("distinct_cnt"), _zero()).alias("distinct_cnt"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def orphan_course_refs(ev: DataFrame, courses: DataFrame) -> DataFrame:
    """Course ids in the log that the catalogue does not know, per event type."""
    per_ref = (
        ev.filter(F.col("course_id").isNotNull())
        .groupBy("course_id", "event_type")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    return per_ref.join(courses.select("course_id"), "course_id", "left_anti")


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids on two or more raw rows: copies, distinct variants and repeat/conflict.

    Variants are counted in two stages: rows are first reduced to distinct
    (id, eight columns) combinations, then counted per id.
    """
    variants = (
        raw.filter(F.col("event_id").isNotNull())
        .groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        variants.groupBy("event_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("copies") >= 2)
        .withColumn("status", F.when(F.col("variants") == 1, F.lit("repeat")).otherwise(F.lit("conflict")))
    )


def clock_audit(ev: DataFrame) -> DataFrame:
    """Rows stamped after their arrival at the collector, with how far ahead."""
    return ev.filter(F.col("event_time") > F.col("ingested_at")).select(
        "event_id", "user_id", "event_time", "ingested_at",
        seconds_between("event_time", "ingested_at").alias("ahead_seconds"),
    )


def funnel_order_audit(ev: DataFrame) -> DataFrame:
    """Purchases with no earlier-or-equal enroll, enrolls with no earlier-or-equal view.

    Matching is by (user, course).  The earliest earlier step per pair is one
    aggregate, so each checked row meets at most one row.
    """

    def check(rule: str, row_type: str, needed: str) -> DataFrame:
        first = (
            ev.filter((F.col("event_type") == needed) & F.col("course_id").isNotNull())
            .groupBy("user_id", "course_id")
            .agg(F.min("event_time").alias("_first"))
        )
        rows = ev.filter(F.col("event_type") == row_type).select("event_id", "user_id", "course_id", "event_time")
        return (
            rows.join(first, ["user_id", "course_id"], "left")
            .filter(F.col("_first").isNull() | (F.col("_first") > F.col("event_time")))
            .select(F.lit(rule).alias("rule"), "event_id", "user_id", "course_id", "event_time")
        )

    return check("purchase_without_enroll", "purchase", "enroll").unionByName(
        check("enroll_without_view", "enroll", "page_view")
    )


def session_integrity(ev: DataFrame) -> DataFrame:
    """Sessions carried by several users, or not opened by a page view."""
    per_user = ev.groupBy("session_id", "user_id").agg(
        F.min(F.when(F.col("event_type") != "refund",
                     F.struct("event_time", "event_id", "event_type"))).alias("first")
    )
    per_session = per_user.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("users"), F.min("first").alias("first")
    ).select("session_id", "users", F.col("first.event_type").alias("first_type"))
    issues = F.array_compact(F.array(
        F.when(F.col("users") > 1, F.lit("many_users")),
        F.when(F.col("first_type").isNull() | (F.col("first_type") != "page_view"), F.lit("no_entry_view")),
    ))
    return per_session.select("session_id", F.explode(issues).alias("issue"), "users", "first_type")


def late_arrivals(ev: DataFrame, grace: dt.timedelta = dt.timedelta(hours=1), tz: str = DEFAULT_TZ) -> DataFrame:
    """Business days that received rows after they closed (day end plus ``grace``)."""
    day = local_day("event_time", tz)
    limit = day_start(F.date_add(day, 1), tz) + F.make_dt_interval(secs=F.lit(grace.total_seconds()))
    return (
        ev.withColumn("event_date", day)
        .filter(F.col("ingested_at") > limit)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("ingested_at").alias("last_arrival"))
        .orderBy("event_date")
    )


def dedupe_events(ev: DataFrame) -> DataFrame:
    """One row per event id: the earliest arrival, ties by the earliest event time.

    ``min`` over a struct led by (ingested_at, event_time) picks the row in
    one partial + final aggregate, without a window.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("event_id", "event_time")]
    return (
        ev.groupBy("event_id")
        .agg(F.min(F.struct("ingested_at", "event_time", *rest)).alias("k"))
        .select(
            "event_id", "k.event_type", "k.event_time", "k.user_id", "k.session_id",
            "k.course_id", "k.amount", "k.error_code", "k.ingested_at",
        )
    )
