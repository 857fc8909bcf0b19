"""Behaviour analyses: daily traffic, sessions, funnels, refunds, users and retention.

Grouped facts are computed with plain aggregates, which Spark combines on the
map side.  Sessions and the purchases behind a refund are small groups, so plain
windows order them.  A user's whole history can be large: timelines order it hour by hour.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.functions.numeric import pct
from eventlytics.functions.time import DEFAULT_TZ, hour_start, local_day, seconds_between
from eventlytics.operators.analytics import first_visits

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def daily_traffic(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per business day: page views, distinct visitors, signups and enrolls.

    Visitors are counted in two stages (day, user) then day, so each user is
    shuffled once per day however many rows it has.
    """
    per_user = (
        ev.groupBy(local_day("event_time", tz).alias("day"), "user_id")
        .agg(
            F.count_if(F.col("event_type") == "page_view").alias("pv"),
            F.count_if(F.col("event_type") == "signup").alias("su"),
            F.count_if(F.col("event_type") == "enroll").alias("en"),
        )
    )
    return (
        per_user.groupBy("day")
        .agg(
            F.sum("pv").alias("page_views"),
            F.count_if(F.col("pv") > 0).alias("visitors"),
            F.sum("su").alias("signups"),
            F.sum("en").alias("enrolls"),
        )
        .orderBy("day")
    )


def session_rollup(ev: DataFrame) -> DataFrame:
    """One row per (session, user): span, length, rows, page views, purchase amount.

    Refunds are left out: they carry the purchase's session but come hours later.
    """
    return (
        ev.filter(F.col("event_type") != "refund")
        .groupBy("session_id", "user_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "page_view").alias("page_views"),
            F.coalesce(
                F.sum(F.when(F.col("event_type") == "purchase", F.col("amount").cast("bigint"))), _zero()
            ).alias("purchase_amount"),
        )
        .select(
            "session_id", "user_id", "session_start", "session_end",
            seconds_between("session_end", "session_start").alias("duration_seconds"),
            "events", "page_views", "purchase_amount",
        )
    )


DEFAULT_STEPS = ("page_view", "enroll", "purchase")


def _step_times(rows: DataFrame, steps: list[str], key: str, *facts: F.Column) -> DataFrame:
    """Per group that reached step 1, the time of each step and the aggregates ``facts``.

    Every step is a minimum over the same window, so all of them share one shuffle on ``key``.
    """
    group = Window.partitionBy(key)
    for i, step in enumerate(steps, start=1):
        reached = F.col("event_type") == step
        if i > 1:
            reached &= F.col("event_time") > F.col(f"t{i - 1}")
        rows = rows.withColumn(f"t{i}", F.min(F.when(reached, F.col("event_time"))).over(group))
    times = [F.first(f"t{i}").alias(f"t{i}") for i in range(1, len(steps) + 1)]
    return rows.groupBy(key).agg(*times, *facts).filter(F.col("t1").isNotNull())


def funnel_times(ev: DataFrame, steps=DEFAULT_STEPS, key: str = "session_id") -> DataFrame:
    """Per group, ``t1 .. tk``: the earliest time of each step after the previous step."""
    rows = ev.filter(F.col("event_type").isin(list(steps))).select(key, "event_type", "event_time")
    return _step_times(rows, list(steps), key)


def funnel_conversion(ev: DataFrame, steps=DEFAULT_STEPS, key: str = "session_id") -> DataFrame:
    """Groups reaching each ordered step, and the share kept from the previous step."""
    steps = list(steps)
    times = funnel_times(ev, steps, key)
    counts = times.agg(*[F.count(f"t{i}").alias(f"r{i}") for i in range(1, len(steps) + 1)])
    rows = []
    for i, step in enumerate(steps, start=1):
        prev_reached = F.col(f"r{i - 1}") if i > 1 else None
        share = pct(F.col(f"r{i}"), prev_reached, 1, 5) if prev_reached is not None else F.lit(None)
        rows.append(
            F.struct(
                F.lit(i).alias("step_no"),
                F.lit(step).alias("step"),
                F.col(f"r{i}").alias("reached"),
                share.cast("decimal(5,1)").alias("pct_of_previous"),
            )
        )
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def user_rollup(ev: DataFrame) -> DataFrame:
    """One row per user: span, rows, sessions, purchases, amounts and signup flag.

    Sessions are counted in two stages (user, session) then user, so the
    heaviest user's rows are combined on the map side.
    """
    per_session = ev.groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.sum(F.when(F.col("event_type") == "purchase", F.col("amount").cast("bigint"))).alias("pa"),
        F.sum(F.when(F.col("event_type") == "refund", F.col("amount").cast("bigint"))).alias("ra"),
        F.max(F.col("event_type") == "signup").alias("su"),
    )
    return per_session.groupBy("user_id").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("pa"), _zero()).alias("purchase_amount"),
        F.coalesce(F.sum("ra"), _zero()).alias("refund_amount"),
        F.max("su").alias("signed_up"),
    )


def daily_metrics(ev: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One table of daily business metrics per business day with rows.

    Two passes instead of one per metric: a (day, user) aggregate carries the
    counts, amounts and page-view flag (so visitors are a count of flagged
    users), and a per-user aggregate finds first visits.  The two meet on the
    day, one row per day on each side.
    """
    amount = F.col("amount").cast("bigint")
    t = F.col("event_type")
    per_user = ev.groupBy(local_day("event_time", tz).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t == "error").alias("e"),
        F.count_if(t == "page_view").alias("pv"),
        F.sum(F.when(t == "purchase", amount)).alias("pa"),
        F.sum(F.when(t == "refund", amount)).alias("ra"),
    )
    days = per_user.groupBy("day").agg(
        F.sum("n").alias("total"),
        F.sum("e").alias("errors"),
        F.sum("pv").alias("page_views"),
        F.count_if(F.col("pv") > 0).alias("visitors"),
        F.coalesce(F.sum("pa"), _zero()).alias("purchase_amount"),
        F.coalesce(F.sum("ra"), _zero()).alias("refund_amount"),
    )
    return (
        days.join(_new_visitors_by_day(ev, tz), "day", "left")
        .select(
            "day", "total", "errors", pct(F.col("errors"), F.col("total"), 2, 5).alias("error_rate_pct"),
            "page_views", "visitors", F.coalesce(F.col("new_visitors"), _zero()).alias("new_visitors"),
            "purchase_amount", "refund_amount",
            (F.col("purchase_amount") - F.col("refund_amount")).alias("net_amount"),
        )
        .orderBy("day")
    )


def _new_visitors_by_day(ev: DataFrame, tz: str) -> DataFrame:
    return (
        first_visits(ev)
        .groupBy(local_day("first_visit", tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_visitors"))
    )


def visitor_retention(ev: DataFrame, days: int = 7, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per cohort day (first page view) and offset 0..days: members viewing again that day.

    Page views are reduced to distinct (user, day) pairs before they meet the
    cohorts, and the cohort table has one row per user, so the join key is
    never hotter than one user's active days.
    """
    views = ev.filter(F.col("event_type") == "page_view")
    active = views.select("user_id", local_day("event_time", tz).alias("active_day")).distinct()
    cohort = first_visits(views).select("user_id", local_day("first_visit", tz).alias("cohort_day"))
    back = (
        active.join(cohort, "user_id")
        .withColumn("day_offset", F.date_diff("active_day", "cohort_day"))
        .filter(F.col("day_offset").between(0, days))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days))))
    return (
        grid.join(back, ["cohort_day", "day_offset"], "left")
        .select(
            "cohort_day",
            F.col("day_offset").cast("int").alias("day_offset"),
            "cohort_size",
            F.coalesce(F.col("users"), _zero()).alias("users"),
        )
        .orderBy("cohort_day", "day_offset")
    )


def user_timeline(ev: DataFrame, users: list[str] | None = None) -> DataFrame:
    """Each chosen user's rows in order, numbered, with the previous row's type and gap.

    Order within a user: ``event_time``, ``event_id``, ``ingested_at``.  Windows order each
    hour of a user by itself, so the heaviest user is spread over many tasks like everyone
    else.  One row per user and hour tells how many rows came before and which was the last.
    """
    rows = ev if users is None else ev.filter(F.col("user_id").isin(list(users)))
    rows = rows.select(
        "user_id", "event_id", "event_type", "event_time", "session_id", "course_id",
        "amount", "error_code", "ingested_at", hour_start("event_time").alias("hour"),
    )
    # The type comes last, so that rows equal in all else have one order in both steps.
    order = ["event_time", "event_id", "ingested_at", "event_type"]
    previous = F.struct("event_type", "event_time")
    hours = rows.groupBy("user_id", "hour").agg(F.count("*").alias("rows"), F.max(F.struct(*order)).alias("last"))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    starts = hours.select(
        "user_id", "hour",
        F.coalesce(F.sum("rows").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), _zero()).alias("before"),
        F.lag(F.struct("last.event_type", "last.event_time")).over(by_hour).alias("last"),
    )
    within = Window.partitionBy("user_id", "hour").orderBy(*order)
    numbered = rows.join(starts, ["user_id", "hour"]).withColumn("seq", F.col("before") + F.row_number().over(within))
    linked = numbered.withColumn("previous", F.coalesce(F.lag(previous).over(within), "last"))
    return linked.select(
        "user_id",
        F.col("seq").cast("int").alias("seq"),
        "event_id", "event_type", "event_time", "session_id", "course_id", "amount", "error_code",
        F.col("previous.event_type").alias("prev_type"),
        seconds_between("event_time", "previous.event_time").alias("gap_seconds"),
    )


def error_triggers(ev: DataFrame) -> DataFrame:
    """Each error row with the type of the last non-error row before it in its session.

    Sessions are ordered by ``event_time`` then ``event_id``.
    """
    before = Window.partitionBy("session_id").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    is_error = F.col("event_type") == "error"
    trigger = F.last(F.when(~is_error, F.col("event_type")), ignorenulls=True).over(before)
    return (
        ev.select("session_id", "event_id", "event_time", "error_code", "event_type", trigger.alias("trigger_type"))
        .filter(is_error)
        .drop("event_type")
    )


def error_context(ev: DataFrame) -> DataFrame:
    """Errors per (error code, type of the row that triggered them)."""
    return (
        error_triggers(ev)
        .groupBy("error_code", "trigger_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), "error_code", "trigger_type")
    )


def refund_match(ev: DataFrame, min_lag_hours: int = 1, max_lag_hours: int = 72) -> DataFrame:
    """Each refund with the purchase it reverses and a status.

    The purchase is the latest one by the same user of the same course from
    ``max_lag_hours`` to ``min_lag_hours`` before the refund (both inclusive),
    the greatest event id among equal times.  Refunds are placed at ``refund
    time - min_lag`` among the purchases and take the last one before them.
    Time is cut into spans of ``max_lag``, and each purchase also stands in the
    span after its own, so a window holds one user's rows of one course and
    span, and no pairs are formed.  Refunds without a course stay unmatched.
    """
    bought = F.col("event_type") == "purchase"
    refunded = F.col("event_type") == "refund"
    shifted = F.col("event_time") - F.make_dt_interval(hours=F.lit(min_lag_hours))
    rows = (
        ev.filter(refunded | (bought & F.col("course_id").isNotNull()))
        .select(
            "user_id", "course_id", "event_id", "event_time", F.col("amount").cast("double").alias("amount"),
            refunded.alias("_refund"), F.when(refunded, shifted).otherwise(F.col("event_time")).alias("_at"),
        )
        .withColumn("_span", F.floor(F.unix_seconds("_at") / F.lit(max_lag_hours * 3600)))
        .withColumn("_span", F.explode(
            F.when(F.col("_refund"), F.array("_span")).otherwise(F.array(F.col("_span"), F.col("_span") + 1))))
    )
    so_far = (
        Window.partitionBy("user_id", "course_id", "_span").orderBy("_at", "_refund", "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    purchase = F.when(~F.col("_refund"), F.struct("event_id", "event_time", "amount"))
    window_start = F.col("event_time") - F.make_dt_interval(hours=F.lit(max_lag_hours))
    matched = (
        rows.withColumn("_p", F.last(purchase, ignorenulls=True).over(so_far))
        .filter("_refund")
        .withColumn("_p", F.when(F.col("_p.event_time") >= window_start, F.col("_p")))
    )
    return matched.select(
        F.col("event_id").alias("refund_id"), "user_id", "course_id",
        F.col("_p.event_id").alias("purchase_id"),
        seconds_between("event_time", "_p.event_time").alias("lag_seconds"),
        F.when(F.col("_p").isNull(), F.lit("unmatched"))
        .when(F.col("amount") == F.col("_p.amount"), F.lit("ok"))
        .otherwise(F.lit("amount_mismatch")).alias("status"),
    )


def rolling_active_users(ev: DataFrame, days: int = 7, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per business day with rows: distinct users with any row in the trailing ``days`` days.

    Rows are first reduced to distinct (user, day) pairs; each pair then
    stands for the ``days`` report days whose window holds it, and those are
    de-duplicated per (report day, user) before counting, so the work grows
    with active user-days, never with one user's rows.
    """
    active = ev.select("user_id", local_day("event_time", tz).alias("active_day")).distinct()
    report_days = active.select(F.col("active_day").alias("day")).distinct()
    spread = active.select(
        "user_id",
        F.explode(F.sequence(F.col("active_day"), F.date_add("active_day", days - 1))).alias("day"),
    ).distinct()
    counts = spread.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    return report_days.join(counts, "day").orderBy("day")


def funnel_by_entry_course(ev: DataFrame, steps=DEFAULT_STEPS) -> DataFrame:
    """The session funnel split by entry course: the course of the session's first course page view.

    Sessions without a course page view have a NULL entry course.  The entry course is
    found in the same pass as the step times.  One row per entry course and step.
    """
    steps = list(steps)
    course_view = (F.col("event_type") == "page_view") & F.col("course_id").isNotNull()
    entry = F.min(F.when(course_view, F.struct("event_time", "event_id", "course_id")))["course_id"]
    rows = ev.filter(F.col("event_type").isin(sorted({*steps, "page_view"}))).select(
        "session_id", "event_type", "event_time", "event_id", "course_id")
    times = _step_times(rows, steps, "session_id", entry.alias("entry_course_id"))
    counts = times.groupBy("entry_course_id").agg(
        *[F.count(f"t{i}").alias(f"r{i}") for i in range(1, len(steps) + 1)]
    )
    rows = []
    for i, step in enumerate(steps, start=1):
        share = pct(F.col(f"r{i}"), F.col(f"r{i - 1}"), 1, 5) if i > 1 else F.lit(None)
        rows.append(F.struct(
            F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.col(f"r{i}").alias("reached"),
            share.cast("decimal(5,1)").alias("pct_of_previous"),
        ))
    return counts.select("entry_course_id", F.inline(F.array(*rows))).orderBy("entry_course_id", "step_no")


def refund_lag_profile(matches: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course category, how long buyers wait before refunding: exact median and 90th percentile.

    ``matches`` is the result of :func:`refund_match`; refunds without a purchase and those
    of unknown courses drop out.  Delays are counted per whole second, whose number the refund
    window bounds; only the seconds that hold a wanted rank are then looked into.
    Between two ranks the value is interpolated linearly.
    """
    lags = (
        matches.filter(F.col("status") != "unmatched")
        .groupBy("course_id", "lag_seconds").agg(F.count(F.lit(1)).alias("n"))
        .join(courses.select("course_id", "category"), "course_id")
        .groupBy("category", F.floor("lag_seconds").alias("_second"), "lag_seconds").agg(F.sum("n").alias("n"))
    )
    ranks = {"median_seconds": F.lit(0.5) * (F.col("refunds") - 1), "p90_seconds": F.lit(0.9) * (F.col("refunds") - 1)}
    holds = lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("n"))
    whole, below = Window.partitionBy("category"), (Window.unboundedPreceding, -1)
    before = lambda order: F.coalesce(F.sum("n").over(order.rowsBetween(*below)), F.lit(0))
    seconds = (
        lags.groupBy("category", "_second").agg(F.sum("n").alias("n"))
        .withColumn("refunds", F.sum("n").over(whole))
        .withColumn("_before", before(whole.orderBy("_second")))
        .filter(reduce(or_, [holds(end(r)) for r in ranks.values() for end in (F.floor, F.ceil)]))
        .select("category", "_second", "refunds", F.col("_before").alias("_earlier"))
    )
    placed = lags.join(seconds, ["category", "_second"]).withColumn(
        "_before", F.col("_earlier") + before(Window.partitionBy("category", "_second").orderBy("lag_seconds")))
    upper = lambda rank: rank - F.floor(rank)
    share = lambda rank: F.when(holds(F.floor(rank)), 1 - upper(rank)).otherwise(0.0) + F.when(holds(F.ceil(rank)), upper(rank)).otherwise(0.0)
    return placed.groupBy("category").agg(
        F.max("refunds").alias("refunds"), *[F.sum(F.col("lag_seconds") * share(rank)).alias(name) for name, rank in ranks.items()])
