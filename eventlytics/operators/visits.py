"""Visits rebuilt from the log itself: sessions cut by idle time, and the course paths people follow in a session."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.functions.time import seconds_between
from eventlytics.session import ensure_checkpoint_dir


def rebuild_sessions(ev: DataFrame, idle: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions of each user, cut where nothing happened for ``idle`` or longer; producers' session ids play no part.

    Refunds are left out, as they come hours after the visit they belong to.  Rows within one
    span of length ``idle`` can never be cut apart, so each user's rows are first reduced to
    spans, and only those are put in order.  Their number grows with time, not with rows: the
    heaviest user has as few as anyone active all day.
    """
    micros, span = F.unix_micros("event_time"), F.lit(idle // dt.timedelta(microseconds=1))
    merged = (F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
              *[F.sum(c).alias(c) for c in ("events", "page_views", "purchase_amount")])
    parts = (
        ev.filter(F.col("event_type") != "refund")
        .groupBy("user_id", (micros - F.pmod(micros, span)).alias("_span"), "session_id")
        .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
             F.count_if(F.col("event_type") == "page_view").alias("page_views"),
             F.sum(F.when(F.col("event_type") == "purchase", F.col("amount").cast("bigint"))).alias("purchase_amount"))
    )
    in_order = Window.partitionBy("user_id").orderBy("_span")
    spans = parts.groupBy("user_id", "_span").agg(F.min("session_start").alias("_from"), F.max("session_end").alias("_to"))
    quiet = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    numbered = (
        spans.withColumn("_opens", F.when(quiet < span, 0).otherwise(1))
        .select("user_id", "_span", F.sum("_opens").over(in_order).alias("session_no"))
    )
    # One row per session and producer's id first, so those ids can be counted without sets.
    by_id = parts.join(numbered, ["user_id", "_span"]).groupBy("user_id", "session_no", "session_id").agg(*merged)
    return by_id.groupBy("user_id", "session_no").agg(*merged, F.count(F.lit(1)).alias("producer_sessions")).select(
        "user_id", "session_no", "session_start", "session_end", seconds_between("session_end", "session_start").alias("duration_seconds"),
        "events", "page_views", F.coalesce("purchase_amount", F.lit(0).cast("bigint")).alias("purchase_amount"), "producer_sessions")


def course_paths(ev: DataFrame, one_in: int = 1000) -> DataFrame:
    """Paths of two or more different courses that at least one in ``one_in`` sessions views in this order.

    A session is a user's rows under one session id.  It follows a path when it views the
    courses at strictly increasing times, whatever it views between them.  Result: path, the number
    of sessions that follow it, and their share of all sessions with a course view.
    """
    ensure_checkpoint_dir(ev.sparkSession)
    views = (
        ev.filter((F.col("event_type") == "page_view") & F.col("course_id").isNotNull())
        .groupBy("session_id", "user_id", "event_time").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
    )
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("event_time", "courses"))), lambda v: v["courses"])
    # Views of one course again and again, with nothing between, are one step of any path.
    steps = F.filter("steps", lambda v, i: (F.size(v) > 1) | (i == 0) | (v != F.get("steps", i - 1)))
    sessions = views.groupBy("session_id", "user_id").agg(ordered.alias("steps")).select(steps.alias("sequence")).checkpoint()
    total = sessions.count()
    path = F.flatten("sequence")
    if total == 0:
        return sessions.select(path.alias("path"), F.lit(0).cast("bigint").alias("sessions"), F.lit(0.0).alias("share"))
    # A trifle below the wanted support, so rounding loses no path; the exact rule follows.
    miner = PrefixSpan(minSupport=(1 - 1e-9) / one_in, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sessions)
    single = F.forall("sequence", lambda v: F.size(v) == 1) & (F.size("sequence") > 1)
    return (
        found.filter(single & (F.col("freq") * one_in >= total))
        .select(path.alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(float(total))).alias("share"))
        .filter(F.size(F.array_distinct("path")) == F.size("path"))
    )
