"""Retention: move old days from the hot table to the archive for good."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ
from eventlytics.operators.behavior import daily_metrics
from eventlytics.plans.archive import archive_events, archive_verify, retention_limit
from eventlytics.sources.changes import finish_changes, replace_days, stored_days
from eventlytics.sources.tables import read_stored_events


def _verified(hot: DataFrame, archive: DataFrame, days: list[dt.date]) -> set[dt.date]:
    """The days on which both tiers hold exactly the same rows."""
    on_days = F.col("event_date").isin(days)
    return {r.event_date for r in archive_verify(hot.filter(on_days), archive.filter(on_days)).filter("ok").collect()}


def retention_run(spark: SparkSession, hot: str, archive: str, now: dt.datetime, keep_days: int, tz: str = DEFAULT_TZ) -> DataFrame:
    """Drop the days older than ``keep_days`` from the table at ``hot``, each after its archive was verified.

    A day that the archive lacks, or holds with other rows, is exported anew first; a day whose
    export still differs stays hot.  Result: the daily metrics of the whole history after the
    run, read from both tiers, with the tier of each day and whether this run exported it.  A drop is
    final before it begins and completed by the next run if stopped, so a half-dropped day never
    replaces its archive.
    """
    for path in (hot, archive):
        finish_changes(spark, path)
    stored, limit = read_stored_events(spark, hot), retention_limit(now, keep_days, tz)
    expired = [day for day in stored_days(stored) if day < limit]
    exported = sorted(set(expired) - _verified(stored, read_stored_events(spark, archive), expired)) if expired else []
    ready = set(expired) - set(exported)
    if exported:
        archive_events(spark, stored, archive, exported)
        ready |= _verified(stored, read_stored_events(spark, archive), exported)
    replace_days(spark, hot, None, ready)
    return history_metrics(spark, hot, archive, tz).withColumn("exported", F.col("day").isin(exported)).select(
        "day", "tier", "exported", "total", "errors", "error_rate_pct", "page_views", "visitors", "new_visitors",
        "purchase_amount", "refund_amount", "net_amount").orderBy("day")


def history_metrics(spark: SparkSession, hot: str, archive: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily metrics of the hot days and of the archived days that the hot table no longer has, with their tier."""
    recent, older = read_stored_events(spark, hot), read_stored_events(spark, archive)
    live = stored_days(recent)
    history = recent.unionByName(older.filter(~F.col("event_date").isin(live)))
    return daily_metrics(history, tz).withColumn("tier", F.when(F.col("day").isin(live), "hot").otherwise("archive"))
