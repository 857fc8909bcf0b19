"""The nightly run: take in what arrived since the last run and bring every stored table up to date.

Four tables belong together: the hot log and its archive by business day, the daily metrics, and
each user's first visit, which lets new visitors be counted without reading old days again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ, local_day
from eventlytics.operators.analytics import first_visits
from eventlytics.operators.behavior import daily_metrics
from eventlytics.operators.validate import invalid_events, stored_rows
from eventlytics.plans.archive import archive_events
from eventlytics.plans.load import quarantine_path
from eventlytics.plans.metrics import METRIC_COLUMNS, read_metrics, write_metrics
from eventlytics.sources.changes import add_once, finish_changes, stored_days
from eventlytics.sources.files import read_if_exists, write_days
from eventlytics.sources.tables import read_stored_events

_FIRST_VISITS = "user_id string, first_visit timestamp"


@dataclass(frozen=True)
class LogTables:
    """Where the tables that a nightly run keeps are stored."""

    hot: str
    archive: str
    metrics: str
    first_visits: str

    @classmethod
    def under(cls, folder: str) -> LogTables:
        return cls(*(f"{folder.rstrip('/')}/{name}" for name in ("hot", "archive", "daily_metrics", "first_visits")))


def read_first_visits(spark: SparkSession, tables: LogTables) -> DataFrame:
    """(user_id, first_visit) for every user with a page view so far.

    Runs only add rows, for new users and for visits found to be earlier; the earliest row counts.
    """
    return spark.read.schema(_FIRST_VISITS).parquet(tables.first_visits).groupBy("user_id").agg(F.min("first_visit").alias("first_visit"))


def arrived(raw: DataFrame, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """The rows that reached the collector after one instant, if given, and up to another."""
    rows = raw.filter(F.col("ingested_at") <= F.lit(until))
    return rows if after is None else rows.filter(F.col("ingested_at") > F.lit(after))


def batch_name(after: dt.datetime | None, until: dt.datetime) -> str:
    """Name of the batch that arrived between two instants."""
    stamp = lambda t: t.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{stamp(after) if after else 'start'}-{stamp(until)}"


def nightly_update(
    spark: SparkSession, raw: DataFrame, tables: LogTables, last_run: dt.datetime | None, now: dt.datetime, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Take in the rows of ``raw`` with ``last_run < ingested_at <= now`` (all up to ``now`` without a last run).

    Bad rows are quarantined with their rules.  Valid ones, repeats kept, join the partitions of
    their business days, however old; those days are archived anew and their metrics computed
    again.  New visitors come from the stored first visits, so a late page view corrects
    days that the batch has no rows on.  All other partitions stay as they are.

    Result: per day of the batch, its rows (added_rows) and the rows now stored in both tiers.
    A run that stopped midway is completed by repeating it; repeating a finished run changes nothing.
    """
    for path in (tables.hot, tables.archive):
        finish_changes(spark, path)
    batch, name = arrived(raw, last_run, now), batch_name(last_run, now)
    rows = stored_rows(batch, tz)
    add_once(spark, quarantine_path(tables.hot), name, lambda folder: invalid_events(batch).withColumn("run", F.lit(name)).write.partitionBy("run").parquet(folder))
    add_once(spark, tables.hot, name, lambda folder: write_days(rows, folder))
    _add_first_visits(spark, rows, tables, name)

    added = rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("added_rows"))
    days = stored_days(rows)
    if not days:
        return spark.createDataFrame([], "event_date date, added_rows bigint, hot_rows bigint, archived_rows bigint")
    hot = read_stored_events(spark, tables.hot).filter(F.col("event_date").isin(days))
    archive_events(spark, hot, tables.archive, days)
    _refresh_metrics(spark, hot, days, tables, tz)
    archived = read_stored_events(spark, tables.archive).filter(F.col("event_date").isin(days))
    counts = lambda df, name: df.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    return added.join(counts(hot, "hot_rows"), "event_date").join(counts(archived, "archived_rows"), "event_date").orderBy("event_date")


def _add_first_visits(spark: SparkSession, rows: DataFrame, tables: LogTables, name: str) -> None:
    """Store the batch's first visits of users that have no earlier one."""
    def write(folder: str) -> None:
        found = first_visits(rows)
        if read_if_exists(spark, tables.first_visits) is not None:
            known = read_first_visits(spark, tables).withColumnRenamed("first_visit", "known")
            found = found.join(known, "user_id", "left").filter(F.col("known").isNull() | (F.col("first_visit") < F.col("known"))).drop("known")
        found.write.parquet(folder)

    add_once(spark, tables.first_visits, name, write)


def _refresh_metrics(spark: SparkSession, touched: DataFrame, days: list[dt.date], tables: LogTables, tz: str) -> None:
    """Store the metrics of ``days`` anew, and of every other day whose new visitors changed."""
    fresh = daily_metrics(touched, tz).select("day", *METRIC_COLUMNS)
    old = None
    if read_if_exists(spark, tables.metrics) is not None:
        old = read_metrics(spark, tables.metrics)
        fresh = fresh.unionByName(old.filter(~F.col("day").isin(days)))
    visitors = read_first_visits(spark, tables).groupBy(local_day("first_visit", tz).alias("day")).agg(F.count(F.lit(1)).alias("found"))
    fresh = fresh.join(visitors, "day", "left").withColumn("new_visitors", F.coalesce("found", F.lit(0).cast("bigint"))).drop("found")
    changed = (fresh if old is None else fresh.exceptAll(old)).collect()  # at most one row per day
    if changed:
        write_metrics(spark.createDataFrame(changed, fresh.schema), tables.metrics)
