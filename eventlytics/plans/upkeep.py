"""Upkeep of stored tables: few large files per day, and rows that arrive after their day went to the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ, partition_name
from eventlytics.operators.validate import stored_rows
from eventlytics.plans.nightly import arrived, batch_name
from eventlytics.sources.changes import finish_changes, is_added, replace_days, stored_days
from eventlytics.sources.files import file_facts
from eventlytics.sources.tables import read_stored_events


def _scattered(facts: DataFrame, target: int) -> DataFrame:
    """The days with a file over twice ``target`` bytes, or with more files than their size asks for."""
    return facts.filter((F.col("largest") > 2 * target) | (F.col("files") > 1 + F.floor(2 * F.col("bytes") / F.lit(target))))


def compact_partitions(spark: SparkSession, table: str, target: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the days of the table at ``table`` whose files are far from ``target`` bytes; rows stay the same.

    Afterwards no file is larger than twice the target, and a day has at most 1 + 2 * bytes / target
    files.  Days that keep both limits are not touched.  Rows of a rewritten day are in
    time order, also from file to file.  A stop midway loses and doubles nothing.

    Result: each day's rows, files and bytes, and whether this run rewrote it.
    """
    finish_changes(spark, table)
    rewritten: set[dt.date] = set()
    # Many small files are larger than their rows in few files, so sizes can call for a second pass.
    for _ in range(2):
        stored = read_stored_events(spark, table)
        found = _scattered(file_facts(stored), target).collect()  # at most one row per day
        if not found:
            break
        files = {r.day: max(1, round(r.bytes / target)) for r in found}
        replace_days(spark, table, stored.filter(F.col("event_date").isin(list(files))), files, files=files)
        rewritten |= set(files)
    return file_facts(read_stored_events(spark, table)).select(
        partition_name("day").alias("partition_name"), F.col("day").alias("event_date"), "rows", "files", "bytes",
        F.col("day").isin(sorted(rewritten)).alias("rewritten")).orderBy("partition_name")


def archive_late_rows(
    spark: SparkSession, raw: DataFrame, archive: str, first_hot_day: dt.date, last_run: dt.datetime | None, now: dt.datetime, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Add late rows of days before ``first_hot_day`` to the archive, which is the only copy of these days.

    The batch is the valid rows of ``raw`` with ``last_run < ingested_at <= now``, repeats kept.  Each
    day it touches is written anew, old and new rows together in time order; other days stay as
    they are.  The batch is marked as part of the archive by the same change, so repeating a run,
    finished or stopped, adds nothing twice.

    Result: per day of the batch, its rows (added_rows) and the rows that the archive now holds.
    """
    finish_changes(spark, archive)
    batch = stored_rows(arrived(raw, last_run, now), tz).filter(F.col("event_date") < F.lit(first_hot_day))
    days, name = stored_days(batch), f"late-{batch_name(last_run, now)}"
    held = lambda: read_stored_events(spark, archive).filter(F.col("event_date").isin(days))
    if days and not is_added(spark, archive, name):
        replace_days(spark, archive, held().unionByName(batch), days, "zstd", batch=name)
    counts = lambda df, column: df.groupBy("event_date").agg(F.count(F.lit(1)).alias(column))
    return counts(batch, "added_rows").join(counts(held(), "archived_rows"), "event_date").orderBy("event_date")
