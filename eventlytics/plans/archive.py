"""The cold tier: per-day archive export, verification, expiry and size report.

The archive has the hot table's layout (``event_date=...`` folders) and is
written with zstd and dictionary encoding, time-sorted within every file.
A hot day may only be dropped once the archive holds exactly its rows.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.numeric import ratio_or_zero
from eventlytics.functions.time import DEFAULT_TZ, partition_name
from eventlytics.operators.dashboard import in_range
from eventlytics.plans.load import partition_calendar
from eventlytics.schema import LOG_COLUMNS, STORED_EVENTS
from eventlytics.sources.files import drop_days, file_facts, overwrite_day, run_folder, write_days
from eventlytics.sources.tables import read_stored_events

def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def archive_events(
    spark: SparkSession, hot: DataFrame, archive_path: str, days: list[dt.date] | None = None
) -> DataFrame:
    """Export chosen business days of ``hot`` to the archive, replacing those days whole.

    ``hot`` holds stored rows (eight columns and ``event_date``); ``days``
    defaults to every day with rows.  Days not chosen are not touched: the
    write is a dynamic partition overwrite, which replaces only the day folders
    it writes.  A chosen day without rows is cleared.
    """
    rows = hot.select(*LOG_COLUMNS, "event_date")
    if days is not None:
        rows = rows.filter(F.col("event_date").isin(list(days)))
    write_days(rows, archive_path, mode="overwrite", compression="zstd")
    archived = read_stored_events(spark, archive_path)
    counts = archived.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    if days is not None:
        present = {r["event_date"] for r in counts.filter(F.col("event_date").isin(list(days))).collect()}
        for day in sorted(set(days) - present):
            overwrite_day(spark, archive_path, day, spark.createDataFrame([], STORED_EVENTS))
        counts = counts.filter(F.col("event_date").isin(list(days)))
    else:
        counts = counts.join(rows.select("event_date").distinct(), "event_date", "left_semi")
    return counts.select(partition_name("event_date").alias("partition_name"), "event_date", "rows").orderBy(
        "partition_name"
    )


def _digest() -> list[F.Column]:
    """Two 64-bit hashes of a row with different seeds.  A hash passes over NULLs, so it also takes where they are."""
    values = [x for c in LOG_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)]


def archive_verify(hot: DataFrame, archive: DataFrame) -> DataFrame:
    """Per archived day: row counts of both tiers and multiset differences.

    Both sides are tagged, unioned and grouped by day and row, which compares them
    as multisets with NULL equal to NULL in one shuffle.  A 128-bit digest stands for
    the eight columns of a row, so their texts are not shuffled.  Hot rows
    are first restricted to the archived days (a semi-join with the few
    distinct days).
    """
    days = archive.select("event_date").distinct()
    h = hot.join(days, "event_date", "left_semi").select("event_date", *_digest(), F.lit(1).alias("h"), F.lit(0).alias("a"))
    a = archive.select("event_date", *_digest(), F.lit(0).alias("h"), F.lit(1).alias("a"))
    per_row = h.unionByName(a).groupBy("event_date", "digest_1", "digest_2").agg(
        F.sum("h").cast("bigint").alias("h"), F.sum("a").cast("bigint").alias("a")
    )
    return (
        per_row.groupBy("event_date")
        .agg(
            F.sum("h").alias("hot_rows"),
            F.sum("a").alias("archive_rows"),
            F.sum(F.greatest(F.col("h") - F.col("a"), _zero())).alias("missing"),
            F.sum(F.greatest(F.col("a") - F.col("h"), _zero())).alias("extra"),
        )
        .withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))
        .orderBy("event_date")
    )


def retention_limit(now: dt.datetime, keep_days: int, tz: str = DEFAULT_TZ) -> dt.date:
    """The first business day kept: the local date of ``now`` minus ``keep_days`` days."""
    aware = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(ZoneInfo(tz)).date() - dt.timedelta(days=keep_days)


def expire_partitions(
    spark: SparkSession,
    hot_path: str,
    archive: DataFrame,
    now: dt.datetime,
    keep_days: int,
    drop: bool = False,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Hot days before the retention limit whose archive verifies; dropped when asked.

    Without ``drop`` nothing changes.  With it, exactly the listed days are
    removed from the hot table, files included.  The list (one row per day)
    is fixed before anything is removed.
    """
    hot = read_stored_events(spark, hot_path)
    limit = retention_limit(now, keep_days, tz)
    listed = (
        archive_verify(hot, archive)
        .filter((F.col("event_date") < F.lit(limit)) & F.col("ok"))
        .select("event_date", F.col("hot_rows").alias("rows"))
        .orderBy("event_date")
        .collect()
    )
    if drop:
        drop_days(spark, hot_path, [r["event_date"] for r in listed])
    return spark.createDataFrame([(r["event_date"], r["rows"]) for r in listed], "event_date date, rows bigint")


def human_bytes(n: F.Column) -> F.Column:
    """Base-1024 size text: whole bytes below 1 KB, else one decimal place, up to TB."""
    out = F.when(n < 1024, F.format_string("%d B", n))
    for name, size in [("KB", 1024), ("MB", 1024**2), ("GB", 1024**3)]:
        out = out.when(n < size * 1024, F.format_string(f"%.1f {name}", n / F.lit(float(size))))
    return out.otherwise(F.format_string("%.1f TB", n / F.lit(float(1024**4))))


def size_report(spark: SparkSession, hot_path: str, archive: DataFrame, report_path: str | None = None) -> DataFrame:
    """Stored bytes of the hot table and the archive per day, plus a total row.

    Days are the calendar of the hot table.  ``ratio`` is hot over archive
    bytes (0 when the archive has none); the total row (``partition_name``
    NULL) is a ratio of sums and is left out when the archive total is 0.  The
    report, one line per row, is also written as text to a new run folder
    under ``report_path``.
    """
    hot = read_stored_events(spark, hot_path)
    hot_facts = file_facts(hot).select(F.col("day").alias("event_date"), F.col("bytes").alias("hot_bytes"))
    arch_facts = file_facts(archive).select(F.col("day").alias("event_date"), F.col("bytes").alias("archive_bytes"))
    cal = partition_calendar(hot, day_col="event_date").select("partition_name", "event_date")
    per_day = (
        cal.join(hot_facts, "event_date", "left")
        .join(arch_facts, "event_date", "left")
        .select(
            "partition_name",
            F.coalesce("hot_bytes", _zero()).alias("hot_bytes"),
            F.coalesce("archive_bytes", _zero()).alias("archive_bytes"),
        )
    )
    total = per_day.agg(
        F.lit(None).cast("string").alias("partition_name"),
        F.coalesce(F.sum("hot_bytes"), _zero()).alias("hot_bytes"),
        F.coalesce(F.sum("archive_bytes"), _zero()).alias("archive_bytes"),
    ).filter(F.col("archive_bytes") > 0)
    report = (
        per_day.unionByName(total)
        .withColumn("ratio", ratio_or_zero(F.col("hot_bytes"), F.col("archive_bytes")))
        .orderBy(F.col("partition_name").asc_nulls_last())
    )
    rows = report.collect()  # one row per calendar day, plus the total
    result = spark.createDataFrame(
        [(r["partition_name"], r["hot_bytes"], r["archive_bytes"], r["ratio"]) for r in rows],
        "partition_name string, hot_bytes bigint, archive_bytes bigint, ratio double",
    )
    if report_path is not None:
        lines = result.select(
            F.concat_ws(
                "  ",
                F.coalesce(F.col("partition_name"), F.lit("TOTAL")),
                human_bytes(F.col("hot_bytes")),
                human_bytes(F.col("archive_bytes")),
                F.format_string("%.1fx", F.col("ratio")),
            ).alias("value"),
            F.monotonically_increasing_id().alias("_order"),
        )
        lines.coalesce(1).sortWithinPartitions("_order").select("value").write.text(run_folder(report_path))
    return result


def scan_history(live: DataFrame, archive: DataFrame, first_hot_day: dt.date) -> DataFrame:
    """The whole history as one log: hot days from ``first_hot_day`` on, archived days before it."""
    cols = list(LOG_COLUMNS) + ["event_date"]
    recent = live.filter(F.col("event_date") >= F.lit(first_hot_day)).select(*cols)
    older = archive.filter(F.col("event_date") < F.lit(first_hot_day)).select(*cols)
    return recent.unionByName(older)


def events_in_range(spark: SparkSession, hot_path: str, start: dt.datetime, end: dt.datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stored rows with ``start <= event_time <= end``, reading only the day folders that can hold them."""
    return in_range(read_stored_events(spark, hot_path), start, end, tz)

