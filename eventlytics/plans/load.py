"""Loading the raw log into a table partitioned by business day.

The load is guarded (it runs only into an empty target), validates every
row, quarantines the rows that break a rule, and writes the valid rows, repeats
kept, into ``event_date=...`` folders sorted by time.  Only summaries reach the
driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ, day_start, partition_name
from eventlytics.operators.approx import column_sketch
from eventlytics.operators.validate import invalid_events, stored_rows, validate_events
from eventlytics.sources.files import (
    file_facts,
    holds_events,
    overwrite_day,
    read_if_exists,
    read_latest_run,
    run_folder,
    write_days,
)
from eventlytics.sources.tables import read_stored_events
from eventlytics.schema import LOG_COLUMNS, STORED_EVENTS

LOAD_OUTPUT = "partition_name string, event_date date, rows bigint"


def quarantine_path(target: str) -> str:
    """Where a load into ``target`` puts the rows it rejects."""
    return target.rstrip("/") + "_quarantine"


def stats_path(target: str) -> str:
    """Where the column statistics of the table at ``target`` are kept (ignored by readers)."""
    return target.rstrip("/") + "/_column_stats"


def summary_path(target: str) -> str:
    """Where a load into ``target`` reports its row count and time span (ignored by readers)."""
    return target.rstrip("/") + "/_load_summary"


def partition_calendar(ev: DataFrame, tz: str = DEFAULT_TZ, day_col: str | None = None) -> DataFrame:
    """Every business day from the first to the last row, empty days included.

    One global min/max, then a generated day sequence: the output grows with
    the time span, not with the rows.
    """
    day = F.col(day_col) if day_col else F.to_date(F.convert_timezone(None, F.lit(tz), F.col("event_time")))
    span = ev.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("event_date"))
    return days.select(
        partition_name("event_date").alias("partition_name"),
        day_start("event_date", tz).alias("day_start"),
        day_start(F.date_add("event_date", 1), tz).alias("day_end"),
        "event_date",
    )


def day_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows per stored day of the table at ``target``, every calendar day listed."""
    stored = read_stored_events(spark, target)
    counts = stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    cal = partition_calendar(stored, day_col="event_date").select("partition_name", "event_date")
    return (
        cal.join(counts, "event_date", "left")
        .select("partition_name", "event_date", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))
        .orderBy("partition_name")
    )


def load_summary(ev: DataFrame) -> DataFrame:
    """Row count and time span of the loaded rows (0 and NULLs when empty)."""
    return ev.agg(
        F.count(F.lit(1)).alias("total"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def table_stats(spark: SparkSession, target: str, table_name: str | None = None) -> DataFrame:
    """Compute and store per-column statistics of the stored table at ``target``.

    Row and NULL counts are exact; distinct counts come from a sketch.  One
    aggregate over the table; the nine result rows are written next to the
    data (in a folder readers skip), one new folder per refresh, so later
    queries can read the latest.  With ``table_name`` the table is also registered in the
    session catalog and analysed, so the cost-based optimizer sees its statistics.
    """
    stored = read_stored_events(spark, target)
    cols = list(LOG_COLUMNS) + ["event_date"]
    stats = column_sketch(stored, cols).select(
        "column_name", "rows", F.col("nulls").alias("null_count"), F.col("distinct_cnt").alias("distinct_count")
    )
    folder = run_folder(stats_path(target))
    stats.coalesce(1).write.parquet(folder)
    if table_name is not None:
        register_table(spark, target, table_name)
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.read.parquet(folder)


def register_table(spark: SparkSession, target: str, table_name: str) -> None:
    """Register the day-partitioned table at ``target`` in the session catalog under ``table_name``.

    An external table: dropping the name later leaves the files alone.  Its
    day partitions are discovered from the folders.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_EVENTS.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({cols}) USING parquet "
        f"PARTITIONED BY (event_date) LOCATION '{target}'"
    )
    spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")


def read_table_stats(spark: SparkSession, target: str) -> DataFrame:
    """The latest statistics stored by :func:`table_stats`."""
    return read_latest_run(spark, stats_path(target))


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOAD_OUTPUT)


def load_events(
    spark: SparkSession, raw: DataFrame, target: str, tz: str = DEFAULT_TZ, with_stats: bool = True
) -> DataFrame:
    """Guarded load of the raw log into KST-day partitions at ``target``.

    If the target already holds an event nothing is written and the result is
    empty.  Otherwise invalid rows go to :func:`quarantine_path` with their
    rules, the valid rows (repeats kept, ``ingested_at`` dropped) are written
    by day in time order, column statistics are refreshed, and the result is
    the row count of every day from the first to the last loaded day.
    """
    if holds_events(spark, target):
        return _empty(spark)
    invalid_events(raw).write.parquet(run_folder(quarantine_path(target)))
    write_days(stored_rows(raw, tz), target)
    if read_if_exists(spark, target) is None:
        return _empty(spark)
    if with_stats:
        table_stats(spark, target)
    load_summary(read_stored_events(spark, target)).write.json(run_folder(summary_path(target)))
    return day_counts(spark, target)


def load_events_atomic(spark: SparkSession, raw: DataFrame, target: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """All-or-nothing load: write only if no row breaks a rule, else write nothing.

    The rows are first written to a staging folder next to the target and then
    moved into place with one rename, so a reader sees either no table or the
    whole table, even if the job stops midway.  Violations are written to
    :func:`quarantine_path` and the result is empty.
    """
    if holds_events(spark, target):
        return _empty(spark)
    violations = validate_events(raw)
    if not violations.isEmpty():
        violations.write.parquet(run_folder(quarantine_path(target)))
        return _empty(spark)
    staging = target.rstrip("/") + f"._staging-{uuid.uuid4().hex}"
    write_days(stored_rows(raw, tz), staging)
    _rename(spark, staging, target)
    if read_if_exists(spark, target) is None:
        return _empty(spark)
    return day_counts(spark, target)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move the folder ``src`` to ``dst`` with one file-system rename.

    A ``dst`` that is there already holds no rows.  It is renamed first and stays beside
    the table, so ``dst`` never holds part of the rows, even if the job stops midway.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    fs = src_path.getFileSystem(conf)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(dst_path):
        aside = jvm.org.apache.hadoop.fs.Path(dst.rstrip("/") + f"._empty-{uuid.uuid4().hex}")
        if not fs.rename(dst_path, aside):
            raise OSError(f"could not rename {dst} to {aside}")
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def reload_day(spark: SparkSession, raw: DataFrame, target: str, day: dt.date, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rebuild one business day's partition from the raw log, replacing only that day."""
    rows = stored_rows(raw, tz).filter(F.col("event_date") == F.lit(day))
    overwrite_day(spark, target, day, rows)
    stored = read_if_exists(spark, target)
    n = 0 if stored is None else stored.filter(F.col("event_date") == F.lit(day)).count()
    return spark.createDataFrame(
        [(f"events_{day.strftime('%Y%m%d')}", day, n)], LOAD_OUTPUT
    )


def list_partitions(spark: SparkSession, target: str) -> DataFrame:
    """Every calendar day of the stored table with its row count and file bytes."""
    stored = read_stored_events(spark, target)
    facts = file_facts(stored).withColumnRenamed("day", "event_date")
    cal = partition_calendar(stored, day_col="event_date").select("partition_name", "event_date")
    zero = F.lit(0).cast("bigint")
    return (
        cal.join(facts, "event_date", "left")
        .select("partition_name", F.coalesce("rows", zero).alias("rows"), F.coalesce("bytes", zero).alias("bytes"))
        .orderBy("partition_name")
    )


def scan_events(spark: SparkSession, raw_path: str, day: dt.date | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Typed read of the raw log: valid rows with ``event_date``, whole or for one day.

    The files must carry every declared column with its declared type.
    """
    from eventlytics.sources.tables import read_event_log

    rows = stored_rows(read_event_log(spark, raw_path, strict=True), tz)
    if day is not None:
        rows = rows.filter(F.col("event_date") == F.lit(day))
    return rows

