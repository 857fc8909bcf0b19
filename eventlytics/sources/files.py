"""File-level facts and partition writes of day-partitioned Parquet tables.

Sizes come from Spark's hidden ``_metadata`` columns, so they are computed by
the executors without listing files on the driver.  Day partitions are
replaced through Spark's own partition overwrite: the location is registered
as an external table for the duration of the statement.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlytics.schema import LOG_COLUMNS, STORED_EVENTS


def run_folder(base: str) -> str:
    """A new folder for one run's output under ``base``; earlier runs' output is kept."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def read_latest_run(spark: SparkSession, base: str) -> DataFrame:
    """The output of the most recent run written under ``base`` by :func:`run_folder`."""
    runs = spark.read.parquet(base)
    latest = runs.agg(F.max("run")).first()[0]
    return runs.filter(F.col("run") == latest).drop("run")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The day-partitioned table at ``path``, or None when nothing is there."""
    try:
        return spark.read.schema(STORED_EVENTS).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def holds_events(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` holds at least one row; a missing path holds none."""
    df = read_if_exists(spark, path)
    return df is not None and not df.isEmpty()


def file_facts(df: DataFrame, day_col: str = "event_date") -> DataFrame:
    """Per day: rows, and the number, bytes and largest size of the files holding that day."""
    per_file = df.groupBy(
        F.col(day_col).alias("day"),
        F.col("_metadata.file_path").alias("file_path"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return per_file.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"))


def _dealt_to_files(rows: DataFrame, files: Mapping[dt.date, int]) -> DataFrame:
    """``rows`` with each day in as many partitions as ``files`` says, alike in rows and one after the other in time.

    Where to cut comes from the rows of every second, so no task sees a whole large day.  The cuts are
    few, one for each file, and are broadcast, so the rows themselves are shuffled only once.
    """
    firsts, total = [], 0
    for day, number in sorted(files.items()):
        firsts.append((day, number, total))
        total += number
    wanted = rows.sparkSession.createDataFrame(firsts, "event_date date, _files int, _first int")
    rows = rows.withColumn("_second", F.unix_seconds("event_time"))
    day = Window.partitionBy("event_date")
    before = F.coalesce(F.sum("_n").over(day.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (
        rows.groupBy("event_date", "_second").agg(F.count(F.lit(1)).alias("_n"))
        .join(F.broadcast(wanted), "event_date")
        .select("event_date", "_second", "_first", F.floor(before * F.col("_files") / F.sum("_n").over(day)).cast("int").alias("_place"))
        .groupBy("event_date", "_first", "_place").agg(F.min("_second").alias("_from"))
        .groupBy("event_date", "_first").agg(F.collect_list(F.struct("_from", "_place")).alias("_cuts"))
    )
    place = F.array_max(F.transform(F.filter("_cuts", lambda c: c["_from"] <= F.col("_second")), lambda c: c["_place"]))
    return rows.join(F.broadcast(cuts), "event_date").repartitionById(total, F.col("_first") + place).select(*LOG_COLUMNS, "event_date")


def write_days(
    df: DataFrame,
    path: str,
    partitions: int | None = None,
    mode: str = "append",
    compression: str = "snappy",
    files: Mapping[dt.date, int] | None = None,
    in_order: bool = True,
) -> None:
    """Write stored rows into ``event_date=...`` folders, time-sorted within each file.

    Rows are range-partitioned on (event_date, event_time), so a large day is
    split over many tasks and files, each covering its own slice of the day in
    time order; no task ever holds more than its range.  Without an explicit
    ``partitions`` count, adaptive execution sizes the ranges by bytes
    (neighbouring small ranges are merged, so files stay disjoint and sorted).
    ``files`` fixes the number of files of each day instead; it must name every day of ``df``.
    Without ``in_order`` rows are written as they come, unsorted and without a shuffle, for copies that are read once.
    ``mode="overwrite"`` replaces only the days present in ``df`` (dynamic
    partition overwrite).
    """
    rows = df.select(*LOG_COLUMNS, "event_date")
    if not in_order:
        ranged = rows
    elif files:
        ranged = _dealt_to_files(rows, files)
    else:
        ranged = (rows.repartitionByRange(partitions, "event_date", "event_time") if partitions
                  else rows.repartitionByRange("event_date", "event_time"))
    writer = (
        (ranged.sortWithinPartitions("event_date", "event_time") if in_order else ranged)
        .write.option("compression", compression)
        .option("parquet.enable.dictionary", "true")
        .partitionBy("event_date")
    )
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def overwrite_day(spark: SparkSession, path: str, day: dt.date, rows: DataFrame) -> None:
    """Replace the ``event_date=day`` partition at ``path`` with ``rows`` (possibly none).

    A static partition overwrite: Spark first clears that one partition, then
    writes the new rows into it, and leaves every other day alone.
    """
    name = f"eventlytics_days_{uuid.uuid4().hex}"
    view = f"{name}_rows"
    cols = ", ".join(f"`{c}` {t}" for c, t in _column_types())
    spark.sql(
        f"CREATE TABLE {name} ({cols}, event_date DATE) USING parquet "
        f"PARTITIONED BY (event_date) LOCATION '{path}'"
    )
    try:
        rows.select(*LOG_COLUMNS).repartitionByRange("event_time").sortWithinPartitions("event_time").createOrReplaceTempView(view)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (event_date = DATE'{day.isoformat()}') "
            f"SELECT {', '.join(LOG_COLUMNS)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_days(spark: SparkSession, path: str, days: Iterable[dt.date]) -> None:
    """Remove whole day partitions, files included, by overwriting each with no rows."""
    empty = spark.createDataFrame([], STORED_EVENTS)
    for day in days:
        overwrite_day(spark, path, day, empty)


def _column_types():
    return [(f.name, f.dataType.simpleString()) for f in STORED_EVENTS.fields if f.name != "event_date"]
