"""Changes of day-partitioned tables that a stopped job cannot leave half done.

A change is first written whole into a folder of the table that readers skip, and Spark's
success marker there makes it final.  Only then is the table touched.  A job that stops
before the marker has changed nothing; one that stops after it is completed by the next run, from
the same files.  Each table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.schema import STORED_EVENTS
from eventlytics.sources.files import drop_days, read_if_exists, run_folder, write_days

# A replaced day, how it is written, and the batch that the change adds, if any.
_DAYS = "event_date date, compression string, files int, batch string"


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the class of its paths."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_class


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Folders and files in ``path``; none when it does not exist."""
    files, path_class = _hadoop(spark, path)
    return [s.getPath().toString() for s in files.listStatus(path_class(path))] if files.exists(path_class(path)) else []


def _is_final(spark: SparkSession, folder: str) -> bool:
    files, path = _hadoop(spark, folder)
    return files.exists(path(f"{folder}/_SUCCESS"))


def is_added(spark: SparkSession, table: str, key: str) -> bool:
    """Whether the batch ``key`` is part of the table at ``table``, or final and about to be."""
    return any(_is_final(spark, folder) for folder in _folders(spark, f"{table.rstrip('/')}/_batches/{key}"))


def add_once(spark: SparkSession, table: str, key: str, write: Callable[[str], None]) -> None:
    """Add the files that ``write(folder)`` makes in a new folder to the table at ``table``, once for each ``key``.

    Files keep their place below the folder, so ``event_date=...`` folders are added to.  They
    are moved, not copied; a repeated call moves what an earlier one left and adds nothing twice.
    """
    tries = f"{table.rstrip('/')}/_batches/{key}"
    folder = next((f for f in _folders(spark, tries) if _is_final(spark, f)), None)
    if folder is None:
        folder = run_folder(tries)
        write(folder)
    files, path = _hadoop(spark, folder)
    root, found = files.makeQualified(path(folder)).toString(), []
    listed = files.listFiles(path(folder), True)
    while listed.hasNext():
        found.append(listed.next().getPath().toString())
    for source in found:
        place = source.removeprefix(root).lstrip("/")
        if place.split("/")[-1].startswith(("_", ".")):
            continue
        target = path(f"{table.rstrip('/')}/{place}")
        files.mkdirs(target.getParent())
        if not files.rename(path(source), target):
            raise OSError(f"could not move {source} to {target.toString()}")


def replace_days(
    spark: SparkSession, table: str, rows: DataFrame | None, days: Iterable[dt.date], compression: str = "snappy",
    files: Mapping[dt.date, int] | None = None, batch: str | None = None,
) -> None:
    """Make ``rows`` the whole content of ``days`` in the table at ``table``; days without rows lose their files.

    ``rows`` may be read from the table itself and must lie on ``days``.  No other day is touched.
    ``files`` can fix each day's number of files.  With ``batch``, the change also marks that
    batch as part of the table, so :func:`is_added` tells whether it still has to be made.
    """
    days = sorted(set(days))
    if not days:
        return
    folder = run_folder(f"{table.rstrip('/')}/_replaced")
    if rows is not None:
        write_days(rows, f"{folder}/rows", in_order=False)  # _apply puts them in order
    # Written last: with it the replacement is final.
    spark.createDataFrame([(day, compression, (files or {}).get(day), batch) for day in days], _DAYS).coalesce(1).write.parquet(f"{folder}/days")
    _apply(spark, table, folder)
    files, path = _hadoop(spark, folder)
    files.delete(path(folder), True)


def _apply(spark: SparkSession, table: str, folder: str) -> None:
    listed = spark.read.schema(_DAYS).parquet(f"{folder}/days").collect()  # one row per day
    rows, filled = read_if_exists(spark, f"{folder}/rows"), set()
    if listed and rows is not None:
        filled = {r.event_date for r in rows.select("event_date").distinct().collect()}
        if filled:
            files = {r.event_date: r.files for r in listed if r.files and r.event_date in filled}
            write_days(rows, table, mode="overwrite", compression=listed[0].compression, files=files)
    drop_days(spark, table, sorted({r.event_date for r in listed} - filled))
    if listed and listed[0].batch:
        spark.createDataFrame([], _DAYS).write.parquet(run_folder(f"{table.rstrip('/')}/_batches/{listed[0].batch}"))


def finish_changes(spark: SparkSession, table: str) -> None:
    """Complete the replacements that a stopped job left in the table at ``table``, and empty their copies."""
    for folder in _folders(spark, f"{table.rstrip('/')}/_replaced"):
        files, path = _hadoop(spark, folder)
        if _is_final(spark, f"{folder}/days"):
            _apply(spark, table, folder)
            spark.createDataFrame([], _DAYS).write.mode("overwrite").parquet(f"{folder}/days")
        if files.exists(path(f"{folder}/rows")):
            spark.createDataFrame([], STORED_EVENTS).write.mode("overwrite").parquet(f"{folder}/rows")


def stored_days(table: DataFrame) -> list[dt.date]:
    """The business days that a stored table has rows on, in order."""
    return [r.event_date for r in table.select("event_date").distinct().orderBy(F.col("event_date")).collect()]
