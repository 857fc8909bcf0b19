"""Privacy requests: remove every stored row of given users."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.sources.changes import finish_changes, replace_days
from eventlytics.sources.tables import read_stored_events


def erase_users(spark: SparkSession, user_ids: Iterable[str], hot: str, archive: str) -> DataFrame:
    """Remove all rows of ``user_ids``, compared exactly, from the day-partitioned tables at ``hot`` and ``archive``.

    Only days that hold such rows are rewritten, and their old files go.  A stop midway loses no row
    of other users: the next run on the table finishes the days that were begun.  Result: tier,
    event_date, erased_rows and kept_rows of every rewritten day; none when nothing was found.
    """
    erased = F.coalesce(F.col("user_id").isin(sorted(set(user_ids))), F.lit(False))
    found = []
    for tier, path, compression in (("hot", hot, "snappy"), ("archive", archive, "zstd")):
        finish_changes(spark, path)
        table = read_stored_events(spark, path)
        counts = table.groupBy("event_date").agg(F.count_if(erased).alias("erased_rows"), F.count_if(~erased).alias("kept_rows"))
        days = counts.filter("erased_rows > 0").orderBy("event_date").collect()  # one row per day
        held = [r.event_date for r in days]
        replace_days(spark, path, table.filter(F.col("event_date").isin(held) & ~erased), held, compression)
        found += [(tier, r.event_date, r.erased_rows, r.kept_rows) for r in days]
    return spark.createDataFrame(found, "tier string, event_date date, erased_rows bigint, kept_rows bigint")
