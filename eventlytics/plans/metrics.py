"""Incremental upkeep of the stored daily-metrics table.

A new batch of log rows changes the metrics of the days it falls on, and of
the days where some user's first visit used to be (an earlier page view moves
it).  Only those days are recomputed and rewritten; every other day's stored
row stays as it is.  Recomputing from the rows (not adding deltas) makes a
repeated merge of the same batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ, local_day
from eventlytics.operators.analytics import first_visits
from eventlytics.operators.behavior import daily_metrics

METRIC_COLUMNS = (
    "total", "errors", "error_rate_pct", "page_views", "visitors", "new_visitors",
    "purchase_amount", "refund_amount", "net_amount",
)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Store a daily-metrics table at ``path``, one folder per day, replacing those days only."""
    (
        metrics.select("day", *METRIC_COLUMNS)
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily-metrics table."""
    return spark.read.parquet(path).select("day", *METRIC_COLUMNS)


def affected_days(history: DataFrame, batch: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Days whose metrics a batch can change: its own days, and old first-visit days it moves."""
    own = batch.select(local_day("event_time", tz).alias("day"))
    batch_first = first_visits(batch).withColumnRenamed("first_visit", "new_first")
    old_first = first_visits(history.join(batch_first.select("user_id"), "user_id", "left_semi"))
    moved = old_first.join(batch_first, "user_id").filter(F.col("new_first") < F.col("first_visit"))
    return own.unionByName(moved.select(local_day("first_visit", tz).alias("day"))).distinct()


def merge_daily_metrics(
    spark: SparkSession, metrics_path: str, history: DataFrame, batch: DataFrame, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Merge ``batch`` into the metrics stored at ``metrics_path`` (computed from ``history``).

    Returns the merged table with ``touched``: true for days updated or
    inserted by this merge.  The affected days are a short list (at most the
    days of the log), which is fixed before anything is written.
    """
    stored = read_metrics(spark, metrics_path)
    days = [r["day"] for r in affected_days(history, batch, tz).collect()]
    all_rows = history.unionByName(batch)
    on_days = all_rows.filter(local_day("event_time", tz).isin(days))
    fresh = daily_metrics(on_days, tz).drop("new_visitors")
    new_counts = (
        first_visits(all_rows.filter(F.col("event_type") == "page_view"))
        .select(local_day("first_visit", tz).alias("day"))
        .filter(F.col("day").isin(days))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_visitors"))
    )
    fresh = fresh.join(new_counts, "day", "left").withColumn(
        "new_visitors", F.coalesce("new_visitors", F.lit(0).cast("bigint"))
    ).select("day", *METRIC_COLUMNS)
    old = stored.filter(F.col("day").isin(days)).select("day", *[F.col(c).alias(f"old_{c}") for c in METRIC_COLUMNS])
    same = None
    for c in METRIC_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"old_{c}"))
        same = eq if same is None else same & eq
    compared = fresh.join(old, "day", "left").withColumn("touched", ~same)
    changed = compared.filter("touched").select("day", *METRIC_COLUMNS).collect()
    touched_days = [r["day"] for r in changed]
    if changed:
        write_metrics(spark.createDataFrame(changed, fresh.schema), metrics_path)
    merged = read_metrics(spark, metrics_path)
    return merged.withColumn("touched", F.col("day").isin(touched_days)).orderBy("day")

