"""The streaming jobs.

Aggregating jobs keep one state row per key (hour and type, day, session,
user) in Spark's state store and run in update mode; each micro-batch writes
the keys it changed to its own folder, so a retried batch overwrites only its
own output, and the result is the newest version of every key.  Lateness is a
rule on each row's own ``ingested_at``, not on a watermark that moves with the
batches, which makes results independent of batching.  De-duplication is a
per-id state machine (``applyInPandasWithState``); the refund matcher decides a
refund only once every purchase that could match it must have arrived.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlytics.functions.numeric import pct
from eventlytics.functions.rules import is_valid_event
from eventlytics.functions.time import DEFAULT_TZ, day_start, hour_start, local_day, seconds_between, status_colour
from eventlytics.operators.behavior import refund_match
from eventlytics.operators.validate import invalid_events, stored_rows
from eventlytics.schema import EVENT_FIELDS, LOG_COLUMNS, RAW_EVENTS
from eventlytics.sources.changes import add_once
from eventlytics.sources.files import write_days
from eventlytics.sources.tables import read_stored_events
from eventlytics.streaming.source import latest_per_key, read_batches, run_available, write_batch

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _valid(stream: DataFrame) -> DataFrame:
    return stream.filter(is_valid_event())


def _hours(n: int) -> F.Column:
    return F.make_dt_interval(hours=F.lit(n))


def _run_updates(agg: DataFrame, out: str) -> None:
    """Run an update-mode aggregation to completion, one output folder per micro-batch."""
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"{out}/updates", batch_id)
    )
    run_available(writer, f"{out}/_checkpoint")


def _final(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    updates = read_batches(spark, f"{out}/updates")
    if updates is None:
        return spark.createDataFrame([], schema)
    return latest_per_key(updates, keys)


def stream_ingest_events(spark: SparkSession, stream: DataFrame, target: str, out: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Append every valid row to its business-day partition at ``target``, late rows included.

    Each micro-batch is dealt by day and time, so it adds few files to a day, and joins the
    table once, even if it is retried.  Invalid rows go with their rules into ``out/quarantine``.
    The table is a plain one, which other jobs may compact or change between runs.  Returns rows per stored day.
    """
    def add(batch: DataFrame, number: int) -> None:
        add_once(spark, target, f"stream-{number:09}", lambda folder: write_days(stored_rows(batch, tz), folder))

    run_available(stream.writeStream.foreachBatch(add), f"{out}/_checkpoint_rows")
    run_available(
        invalid_events(stream).writeStream.format("parquet").option("path", f"{out}/quarantine").outputMode("append"),
        f"{out}/_checkpoint_quarantine",
    )
    stored = read_stored_events(spark, target)
    return (
        stored.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.concat(F.lit("events_"), F.date_format("event_date", "yyyyMMdd")).alias("partition_name"),
                "event_date", "rows")
        .orderBy("partition_name")
    )


def _counted_hours(stream: DataFrame, close_after_hours: int) -> DataFrame:
    """Valid rows with their epoch hour, kept only if they arrived by the hour's end plus the grace."""
    rows = _valid(stream).withColumn("time", hour_start("event_time"))
    return rows.filter(F.col("ingested_at") <= F.col("time") + _hours(1 + close_after_hours))


def stream_hourly_series(spark: SparkSession, stream: DataFrame, out: str, close_after_hours: int = 2) -> DataFrame:
    """Rows per epoch hour and type; a row counts if it arrives within two hours of its hour's end."""
    agg = (
        _counted_hours(stream, close_after_hours)
        .groupBy("time", F.col("event_type").alias("metric"))
        .agg(F.count(F.lit(1)).alias("value"))
    )
    _run_updates(agg, out)
    return _final(spark, out, ["time", "metric"], "time timestamp, metric string, value bigint").orderBy("time", "metric")


def stream_daily_revenue(
    spark: SparkSession, stream: DataFrame, out: str, close_after_hours: int = 6, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Purchase, refund and net amounts per business day; a day closes six hours after it ends."""
    rows = _valid(stream).withColumn("day", local_day("event_time", tz))
    counted = rows.filter(F.col("ingested_at") <= day_start(F.date_add("day", 1), tz) + _hours(close_after_hours))
    amount = F.col("amount").cast("bigint")
    agg = counted.groupBy("day").agg(
        F.sum(F.when(F.col("event_type") == "purchase", amount)).alias("purchase_amount"),
        F.sum(F.when(F.col("event_type") == "refund", amount)).alias("refund_amount"),
    )
    _run_updates(agg, out)
    final = _final(spark, out, ["day"], "day date, purchase_amount bigint, refund_amount bigint")
    zero = F.lit(0).cast("bigint")
    return final.select(
        "day",
        F.coalesce("purchase_amount", zero).alias("purchase_amount"),
        F.coalesce("refund_amount", zero).alias("refund_amount"),
    ).withColumn("net_amount", F.col("purchase_amount") - F.col("refund_amount")).orderBy("day")


def _alert_rows(hours: DataFrame) -> DataFrame:
    rate = pct(F.col("errors"), F.col("total"), 2, 5)
    return hours.select(
        "time", "errors", "total", rate.alias("error_rate_pct"), status_colour(rate).alias("status")
    ).filter(F.col("status").isin("yellow", "red"))


def stream_error_alerts(
    spark: SparkSession, stream: DataFrame, out: str, close_after_hours: int = 2, input_ended: bool = False
) -> DataFrame:
    """One alert per epoch hour whose error rate is yellow or red, raised once the hour closes.

    The arrival clock is the latest ``ingested_at`` seen; an hour closes when
    the clock passes its end plus the grace, and its counts are then final
    (later rows are not counted).  Each micro-batch writes the alerts of the
    hours that closed during it.  Open hours wait for the next run, unless the
    caller says that the ``input_ended``: then they are closed as they are, and
    rows that arrive for them after all raise no second alert.
    """
    agg = (
        _counted_hours(stream, close_after_hours)
        .groupBy("time")
        .agg(
            F.count_if(F.col("event_type") == "error").alias("errors"),
            F.count(F.lit(1)).alias("total"),
            F.max("ingested_at").alias("last_arrival"),
        )
    )
    grace = 1 + close_after_hours

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        write_batch(df, f"{out}/updates", batch_id)
        latest = df.agg(F.max("last_arrival")).first()[0]
        df.unpersist()
        spark.createDataFrame([(latest,)], "c timestamp").write.mode("overwrite").parquet(
            f"{out}/clock/batch_id={batch_id}")
        clocks = spark.read.parquet(f"{out}/clock").filter(F.col("batch_id") <= batch_id)
        now = clocks.agg(F.max("c")).first()[0]
        before = clocks.filter(F.col("batch_id") < batch_id).agg(F.max("c")).first()[0]
        if now is None:
            write_batch(_alert_rows(df.limit(0)), f"{out}/alerts", batch_id)
            return
        closes = F.col("time") + _hours(grace)
        newly = closes < F.lit(now)
        if before is not None:
            newly = newly & (closes >= F.lit(before))
        # Only hours that can close in this batch are read back, newest version each.
        updates = spark.read.parquet(f"{out}/updates").filter((F.col("batch_id") <= batch_id) & newly)
        hours = latest_per_key(updates, ["time"])
        ended = read_batches(spark, f"{out}/ended")
        if ended is not None:
            hours = hours.join(ended.select("time").distinct(), "time", "left_anti")
        write_batch(_alert_rows(hours), f"{out}/alerts", batch_id)

    run_available(agg.writeStream.outputMode("update").foreachBatch(on_batch), f"{out}/_checkpoint")
    updates, ended = (read_batches(spark, f"{out}/{name}") for name in ("updates", "ended"))
    if input_ended and updates is not None:
        latest, now = updates.agg(F.max("batch_id"), F.max("last_arrival")).first()
        still_open = latest_per_key(updates, ["time"]).filter(F.col("time") + _hours(grace) >= F.lit(now))
        if ended is not None:
            still_open = still_open.join(ended.select("time").distinct(), "time", "left_anti")
        if ended is None or ended.agg(F.max("batch_id")).first()[0] != latest:
            write_batch(still_open, f"{out}/ended", latest)
        ended = read_batches(spark, f"{out}/ended")
    raised = spark.createDataFrame([], "time timestamp, errors bigint, total bigint, error_rate_pct decimal(5,2), status string")
    alerts = read_batches(spark, f"{out}/alerts")
    for found in (alerts, None if ended is None else _alert_rows(ended)):
        if found is not None:
            raised = raised.unionByName(found.select(raised.columns))
    return raised.orderBy("time")


def stream_session_rollup(spark: SparkSession, stream: DataFrame, out: str, max_delay_hours: int = 1) -> DataFrame:
    """Session summaries from rows that arrived at most an hour after their event time (refunds excluded)."""
    counted = _valid(stream).filter(
        (F.col("event_type") != "refund") & (F.col("ingested_at") <= F.col("event_time") + _hours(max_delay_hours))
    )
    agg = counted.groupBy("session_id", "user_id").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.sum(F.when(F.col("event_type") == "purchase", F.col("amount").cast("bigint"))).alias("purchase_amount"),
    )
    _run_updates(agg, out)
    final = _final(
        spark, out, ["session_id", "user_id"],
        "session_id string, user_id string, session_start timestamp, session_end timestamp, events bigint, "
        "page_views bigint, purchase_amount bigint",
    )
    return final.select(
        "session_id", "user_id", "session_start", "session_end",
        seconds_between("session_end", "session_start").alias("duration_seconds"),
        "events", "page_views", F.coalesce("purchase_amount", F.lit(0).cast("bigint")).alias("purchase_amount"),
    )


def stream_new_visitors(spark: SparkSession, stream: DataFrame, out: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """New visitors per business day, each user counted once for its first page view to arrive.

    The state holds one row per user ever seen: its first arrival (smallest
    ``ingested_at``, then ``event_time``), kept across restarts.
    """
    views = _valid(stream).filter(F.col("event_type") == "page_view")
    agg = views.groupBy("user_id").agg(F.min(F.struct("ingested_at", "event_time")).alias("first"))
    _run_updates(agg, out)
    users = _final(spark, out, ["user_id"], "user_id string, first struct<ingested_at:timestamp,event_time:timestamp>")
    return (
        users.groupBy(local_day(F.col("first.event_time"), tz).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_visitors"))
        .orderBy("day")
    )


_HOUR_US = 3_600_000_000


def _dedupe_bucket(key, batches, state):
    """De-duplicate the rows of one hash bucket of event ids against the bucket's state.

    State: the ids kept within the last hour of arrivals and, for each, the
    arrival time of its last kept copy.  A row is kept unless its id has a kept
    copy that arrived at most an hour before it (or at the same time).  Ids with
    one row and no state are kept without a walk; only repeated ids are walked
    in arrival order.
    """
    parts = list(batches)
    pdf = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
    ids, lasts = (list(state.get[0]), list(state.get[1])) if state.exists else ([], [])
    last = dict(zip(ids, lasts))
    if len(pdf):
        pdf = pdf.sort_values(["event_id", "_arrival_us", "_event_us"], kind="stable").reset_index(drop=True)
        eid = pdf["event_id"]
        arrival = pdf["_arrival_us"].to_numpy()
        simple = ~eid.duplicated(keep=False) & ~eid.isin(list(last))
        keep = simple.to_numpy().copy()
        for i in np.flatnonzero(~keep):
            prev = last.get(eid.iat[i])
            if prev is None or arrival[i] - prev > _HOUR_US:
                keep[i] = True
                last[eid.iat[i]] = int(arrival[i])
        last.update(zip(eid[simple], arrival[simple.to_numpy()].tolist()))
        kept = pdf[keep]
        if len(kept):
            yield kept.drop(columns=["_bucket", "ingested_at"])
    horizon = state.getCurrentWatermarkMs() * 1000 - _HOUR_US
    live = {k: v for k, v in last.items() if v >= horizon}
    if live:
        state.update((list(live.keys()), list(live.values())))
    elif state.exists:
        state.remove()


def stream_dedupe_events(
    spark: SparkSession, stream: DataFrame, out: str, window_hours: int = 1, buckets: int = 1024
) -> DataFrame:
    """Pass valid rows on without redeliveries: drop a row whose id was kept within the previous hour.

    State is keyed by a fixed hash bucket of the event id (``buckets`` must stay
    the same across restarts), so each call handles many ids with vectorized
    pandas.  Each bucket remembers only ids kept within the last hour of the
    arrival watermark.  Kept rows go to an exactly-once file sink.
    """
    if window_hours != 1:
        raise ValueError("the de-duplication window is one hour")
    # Instants cross into pandas as epoch microseconds, never as local wall-clock times.
    plain = [c for c in LOG_COLUMNS if c != "event_time"]
    rows = (
        _valid(stream)
        .withWatermark("ingested_at", "1 hour")
        .select(
            *plain,
            F.unix_micros("event_time").alias("_event_us"),
            F.unix_micros("ingested_at").alias("_arrival_us"),
            F.pmod(F.xxhash64("event_id"), F.lit(buckets)).alias("_bucket"),
            "ingested_at",
        )
    )
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_EVENTS.fields
                           if f.name in plain) + ", _event_us long, _arrival_us long"
    kept = rows.groupBy("_bucket").applyInPandasWithState(
        _dedupe_bucket,
        outputStructType=out_schema,
        stateStructType="ids array<string>, lasts array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    restored = kept.select(
        *[F.timestamp_micros("_event_us").alias(c) if c == "event_time" else F.col(c) for c in LOG_COLUMNS],
        F.timestamp_micros("_arrival_us").alias("ingested_at"),
    )
    run_available(
        restored.writeStream.format("parquet").option("path", f"{out}/kept").outputMode("append"),
        f"{out}/_checkpoint",
    )
    return spark.read.schema(RAW_EVENTS).parquet(f"{out}/kept")


_MONEY = T.StructType([*EVENT_FIELDS, T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.LongType())])


def stream_refund_match(
    spark: SparkSession, stream: DataFrame, out: str, max_delay_hours: int = 24, input_ended: bool = False,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Match refunds to purchases as both arrive; a refund is decided once its candidates are in.

    Purchases and refunds take part if they arrive within a day of their event
    time.  A candidate purchase is at most an hour before the refund, so it has
    arrived by ``refund time + 23 h``; once the arrival clock passes that, the
    refund is matched (with the same rules as ``refund_match``) and written
    once.  Taking-part rows are stored by business day, and each micro-batch
    reads back only the days its refunds and their 72-hour windows can reach.
    Refunds still waiting at the end are left for the next run, unless the caller
    says that the ``input_ended``: then they are decided with what is there, for good.
    """
    wait = max_delay_hours - 1
    reach = dt.timedelta(hours=max_delay_hours + 72 + 24)

    def stored_since(clock) -> DataFrame:
        # With a fixed schema, batches without purchases and refunds may leave no file.
        stored = spark.read.schema(_MONEY).parquet(f"{out}/money")
        if clock is None:
            return stored
        return stored.filter(F.col("event_date") >= F.lit((clock - reach).date()))

    def decided_upto() -> int:
        """The last batch whose refunds were all decided because the input had ended, or -1."""
        ended = read_batches(spark, f"{out}/ended")
        return -1 if ended is None else ended.agg(F.max("batch_id")).first()[0]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.select(*LOG_COLUMNS, "ingested_at").persist()
        clock = df.agg(F.max("ingested_at")).first()[0]
        spark.createDataFrame([(clock,)], "c timestamp").write.mode("overwrite").parquet(
            f"{out}/clock/batch_id={batch_id}")
        money = _valid(df).filter(
            F.col("event_type").isin("purchase", "refund")
            & (F.col("ingested_at") <= F.col("event_time") + _hours(max_delay_hours))
        ).select(*LOG_COLUMNS, local_day("event_time", tz).alias("event_date"), F.lit(batch_id).alias("batch_id"))
        (money.repartitionByRange("event_date", "event_time").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(f"{out}/money"))
        if clock is None:
            return
        clocks = spark.read.parquet(f"{out}/clock").filter(F.col("batch_id") <= batch_id)
        now = clocks.agg(F.max("c")).first()[0]
        before = clocks.filter(F.col("batch_id") < batch_id).agg(F.max("c")).first()[0]
        df.unpersist()
        stored = stored_since(before).filter(F.col("batch_id") <= batch_id)
        write_batch(_decide(stored, now, before, batch_id, wait, decided_upto()), f"{out}/matches", batch_id)

    run_available(stream.writeStream.foreachBatch(on_batch), f"{out}/_checkpoint")
    schema = ("refund_id string, user_id string, course_id string, purchase_id string, lag_seconds double, "
              "status string")
    clocks = read_batches(spark, f"{out}/clock")
    if input_ended and clocks is not None:
        latest, now = clocks.agg(F.max("batch_id"), F.max("c")).first()
        if now is not None and latest > (upto := decided_upto()):
            write_batch(_decide(stored_since(now), None, now, None, wait, upto), f"{out}/matches_at_end", latest)
            # Written last: from here on these refunds count as decided.
            write_batch(clocks.limit(1).select("c"), f"{out}/ended", latest)
    decided = spark.createDataFrame([], schema)
    for name in ("matches", "matches_at_end"):
        found = read_batches(spark, f"{out}/{name}")
        if found is not None:
            decided = decided.unionByName(found.select(decided.columns))
    return decided


def _decide(stored: DataFrame, now, before, batch_id, wait_hours: int, decided_upto: int = -1) -> DataFrame:
    """Match the refunds that became decidable between the clocks ``before`` and ``now``.

    A refund is decidable when the clock has passed its time plus ``wait_hours``.
    It is decided in this step if it is decidable now (or ``now`` is None, the
    final flush) and was not decidable before, or arrived in this batch after
    its decision time had already passed.  Refunds of batches up to ``decided_upto`` are decided already.
    """
    due = F.col("event_time") + _hours(wait_hours)
    refunds = stored.filter((F.col("event_type") == "refund") & (F.col("batch_id") > decided_upto))
    ready = F.lit(True) if now is None else due < F.lit(now)
    decided_before = F.lit(False) if before is None else (due < F.lit(before))
    if batch_id is not None:
        decided_before = decided_before & (F.col("batch_id") < batch_id)
    picked = refunds.filter(ready & ~decided_before)
    keys = picked.select("user_id", "course_id").distinct()
    purchases = stored.filter(F.col("event_type") == "purchase").join(keys, ["user_id", "course_id"], "left_semi")
    rows = purchases.select(*LOG_COLUMNS).unionByName(picked.select(*LOG_COLUMNS))
    return refund_match(rows)
