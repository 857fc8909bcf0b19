"""Physical plans and file footers: broadcast joins, no Python in aggregations, pruned scans, zstd archives."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from compare import data_dir
from eventlytics import jobs
from eventlytics.operators.approx import column_sketch
from eventlytics.operators.validate import stored_rows
from eventlytics.plans import archive
from eventlytics.sources.files import _dealt_to_files
from eventlytics.sources.tables import read_event_log, table_path


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_course_join_is_broadcast(spark):
    plan = executed_plan(jobs.top_courses(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_aggregations_stay_in_the_jvm(spark):
    for job in (jobs.daily_revenue, jobs.dashboard_kpis, jobs.session_rollup, jobs.daily_metrics):
        plan = executed_plan(job(spark, data_dir("sf0.01")))
        assert "Python" not in plan and "Arrow" not in plan
        assert "partial_" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = executed_plan(jobs.top_users(spark, data_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ingested_at" not in schema and "error_code" not in schema and "course_id" not in schema


def test_archive_files_are_zstd_with_dictionaries_and_time_statistics(spark, scratch):
    log = read_event_log(spark, table_path(data_dir("sf0.01"), "event_log"))
    archive.archive_events(spark, stored_rows(log), f"{scratch}/archive")
    files = glob.glob(f"{scratch}/archive/event_date=*/*.parquet")
    assert files
    for path in files:
        meta = pq.ParquetFile(path).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        group = meta.row_group(0)
        for i in range(meta.num_columns):
            assert group.column(i).compression == "ZSTD"
        if meta.num_rows >= 200:  # Parquet keeps tiny columns plain when a dictionary saves nothing
            assert any("DICTIONARY" in e for e in group.column(names.index("event_type")).encodings)
        stats = group.column(names.index("event_time")).statistics
        assert stats is not None and stats.has_min_max


def test_session_and_refund_windows_stay_in_the_jvm(spark):
    for job in (jobs.error_context, jobs.refund_match, jobs.funnel_conversion, jobs.funnel_by_entry_course):
        plan = executed_plan(job(spark, data_dir("sf0.01"))).split("== Initial Plan ==")[0]
        assert "Python" not in plan and "Arrow" not in plan
        assert plan.count("FileScan parquet") == 1


def test_comparing_tiers_shuffles_digests_and_tells_nulls_apart(spark):
    from eventlytics.schema import STORED_EVENTS

    row = ("e", "purchase", dt.datetime(2024, 3, 1), "u", "s", None, 1, None, dt.date(2024, 3, 1))
    # Made-up rows with the same values, but for a text that moved from one nullable column to another.
    hot, cold = ([(*row[:5], *values, row[8])] * 2 for values in (("x", 1, None), (None, 1, "x")))
    compared = archive.archive_verify(spark.createDataFrame(hot, STORED_EVENTS), spark.createDataFrame(cold, STORED_EVENTS))
    assert [(r.hot_rows, r.archive_rows, r.missing, r.extra, r.ok) for r in compared.collect()] == [(2, 2, 2, 2, False)]
    assert not [line for line in executed_plan(compared).splitlines() if "Exchange" in line and "event_id" in line]


def test_column_statistics_do_not_multiply_the_rows(spark):
    log = read_event_log(spark, table_path(data_dir("sf0.01"), "event_log"))
    plan = executed_plan(column_sketch(log, ["user_id", "event_time"]))
    assert plan.index("Generate") < plan.index("ObjectHashAggregate")


def test_rows_dealt_to_files_are_shuffled_once(spark):
    log = stored_rows(read_event_log(spark, table_path(data_dir("sf0.01"), "event_log")))
    days = [r.event_date for r in log.select("event_date").distinct().collect()]
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for days too large to broadcast
    try:
        assert "SortMergeJoin" not in executed_plan(_dealt_to_files(log, {day: 2 for day in days}))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
