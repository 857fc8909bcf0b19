"""Laws of the table jobs: guarded and atomic loads, day reloads, archive, expiry, pruning."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from golden import golden_courses, golden_log, kst
from eventlytics.operators.validate import stored_rows
from eventlytics.plans import archive, load
from eventlytics.plans.catalog import merge_courses
from eventlytics.sources.tables import read_stored_events

D = dt.date


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_guarded_load_writes_once(spark, scratch):
    target = f"{scratch}/hot"
    raw = golden_log(spark)
    out = [tuple(r) for r in load.load_events(spark, raw, target).collect()]
    assert out == [("events_20240301", D(2024, 3, 1), 6), ("events_20240302", D(2024, 3, 2), 7),
                   ("events_20240303", D(2024, 3, 3), 0), ("events_20240304", D(2024, 3, 4), 3)]
    stored = read_stored_events(spark, target)
    assert multiset(stored) == multiset(stored_rows(raw))
    assert load.load_events(spark, raw, target).count() == 0
    assert read_stored_events(spark, target).count() == 16
    stats = {r.column_name: r for r in load.read_table_stats(spark, target).collect()}
    assert stats["course_id"].null_count == 6 and stats["event_type"].distinct_count == 6


def test_rows_are_time_sorted_within_files(spark, scratch):
    target = f"{scratch}/hot"
    load.load_events(spark, golden_log(spark), target, with_stats=False)
    df = read_stored_events(spark, target).select("event_time", F.input_file_name().alias("f"))
    by_file = {}
    for r in df.collect():
        by_file.setdefault(r.f, []).append(r.event_time)
    assert all(times == sorted(times) for times in by_file.values())


def test_atomic_load_writes_nothing_when_a_row_is_bad(spark, scratch):
    target = f"{scratch}/hot"
    raw = golden_log(spark)
    bad = raw.limit(1).withColumn("event_type", F.lit("login"))
    assert load.load_events_atomic(spark, raw.unionByName(bad), target).count() == 0
    assert not os.path.exists(target)
    assert load.load_events_atomic(spark, raw, target).count() == 4
    assert read_stored_events(spark, target).count() == 16


def test_atomic_load_into_an_empty_folder(spark, scratch):
    target = f"{scratch}/hot"
    os.makedirs(f"{target}/event_date=2024-03-01")
    assert load.load_events_atomic(spark, golden_log(spark), target).count() == 4
    assert read_stored_events(spark, target).count() == 16


def test_list_partitions_has_every_day(spark, scratch):
    target = f"{scratch}/hot"
    load.load_events(spark, golden_log(spark), target, with_stats=False)
    listed = load.list_partitions(spark, target).collect()
    assert sum(r["rows"] for r in listed) == 16
    assert [r.partition_name for r in listed] == sorted(r.partition_name for r in listed)
    assert all((r["rows"] > 0) == (r["bytes"] > 0) for r in listed)


def test_reload_day_replaces_only_that_day(spark, scratch):
    target = f"{scratch}/hot"
    raw = golden_log(spark)
    load.load_events(spark, raw.filter("user_id <> 'u2'"), target, with_stats=False)
    before = multiset(read_stored_events(spark, target).filter("event_date <> DATE'2024-03-02'"))
    for _ in range(2):
        out = load.reload_day(spark, raw, target, D(2024, 3, 2)).collect()[0]
        assert out.rows == 7
    after = read_stored_events(spark, target)
    assert multiset(after.filter("event_date <> DATE'2024-03-02'")) == before
    assert multiset(after.filter("event_date = DATE'2024-03-02'")) == multiset(
        stored_rows(raw).filter("event_date = DATE'2024-03-02'"))


def test_archive_is_repeatable_and_leaves_other_days(spark, scratch):
    hot = stored_rows(golden_log(spark))
    out = f"{scratch}/archive"
    archive.archive_events(spark, hot, out)
    first = multiset(read_stored_events(spark, out))
    day1 = sorted(os.listdir(f"{out}/event_date=2024-03-01"))
    res = archive.archive_events(spark, hot, out, days=[D(2024, 3, 2)]).collect()
    assert [(r.partition_name, r.rows) for r in res] == [("events_20240302", 7)]
    assert sorted(os.listdir(f"{out}/event_date=2024-03-01")) == day1
    assert multiset(read_stored_events(spark, out)) == first == multiset(hot)
    meta = spark.read.parquet(out).select(F.input_file_name()).first()[0]
    assert meta.endswith(".zstd.parquet")


def test_verify_and_expire(spark, scratch):
    target = f"{scratch}/hot"
    raw = golden_log(spark)
    load.load_events(spark, raw, target, with_stats=False)
    hot = read_stored_events(spark, target)
    arch = hot.filter("event_id <> '00000000-0000-0000-0000-000000000007'")  # one row lost on 03-02
    ver = {r.event_date: (r.missing, r.extra, r.ok) for r in archive.archive_verify(hot, arch).collect()}
    assert ver[D(2024, 3, 2)] == (1, 0, False) and ver[D(2024, 3, 1)] == (0, 0, True)
    now = kst("2024-03-05 12:00:00")
    dry = archive.expire_partitions(spark, target, arch, now, keep_days=1).collect()
    assert [r.event_date for r in dry] == [D(2024, 3, 1)]
    assert read_stored_events(spark, target).count() == 16
    archive.expire_partitions(spark, target, arch, now, keep_days=1, drop=True)
    left = read_stored_events(spark, target)
    assert left.filter("event_date = DATE'2024-03-01'").count() == 0 and left.count() == 10
    day_dir = f"{target}/event_date=2024-03-01"
    assert not os.path.exists(day_dir) or os.listdir(day_dir) == []


def test_size_report_text(spark, scratch):
    target = f"{scratch}/hot"
    load.load_events(spark, golden_log(spark), target, with_stats=False)
    hot = read_stored_events(spark, target)
    archive.archive_events(spark, hot, f"{scratch}/archive")
    rep = archive.size_report(spark, target, read_stored_events(spark, f"{scratch}/archive"), f"{scratch}/report")
    got = rep.collect()
    assert [r.partition_name for r in got] == ["events_20240301", "events_20240302", "events_20240303",
                                               "events_20240304", None]
    assert got[2].hot_bytes == 0 and got[2].ratio == 0.0
    lines = spark.read.text(f"{scratch}/report/*").collect()
    assert len(lines) == 5 and lines[-1].value.startswith("TOTAL")


def test_range_read_prunes_day_partitions(spark, scratch):
    target = f"{scratch}/hot"
    load.load_events(spark, golden_log(spark), target, with_stats=False)
    q = archive.events_in_range(spark, target, kst("2024-03-02 00:00:00"), kst("2024-03-02 23:59:59"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert q.count() == 7


def test_course_merge_is_insert_if_absent_and_idempotent(spark, scratch):
    catalogue = f"{scratch}/courses"
    golden_courses(spark).write.parquet(catalogue)
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    updates = spark.createDataFrame(
        [("c0001", "New title", "dev", 1, None, False, t0),
         ("c0009", "Later copy", "dev", 2, None, False, t0 + dt.timedelta(hours=1)),
         ("c0009", "First copy", "dev", 3, None, False, t0),
         (" c0009", "Padded id", "dev", 4, None, False, t0),
         ("c0010", None, "dev", 5, None, False, t0)],
        "course_id string, title string, category string, price int, discount_price int, is_free boolean, "
        "received_at timestamp",
    )
    merged = {r.course_id: r for r in merge_courses(spark, catalogue, updates).collect()}
    assert merged["c0001"].title == "Spark basics"
    assert merged["c0009"].title == "First copy" and " c0009" in merged and "c0010" not in merged
    again = multiset(merge_courses(spark, catalogue, updates))
    assert again == sorted(tuple(r) for r in merged.values())


def test_scan_fails_on_a_missing_or_retyped_column(spark, scratch):
    raw = golden_log(spark)
    raw.drop("amount").write.parquet(f"{scratch}/missing")
    raw.withColumn("amount", F.col("amount").cast("string")).write.parquet(f"{scratch}/retyped")
    for name in ("missing", "retyped"):
        with pytest.raises(ValueError):
            load.scan_events(spark, f"{scratch}/{name}").collect()
    raw.write.parquet(f"{scratch}/good")
    assert load.scan_events(spark, f"{scratch}/good", D(2024, 3, 2)).count() == 7


def test_load_writes_its_summary(spark, scratch):
    target = f"{scratch}/hot"
    load.load_events(spark, golden_log(spark), target, with_stats=False)
    summary = spark.read.json(load.summary_path(target) + "/*").collect()[0]
    assert summary.total == 16


def test_catalog_statistics(spark, scratch):
    target = f"{scratch}/hot"
    load.load_events(spark, golden_log(spark), target, with_stats=False)
    load.table_stats(spark, target, table_name="hot_events_stats_test")
    try:
        described = {r[0]: r[1] for r in spark.sql("DESCRIBE EXTENDED hot_events_stats_test user_id").collect()}
        assert described["distinct_count"] == "3" and described["num_nulls"] == "0"
        assert spark.table("hot_events_stats_test").count() == 16
    finally:
        spark.sql("DROP TABLE IF EXISTS hot_events_stats_test")
