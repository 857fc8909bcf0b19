"""Nightly runs, erasure and retention: equal to a rebuild, repeatable, and whole again after a stop midway."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from golden import event_id, golden_log, kst
from eventlytics.operators.behavior import daily_metrics
from eventlytics.operators.dashboard import dashboard_refresh
from eventlytics.operators.validate import stored_rows
from eventlytics.plans import nightly, privacy, retention, upkeep
from eventlytics.plans.metrics import METRIC_COLUMNS, read_metrics
from eventlytics.schema import RAW_EVENTS
from eventlytics.sources import changes
from eventlytics.sources.files import write_days
from eventlytics.sources.tables import read_stored_events

D = dt.date


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stops_after(function, calls):
    """The function, failing from its call number ``calls`` on."""
    left = [calls]

    def stopping(*args, **kwargs):
        if left[0] == 0:
            raise RuntimeError("stopped")
        left[0] -= 1
        return function(*args, **kwargs)

    return stopping


def late_log(spark):
    """The golden log with rows that arrive days late: repeats, a bad row, an earlier first visit and a new day."""
    late = kst("2024-03-05 08:00:00")
    rows = [
        (event_id("14"), "page_view", kst("2024-03-04 09:00:00"), "u3", "s4", None, None, None, late),
        (event_id("20"), "page_view", kst("2024-03-01 10:00:00"), "u2", "s5", None, None, None, late),
        (event_id("21"), "page_view", kst("2024-03-05 07:00:00"), "u4", "s6", None, None, None, late),
        (event_id("22"), "login", kst("2024-03-05 07:00:00"), "u4", "s6", None, None, None, late),
    ]
    return golden_log(spark).unionByName(spark.createDataFrame(rows, RAW_EVENTS))


def check_tables(spark, raw, tables):
    hot = read_stored_events(spark, tables.hot)
    assert multiset(hot) == multiset(read_stored_events(spark, tables.archive)) == multiset(stored_rows(raw))
    assert multiset(read_metrics(spark, tables.metrics)) == multiset(daily_metrics(stored_rows(raw)).select("day", *METRIC_COLUMNS))


def test_nightly_run_equals_a_rebuild_and_can_be_repeated(spark, scratch):
    raw, tables = late_log(spark), nightly.LogTables.under(scratch)
    first, second = kst("2024-03-04 23:00:00"), kst("2024-03-06 00:00:00")
    nightly.nightly_update(spark, raw, tables, None, first)
    check_tables(spark, golden_log(spark), tables)
    untouched = sorted(glob.glob(f"{scratch}/*/event_date=2024-03-02/*"))
    for _ in range(2):
        got = nightly.nightly_update(spark, raw, tables, first, second).collect()
        assert [tuple(r) for r in got] == [(D(2024, 3, 1), 1, 7, 7), (D(2024, 3, 4), 1, 4, 4), (D(2024, 3, 5), 1, 1, 1)]
        check_tables(spark, raw, tables)
    assert sorted(glob.glob(f"{scratch}/*/event_date=2024-03-02/*")) == untouched
    # u2's first visit moved from 2 March, which has no row in the batch.
    new = {r.day: r.new_visitors for r in read_metrics(spark, tables.metrics).collect()}
    assert new == {D(2024, 3, 1): 2, D(2024, 3, 2): 0, D(2024, 3, 4): 1, D(2024, 3, 5): 1}
    assert spark.read.parquet(f"{tables.hot}_quarantine").count() == 1
    assert nightly.nightly_update(spark, raw, tables, second, second + dt.timedelta(days=1)).count() == 0


@pytest.mark.parametrize("step", ["write_days", "_add_first_visits", "archive_events", "write_metrics"])
def test_nightly_run_stopped_midway_is_completed_by_the_next(spark, scratch, monkeypatch, step):
    raw, tables = late_log(spark), nightly.LogTables.under(scratch)
    first, second = kst("2024-03-04 23:00:00"), kst("2024-03-06 00:00:00")
    nightly.nightly_update(spark, raw, tables, None, first)
    with monkeypatch.context() as patch:
        patch.setattr(nightly, step, stops_after(getattr(nightly, step), 0))
        with pytest.raises(RuntimeError):
            nightly.nightly_update(spark, raw, tables, first, second)
    nightly.nightly_update(spark, raw, tables, first, second)
    check_tables(spark, raw, tables)


def test_files_moved_before_a_stop_are_not_added_twice(spark, scratch):
    rows, table = stored_rows(golden_log(spark)), f"{scratch}/hot"
    changes.add_once(spark, table, "a", lambda folder: write_days(rows, folder))
    moved = sorted(glob.glob(f"{table}/event_date=*/*.parquet"))[0]
    # As if the run had stopped before it moved this file.
    files, path = changes._hadoop(spark, table)
    assert files.rename(path(moved), path(moved.replace(table, glob.glob(f"{table}/_batches/a/*")[0])))
    changes.add_once(spark, table, "a", lambda folder: pytest.fail("written again"))
    assert multiset(read_stored_events(spark, table)) == multiset(rows)


def both_tiers(spark, scratch):
    rows = stored_rows(golden_log(spark))
    tiers = f"{scratch}/hot", f"{scratch}/archive"
    write_days(rows, tiers[0])
    write_days(rows.filter("event_date < DATE'2024-03-03'"), tiers[1], compression="zstd")
    return rows, tiers


def test_erasure_rewrites_only_days_with_these_users(spark, scratch):
    rows, tiers = both_tiers(spark, scratch)
    other = glob.glob(f"{scratch}/*/event_date=2024-03-04/*.parquet")
    got = privacy.erase_users(spark, ["u2", "U1", "u1 ", "nobody"], *tiers).collect()
    assert [tuple(r) for r in got] == [("hot", D(2024, 3, 2), 6, 1), ("archive", D(2024, 3, 2), 6, 1)]
    assert glob.glob(f"{scratch}/*/event_date=2024-03-04/*.parquet") == other
    assert multiset(read_stored_events(spark, tiers[0])) == multiset(rows.filter("user_id <> 'u2'"))
    for file in glob.glob(f"{scratch}/**/*.parquet", recursive=True):
        assert spark.read.parquet(file).filter("user_id = 'u2'").count() == 0
    assert privacy.erase_users(spark, ["u2"], *tiers).count() == 0
    got = privacy.erase_users(spark, ["u1", "u3"], *tiers).collect()
    assert len(got) == 5 and all(r.kept_rows == 0 for r in got)
    assert read_stored_events(spark, tiers[0]).count() == 0


@pytest.mark.parametrize("step", ["write_days", "_apply", "drop_days"])
def test_erasure_stopped_midway_loses_no_other_row(spark, scratch, monkeypatch, step):
    rows, tiers = both_tiers(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(changes, step, stops_after(getattr(changes, step), step == "write_days"))
        with pytest.raises(RuntimeError):
            privacy.erase_users(spark, ["u1"], *tiers)
    if step == "write_days":
        # The worst moment: the day's old files are gone, and the new ones are not there yet.
        changes.drop_days(spark, tiers[0], [D(2024, 3, 2)])
    privacy.erase_users(spark, ["u1"], *tiers)
    left = rows.filter("user_id <> 'u1'")
    assert multiset(read_stored_events(spark, tiers[0])) == multiset(left)
    assert multiset(read_stored_events(spark, tiers[1])) == multiset(left.filter("event_date < DATE'2024-03-03'"))
    for file in glob.glob(f"{scratch}/**/event_date=*/*.parquet", recursive=True):
        assert spark.read.parquet(file).filter("user_id = 'u1'").count() == 0


def test_retention_drops_only_verified_days(spark, scratch, monkeypatch):
    rows, tiers = both_tiers(spark, scratch)
    # The archive has lost a row of 2 March, and lacks 4 March.
    changes.replace_days(spark, tiers[1], read_stored_events(spark, tiers[1]).filter(f"event_date = DATE'2024-03-02' AND event_id <> '{event_id('07')}'"), [D(2024, 3, 2)])
    before = multiset(daily_metrics(rows))
    with monkeypatch.context() as patch:
        patch.setattr(changes, "_apply", stops_after(changes._apply, 0))
        with pytest.raises(RuntimeError):
            retention.retention_run(spark, *tiers, kst("2024-03-06 12:00:00"), 3)
    # A half-finished drop: one day is gone already.
    changes.drop_days(spark, tiers[0], [D(2024, 3, 1)])
    got = retention.retention_run(spark, *tiers, kst("2024-03-06 12:00:00"), 3)
    assert multiset(got.drop("tier", "exported")) == before
    assert [(r.day.day, r.tier, r.exported) for r in got.collect()] == [(1, "archive", False), (2, "archive", False), (4, "hot", False)]
    assert changes.stored_days(read_stored_events(spark, tiers[0])) == [D(2024, 3, 4)]
    got = retention.retention_run(spark, *tiers, kst("2024-03-06 12:00:00"), 1)
    assert multiset(got.drop("tier", "exported")) == before
    assert [(r.day.day, r.tier, r.exported) for r in got.collect()] == [(1, "archive", False), (2, "archive", False), (4, "archive", True)]
    assert multiset(read_stored_events(spark, tiers[1])) == multiset(rows)


def day_files(table):
    return {f: open(f, "rb").read() for f in glob.glob(f"{table}/event_date=*/*.parquet")}


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction_leaves_few_files_and_every_row(spark, scratch, monkeypatch, stopped):
    table, rnd = f"{scratch}/hot", random.Random(5)
    # Made-up rows: a large and a small day in many files, and one that is a single file already.
    rows = [(event_id("01"), "page_view", kst(f"2024-03-0{day} 00:00:00") + dt.timedelta(seconds=rnd.randrange(80_000)), f"u{rnd.random()}", "s", None, None, None, kst("2024-03-09 00:00:00"))
            for day, n in ((1, 20_000), (2, 50), (3, 50)) for _ in range(n)]
    log = stored_rows(spark.createDataFrame(rows, RAW_EVENTS))
    log.filter("event_date < DATE'2024-03-03'").repartition(30).write.partitionBy("event_date").parquet(table)
    write_days(log.filter("event_date = DATE'2024-03-03'").coalesce(1), table, partitions=1)
    before, target = day_files(table), 100_000
    if stopped:
        with monkeypatch.context() as patch:
            patch.setattr(changes, "write_days", stops_after(changes.write_days, 1))
            with pytest.raises(RuntimeError):
                upkeep.compact_partitions(spark, table, target)
    got = upkeep.compact_partitions(spark, table, target).collect()
    assert [(r.event_date.day, r.rows) for r in got] == [(1, 20_000), (2, 50), (3, 50)] and got[2].rewritten is False
    after = day_files(table)
    for r in got:
        sizes = [len(data) for f, data in after.items() if f"event_date={r.event_date}" in f]
        assert (len(sizes), sum(sizes)) == (r.files, r.bytes)
        assert max(sizes) <= 2 * target and len(sizes) <= 1 + 2 * sum(sizes) // target
    assert got[0].files > 2 and got[1].files == 1
    assert {f: d for f, d in before.items() if "03-03" in f} == {f: d for f, d in after.items() if "03-03" in f}
    spans = sorted(tuple(spark.read.parquet(f).selectExpr("min(event_time)", "max(event_time)").first()) for f in after)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert multiset(read_stored_events(spark, table)) == multiset(log)
    assert not any(r.rewritten for r in upkeep.compact_partitions(spark, table, target).collect())
    assert day_files(table) == after


@pytest.mark.parametrize("stop", [None, ("write_days", 0), ("write_days", 1), ("drop_days", 0)])
def test_late_rows_join_their_archive_once(spark, scratch, monkeypatch, stop):
    archive, raw = f"{scratch}/archive", late_log(spark)
    old = stored_rows(golden_log(spark)).filter("event_date = DATE'2024-03-02'")
    write_days(old, archive)
    untouched = day_files(archive)
    run = lambda: upkeep.archive_late_rows(spark, raw, archive, D(2024, 3, 5), kst("2024-03-04 23:00:00"), kst("2024-03-06 00:00:00"))
    if stop:
        with monkeypatch.context() as patch:
            patch.setattr(changes, stop[0], stops_after(getattr(changes, stop[0]), stop[1]))
            with pytest.raises(RuntimeError):
                run()
    late = stored_rows(raw.filter("ingested_at > TIMESTAMP'2024-03-04 14:00:00'")).filter("event_date < DATE'2024-03-05'")
    for _ in range(2):
        assert [tuple(r) for r in run().collect()] == [(D(2024, 3, 1), 1, 1), (D(2024, 3, 4), 1, 1)]
        assert multiset(read_stored_events(spark, archive)) == multiset(old.unionByName(late))
        assert untouched.items() <= day_files(archive).items()


def test_dashboard_reads_only_the_days_in_range(spark, scratch):
    _, (hot, _) = both_tiers(spark, scratch)
    stored = read_stored_events(spark, hot)
    panels = dashboard_refresh(stored, kst("2024-03-02 00:00:00"), kst("2024-03-03 00:00:00"))
    scans = [line for line in panels._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]
    bounded = [line for line in scans if "event_date" in line.split("PartitionFilters")[1] and ">= 2024-03-02" in line]
    assert len(scans) - len(bounded) == 1 and "event_type" in [line for line in scans if line not in bounded][0]
    values = {(r.panel, r.label): r.value for r in panels.collect() if r.panel != "hourly_series"}
    assert values["kpi_total_events", None] == 7 and values["kpi_new_visitors", None] == 1 and values["top_users_in_range", "u2"] == 6
    empty = dashboard_refresh(stored, kst("2023-01-01 00:00:00"), kst("2023-01-02 00:00:00")).collect()
    assert {(r.panel, r.value) for r in empty} == {("kpi_total_events", 0), ("kpi_error_rate", None), ("kpi_net_revenue", 0), ("kpi_new_visitors", 0)}
