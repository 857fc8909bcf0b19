"""Streaming jobs give the same final result however the log is cut into batches, across a restart."""

import datetime as dt
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import compare, data_dir, duck
from eventlytics import jobs
from eventlytics.functions.rules import is_valid_event
from eventlytics.operators.behavior import refund_match
from eventlytics.reference_sql import REFERENCE_SQL
from eventlytics.streaming import jobs as streams
from eventlytics.streaming.source import read_log_stream

CHUNKS = 4


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """The sf0.001 log in arrival order, split into files with increasing modification times."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "event_log.parquet"))
    table = table.take(pc.sort_indices(table, [("ingested_at", "ascending")]))
    landing = tmp_path_factory.mktemp("landing")
    size = -(-table.num_rows // CHUNKS)
    files = []
    for i in range(CHUNKS):
        path = str(landing / f"chunk{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return table, files


def _run_in_two_parts(spark, job, files, tmp_path, **at_end):
    """Run ``job`` over the first half of the files, stop, add the rest, resume with the arguments ``at_end``."""
    stream_dir = tmp_path / "stream"
    stream_dir.mkdir()
    out = str(tmp_path / "out")
    base = 1_700_000_000
    for i, src in enumerate(files):
        dst = stream_dir / os.path.basename(src)
        if i == CHUNKS // 2:
            job(spark, read_log_stream(spark, str(stream_dir), max_files_per_trigger=1), out)
        dst.write_bytes(open(src, "rb").read())
        os.utime(dst, (base + i * 10, base + i * 10))
    return job(spark, read_log_stream(spark, str(stream_dir), max_files_per_trigger=1), out, **at_end), str(stream_dir)


JOBS = {
    "stream_hourly_series": streams.stream_hourly_series,
    "stream_daily_revenue": streams.stream_daily_revenue,
    "stream_error_alerts": streams.stream_error_alerts,
    "stream_session_rollup": streams.stream_session_rollup,
    "stream_refund_match": streams.stream_refund_match,
    "stream_new_visitors": streams.stream_new_visitors,
}


# Jobs that decide each hour or refund once.
DECIDING = {"stream_error_alerts", "stream_refund_match"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_matches_reference_after_restart(spark, arrivals, tmp_path, name):
    _, files = arrivals
    at_end = {"input_ended": True} if name in DECIDING else {}
    result, folder = _run_in_two_parts(spark, JOBS[name], files, tmp_path, **at_end)
    con = duck(data_dir("sf0.001"))
    con.execute("CREATE OR REPLACE VIEW event_log AS SELECT * FROM read_parquet('" + folder + "/*.parquet')")
    ok, message = compare(result, con, REFERENCE_SQL[name])
    assert ok, message


def test_stream_ingest_keeps_every_valid_row_once(spark, arrivals, tmp_path):
    _, files = arrivals
    target = str(tmp_path / "hot")

    def job(spark, stream, out):
        return streams.stream_ingest_events(spark, stream, target, out)

    result, folder = _run_in_two_parts(spark, job, files, tmp_path)
    con = duck(data_dir("sf0.001"))
    con.execute("CREATE OR REPLACE VIEW event_log AS SELECT * FROM read_parquet('" + folder + "/*.parquet')")
    ok, message = compare(result, con, REFERENCE_SQL["stream_ingest_events"])
    assert ok, message
    ok, message = compare(spark.read.parquet(target), con, REFERENCE_SQL["scan_events"])
    assert ok, message


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _brute_dedupe(table):
    """Valid rows walked in arrival order, keeping a row unless its id was kept within the hour."""
    uuid = re.compile(r"(?:[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}|\{[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}\})")
    kinds = {"page_view", "signup", "enroll", "purchase", "refund", "error"}
    valid = [r for r in table.to_pylist()
             if r["event_id"] is not None and uuid.fullmatch(r["event_id"]) and r["event_type"] in kinds
             and r["event_time"] is not None and r["user_id"] is not None and r["session_id"] is not None]
    valid.sort(key=lambda r: (r["ingested_at"], r["event_time"]))
    last, kept = {}, []
    for r in valid:
        prev = last.get(r["event_id"])
        if prev is None or r["ingested_at"] - prev > dt.timedelta(hours=1):
            kept.append(r)
            last[r["event_id"]] = r["ingested_at"]
    return kept


def test_stream_dedupe_matches_a_walk_in_arrival_order(spark, arrivals, tmp_path):
    table, files = arrivals
    result, _ = _run_in_two_parts(spark, streams.stream_dedupe_events, files, tmp_path)
    expected = _brute_dedupe(table)
    got = sorted((r.event_id, _utc(r.ingested_at)) for r in result.collect())
    assert got == sorted((r["event_id"], _utc(r["ingested_at"])) for r in expected)


def test_stream_jobs_read_one_file_and_a_folder_alike(spark, tmp_path):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "event_log.parquet"))
    log.repartition(3).write.parquet(str(tmp_path / "many" / "event_log.parquet"))
    one = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (jobs.stream_hourly_series, jobs.stream_refund_match):
        expected = sorted(map(str, job(spark, one).collect()))
        assert expected and sorted(map(str, job(spark, str(tmp_path / "many")).collect())) == expected


def test_streamed_refunds_match_as_in_a_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    streamed = jobs.stream_refund_match(spark, folder)
    valid = spark.read.parquet(f"{folder}/event_log.parquet").filter(is_valid_event())
    batch = refund_match(valid.filter("ingested_at <= event_time + INTERVAL 24 HOURS"))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


@pytest.mark.parametrize("name", sorted(DECIDING))
def test_decisions_stand_when_the_input_goes_on(spark, arrivals, tmp_path, name):
    """Each run gives what earlier ones decided, and decides nothing twice, even after an end that was none."""
    _, files = arrivals
    folder, seen = tmp_path / "stream", []
    folder.mkdir()
    for i, source in enumerate(files):
        (folder / f"{i}.parquet").write_bytes(open(source, "rb").read())
        for ended in (False, i == 1, i == 3):
            rows = sorted(map(str, JOBS[name](spark, read_log_stream(spark, str(folder)), str(tmp_path / "out"), input_ended=ended).collect()))
            assert not seen or set(seen) <= set(rows)
            seen = rows
    table = JOBS[name](spark, read_log_stream(spark, str(folder)), str(tmp_path / "out"), input_ended=True)
    assert seen and sorted(map(str, table.collect())) == seen
    if name == "stream_error_alerts":
        assert table.select("time").distinct().count() == len(seen)


@pytest.mark.parametrize("rows", ["event_type = 'page_view'", "false"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_streams_without_the_rows_they_look_for(spark, tmp_path, name, rows):
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "event_log.parquet")).filter(rows)
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    at_end = {"input_ended": True} if name in DECIDING else {}
    found = JOBS[name](spark, read_log_stream(spark, str(tmp_path / "log")), str(tmp_path / "out"), **at_end)
    assert found.count() == 0 or rows != "false" and name not in DECIDING
