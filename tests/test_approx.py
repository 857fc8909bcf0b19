"""Approximate profiles stay inside their stated error bounds against exact counts."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from eventlytics.operators import approx, behavior
from eventlytics.operators.analytics import top_users
from eventlytics.operators.audit import column_profile
from eventlytics.operators.validate import valid_events
from eventlytics.sources.tables import read_courses, read_event_log, table_path


@pytest.fixture(scope="module")
def ev(spark):
    rows = valid_events(read_event_log(spark, table_path(data_dir("sf0.01"), "event_log"))).cache()
    yield rows
    rows.unpersist()


def _within(est, exact, share):
    return exact <= 2 and est == exact or abs(est - exact) <= share * exact


def test_daily_visitors(spark, ev):
    est = {r.day: r.users for r in approx.approx_daily_visitors(ev).collect()}
    exact = {r.day: r.n for r in ev.groupBy(F.to_date(F.convert_timezone(None, F.lit("Asia/Seoul"), "event_time"))
                                            .alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[d], exact[d], 0.05) for d in exact)


def test_course_reach(spark, ev):
    courses = read_courses(spark, table_path(data_dir("sf0.01"), "courses"))
    est = {r.course_id: r.viewers for r in approx.approx_course_reach(ev, courses).collect()}
    views = ev.filter("event_type = 'page_view'").join(courses.select("course_id"), "course_id")
    exact = {r.course_id: r.n for r in views.groupBy("course_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[c], exact[c], 0.05) for c in exact)


def test_top_users(spark, ev):
    n = ev.count()
    exact = {r.user_id: r.event_cnt for r in top_users(ev, 10_000).collect()}
    got = {r.user_id: r.est_count for r in approx.approx_top_users(ev).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[u] >= 0.005 * n and abs(c - exact[u]) <= 0.001 * n for u, c in got.items())


def test_session_length_quantiles(spark, ev):
    durations = sorted(r[0] for r in behavior.session_rollup(ev).select("duration_seconds").collect())
    n = len(durations)
    row = approx.session_length_quantiles(ev).collect()[0]
    assert row.sessions == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(d < v for d in durations)
        hi = sum(d <= v for d in durations)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_column_profile(spark, ev):
    exact = {r.column_name: r for r in column_profile(ev).collect()}
    est = {r.column_name: r for r in approx.approx_column_profile(ev).collect()}
    assert exact.keys() == est.keys()
    for name, r in exact.items():
        assert est[name].null_pct == r.null_pct
        assert _within(est[name].distinct_cnt, r.distinct_cnt, 0.05)
