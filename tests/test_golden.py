"""Hand-worked results on the sixteen-row log."""

import datetime as dt
from decimal import Decimal

from golden import event_id, golden_courses, golden_log, kst
from eventlytics.operators import analytics, audit, behavior, dashboard, visits
from eventlytics.operators.validate import valid_events
from eventlytics.plans.load import partition_calendar
from eventlytics.plans.startup import analysis_report

D = dt.date
START, END = kst("2024-03-02 00:00:00"), kst("2024-03-04 10:58:00")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_whole_log_analyses(spark):
    ev = valid_events(golden_log(spark))
    assert ev.count() == 16
    assert rows(analytics.event_type_share(ev)) == [
        ("page_view", 7, Decimal("43.8")), ("enroll", 3, Decimal("18.8")), ("error", 2, Decimal("12.5")),
        ("purchase", 2, Decimal("12.5")), ("refund", 1, Decimal("6.3")), ("signup", 1, Decimal("6.3")),
    ]
    assert rows(analytics.top_users(ev)) == [("u1", 8), ("u2", 6), ("u3", 2)]
    assert rows(analytics.hour_of_day_profile(ev)) == [(0, 6), (9, 2), (10, 1), (20, 1), (23, 6)]
    assert rows(analytics.daily_error_rate(ev)) == [
        (D(2024, 3, 1), 1, 6, Decimal("16.67")), (D(2024, 3, 2), 0, 7, Decimal("0.00")),
        (D(2024, 3, 4), 1, 3, Decimal("33.33")),
    ]
    assert rows(analytics.daily_revenue(ev)) == [
        (D(2024, 3, 1), 40000, 0, 40000), (D(2024, 3, 2), 30000, 0, 30000), (D(2024, 3, 4), 0, 40000, -40000),
    ]
    assert rows(analytics.daily_new_visitors(ev)) == [(D(2024, 3, 1), 1), (D(2024, 3, 2), 1), (D(2024, 3, 4), 1)]
    top = rows(analytics.top_courses(ev, golden_courses(spark)))
    assert [(r[0], r[3], r[4]) for r in top] == [("c0001", 1, 40000), ("c0002", 1, 30000)]


def test_dashboard_range_is_inclusive_and_new_visitors_filter_after_aggregating(spark):
    ev = valid_events(golden_log(spark))
    assert rows(dashboard.kpi_total_events(ev, START, END)) == [(10,)]
    assert rows(dashboard.kpi_error_rate(ev, START, END)) == [(Decimal("10.00"),)]
    assert rows(dashboard.kpi_net_revenue(ev, START, END)) == [(-10000,)]
    assert rows(dashboard.error_rate_status(ev, START, END)) == [(Decimal("10.00"), "red")]
    assert rows(dashboard.kpi_new_visitors(ev, START, END)) == [(2,)]
    assert rows(dashboard.dashboard_kpis(ev, START, END)) == [(10, Decimal("10.00"), "red", 2, -10000)]


def test_empty_range(spark):
    ev = valid_events(golden_log(spark))
    lo, hi = kst("2030-01-01 00:00:00"), kst("2030-01-02 00:00:00")
    assert rows(dashboard.dashboard_kpis(ev, lo, hi)) == [(0, None, None, 0, 0)]
    assert rows(dashboard.kpi_error_rate(ev, lo, hi)) == [(None,)]
    assert rows(dashboard.hourly_series(ev, lo, hi)) == []


def test_calendar_lists_the_empty_day(spark):
    cal = rows(partition_calendar(valid_events(golden_log(spark))).select("partition_name"))
    assert cal == [("events_20240301",), ("events_20240302",), ("events_20240303",), ("events_20240304",)]


def test_sessions_funnel_refunds_and_errors(spark):
    ev = valid_events(golden_log(spark))
    s1 = behavior.session_rollup(ev).filter("session_id = 's1'").collect()[0]
    assert (s1.duration_seconds, s1.events) == (481.0, 6)
    assert [r.reached for r in behavior.funnel_conversion(ev).collect()] == [4, 2, 2]
    match = behavior.refund_match(ev).collect()
    assert [(r.refund_id, r.purchase_id, r.lag_seconds, r.status) for r in match] == [
        (event_id("16"), event_id("05"), 212400.0, "ok")
    ]
    assert sorted(rows(behavior.error_context(ev))) == [("500_INTERNAL", "page_view", 1), ("PAYMENT_FAILED", "purchase", 1)]


def test_audits_are_clean(spark):
    ev = valid_events(golden_log(spark))
    assert audit.duplicate_actions(ev).count() == 0
    assert {r.status for r in audit.price_audit(ev, golden_courses(spark)).collect()} == {"ok"}
    assert audit.field_audit(ev).count() == 0


def test_refund_window_bounds(spark):
    base = golden_log(spark).filter("event_type = 'purchase' AND user_id = 'u1'")
    rows_ = [tuple(r) for r in base.collect()]
    p = rows_[0]
    made = [p]
    for n, hours, secs in (("21", 1, 0), ("22", 72, 0), ("23", 72, 1)):
        t = p[2] + dt.timedelta(hours=hours, seconds=secs)
        made.append((event_id(n), "refund", t, "u1", "s1", "c0001", 40000, None, t))
    ev = spark.createDataFrame(made, base.schema)
    got = {r.refund_id: r.status for r in behavior.refund_match(ev).collect()}
    assert got == {event_id("21"): "ok", event_id("22"): "ok", event_id("23"): "unmatched"}


def test_dashboard_refresh_has_every_panel(spark):
    panels = dashboard.dashboard(valid_events(golden_log(spark)), START, END)
    assert rows(panels["kpi_total_events"]) == [(10,)]
    assert [r.event_type for r in panels["event_type_counts"].collect()][0] == "page_view"
    assert rows(panels["daily_revenue_bars"].select("day_label")) == [("03-02",), ("03-04",)]


def test_analysis_report_prints_every_analysis(spark):
    ev, courses = valid_events(golden_log(spark)), golden_courses(spark)
    found = rows(analysis_report(ev, courses))
    assert [r for r in found if r[1] == "top_users"] == [
        (2, "top_users", 1, "user_id | event_cnt"), (2, "top_users", 2, "u1 | 8"), (2, "top_users", 3, "u2 | 6"), (2, "top_users", 4, "u3 | 2")]
    assert [r[3] for r in found if r[0] == 5][1:] == ["2024-03-01 | 40000 | 0 | 40000", "2024-03-02 | 30000 | 0 | 30000", "2024-03-04 | 0 | 40000 | -40000"]
    assert [sum(r[0] == n for r in found) for n in range(1, 8)] == [7, 4, 6, 4, 4, 4, 3]


def test_course_paths_follow_time_and_skip_repeats(spark):
    # Made-up sessions: views at the same time have no order, and a path takes each course once.
    views = {"s1": [(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, "c")], "s2": [(1, "a"), (1, "b"), (2, "c")], "s3": [(1, "c")], "s4": [(1, None)]}
    ev = spark.createDataFrame([(s, "u", "page_view", kst(f"2024-03-01 10:00:0{t}"), c) for s, seen in views.items() for t, c in seen for _ in (1, 2)],
                               "session_id string, user_id string, event_type string, event_time timestamp, course_id string")
    got = {tuple(r.path): r.sessions for r in visits.course_paths(ev, 3).collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1, ("a", "c"): 2, ("b", "c"): 2, ("a", "b", "c"): 1, ("b", "a", "c"): 1}
    assert {tuple(r.path) for r in visits.course_paths(ev, 2).collect()} == {("a", "c"), ("b", "c")}
    assert visits.course_paths(ev.filter("course_id IS NULL")).collect() == []
