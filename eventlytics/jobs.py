"""Ready-to-run jobs: each reads the platform's tables from one folder and runs one query.

Every job takes ``(spark, folder)``, where ``folder`` holds ``event_log``,
``courses``, ``course_updates`` and ``event_archive`` as Parquet, and returns
a DataFrame.  Jobs that write tables (loads, archives, merges) write them under
a fresh folder below the session's ``spark.checkpoint.dir``.  The fixed
parameters below are the standard reporting settings: a one-week dashboard
range, the retention rules and the incremental-merge cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlytics.operators import analytics, approx, audit, behavior, catalog, creator, dashboard, forecast, recommend, visits
from eventlytics.operators.validate import stored_rows, valid_events, validate_courses, validate_events
from eventlytics.plans import archive, load, metrics, nightly, privacy, retention, startup, upkeep
from eventlytics.plans.catalog import merge_courses
from eventlytics.session import work_dir
from eventlytics.sources.files import write_days
from eventlytics.sources.tables import (
    read_archive,
    read_course_updates,
    read_courses,
    read_event_log,
    read_stored_events,
    table_path,
)

UTC = dt.timezone.utc
KST = dt.timezone(dt.timedelta(hours=9))

# The dashboard's standard range: one KST week, both ends inclusive.
RANGE_START = dt.datetime(2026, 11, 10, 0, 0, tzinfo=KST)
RANGE_END = dt.datetime(2026, 11, 17, 0, 0, tzinfo=KST)
# "Now" for the recent-activity count, and its look-back in days.
RECENT_NOW = dt.datetime(2026, 11, 28, 0, 0, tzinfo=KST)
RECENT_DAYS = 2
# Retention: the clock of the archive run and the number of hot days kept.
EXPIRE_NOW = dt.datetime(2026, 11, 20, 1, 0, tzinfo=KST)
KEEP_DAYS = 7
# First day still held by the hot table when reading the whole history.
FIRST_HOT_DAY = dt.date(2026, 11, 12)
# The day rebuilt by the reload job.
RELOAD_DAY = dt.date(2026, 11, 15)
# Rows that arrived after this instant form the batch of the metrics merge.
MERGE_CUTOFF = dt.datetime(2026, 11, 20, 0, 0, tzinfo=KST)

# The nightly run: the instants of the last run and of this one.
LAST_RUN = dt.datetime(2026, 11, 24, 0, 0, tzinfo=KST)
THIS_RUN = dt.datetime(2026, 11, 25, 0, 0, tzinfo=KST)
# The run that adds late rows to archived days: the instants of the last one and of this one.
LATE_SINCE = dt.datetime(2026, 11, 20, 1, 0, tzinfo=KST)
LATE_UNTIL = dt.datetime(2026, 11, 30, 0, 0, tzinfo=KST)
# The weekly clean-up of the hot table, and users who asked to be erased.
RETENTION_NOW = dt.datetime(2026, 11, 30, 0, 0, tzinfo=KST)
ERASED_USERS = ("u00000000", "u00000007", "u00000042")
# The moment from which the campaign's forecast looks a week ahead.
FORECAST_AT = dt.datetime(2026, 11, 23, 0, 0, tzinfo=KST)
# The range of a refresh of the whole dashboard: one KST week.
REFRESH_START = dt.datetime(2026, 11, 16, 0, 0, tzinfo=KST)
REFRESH_END = dt.datetime(2026, 11, 23, 0, 0, tzinfo=KST)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_log(spark, table_path(folder, "event_log"))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return valid_events(_raw(spark, folder))


def _courses(spark: SparkSession, folder: str) -> DataFrame:
    return read_courses(spark, table_path(folder, "courses"))


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_course_updates(spark, table_path(folder, "course_updates"))


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_archive(spark, table_path(folder, "event_archive"))


def _loaded(spark: SparkSession, folder: str, name: str) -> str:
    """Load the log into a fresh hot table for this job and return its location."""
    target = work_dir(spark, name) + "/hot"
    load.load_events(spark, _raw(spark, folder), target, with_stats=False)
    return target


# Whole-log analyses
def event_type_share(spark, folder):
    return analytics.event_type_share(_valid(spark, folder))


def top_users(spark, folder):
    return analytics.top_users(_valid(spark, folder))


def hour_of_day_profile(spark, folder):
    return analytics.hour_of_day_profile(_valid(spark, folder))


def daily_error_rate(spark, folder):
    return analytics.daily_error_rate(_valid(spark, folder))


def daily_revenue(spark, folder):
    return analytics.daily_revenue(_valid(spark, folder))


def daily_new_visitors(spark, folder):
    return analytics.daily_new_visitors(_valid(spark, folder))


def top_courses(spark, folder):
    return analytics.top_courses(_valid(spark, folder), _courses(spark, folder))


def weekday_hour_profile(spark, folder):
    return analytics.weekday_hour_profile(_valid(spark, folder))


def traffic_baseline(spark, folder):
    return analytics.traffic_baseline(_valid(spark, folder))


def recent_event_count(spark, folder):
    return analytics.recent_event_count(_valid(spark, folder), RECENT_NOW, RECENT_DAYS)


def analysis_report(spark, folder):
    return startup.analysis_report(_valid(spark, folder), _courses(spark, folder))


def daily_error_codes(spark, folder):
    return analytics.daily_error_codes(_valid(spark, folder))


def category_revenue(spark, folder):
    return analytics.category_revenue(_valid(spark, folder), _courses(spark, folder))


def refund_rate_by_course(spark, folder):
    return analytics.refund_rate_by_course(_valid(spark, folder), _courses(spark, folder))


def top_courses_by_category(spark, folder):
    return analytics.top_courses_by_category(_valid(spark, folder), _courses(spark, folder))


def course_conversion(spark, folder):
    return analytics.course_conversion(_valid(spark, folder), _courses(spark, folder))


# Approximate profiles
def approx_daily_visitors(spark, folder):
    return approx.approx_daily_visitors(_valid(spark, folder))


def approx_top_users(spark, folder):
    return approx.approx_top_users(_valid(spark, folder))


def session_length_quantiles(spark, folder):
    return approx.session_length_quantiles(_valid(spark, folder))


def approx_column_profile(spark, folder):
    return approx.approx_column_profile(_valid(spark, folder))


def approx_course_reach(spark, folder):
    return approx.approx_course_reach(_valid(spark, folder), _courses(spark, folder))


# Dashboard over the standard range
def kpi_total_events(spark, folder):
    return dashboard.kpi_total_events(_valid(spark, folder), RANGE_START, RANGE_END)


def kpi_error_rate(spark, folder):
    return dashboard.kpi_error_rate(_valid(spark, folder), RANGE_START, RANGE_END)


def kpi_new_visitors(spark, folder):
    return dashboard.kpi_new_visitors(_valid(spark, folder), RANGE_START, RANGE_END)


def kpi_net_revenue(spark, folder):
    return dashboard.kpi_net_revenue(_valid(spark, folder), RANGE_START, RANGE_END)


def hourly_series(spark, folder):
    return dashboard.hourly_series(_valid(spark, folder), RANGE_START, RANGE_END)


def daily_revenue_bars(spark, folder):
    return dashboard.daily_revenue_bars(_valid(spark, folder), RANGE_START, RANGE_END)


def event_type_counts(spark, folder):
    return dashboard.event_type_counts(_valid(spark, folder), RANGE_START, RANGE_END)


def top_users_in_range(spark, folder):
    return dashboard.top_users_in_range(_valid(spark, folder), RANGE_START, RANGE_END)


def error_rate_status(spark, folder):
    return dashboard.error_rate_status(_valid(spark, folder), RANGE_START, RANGE_END)


def dashboard_kpis(spark, folder):
    return dashboard.dashboard_kpis(_valid(spark, folder), RANGE_START, RANGE_END)


def dashboard_refresh(spark, folder):
    stored = read_stored_events(spark, _loaded(spark, folder, "dashboard_refresh"))
    return dashboard.dashboard_refresh(stored, REFRESH_START, REFRESH_END)


def hourly_error_status(spark, folder):
    return dashboard.hourly_error_status(_valid(spark, folder), RANGE_START, RANGE_END)


# Behaviour
def daily_traffic(spark, folder):
    return behavior.daily_traffic(_valid(spark, folder))


def user_timeline(spark, folder):
    return behavior.user_timeline(_valid(spark, folder))


def session_rollup(spark, folder):
    return behavior.session_rollup(_valid(spark, folder))


def funnel_conversion(spark, folder):
    return behavior.funnel_conversion(_valid(spark, folder))


def funnel_by_entry_course(spark, folder):
    return behavior.funnel_by_entry_course(_valid(spark, folder))


def refund_match(spark, folder):
    return behavior.refund_match(_valid(spark, folder))


def refund_lag_profile(spark, folder):
    return behavior.refund_lag_profile(refund_match(spark, folder), _courses(spark, folder))


def course_suggestions(spark, folder):
    return recommend.course_suggestions(_valid(spark, folder), _courses(spark, folder))


def buyer_forecast(spark, folder):
    return forecast.buyer_forecast(_valid(spark, folder), FORECAST_AT)


def creator_dashboard(spark, folder):
    return creator.creator_dashboard(_valid(spark, folder), _courses(spark, folder))


def rebuild_sessions(spark, folder):
    return visits.rebuild_sessions(_valid(spark, folder))


def course_paths(spark, folder):
    return visits.course_paths(_valid(spark, folder))


def error_context(spark, folder):
    return behavior.error_context(_valid(spark, folder))


def user_rollup(spark, folder):
    return behavior.user_rollup(_valid(spark, folder))


def daily_metrics(spark, folder):
    return behavior.daily_metrics(_valid(spark, folder))


def rolling_active_users(spark, folder):
    return behavior.rolling_active_users(_valid(spark, folder))


def visitor_retention(spark, folder):
    return behavior.visitor_retention(_valid(spark, folder))


# Audits
def duplicate_actions(spark, folder):
    return audit.duplicate_actions(_valid(spark, folder))


def price_audit(spark, folder):
    return audit.price_audit(_valid(spark, folder), _courses(spark, folder))


def field_audit(spark, folder):
    return audit.field_audit(_valid(spark, folder))


def skew_profile(spark, folder):
    return audit.skew_profile(_valid(spark, folder), "user_id")


def column_profile(spark, folder):
    return audit.column_profile(_valid(spark, folder))


def orphan_course_refs(spark, folder):
    return audit.orphan_course_refs(_valid(spark, folder), _courses(spark, folder))


def duplicate_event_ids(spark, folder):
    return audit.duplicate_event_ids(_raw(spark, folder))


def clock_audit(spark, folder):
    return audit.clock_audit(_valid(spark, folder))


def funnel_order_audit(spark, folder):
    return audit.funnel_order_audit(_valid(spark, folder))


def session_integrity(spark, folder):
    return audit.session_integrity(_valid(spark, folder))


def late_arrivals(spark, folder):
    return audit.late_arrivals(_valid(spark, folder))


def dedupe_events(spark, folder):
    return audit.dedupe_events(_valid(spark, folder))


def course_history(spark, folder):
    return catalog.course_history(_courses(spark, folder), _updates(spark, folder))


def ignored_course_changes(spark, folder):
    return catalog.ignored_course_changes(_courses(spark, folder), _updates(spark, folder))


# Validation, loading and table upkeep
def validate_events_job(spark, folder):
    return validate_events(_raw(spark, folder))


def validate_courses_job(spark, folder):
    return validate_courses(_updates(spark, folder))


def upsert_courses(spark, folder):
    catalogue = work_dir(spark, "upsert_courses") + "/courses"
    _courses(spark, folder).write.parquet(catalogue)
    return merge_courses(spark, catalogue, _updates(spark, folder))


def load_events(spark, folder):
    target = work_dir(spark, "load_events") + "/hot"
    return load.load_events(spark, _raw(spark, folder), target)


def load_events_atomic(spark, folder):
    target = work_dir(spark, "load_events_atomic") + "/hot"
    return load.load_events_atomic(spark, _raw(spark, folder), target)


def partition_calendar(spark, folder):
    return load.partition_calendar(_valid(spark, folder)).drop("event_date")


def load_summary(spark, folder):
    return load.load_summary(_valid(spark, folder))


def table_stats(spark, folder):
    target = _loaded(spark, folder, "table_stats")
    return load.table_stats(spark, target)


def scan_events(spark, folder):
    return load.scan_events(spark, table_path(folder, "event_log"))


def list_partitions(spark, folder):
    return load.list_partitions(spark, _loaded(spark, folder, "list_partitions"))


def reload_day(spark, folder):
    target = _loaded(spark, folder, "reload_day")
    return load.reload_day(spark, _raw(spark, folder), target, RELOAD_DAY)


def events_in_range(spark, folder):
    target = _loaded(spark, folder, "events_in_range")
    return archive.events_in_range(spark, target, RANGE_START, RANGE_END)


def archive_events(spark, folder):
    out = work_dir(spark, "archive_events") + "/archive"
    return archive.archive_events(spark, stored_rows(_raw(spark, folder)), out)


def archive_verify(spark, folder):
    return archive.archive_verify(stored_rows(_raw(spark, folder)), _archive(spark, folder))


def expire_partitions(spark, folder):
    target = _loaded(spark, folder, "expire_partitions")
    return archive.expire_partitions(spark, target, _archive(spark, folder), EXPIRE_NOW, KEEP_DAYS, drop=True)


def size_report(spark, folder):
    target = _loaded(spark, folder, "size_report")
    report = target.rsplit("/", 1)[0] + "/size_report"
    return archive.size_report(spark, target, _archive(spark, folder), report)


def scan_history(spark, folder):
    return archive.scan_history(stored_rows(_raw(spark, folder)), _archive(spark, folder), FIRST_HOT_DAY)


def load_and_archive(spark, folder):
    base = work_dir(spark, "load_and_archive")
    catalogue = base + "/courses"
    _courses(spark, folder).write.parquet(catalogue)
    return startup.load_and_archive(
        spark, _raw(spark, folder), _updates(spark, folder), catalogue,
        base + "/hot", base + "/archive", base + "/reports",
    )


def nightly_update(spark, folder):
    """Load what arrived up to the last run, then take in the next day's batch."""
    tables, raw = nightly.LogTables.under(work_dir(spark, "nightly_update")), _raw(spark, folder)
    nightly.nightly_update(spark, raw, tables, None, LAST_RUN)
    return nightly.nightly_update(spark, raw, tables, LAST_RUN, THIS_RUN)


def _both_tiers(spark, folder, name):
    """Copies of the hot table and the given archive, by business day, for a job that changes them."""
    hot = _loaded(spark, folder, name)
    cold = hot.rsplit("/", 1)[0] + "/archive"
    write_days(_archive(spark, folder), cold, compression="zstd")
    return hot, cold


def erase_users(spark, folder):
    return privacy.erase_users(spark, ERASED_USERS, *_both_tiers(spark, folder, "erase_users"))


def retention_run(spark, folder):
    return retention.retention_run(spark, *_both_tiers(spark, folder, "retention_run"), RETENTION_NOW, KEEP_DAYS)


def archive_late_rows(spark, folder):
    cold = work_dir(spark, "archive_late_rows") + "/archive"
    write_days(_archive(spark, folder), cold, compression="zstd")
    return upkeep.archive_late_rows(spark, _raw(spark, folder), cold, FIRST_HOT_DAY, LATE_SINCE, LATE_UNTIL)


def compact_partitions(spark, folder):
    """Compact the table that the streamed load leaves."""
    from eventlytics.streaming import jobs as streams

    base = work_dir(spark, "compact_partitions")
    streams.stream_ingest_events(spark, _log_stream(spark, folder), base + "/hot", base)
    return upkeep.compact_partitions(spark, base + "/hot")


def merge_daily_metrics(spark, folder):
    from pyspark.sql import functions as F

    valid = _valid(spark, folder)
    history = valid.filter(F.col("ingested_at") <= F.lit(MERGE_CUTOFF))
    batch = valid.filter(F.col("ingested_at") > F.lit(MERGE_CUTOFF))
    path = work_dir(spark, "merge_daily_metrics") + "/daily_metrics"
    metrics.write_metrics(behavior.daily_metrics(history), path)
    return metrics.merge_daily_metrics(spark, path, history, batch)


# Streaming: the log read as a file stream
def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    from eventlytics.streaming.source import read_log_stream

    # As a pattern, the path may name one file as well as a folder of files.
    return read_log_stream(spark, f"{folder}/event_log.parque[t]")


def stream_ingest_events(spark, folder):
    from eventlytics.streaming import jobs as streams

    base = work_dir(spark, "stream_ingest_events")
    return streams.stream_ingest_events(spark, _log_stream(spark, folder), base + "/hot", base)


def stream_hourly_series(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_hourly_series(spark, _log_stream(spark, folder), work_dir(spark, "stream_hourly_series"))


def stream_daily_revenue(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_daily_revenue(spark, _log_stream(spark, folder), work_dir(spark, "stream_daily_revenue"))


def stream_error_alerts(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_error_alerts(spark, _log_stream(spark, folder), work_dir(spark, "stream_error_alerts"), input_ended=True)


def stream_session_rollup(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_session_rollup(spark, _log_stream(spark, folder), work_dir(spark, "stream_session_rollup"))


def stream_refund_match(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_refund_match(spark, _log_stream(spark, folder), work_dir(spark, "stream_refund_match"), input_ended=True)


def stream_new_visitors(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_new_visitors(spark, _log_stream(spark, folder), work_dir(spark, "stream_new_visitors"))


def stream_dedupe_events(spark, folder):
    from eventlytics.streaming import jobs as streams

    return streams.stream_dedupe_events(spark, _log_stream(spark, folder), work_dir(spark, "stream_dedupe_events"))
