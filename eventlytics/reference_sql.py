"""Every query's DuckDB reference SQL by query name, for tests that compare results."""

from eventlytics.operators import analytics_sql as a
from eventlytics.operators import audit_sql as q
from eventlytics.operators import behavior_sql as b
from eventlytics.operators import dashboard_sql as d
from eventlytics.plans import tables_sql as t
from eventlytics.streaming import jobs_sql as st

REFERENCE_SQL = {
    "event_type_share": a.EVENT_TYPE_SHARE_SQL,
    "top_users": a.TOP_USERS_SQL,
    "hour_of_day_profile": a.HOUR_OF_DAY_PROFILE_SQL,
    "weekday_hour_profile": a.WEEKDAY_HOUR_PROFILE_SQL,
    "daily_error_rate": a.DAILY_ERROR_RATE_SQL,
    "daily_revenue": a.DAILY_REVENUE_SQL,
    "daily_new_visitors": a.DAILY_NEW_VISITORS_SQL,
    "top_courses": a.TOP_COURSES_SQL,
    "recent_event_count": a.RECENT_EVENT_COUNT_SQL,
    "daily_error_codes": a.DAILY_ERROR_CODES_SQL,
    "category_revenue": a.CATEGORY_REVENUE_SQL,
    "refund_rate_by_course": a.REFUND_RATE_BY_COURSE_SQL,
    "top_courses_by_category": a.TOP_COURSES_BY_CATEGORY_SQL,
    "course_conversion": a.COURSE_CONVERSION_SQL,
    "kpi_total_events": d.KPI_TOTAL_EVENTS_SQL,
    "kpi_error_rate": d.KPI_ERROR_RATE_SQL,
    "kpi_new_visitors": d.KPI_NEW_VISITORS_SQL,
    "kpi_net_revenue": d.KPI_NET_REVENUE_SQL,
    "hourly_series": d.HOURLY_SERIES_SQL,
    "daily_revenue_bars": d.DAILY_REVENUE_BARS_SQL,
    "event_type_counts": d.EVENT_TYPE_COUNTS_SQL,
    "top_users_in_range": d.TOP_USERS_IN_RANGE_SQL,
    "error_rate_status": d.ERROR_RATE_STATUS_SQL,
    "dashboard_kpis": d.DASHBOARD_KPIS_SQL,
    "hourly_error_status": d.HOURLY_ERROR_STATUS_SQL,
    "daily_traffic": b.DAILY_TRAFFIC_SQL,
    "user_timeline": b.USER_TIMELINE_SQL,
    "session_rollup": b.SESSION_ROLLUP_SQL,
    "funnel_conversion": b.FUNNEL_CONVERSION_SQL,
    "funnel_by_entry_course": b.FUNNEL_BY_ENTRY_COURSE_SQL,
    "refund_match": b.REFUND_MATCH_SQL,
    "error_context": b.ERROR_CONTEXT_SQL,
    "user_rollup": b.USER_ROLLUP_SQL,
    "daily_metrics": b.DAILY_METRICS_SQL,
    "visitor_retention": b.VISITOR_RETENTION_SQL,
    "rolling_active_users": b.ROLLING_ACTIVE_USERS_SQL,
    "duplicate_actions": q.DUPLICATE_ACTIONS_SQL,
    "price_audit": q.PRICE_AUDIT_SQL,
    "field_audit": q.FIELD_AUDIT_SQL,
    "skew_profile": q.SKEW_PROFILE_SQL,
    "column_profile": q.COLUMN_PROFILE_SQL,
    "orphan_course_refs": q.ORPHAN_COURSE_REFS_SQL,
    "duplicate_event_ids": q.DUPLICATE_EVENT_IDS_SQL,
    "clock_audit": q.CLOCK_AUDIT_SQL,
    "funnel_order_audit": q.FUNNEL_ORDER_AUDIT_SQL,
    "session_integrity": q.SESSION_INTEGRITY_SQL,
    "late_arrivals": q.LATE_ARRIVALS_SQL,
    "dedupe_events": q.DEDUPE_EVENTS_SQL,
    "ignored_course_changes": q.IGNORED_COURSE_CHANGES_SQL,
    "validate_events": q.VALIDATE_EVENTS_SQL,
    "validate_courses": q.VALIDATE_COURSES_SQL,
    "upsert_courses": q.UPSERT_COURSES_SQL,
    "load_events": t.LOAD_EVENTS_SQL,
    "load_events_atomic": t.LOAD_EVENTS_ATOMIC_SQL,
    "partition_calendar": t.PARTITION_CALENDAR_SQL,
    "load_summary": t.LOAD_SUMMARY_SQL,
    "scan_events": t.SCAN_EVENTS_SQL,
    "reload_day": t.RELOAD_DAY_SQL,
    "events_in_range": t.EVENTS_IN_RANGE_SQL,
    "archive_events": t.ARCHIVE_EVENTS_SQL,
    "archive_verify": t.ARCHIVE_VERIFY_SQL,
    "expire_partitions": t.EXPIRE_PARTITIONS_SQL,
    "scan_history": t.SCAN_HISTORY_SQL,
    "load_and_archive": t.LOAD_AND_ARCHIVE_SQL,
    "merge_daily_metrics": t.MERGE_DAILY_METRICS_SQL,
    "stream_ingest_events": st.STREAM_INGEST_EVENTS_SQL,
    "stream_hourly_series": st.STREAM_HOURLY_SERIES_SQL,
    "stream_daily_revenue": st.STREAM_DAILY_REVENUE_SQL,
    "stream_error_alerts": st.STREAM_ERROR_ALERTS_SQL,
    "stream_session_rollup": st.STREAM_SESSION_ROLLUP_SQL,
    "stream_refund_match": st.STREAM_REFUND_MATCH_SQL,
    "stream_new_visitors": st.STREAM_NEW_VISITORS_SQL,
    "traffic_baseline": a.TRAFFIC_BASELINE_SQL,
    "course_suggestions": b.COURSE_SUGGESTIONS_SQL,
    "creator_dashboard": b.CREATOR_DASHBOARD_SQL,
    "rebuild_sessions": b.REBUILD_SESSIONS_SQL,
    "course_paths": b.COURSE_PATHS_SQL,
    "refund_lag_profile": b.REFUND_LAG_PROFILE_SQL,
    "course_history": q.COURSE_HISTORY_SQL,
    "archive_late_rows": t.ARCHIVE_LATE_ROWS_SQL,
    "dashboard_refresh": d.DASHBOARD_REFRESH_SQL,
    "nightly_update": t.NIGHTLY_UPDATE_SQL,
    "erase_users": t.ERASE_USERS_SQL,
    "retention_run": t.RETENTION_RUN_SQL,
}
