"""Results do not depend on the session time zone, daylight-saving zones included."""

import pytest

from compare import compare, data_dir, duck
from eventlytics import jobs
from eventlytics.reference_sql import REFERENCE_SQL

QUERIES = ["user_timeline", "refund_match", "error_context", "hourly_series", "daily_revenue",
           "partition_calendar", "late_arrivals", "events_in_range", "hour_of_day_profile", "kpi_new_visitors"]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Seoul"])
@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_any_session_zone(spark, name, zone):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ok, message = compare(getattr(jobs, name)(spark, folder), duck(folder), REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, message
