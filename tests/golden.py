"""A sixteen-row hand-written log and a three-course catalogue (made up for the tests)."""

import datetime as dt

from eventlytics.schema import COURSES, RAW_EVENTS

KST = dt.timezone(dt.timedelta(hours=9))

COURSE_ROWS = [
    ("c0001", "Spark basics", "dev", 50000, 40000, False),
    ("c0002", "Color theory", "design", 30000, None, False),
    ("c0003", "Resume clinic", "career", 0, None, True),
]

_LOG = """
01,page_view,2024-03-01 23:50:00,u1,s1,,,
02,signup,2024-03-01 23:51:00,u1,s1,,,
03,page_view,2024-03-01 23:53:00,u1,s1,c0001,,
04,enroll,2024-03-01 23:54:00,u1,s1,c0001,,
05,purchase,2024-03-01 23:58:00,u1,s1,c0001,40000,
06,error,2024-03-01 23:58:01,u1,s1,c0001,,PAYMENT_FAILED
07,page_view,2024-03-02 00:00:00,u2,s2,,,
08,page_view,2024-03-02 00:02:00,u2,s2,c0003,,
09,enroll,2024-03-02 00:03:00,u2,s2,c0003,,
10,page_view,2024-03-02 00:05:00,u2,s2,c0002,,
11,enroll,2024-03-02 00:06:00,u2,s2,c0002,,
12,purchase,2024-03-02 00:08:00,u2,s2,c0002,30000,
13,page_view,2024-03-02 20:00:00,u1,s3,,,
14,page_view,2024-03-04 09:00:00,u3,s4,,,
15,error,2024-03-04 09:00:01,u3,s4,,,500_INTERNAL
16,refund,2024-03-04 10:58:00,u1,s1,c0001,40000,
"""


def event_id(n: str) -> str:
    return f"00000000-0000-0000-0000-0000000000{n}"


def kst(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=KST)


def log_rows():
    rows = []
    for line in _LOG.strip().splitlines():
        n, etype, t, user, session, course, amount, code = line.split(",")
        when = kst(t)
        rows.append((
            event_id(n), etype, when, user, session, course or None,
            int(amount) if amount else None, code or None, when + dt.timedelta(seconds=1),
        ))
    return rows


def golden_log(spark):
    return spark.createDataFrame(log_rows(), RAW_EVENTS)


def golden_courses(spark):
    return spark.createDataFrame(COURSE_ROWS, COURSES)
