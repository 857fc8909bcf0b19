"""Timelines equal a plain sort-and-walk, also when one user holds most rows, and use Spark's own windows."""

import datetime as dt
import random

import pytest

from eventlytics.operators.behavior import user_timeline

EVENTS = ("user_id string, event_id string, event_type string, event_time timestamp, session_id string, "
          "course_id string, amount int, error_code string, ingested_at timestamp")


def brute(rows):
    out, last = [], {}
    for user, event, kind, at, *_ in sorted(rows, key=lambda r: (r[0], r[3], r[1], r[8])):
        seq, before, then = last.get(user, (0, None, None))
        out.append((user, seq + 1, event, kind, before, None if then is None else (at - then).total_seconds()))
        last[user] = seq + 1, kind, at
    return out


@pytest.fixture(scope="module")
def made_up():
    """Invented events around 1970, some on the hour, many at one time or with one id."""
    rnd = random.Random(7)
    start = dt.datetime(1969, 12, 31, 12)
    rows = []
    for i in range(3000):
        user = "hot" if rnd.random() < 0.6 else f"u{rnd.randint(0, 40):02d}"
        at = start + dt.timedelta(minutes=rnd.choice([20, 60]) * rnd.randint(0, 90))
        rows.append((user, f"e{rnd.randint(0, 900)}", rnd.choice(["page_view", "enroll", "error"]), at, "s", None, None, None, at + dt.timedelta(seconds=i)))
    return rows


def found(timeline):
    return sorted(tuple(r) for r in timeline.select("user_id", "seq", "event_id", "event_type", "prev_type", "gap_seconds").collect())


def test_timeline_matches_brute_force(spark, made_up):
    timeline = user_timeline(spark.createDataFrame(made_up, EVENTS))
    assert found(timeline) == brute(made_up)
    assert "Python" not in (plan := timeline._jdf.queryExecution().toString()) and "InPandas" not in plan


def test_timeline_of_no_events(spark):
    assert user_timeline(spark.createDataFrame([], EVENTS)).count() == 0


def test_timeline_survives_coalesce_and_union(spark, made_up):
    timeline = user_timeline(spark.createDataFrame(made_up, EVENTS))
    assert found(timeline.coalesce(2)) == found(timeline.limit(0).union(timeline)) == brute(made_up)
