"""Refunds find the same purchase as a search through all pairs, also across the time spans of the windows."""

import datetime as dt
import random

import numpy as np
import pytest

from eventlytics.operators.behavior import refund_lag_profile, refund_match

HOUR = dt.timedelta(hours=1)


def brute(rows):
    out = []
    for user, course, kind, event, at, amount in rows:
        if kind != "refund":
            continue
        found = [(t, e, a) for u, c, k, e, t, a in rows
                 if k == "purchase" and u == user and c == course and c is not None and HOUR <= at - t <= 72 * HOUR]
        _, purchase, price = max(found, default=(None, None, None))
        status = "unmatched" if purchase is None else "ok" if price == amount and price is not None else "amount_mismatch"
        out.append((event, purchase, status))
    return sorted(out)


def test_refunds_match_brute_force(spark):
    # Made-up purchases and refunds on whole hours, so lags of exactly 1 and 72 hours occur.
    rnd = random.Random(3)
    start = dt.datetime(1969, 12, 28)
    rows = [(f"u{rnd.randint(0, 3)}", rnd.choice(["c1", "c2", None]), rnd.choice(["purchase", "refund"]), f"e{i:04d}",
             start + rnd.randint(0, 700) * HOUR, rnd.choice([10, 10, 10, 20])) for i in range(600)]
    ev = spark.createDataFrame(rows, "user_id string, course_id string, event_type string, event_id string, event_time timestamp, amount int")
    got = refund_match(ev)
    assert sorted((r.refund_id, r.purchase_id, r.status) for r in got.collect()) == brute(rows)


def test_refund_delays_equal_plain_quantiles(spark):
    # Made-up delays: many within one second, ties, and categories with one and two refunds.
    rnd = random.Random(8)
    lags = {"a": [5000.0], "b": [3600.0, 7200.5], "c": [4000 + rnd.randrange(8) / 8 for _ in range(101)],
            "d": [float(rnd.randrange(3600, 259200)) for _ in range(64)] + [3600.0] * 30}
    rows = [(f"course {c}", x, "ok") for c, xs in lags.items() for x in xs] + [("course a", None, "unmatched"), ("unknown", 3700.0, "ok"), (None, 3700.0, "ok")]
    courses = spark.createDataFrame([(f"course {c}", c) for c in "abcde"], "course_id string, category string")
    got = refund_lag_profile(spark.createDataFrame(rows, "course_id string, lag_seconds double, status string"), courses).collect()
    assert {r.category: r.refunds for r in got} == {c: len(xs) for c, xs in lags.items()}
    for r in got:
        assert (r.median_seconds, r.p90_seconds) == pytest.approx(tuple(np.quantile(lags[r.category], [0.5, 0.9])))
