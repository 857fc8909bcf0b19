"""Forecast of who will buy next, learned from earlier weeks of the same log.

The past is replayed: at several earlier moments each user is described by what was known then, and
whether they bought in the days after is known by now.  A logistic regression fitted on these
examples scores the users as they are described today.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTED = ("page_view", "enroll", "purchase", "refund", "error")
EXAMPLES = 1_000_000


def user_features(ev: DataFrame, at: dt.datetime, days: int = 7) -> DataFrame:
    """(user_id, features) of every user with a row that happened and arrived before ``at``.

    Features are counts of each event type and of courses looked at, for the last ``days`` days and for
    all time, on a logarithmic scale, and the days since the last row.
    """
    known = ev.filter((F.col("event_time") < F.lit(at)) & (F.col("ingested_at") < F.lit(at)))
    recent = F.col("event_time") >= F.lit(at - dt.timedelta(days=days))
    counts = [F.count_if(F.col("event_type") == t) for t in COUNTED]
    counts += [F.count_if((F.col("event_type") == t) & recent) for t in COUNTED]
    counts += [F.count_if((F.col("event_type") == "page_view") & F.col("course_id").isNotNull() & recent)]
    idle = (F.lit(at).cast("timestamp").cast("double") - F.max("event_time").cast("double")) / 86_400
    values = [F.log1p(c.cast("double")) for c in counts] + [F.log1p(idle)]
    return known.groupBy("user_id").agg(F.array(*values).alias("features"))


def buyers(ev: DataFrame, start: dt.datetime, days: int = 7) -> DataFrame:
    """The users with a purchase in the ``days`` days from ``start``, once each."""
    end = start + dt.timedelta(days=days)
    inside = (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    return ev.filter((F.col("event_type") == "purchase") & inside).select("user_id").distinct()


def _labelled(ev: DataFrame, seen: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    bought = buyers(seen, at, days).withColumn("bought", F.lit(True))
    return user_features(ev, at, days).join(bought, "user_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def buyer_forecast(ev: DataFrame, at: dt.datetime, days: int = 7, weeks: int = 2, examples: int = EXAMPLES) -> DataFrame:
    """(user_id, score, bought) for every user known before ``at``.

    ``score`` is the chance of a purchase within the ``days`` days from ``at``.  It rests only on rows that both
    happened and arrived before ``at``: examples come from ``weeks`` earlier moments, ``days`` apart, of which
    at most about ``examples`` users are used for fitting, picked by hash.  ``bought`` tells whether the
    purchase came, for checking the scores later.  If all examples end alike, every score is their smoothed share.
    """
    known = ev.filter((F.col("event_time") < F.lit(at)) & (F.col("ingested_at") < F.lit(at)))
    weekly = [_labelled(ev, known, at - dt.timedelta(days=week * days), days).withColumn("week", F.lit(week)) for week in range(1, weeks + 1)]
    past = reduce(DataFrame.unionByName, weekly)
    count, hits, lately = past.agg(F.count(F.lit(1)), F.count_if("bought"), F.count_if(F.col("bought") & (F.col("week") == 1))).first()
    today = _labelled(ev, ev, at, days)
    if not 0 < hits < count:
        return today.select("user_id", F.lit((hits + 1) / (count + 2)).alias("score"), "bought")
    picked = past.filter(F.pmod(F.xxhash64("user_id"), F.lit(1 << 20)) < F.lit(min(1.0, examples / count) * (1 << 20)))
    fitted = LogisticRegression(labelCol="label", featuresCol="vector", regParam=0.001).fit(
        picked.select(array_to_vector("features").alias("vector"), F.col("bought").cast("double").alias("label")))
    scored = fitted.transform(today.withColumn("vector", array_to_vector("features"))).select(
        "user_id", vector_to_array("probability")[1].alias("chance"), "bought")
    # The list of known users grows while the buyers of a week stay about as many: scale the odds to last week's number.
    expected = scored.agg(F.sum("chance")).first()[0]
    odds = F.col("chance") * F.lit(max(lately, 1) / expected if expected else 1.0)
    return scored.select("user_id", (odds / (1 - F.col("chance") + odds)).alias("score"), "bought")
