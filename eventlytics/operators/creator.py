"""What the creator of a course sees: traffic, enrolments and money of each course, per day and in total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.functions.time import DEFAULT_TZ, local_day

_FIGURES = ("page_views", "visitors", "new_visitors", "enrolls", "purchase_amount", "refund_amount")


def creator_dashboard(ev: DataFrame, courses: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per catalogue course and business day with events, and one with a NULL day for its whole history.

    ``visitors`` are distinct users with a page view of the course; they are new on the day of
    their first one.  In the total row every visitor is new once, so it needs no second count
    of users.  A refund counts on its own day.

    The log is reduced to one row per course, user and day before users are told apart, so
    a popular course or a heavy user is spread over many tasks.
    """
    is_type = lambda name: F.col("event_type") == name
    paid = lambda name: F.coalesce(F.sum(F.when(is_type(name), F.col("amount").cast("bigint"))), F.lit(0).cast("bigint"))
    visits = (
        ev.filter(F.col("course_id").isNotNull())
        .groupBy("course_id", "user_id", local_day("event_time", tz).alias("day"))
        .agg(F.count_if(is_type("page_view")).alias("page_views"), F.count_if(is_type("enroll")).alias("enrolls"),
             paid("purchase").alias("purchase_amount"), paid("refund").alias("refund_amount"))
    )
    viewed = F.when(F.col("page_views") > 0, F.col("day"))
    first = F.min(viewed).over(Window.partitionBy("course_id", "user_id"))
    daily = (
        visits.withColumn("_first", first)
        .groupBy("course_id", "day")
        .agg(F.sum("page_views").alias("page_views"), F.count(viewed).alias("visitors"), F.count_if(viewed == F.col("_first")).alias("new_visitors"),
             *[F.sum(c).alias(c) for c in _FIGURES[3:]])
        .join(courses.select("course_id"), "course_id", "left_semi")
    )
    whole = daily.withColumn("day", F.lit(None).cast("date")).withColumn("visitors", F.col("new_visitors"))
    idle = courses.select("course_id", F.lit(None).cast("date").alias("day"), *[F.lit(0).cast("bigint").alias(c) for c in _FIGURES])
    totals = whole.unionByName(idle).groupBy("course_id", "day").agg(*[F.sum(c).alias(c) for c in _FIGURES])
    return (
        daily.unionByName(totals).withColumn("net_amount", F.col("purchase_amount") - F.col("refund_amount"))
        .select("course_id", "day", *_FIGURES, "net_amount").orderBy("course_id", "day")
    )
