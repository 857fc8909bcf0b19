"""The course catalogue: insert-if-absent merge of incoming course rows, and the history that the merge leaves out.

Stored rows always win.  Ids are compared exactly as given (case, padding and
Unicode form count), and values are never trimmed or normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.operators.validate import valid_course_updates
from eventlytics.schema import COURSE_COLUMNS

_COMPARED = ("title", "category", "price", "discount_price", "is_free")


def new_courses(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Valid incoming rows whose id is not stored, one per id: the earliest received.

    ``min`` over a struct led by ``received_at`` picks it in one aggregate.
    """
    rest = [c for c in COURSE_COLUMNS if c != "course_id"]
    firsts = (
        valid_course_updates(updates)
        .groupBy("course_id")
        .agg(F.min(F.struct("received_at", *rest)).alias("r"))
        .select("course_id", *[F.col(f"r.{c}").alias(c) for c in rest])
    )
    return firsts.join(stored.select("course_id"), "course_id", "left_anti")


def upsert_courses(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue after the merge: every stored row unchanged, plus new ids."""
    return stored.select(*COURSE_COLUMNS).unionByName(new_courses(stored, updates))


def ignored_course_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Valid incoming rows for stored ids whose values differ, which the merge ignores."""
    s = stored.select("course_id", *[F.col(c).alias(f"s_{c}") for c in _COMPARED])
    joined = valid_course_updates(updates).join(s, "course_id")
    changed = F.concat_ws(
        ",", *[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in _COMPARED]
    )
    return (
        joined.select(
            "course_id", "received_at", changed.alias("changed"),
            F.col("s_price").alias("stored_price"), F.col("price").alias("new_price"),
        )
        .filter(F.col("changed") != "")
    )


def course_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every course's values, with the time each was valid.

    The stored row comes first, then the valid incoming rows by arrival.  A version opens when
    any value differs from the row before, so repeats add none and a return to old values is a
    new one.  Incoming rows that arrived at the same time with different values contradict each
    other, and none of them counts.  The stored row has no ``valid_from``, the last version no ``valid_to``.
    """
    values = F.struct(*_COMPARED)
    arrived = (
        valid_course_updates(updates).groupBy("course_id", "received_at")
        .agg(F.min(values).alias("row"), F.max(values).alias("_other"))
        .filter(F.col("row").eqNullSafe(F.col("_other"))).drop("_other")
    )
    known = stored.select("course_id", F.lit(None).cast("timestamp").alias("received_at"), values.alias("row"))
    in_order = Window.partitionBy("course_id").orderBy(F.asc_nulls_first("received_at"))
    versions = (
        known.unionByName(arrived).withColumn("_last", F.lag("row").over(in_order))
        .filter(~F.col("row").eqNullSafe(F.col("_last")))
    )
    return versions.select(
        "course_id", F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"), *[F.col(f"row.{c}").alias(c) for c in _COMPARED])
