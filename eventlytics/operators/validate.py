"""Row validation against the load rules, and the valid-row views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlytics.functions.rules import (
    broken_rules,
    course_rule_checks,
    event_rule_checks,
    is_valid_course,
    is_valid_event,
)
from eventlytics.functions.time import DEFAULT_TZ, local_day
from eventlytics.schema import LOG_COLUMNS


def validate_events(raw: DataFrame) -> DataFrame:
    """One row per raw log row and rule it breaks, carrying the row's own values.

    Rows that break nothing are absent; a repeated raw row gives repeated output.
    The rule array is built and exploded inside one projection, so the check is
    a single pass with no shuffle.
    """
    return (
        raw.select(
            "event_id", "event_type", "event_time", "user_id", "session_id", "ingested_at",
            F.explode(broken_rules(event_rule_checks())).alias("rule"),
        )
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """The rows that break no load rule, all columns kept."""
    return raw.filter(is_valid_event())


def invalid_events(raw: DataFrame) -> DataFrame:
    """The rows that break at least one rule, with the array of their rules."""
    rules = broken_rules(event_rule_checks())
    return raw.filter(~is_valid_event()).withColumn("rules", rules)


def with_event_date(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add ``event_date``, the business day of ``event_time``."""
    return df.withColumn("event_date", local_day("event_time", tz))


def stored_rows(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid rows in the stored layout: the eight log columns plus ``event_date``."""
    return with_event_date(valid_events(raw).select(*LOG_COLUMNS), tz)


def validate_courses(updates: DataFrame) -> DataFrame:
    """One row per incoming course row and not-null rule it breaks."""
    return updates.select(
        "course_id", "title", "received_at",
        F.explode(broken_rules(course_rule_checks())).alias("rule"),
    )


def valid_course_updates(updates: DataFrame) -> DataFrame:
    """Incoming course rows that break no rule."""
    return updates.filter(is_valid_course())
