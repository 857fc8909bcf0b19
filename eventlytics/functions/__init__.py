"""Column expressions shared by the operators: time keys, exact percentages, rules."""

from eventlytics.functions.numeric import pct, ratio_or_zero
from eventlytics.functions.rules import (
    course_rule_checks,
    event_rule_checks,
    is_valid_course,
    is_valid_event,
    uuid_text,
)
from eventlytics.functions.time import (
    DEFAULT_TZ,
    day_bounds,
    hour_start,
    local_day,
    local_hour,
    partition_name,
    seconds_between,
    signed_amount,
    status_colour,
)

__all__ = [
    "DEFAULT_TZ",
    "course_rule_checks",
    "day_bounds",
    "event_rule_checks",
    "hour_start",
    "is_valid_course",
    "is_valid_event",
    "local_day",
    "local_hour",
    "partition_name",
    "pct",
    "ratio_or_zero",
    "seconds_between",
    "signed_amount",
    "status_colour",
    "uuid_text",
]
