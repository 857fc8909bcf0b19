"""Load rules for log rows and incoming course rows.

A rule is a name and a condition that is true when a row breaks it.  The
validators report every broken rule; the loaders keep rows that break none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlytics.schema import EVENT_TYPES

# A UUID: 32 hex digits of either case, optionally inside one pair of braces,
# where a single hyphen may follow any group of four digits except the last.
# \A and \z anchor the whole text, so a trailing newline or space fails.
_HEX4 = "[0-9a-fA-F]{4}"
# The usual spelling, 8-4-4-4-12, comes first: without options inside it is matched in half the time.
_USUAL = "-".join(f"[0-9a-fA-F]{{{n}}}" for n in (8, 4, 4, 4, 12))
UUID_PATTERN = rf"\A(?:{_USUAL}|{_HEX4}(?:-?{_HEX4}){{7}}|\{{{_HEX4}(?:-?{_HEX4}){{7}}\}})\z"


def uuid_text(c: Column) -> Column:
    """True when the text is a UUID in one of the accepted spellings."""
    return c.rlike(UUID_PATTERN)


def event_rule_checks() -> list[tuple[str, Column]]:
    """The log's load rules, in report order, each with its breaking condition."""
    eid, etype = F.col("event_id"), F.col("event_type")
    return [
        ("event_id_null", eid.isNull()),
        ("event_type_null", etype.isNull()),
        ("event_time_null", F.col("event_time").isNull()),
        ("user_id_null", F.col("user_id").isNull()),
        ("session_id_null", F.col("session_id").isNull()),
        ("event_type_unknown", etype.isNotNull() & ~etype.isin(*EVENT_TYPES)),
        ("event_id_format", eid.isNotNull() & ~uuid_text(eid)),
    ]


def course_rule_checks() -> list[tuple[str, Column]]:
    """The catalogue's not-null rules for an incoming course row."""
    return [
        (f"{name}_null", F.col(name).isNull())
        for name in ("course_id", "title", "category", "price", "is_free")
    ]


def _passes(checks: list[tuple[str, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [~F.coalesce(broken, F.lit(False)) for _, broken in checks])


def is_valid_event() -> Column:
    """True when a log row breaks no load rule."""
    return _passes(event_rule_checks())


def is_valid_course() -> Column:
    """True when an incoming course row breaks no not-null rule."""
    return _passes(course_rule_checks())


def broken_rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))
