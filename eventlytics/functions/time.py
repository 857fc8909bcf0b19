"""Time keys of the business: the KST day, the KST hour and epoch-aligned hours.

All of them are computed from the instant alone, so results do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform's business day is the calendar date in Korea time.
DEFAULT_TZ = "Asia/Seoul"

_HOUR_MICROS = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time of an instant in ``tz`` (a zoneless timestamp)."""
    return F.convert_timezone(None, F.lit(tz), _col(ts))


def local_day(ts: Column | str = "event_time", tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in ``tz``: the business day.

    Counted in days since the Unix epoch from the shifted instant, which costs little per row
    and, unlike a cast to a date, does not look at the session's zone.
    """
    seconds = F.unix_seconds(F.from_utc_timestamp(_col(ts), tz))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def local_hour(ts: Column | str = "event_time", tz: str = DEFAULT_TZ) -> Column:
    """Hour of the day, 0-23, of an instant in ``tz``."""
    return F.hour(local_time(ts, tz))


def hour_start(ts: Column | str = "event_time") -> Column:
    """The instant floored to a whole hour since the Unix epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_MICROS)))


def day_start(day: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """00:00 of a business day in ``tz``, as an instant."""
    d = _col(day)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
    )


def partition_name(day: Column | str) -> Column:
    """Name of a day partition: ``events_`` followed by the day as yyyyMMdd."""
    return F.concat(F.lit("events_"), F.date_format(_col(day), "yyyyMMdd"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def signed_amount(type_col: str = "event_type", amount_col: str = "amount") -> Column:
    """A purchase's amount, a refund's amount negated, NULL otherwise."""
    t, a = F.col(type_col), F.col(amount_col)
    return F.when(t == "purchase", a.cast("bigint")).when(t == "refund", -a.cast("bigint"))


def status_colour(rate: Column) -> Column:
    """Alert colour of a rounded error rate: red from 5, yellow from 2, else green."""
    return (
        F.when(rate >= 5, F.lit("red"))
        .when(rate >= 2, F.lit("yellow"))
        .when(rate.isNotNull(), F.lit("green"))
    )


def day_bounds(start: dt.datetime, end: dt.datetime, tz: str = DEFAULT_TZ) -> tuple[dt.date, dt.date]:
    """Business days that an instant range ``[start, end]`` can touch.

    Computed in Python from aware datetimes, so the resulting partition filter
    is a pair of date literals that no session time zone can shift.
    """
    zone = ZoneInfo(tz)
    return _aware(start).astimezone(zone).date(), _aware(end).astimezone(zone).date()


def _aware(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo is not None else t.replace(tzinfo=dt.timezone.utc)
