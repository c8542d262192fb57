"""Timestamp parsing, report windows and time buckets.

All instants are UTC.  Parsing appends an explicit ``Z`` and bucketing works
on epoch microseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 10, 1, tzinfo=timezone.utc)
DEFAULT_RANGE_HOURS = 168
# Trailing ranges of the recurring reports, in hours: 7, 30, 60 and 90 days.
DEFAULT_RANGES = (168, 720, 1440, 2160)

HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def gerrit_ts(text: Column) -> Column:
    """Parse Gerrit's 'YYYY-MM-DD HH:MM:SS.fffffffff' (UTC, no zone), keeping six fraction digits."""
    return F.concat(F.substring(text, 1, 26), F.lit("Z")).try_cast("timestamp")


def github_ts(text: Column) -> Column:
    """Parse GitHub's ISO 8601 'YYYY-MM-DDTHH:MM:SSZ'."""
    return text.try_cast("timestamp")


def micros_lit(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _to_micros(dt: datetime) -> int:
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def range_label(range_hours: float) -> str:
    """'last_<h>h' up to a day, else 'last_<d>d' with days to one decimal, halves away from zero."""
    if range_hours <= 24:
        hours = int(range_hours) if float(range_hours).is_integer() else range_hours
        return f"last_{hours}h"
    tenths = math.floor(abs(range_hours) / 24 * 10 + 0.5)
    days = tenths / 10
    text = str(int(days)) if days.is_integer() else f"{days:.1f}"
    return f"last_{text}d"


@dataclass(frozen=True)
class ReportWindow:
    """A trailing report window: everything at or after ``start`` with no upper bound."""

    as_of: datetime = DEFAULT_AS_OF
    range_hours: int = DEFAULT_RANGE_HOURS

    @property
    def start(self) -> datetime:
        as_of = self.as_of if self.as_of.tzinfo else self.as_of.replace(tzinfo=timezone.utc)
        return as_of - timedelta(hours=self.range_hours)

    @property
    def start_micros(self) -> int:
        return _to_micros(self.start)

    def start_col(self) -> Column:
        return micros_lit(self.start_micros)

    @property
    def hourly(self) -> bool:
        return self.range_hours <= 24

    @property
    def bucket_micros(self) -> int:
        return HOUR_MICROS if self.hourly else DAY_MICROS

    @property
    def label(self) -> str:
        return range_label(self.range_hours)

    def bucket(self, ts: Column) -> Column:
        """Start of the clock hour or UTC day holding ``ts``."""
        return bucket_start(ts, self.bucket_micros)


def bucket_start(ts: Column, size_micros: int | Column) -> Column:
    size = size_micros if isinstance(size_micros, Column) else F.lit(size_micros)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / size).cast("bigint") * size)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_iso_millis(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC with milliseconds and 'Z', e.g. '2026-09-25T00:00:00.000Z'.

    Built from epoch arithmetic so the text is UTC whatever the session time zone.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(DAY_MICROS)).cast("int")
    in_day = micros - day.cast("bigint") * DAY_MICROS
    millis = F.floor(in_day / F.lit(1000)).cast("bigint")

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    hh = F.floor(millis / 3_600_000)
    mm = F.floor((millis % 3_600_000) / 60_000)
    ss = F.floor((millis % 60_000) / 1000)
    ms = F.lpad((millis % 1000).cast("string"), 3, "0")
    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.lit("T"),
        two(hh),
        F.lit(":"),
        two(mm),
        F.lit(":"),
        two(ss),
        F.lit("."),
        ms,
        F.lit("Z"),
    )
