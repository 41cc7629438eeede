"""Helpers for dates and timezone-naive timestamps.

None of them use the session time zone, so results are unaffected by that setting or by
daylight saving time.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.text import as_column

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"back-office times have no zone, but {timestamp} has one")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def is_in_date_range(day: Column | str, start_date: date, end_date: date) -> Column:
    """Return whether a date is within an inclusive range. Supports ``date.min`` and ``date.max`` as bounds."""
    return as_column(day).between(
        F.expr(f"DATE '{start_date}'"), F.expr(f"DATE '{end_date}'")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact fractional seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a reverse-chronological sort key, for structs that mix sort directions."""
    return timestamp_literal(EPOCH) - as_column(timestamp)


def slot_number(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned time bucket that contains a timestamp."""
    return F.floor(
        seconds_between(timestamp_literal(EPOCH), timestamp)
        / int(bucket_size.total_seconds())
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = F.to_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per date from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(f"the first day {start_date} is after the last day {end_date}")
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def business_date(as_of: datetime) -> date:
    """Return the business date being closed at ``as_of``, which is the previous day."""
    return as_of.date() - timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> Period:
        """Create a period of whole days, ending at the last microsecond of ``end_date``."""
        return cls(
            datetime.combine(start_date, time.min), datetime.combine(end_date, time.max)
        )

    @classmethod
    def of_month(cls, day: date) -> Period:
        """Create a period for the calendar month that contains ``day``."""
        return cls.of_days(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def since(cls, start: datetime) -> Period:
        """Create an open-ended period beginning at ``start``."""
        return cls(start, datetime.max)

    def holds(self, timestamp: Column | str) -> Column:
        """Return whether a timestamp is within the period. Null input yields null."""
        return as_column(timestamp).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
