"""Calendar features of an event time, taken from its wall-clock fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: ColumnOrName) -> Column:
    """Hour 0-23."""
    return F.hour(_col(ts))


def day_of_week(ts: ColumnOrName) -> Column:
    """Weekday number: 1 is Sunday, 7 is Saturday."""
    return F.dayofweek(_col(ts))


def month_of(ts: ColumnOrName) -> Column:
    return F.month(_col(ts))


def year_of(ts: ColumnOrName) -> Column:
    return F.year(_col(ts))


def time_bucket(ts: ColumnOrName, hours: int = 3) -> Column:
    """Index of the ``hours``-wide time-of-day bucket (0-7 for three hours).

    The index pools all dates, unlike ``window()``, which keeps dates apart.
    """
    return F.floor(F.hour(_col(ts)) / F.lit(hours))


def weekend_flag(ts: ColumnOrName) -> Column:
    """1 on Saturday or Sunday, otherwise 0 (also for NULL)."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def weekday_name(ts: ColumnOrName) -> Column:
    """Full English day name, Monday ... Sunday."""
    return F.date_format(_col(ts), "EEEE")


def event_date(ts: ColumnOrName) -> Column:
    """Calendar date of the event time."""
    return F.to_date(_col(ts))


def delay_seconds(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor(
        (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000)
    )


WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
