"""Calendar column expressions; none depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_day(date: Column) -> Column:
    """Days since 1970-01-01 of a DATE, the order key of every day window."""
    return F.unix_date(date)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Day of month, weekday (Sunday 1 to Saturday 7), day of year, month,
    ISO-8601 week and calendar year of a DATE."""
    return {
        "day": F.dayofmonth(date),
        "dayofweek": F.dayofweek(date),
        "dayofyear": F.dayofyear(date),
        "month": F.month(date),
        "week": F.weekofyear(date),
        "year": F.year(date),
    }


def cycle_day(day_number: Column, period: int) -> Column:
    """Position in a ``period``-day cycle anchored at 1970-01-01, never negative."""
    return F.pmod(day_number, F.lit(period)).cast("int")


def month_start(year: Column, month: Column) -> Column:
    """First day of the month, NULL when the month lies outside 1 to 12."""
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def days_since_start(date: Column, year: Column, month: Column) -> Column:
    """Signed days from the first of ``month``/``year`` to ``date``."""
    return F.datediff(date, month_start(year, month))


def is_saturday(date: Column) -> Column:
    return F.dayofweek(date) == 7


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime`` or ISO text, free of
    any time-zone conversion."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
