"""Calendar expressions: month keys, month distances, ages and day names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(as_of: date | str | None) -> Column:
    """The analysis date as a literal; today's date when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def utc_date(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def month_key(d: Column | str) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_index(d: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``, for exact month arithmetic."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c)


def months_between_calendar(later: Column | str, earlier: Column | str) -> Column:
    """Calendar month boundaries crossed from ``earlier`` to ``later`` (31 Jan to 1 Feb is 1)."""
    return (month_index(later) - month_index(earlier)).cast("int")


def window_start(as_of: date | str | None, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months (clamped to the month's end)."""
    return F.add_months(as_of_date(as_of), -months)


def as_of_date(as_of: date | str | None) -> Column:
    return as_date_literal(as_of)


def age_years(birth: Column | str, as_of: date | str | None) -> Column:
    """Whole years completed at ``as_of``; a 29 February birthday counts on 1 March."""
    return F.timestamp_diff("YEAR", _col(birth), as_of_date(as_of)).cast("int")


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")
