"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_month(day: str) -> Column:
    """Return the day of the month."""
    return F.dayofmonth(day).cast("bigint")


def month_of(day: str) -> Column:
    """Return the month, from 1 to 12."""
    return F.month(day).cast("bigint")


def year_of(day: str) -> Column:
    """Return the year."""
    return F.year(day).cast("bigint")


def weekday_of(day: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day) - 1).cast("bigint")


def format_display_date(day: str) -> Column:
    """Format a date as ``dd/MM/yyyy``, for example ``31/01/2025``."""
    return F.format_string(
        "%02d/%02d/%04d", F.dayofmonth(day), F.month(day), F.year(day)
    )


def count_calendar_weeks(start_col: str, end_col: str) -> Column:
    """Count the Monday-to-Sunday weeks that overlap an inclusive date range."""
    return F.floor((F.datediff(end_col, start_col) + F.weekday(start_col)) / 7) + 1


def count_days(start: date, end: date) -> int:
    """Count the days in an inclusive date range."""
    if start > end:
        raise ValueError(f"the period starts on {start}, after its end on {end}")
    return (end - start).days + 1


def explode_date_range(start: date, end: date) -> Column:
    """Return a generator expression that emits one row per day of an inclusive date range."""
    count_days(start, end)
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def cyclic_date(ordinal_col: str, start: date, end: date) -> Column:
    """Map 1-based ordinals round-robin to the days of a date range; ordinals below 1 yield null."""
    offset = ((F.col(ordinal_col) - 1) % count_days(start, end)).cast("int")
    return F.when(F.col(ordinal_col) >= 1, F.date_add(F.lit(start), offset))
