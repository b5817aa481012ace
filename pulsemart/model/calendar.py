"""The calendar dimension. It initially covers one year and can be extended."""

from collections import ChainMap
from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    day_of_month,
    count_days,
    format_display_date,
    month_of,
    weekday_of,
    year_of,
)
from pulsemart.sources.tables import Tables

YEAR = 2025
FIRST_DAY = date(YEAR, 1, 1)
LAST_DAY = date(YEAR, 12, 31)


def in_date_range(start: date = FIRST_DAY, end: date = LAST_DAY) -> Column:
    """Return a predicate for ``date_key`` in an inclusive range, by default the initial year.

    Unlike a join with the calendar, this predicate is pushed down to the Parquet scan.
    """
    return F.expr(f"date_key >= DATE '{start}' AND date_key <= DATE '{end}'")


def in_year(year: int) -> Column:
    """Return a predicate for ``date_key`` in the given year."""
    return in_date_range(date(year, 1, 1), date(year, 12, 31))


def calendar_periods(tables: Mapping[str, DataFrame]) -> list[tuple[date, date]]:
    """Return the calendar's contiguous date ranges, or the initial year if no calendar is stored.

    Validation rules limit the calendar to two centuries, which bounds the collect to the driver.
    """
    if "dim_calendar" not in tables:
        return [(FIRST_DAY, LAST_DAY)]
    days = sorted(
        {day for (day,) in tables["dim_calendar"].select("date_key").dropna().collect()}
    )
    runs = groupby(
        enumerate(days), lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0]
    )
    return [(run[0][1], run[-1][1]) for run in (list(run) for _, run in runs)]


def on_calendar(tables: Mapping[str, DataFrame]) -> Column:
    """Return a predicate that is true when ``date_key`` is in the calendar dimension."""
    predicates = (in_date_range(*period) for period in calendar_periods(tables))
    return reduce(or_, predicates, F.lit(False))


def explode_calendar_days(tables: Mapping[str, DataFrame]) -> Column:
    """Return a generator column that explodes each row into one row per calendar day."""
    date_arrays = [
        F.sequence(F.lit(start), F.lit(end)) for start, end in calendar_periods(tables)
    ]
    return F.explode(F.concat(F.array().cast("array<date>"), *date_arrays))


def build_calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the calendar dimension with one row per day from ``start`` to ``end`` inclusive."""
    offsets = spark.range(0, count_days(start, end), numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{start}', int(id)) AS date_key"
    ).withColumns(
        {
            "date_display": format_display_date("date_key"),
            "day": day_of_month("date_key"),
            "month": month_of("date_key"),
            "year": year_of("date_key"),
            "weekday": weekday_of("date_key"),
        }
    )


def with_calendar(tables: Tables) -> Mapping[str, DataFrame]:
    """Return the tables, adding a generated ``dim_calendar`` if none is stored."""
    if "dim_calendar" in tables:
        return tables
    return ChainMap({"dim_calendar": build_calendar(tables.spark)}, tables)
