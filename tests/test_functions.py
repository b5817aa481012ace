"""Tests for column expressions, checked against Python's exact arithmetic and date handling."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pulsemart.functions import exact
from pulsemart.functions.dates import cyclic_date, count_calendar_weeks
from pulsemart.functions.values import is_finite, label_by_threshold, quota_bucket
from pulsemart.model.calendar import build_calendar
from tests.support import create_df, collect_sorted_rows


def round_half_away_from_zero(value: Fraction, places: int = 2) -> float:
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(scaled_magnitude, value) / 10**places


@pytest.mark.parametrize("places", [2, 3, 9, 17])
def test_sums_means_and_deviations_match_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    rows = [
        (i, rng.randrange(600), round(rng.uniform(-1, 3), places)) for i in range(2000)
    ]
    values_df = create_df(spark, rows, "id long, key long, x double")
    totals_df = (
        values_df.groupBy("key", F.col("id") % 2)
        .agg(exact.exact_sum("x").alias("part"), F.count("*").alias("n"))
        .groupBy("key")
        .agg(exact.merge_sums("part").alias("total"), F.sum("n").alias("n"))
    )
    result_df = values_df.join(totals_df, "key").select(
        "id",
        exact.rounded_sum("total"),
        exact.rounded_mean("total", "n"),
        exact.rounded_deviation("x", "total", "n"),
    )

    values_by_key = {}
    for _, key, x in rows:
        values_by_key.setdefault(key, []).append(Fraction(repr(x)))
    expected = []
    for i, key, x in rows:
        total = sum(values_by_key[key])
        mean = total / len(values_by_key[key])
        expected.append(
            (
                i,
                round_half_away_from_zero(total),
                round_half_away_from_zero(mean),
                round_half_away_from_zero(Fraction(repr(x)) - mean),
            )
        )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([1.005], 1.01, 1.01),
        ([-1.005], -1.01, -1.01),
        ([1.0, 1.01], 2.01, 1.01),
        ([0.30000000000000004, 0.7099999999999999], 1.01, 0.5),
        ([1e12, 0.01], 1000000000000.01, 500000000000.01),
        ([1e15, 1.0], 1e15 + 1, 5e14 + 0.5),
        ([2.0**900, 1.0], 2.0**900, 2.0**899),
        ([None, 2.5], 2.5, 2.5),
        ([None], None, None),
        ([], None, None),
    ],
)
def test_rounding_handles_ties_and_extreme_values(spark, values, total, mean):
    totals_df = create_df(spark, [(x,) for x in values], "x double").agg(
        exact.exact_sum("x").alias("total"), F.count("x").alias("n")
    )
    result_df = totals_df.select(
        exact.rounded_sum("total"), exact.rounded_mean("total", "n")
    )
    assert collect_sorted_rows(result_df) == [(total, mean)]


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = [
        (14.999999999, 3000.0),
        (0.015, 3.0),
        (-0.015, 3.0),
        (1.0, 0.0),
        (3e20, 3.0),
    ]
    df = create_df(
        spark,
        [(i, *case) for i, case in enumerate(cases)],
        "i long, a double, b double",
    )
    sums_df = df.groupBy("i").agg(*(exact.exact_sum(name).alias(name) for name in "ab"))
    ratios = collect_sorted_rows(sums_df.select("i", exact.rounded_ratio("a", "b")))
    assert [ratio for _, ratio in ratios] == [
        0.0,
        0.01,
        -0.01,
        None,
        pytest.approx(1e20),
    ]


def test_quota_cutoffs_are_compared_as_doubles(spark):
    positions_df = create_df(spark, [(28,), (29,), (50,), (51,)], "position long")
    buckets_df = positions_df.select(
        "position", quota_bucket("position", 100, [0.29, 0.5])
    )
    assert 100 * 0.29 < 29
    assert collect_sorted_rows(buckets_df) == [(28, 1), (29, 2), (50, 2), (51, 3)]


def test_quota_cutoffs_must_be_ascending():
    with pytest.raises(ValueError, match="ascend"):
        quota_bucket("position", 10, [0.5, 0.2])


def test_label_uses_first_matching_threshold_and_default_for_null(spark):
    values_df = create_df(spark, [(None,), (119,), (120,), (150,)], "x long")
    labels_df = values_df.select(
        "x", label_by_threshold("x", [(120, "Low"), (150, "Moderate")], "High")
    )
    assert collect_sorted_rows(labels_df) == [
        (None, "High"),
        (119, "Low"),
        (120, "Moderate"),
        (150, "High"),
    ]


def test_is_finite_excludes_null_nan_and_infinity(spark):
    values_df = create_df(
        spark, [(x,) for x in (None, math.nan, math.inf, -math.inf, 1e308)], "x double"
    )
    assert collect_sorted_rows(values_df.filter(is_finite("x"))) == [(1e308,)]


def test_calendar_handles_leap_year(spark):
    days = [date(2024, 1, 1) + timedelta(i) for i in range(366)]
    assert collect_sorted_rows(build_calendar(spark, days[0], days[-1])) == [
        (day, f"{day:%d/%m/%Y}", day.day, day.month, 2024, day.isoweekday() % 7)
        for day in days
    ]


def test_calendar_rejects_start_after_end(spark):
    with pytest.raises(ValueError, match="after its end"):
        build_calendar(spark, date(2025, 1, 2), date(2025, 1, 1))


def test_cyclic_date_is_one_based_and_wraps_around(spark):
    start_date = date(2025, 1, 1)
    end_date = date(2025, 12, 31)
    ordinals_df = create_df(spark, [(-(2**63),), (0,), (1,), (365,), (366,)], "n long")
    dates_df = ordinals_df.select("n", cyclic_date("n", start_date, end_date))
    assert [day for _, day in collect_sorted_rows(dates_df)] == [
        None,
        None,
        start_date,
        end_date,
        start_date,
    ]


def test_calendar_weeks_start_on_monday(spark):
    sunday = date(2025, 1, 5)
    monday = date(2025, 1, 6)
    next_sunday = date(2025, 1, 12)
    periods = [(sunday, sunday), (sunday, monday), (monday, next_sunday)]
    periods_df = create_df(spark, periods, "a date, b date")
    assert [
        row[-1]
        for row in collect_sorted_rows(
            periods_df.select("*", count_calendar_weeks("a", "b"))
        )
    ] == [1, 2, 1]
