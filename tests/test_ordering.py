"""Range-sliced row numbers, ranks and running totals match window functions and avoid skew."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsemart.operators.conform import assign_dense_ids
from pulsemart.operators.ordering import (
    MAX_SLICES,
    SLICE_COLUMN,
    add_row_numbers,
    add_global_rank,
    add_running_totals,
    split_into_range_slices,
)
from pulsemart.operators.ranking import exact_quantiles, top_k
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

TEXTS = [None, "", "a", "A", "a ", "é", '"\\', "\x00", chr(0xFFFF), "🏋"]
NUMBERS = [None, -math.inf, -1.5, -0.0, 0.0, 0.1, 5e-324, math.inf, math.nan]

parametrize_slices = pytest.mark.parametrize("slices", [None, 8, 1024])


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame of edge-case keys, with one hot key covering a third of the rows."""
    rng = random.Random(0)
    keys = [(rng.choice(TEXTS), rng.choice(NUMBERS)) for _ in range(400)] + [
        ("a", 0.1)
    ] * 200
    rng.shuffle(keys)
    records = [(i, *key, rng.choice([None, 1, 5])) for i, key in enumerate(keys)]
    return create_df(spark, records, "id long, text string, number double, amount long")


@parametrize_slices
def test_row_numbers_match_window_function(rows, slices):
    order_by = ["text", "number", "id"]
    numbered_df, row_count = add_row_numbers(
        rows, order_by, "n", start_after=2**40, slices=slices
    )
    expected_df = rows.select(
        "id", F.row_number().over(Window.orderBy(order_by)) + 2**40
    )
    assert row_count == 600
    assert collect_sorted_rows(numbered_df, "id", "n") == collect_sorted_rows(
        expected_df
    )


@parametrize_slices
def test_global_rank_handles_ties_spanning_slices(rows, slices):
    ranked_df, _ = add_global_rank(rows, ["text", "number"], ["id"], slices)
    expected_df = rows.select(
        "id",
        F.row_number().over(Window.orderBy("text", "number", "id")),
        F.rank().over(Window.orderBy("text", "number")),
    )
    assert collect_sorted_rows(ranked_df, "id", "row_no", "rnk") == collect_sorted_rows(
        expected_df
    )


@parametrize_slices
@pytest.mark.parametrize("group", [[], ["text"]])
def test_running_totals_handle_groups_spanning_slices(rows, group, slices):
    order_by = ["number", "id"]
    result_df = add_running_totals(
        rows,
        group,
        order_by,
        position="n",
        sums={"sum": "amount"},
        previous="prior",
        slices=slices,
    )
    window = Window.partitionBy(*group).orderBy(order_by)
    running_total = F.coalesce(F.sum("amount").over(window), F.lit(0))
    expected_df = rows.select(
        "id", F.row_number().over(window), running_total, F.lag("number").over(window)
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "n", "sum", "prior"),
        collect_sorted_rows(expected_df),
    )


def test_plan_size_is_bounded_at_max_slices(spark):
    df = spark.range(100_000).withColumn("key", F.col("id") % 3)
    result_df = add_running_totals(df, ["key"], ["id"], position="n", slices=MAX_SLICES)
    assert len(get_physical_plan(result_df)) < 100 * MAX_SLICES
    assert result_df.filter("n <> id div 3 + 1").count() == 0


def test_filter_on_slice_column_does_not_inline_boundary_search(spark):
    first_slice_df = split_into_range_slices(
        spark.range(5000), ["id"], 1024
    ).rows.filter(F.col(SLICE_COLUMN) == 0)
    assert get_physical_plan(first_slice_df).count(">=") < 30
    assert 0 < first_slice_df.count() < 20


def test_hot_key_is_spread_evenly_across_slices(spark):
    skewed_df = spark.range(200_000).withColumn("key", F.expr("if(id % 3 = 0, 7, id)"))
    slice_sizes_df = (
        split_into_range_slices(skewed_df, ["key", "id"], 64)
        .rows.groupBy(SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2.5 * 200_000 / 64


def test_dense_ids_treat_nulls_and_nans_as_values(rows):
    columns = ["text", "number"]
    expected_df = rows.select(
        "id",
        F.dense_rank().over(Window.orderBy(columns)),
        F.count("*").over(Window.partitionBy(columns)),
    )
    assert collect_sorted_rows(
        assign_dense_ids(rows, columns, "key", "n"), "id", "key", "n"
    ) == collect_sorted_rows(expected_df)


@given(st.lists(st.integers(0, 6), min_size=1, max_size=40), st.integers(1, 5))
def test_top_k_keeps_ties(spark, values, k):
    df = create_df(
        spark, [(i, 0, x) for i, x in enumerate(values)], "id long, g long, x long"
    )
    ranks = [
        (i, 1 + sum(other > value for other in values))
        for i, value in enumerate(values)
    ]
    top_df = top_k(df, ["g"], "x", k, catalog=spark.range(1))
    assert collect_sorted_rows(top_df, "id", "rnk") == [
        (i, rank) for i, rank in ranks if rank <= k
    ]


def test_exact_quantiles_for_small_group_sizes(spark):
    rng = random.Random(0)
    groups = {n: sorted(rng.randrange(9) for _ in range(n)) for n in range(1, 14)}
    records = [(n, x) for n, xs in groups.items() for x in [*xs, None]]
    df = create_df(spark, records, "g long, x long")
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    assert collect_sorted_rows(exact_quantiles(df, ["g"], "x", quantiles)) == [
        (n, *(xs[math.ceil(n * q) - 1] for q in quantiles.values()))
        for n, xs in groups.items()
    ]
