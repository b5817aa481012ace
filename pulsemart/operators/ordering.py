"""Row numbers, ranks and running totals without moving a whole table or group to one partition.

Rows are range-partitioned into *slices* using sampled split points. A window function runs within
each slice, and offsets from earlier slices are then applied using one summary row per slice.
The split points are literals in the query plan, so a row's slice depends only on its own values
and task retries are deterministic. Sampling affects only the balance, never the result.

Sort order is ascending, with nulls first and NaN last. The input is read several times, so it must
be deterministic, and should be a stored or materialized table.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from pulsemart.functions.values import constant_array, pushdown_barrier
from pulsemart.operators.joins import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Bounds the sample size, the number of split points in a plan and the broadcast slice summary.
MAX_SLICES = 2**15

# Use one slice per shuffle partition, unless the slice size would fall outside these limits.
_MIN_ROWS_PER_SLICE = 20_000
_MAX_ROWS_PER_SLICE = 2_000_000

_SAMPLES_PER_SLICE = 16
_MIN_SAMPLE_SIZE = 4096

# Types whose values convert losslessly to query plan literals.
_ORDERABLE_TYPES = ("boolean", "int", "bigint", "double", "string", "date")

_SORT_KEY_COLUMN = "_sort_key"


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its total row count."""

    rows: DataFrame
    total: int


class _RunningAggregate(NamedTuple):
    """A running aggregate within a slice, and the functions that merge in earlier slices."""

    in_slice: Column
    value: Column
    merge: Callable[[Column | str], Column]
    complete: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RangeSlices:
    """Rows with a slice id in ``SLICE_COLUMN``. ``splits[i]`` is the first key after slice i."""

    rows: DataFrame
    splits: Sequence[Mapping[str, Any]]
    key_type: StructType
    total: int

    def dealt_out(self) -> DataFrame:
        """Assign slices to partitions round-robin, since hash partitioning would cause collisions."""
        max_partitions = 2 * (self.total // _MIN_ROWS_PER_SLICE + 1)
        return self.rows.repartitionById(
            min(len(self.splits) + 1, max_partitions), SLICE_COLUMN
        )

    def count_rows(self, *conditions: Column) -> list[list[int]]:
        """Return the number of matching rows per slice for each condition."""
        count_rows = (
            self.rows.groupBy(SLICE_COLUMN).agg(*map(F.count_if, conditions)).collect()
        )
        counts = [[0] * (len(self.splits) + 1) for _ in conditions]
        for slice_id, *values in count_rows:
            for per_slice, value in zip(counts, values, strict=True):
                per_slice[slice_id] = value
        return counts

    def next_key(self, columns: Sequence[str]) -> Column:
        """Return the given columns of the next slice's first key, as a struct."""
        values = [{c: split.get(c) for c in columns} for split in self.splits]
        return F.get(
            constant_array(values, StructType([self.key_type[c] for c in columns])),
            SLICE_COLUMN,
        )


def split_into_range_slices(
    df: DataFrame, order: Sequence[str], slices: int | None = None
) -> RangeSlices:
    """Split rows into ranges of similar size. The slice count is rounded up to a power of 2."""
    dtypes = dict(df.dtypes)
    if unsupported := [
        column for column in order if dtypes[column] not in _ORDERABLE_TYPES
    ]:
        raise TypeError(f"{unsupported} must have one of the types {_ORDERABLE_TYPES}")
    row_count = df.count()
    if slices is None:
        slices = min(
            get_shuffle_partitions(df.sparkSession), row_count // _MIN_ROWS_PER_SLICE
        )
        slices = max(slices, row_count // _MAX_ROWS_PER_SLICE)
    depth = math.ceil(math.log2(min(max(slices, 2), MAX_SLICES)))
    keyed_df = df.withColumns(
        {_SORT_KEY_COLUMN: F.struct(*order), SLICE_COLUMN: F.lit(0)}
    )
    key_type = keyed_df.schema[_SORT_KEY_COLUMN].dataType.toNullable()
    splits = _sample_split_points(keyed_df, row_count, 2**depth)

    # Unrolled binary search: each iteration descends one level of the split point tree.
    for level in range(depth):
        stride = 2 ** (depth - level)
        pivots = constant_array(splits[stride // 2 - 1 :: stride], key_type)
        keyed_df = keyed_df.withColumn(
            "_pivot", F.get(pivots, SLICE_COLUMN)
        ).withColumn(
            SLICE_COLUMN,
            F.expr(f"2 * {SLICE_COLUMN} + if({_SORT_KEY_COLUMN} >= _pivot, 1, 0)"),
        )
    sliced_df = keyed_df.withColumn(
        SLICE_COLUMN, pushdown_barrier(F.col(SLICE_COLUMN))
    ).drop(_SORT_KEY_COLUMN, "_pivot")
    return RangeSlices(sliced_df, splits, key_type, row_count)


def lookup_by_slice(values: Sequence[int]) -> Column:
    """Return the element of ``values`` at the row's slice id."""
    return F.get(constant_array(values, LongType()), SLICE_COLUMN)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    start_after: int = 0,
    slices: int | None = None,
) -> NumberedRows:
    """Assign consecutive row numbers in sort order, starting at ``start_after + 1``."""
    sliced = split_into_range_slices(df, order, slices)
    (slice_sizes,) = sliced.count_rows(F.lit(True))
    offsets = list(accumulate(slice_sizes, initial=start_after))
    row_number = lookup_by_slice(offsets) + F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order)
    )
    return NumberedRows(
        sliced.dealt_out().withColumn(output_col, row_number).drop(SLICE_COLUMN),
        sliced.total,
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the highest id in use, or 0 for an empty table, so numbering can continue after it."""
    return df.selectExpr(f"coalesce(max({id_col}), 0)").first()[0]


def add_global_rank(
    df: DataFrame,
    rank_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    slices: int | None = None,
) -> NumberedRows:
    """Add a global row number ``row_no`` and a rank ``rnk`` shared by rows tied on ``rank_cols``.

    Slicing uses the full sort key, so even a very large tie is distributed across many tasks.
    """
    order = [*rank_cols, *tiebreak_cols]
    sliced = split_into_range_slices(df, order, slices)
    rank_key = F.struct(*rank_cols)
    slice_sizes, tied_with_next = sliced.count_rows(
        F.lit(True), rank_key == sliced.next_key(rank_cols)
    )
    offsets = list(accumulate(slice_sizes, initial=0))

    # The first rows of a slice may be tied with rows in an earlier slice.
    first_ranks = [1]
    for end_offset, size, tied_count in zip(
        offsets[1:], slice_sizes, tied_with_next, strict=True
    ):
        first_ranks.append(
            first_ranks[-1] if tied_count == size else end_offset - tied_count + 1
        )

    slice_window = Window.partitionBy(SLICE_COLUMN)
    local_rank = F.col("rnk")
    global_rank = F.when(local_rank == 1, lookup_by_slice(first_ranks)).otherwise(
        lookup_by_slice(offsets) + local_rank
    )
    ranked_df = (
        sliced.dealt_out()
        .withColumn("row_no", F.row_number().over(slice_window.orderBy(*order)))
        .withColumn("rnk", F.rank().over(slice_window.orderBy(*rank_cols)))
        .withColumns(
            {"row_no": lookup_by_slice(offsets) + F.col("row_no"), "rnk": global_rank}
        )
    )
    return NumberedRows(ranked_df.drop(SLICE_COLUMN), sliced.total)


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    position: str | None = None,
    sums: Mapping[str, str] | None = None,
    previous: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group, distributing large groups across slices.

    ``position`` names the output column for the 1-based row number within the group. ``sums`` maps
    output columns to the input columns to cumulatively sum, treating nulls as 0. ``previous`` names
    the output column for the previous row's value (lag) of the first ``order`` column.
    """
    sliced = split_into_range_slices(df, [*group, *order], slices)
    window = Window.partitionBy(SLICE_COLUMN, *group).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggregates = {
        name: _RunningAggregate(
            F.sum(column).over(cumulative_window), F.col(column), F.sum, _null_safe_add
        )
        for name, column in (sums or {}).items()
    }
    if position:
        aggregates[position] = _RunningAggregate(
            F.row_number().over(window), F.lit(1), F.sum, _null_safe_add
        )
    if previous:
        first_order_col = F.col(order[0])
        aggregates[previous] = _RunningAggregate(
            F.lag(first_order_col).over(window), first_order_col, F.max, F.coalesce
        )

    offsets_df = _compute_slice_offsets(sliced, group, aggregates)
    continues_group = F.struct(*group) == F.col("_group") if group else F.lit(True)
    final_cols = {
        name: agg.complete(
            F.col(name), F.when(continues_group, F.col(f"_earlier_{name}"))
        )
        for name, agg in aggregates.items()
    }
    return (
        sliced.dealt_out()
        .withColumns({name: agg.in_slice for name, agg in aggregates.items()})
        # Safe to broadcast: the offsets have one row per slice, so at most MAX_SLICES rows.
        .join(F.broadcast(offsets_df), SLICE_COLUMN, "left")
        .withColumns(final_cols)
        .select(*df.columns, *aggregates)
    )


def _compute_slice_offsets(
    sliced: RangeSlices,
    group: Sequence[str],
    aggregates: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """Return each slice's first group (``_group``) and that group's aggregates over earlier slices.

    Only a slice's last group can continue into the next slice, so only its rows are aggregated.
    """
    next_group = sliced.next_key(group) if group else F.lit(0)
    continues_group = F.struct(*group) == next_group if group else F.lit(True)
    cumulative_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    partial_aggs = [
        agg.merge(F.when(F.col("_goes_on"), agg.value)).alias(name)
        for name, agg in aggregates.items()
    ]
    offset_cols = [
        agg.merge(name).over(cumulative_window).alias(f"_earlier_{name}")
        for name, agg in aggregates.items()
    ]
    return (
        sliced.rows.withColumn("_goes_on", continues_group)
        .groupBy(SLICE_COLUMN)
        .agg(*partial_aggs)
        .withColumn("_group", next_group)
        .select((F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN), "_group", *offset_cols)
    )


def _null_safe_add(local: Column, earlier: Column) -> Column:
    return F.zeroifnull(local) + F.zeroifnull(earlier)


def _sample_split_points(
    keyed_df: DataFrame, row_count: int, slices: int
) -> list[dict[str, Any]]:
    """Return up to ``slices - 1`` distinct keys, evenly spaced in a sample, in ascending order.

    Each split point is the key of an existing row, so only the first slice can be empty.
    """
    fraction = min(max(_SAMPLES_PER_SLICE * slices, _MIN_SAMPLE_SIZE), row_count) / max(
        row_count, 1
    )
    sample_df = keyed_df.select(_SORT_KEY_COLUMN).sample(fraction, seed=0)
    split_points_sql = f"transform(sequence(1L, {slices - 1}L), i -> keys[int(i * size(keys) div {slices})])"
    json_rows = (
        sample_df.selectExpr(f"sort_array(collect_list({_SORT_KEY_COLUMN})) AS keys")
        .filter("size(keys) > 0")
        .selectExpr(f"to_json({split_points_sql})")
        .collect()
    )
    return [key for key, _ in groupby(json.loads(json_rows[0][0]))] if json_rows else []
