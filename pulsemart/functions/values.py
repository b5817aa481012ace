"""Expressions for classifying values and embedding small constants in a query plan."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def is_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite."""
    # NaN sorts above infinity in Spark, so one comparison excludes both.
    conditions = (
        f"{c} IS NOT NULL AND abs(double({c})) < double('Infinity')" for c in columns
    )
    return F.expr(" AND ".join(conditions))


def label_by_threshold(
    column: str, thresholds: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the first threshold above the value; ``default`` if null or unmatched."""
    labels = [
        F.when(F.col(column) < threshold, label) for threshold, label in thresholds
    ]
    return F.coalesce(*labels, F.lit(default))


def quota_bucket(position: str, total: int, cutoffs: Sequence[float]) -> Column:
    """Return the 1-based bucket of a position among ``total`` rows split by cumulative shares.

    Selects the first bucket where ``position <= total * cutoff`` in double arithmetic. Positions
    beyond the last cutoff go to an overflow bucket.
    """
    if list(cutoffs) != sorted(cutoffs):
        raise ValueError(f"cumulative shares must ascend: {cutoffs}")
    cutoffs_exceeded = [
        f"if({position} > {total * cutoff!r}D, 1, 0)" for cutoff in cutoffs
    ]
    return F.expr(" + ".join(["1L", *cutoffs_exceeded]))


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains a bigint id."""
    return F.shiftright(column, 6)


def bitmap_bit_mask(column: str) -> Column:
    """Return the bit mask for an id within its bitmap word."""
    return F.expr(f"shiftleft(1L, int({column} & 63))")


def pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator expression that blocks predicate pushdown.

    Pushing down a filter inlines every expression it references. When each step of a calculation
    references the previous one several times, the plan grows exponentially and planning hangs.
    """
    return F.explode(F.array(value))


def constant_array(values: Sequence[Any], element_type: DataType) -> Column:
    """Build an array literal from JSON-serializable values, passed to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))
