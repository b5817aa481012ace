"""Helpers for building summaries with one row per table, column or rule."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.operators.rules import sql_text


def create_label_df(
    spark: SparkSession, label_col: str, names: Iterable[str]
) -> DataFrame:
    """Return one row per name, so that a summary can include names with no matching rows."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(sql_text, names))})) AS {label_col}"
    )


def summarize_tables(
    tables: Mapping[str, DataFrame],
    label_col: str,
    agg_fn: Callable[[DataFrame], Sequence[str]],
) -> DataFrame:
    """Return one summary row per table, including empty tables.

    Each row has the table name in ``label_col``, followed by the SQL aggregates from ``agg_fn``.
    """
    summaries = [
        df.selectExpr(f"{sql_text(name)} AS {label_col}", *agg_fn(df))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def stack_aggregates(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute SQL aggregates in one pass and return one row per label, even if ``df`` is empty.

    ``aggregates`` maps each ``label_col`` value to ``{output column: aggregate expression}``.
    """

    def build_struct(name: str, columns: Mapping[str, str]) -> str:
        fields = ", ".join(
            f"{agg_expr} AS {column}" for column, agg_expr in columns.items()
        )
        return f"struct({sql_text(name)} AS {label_col}, {fields})"

    structs = ", ".join(
        build_struct(name, columns) for name, columns in aggregates.items()
    )
    return df.agg(F.expr(f"array({structs}) AS lines")).selectExpr("inline(lines)")
