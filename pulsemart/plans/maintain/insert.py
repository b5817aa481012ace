"""Constraint-checked inserts into any warehouse table, e.g. a new gym and its workout types."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.schema import WAREHOUSE_SPECS
from pulsemart.operators.constraints import enforce_constraints
from pulsemart.operators.ordering import get_max_id, add_row_numbers
from pulsemart.operators.rules import TableSpec
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Tables
from pulsemart.sources.workspace import materialize


def insert_rows(
    spark: SparkSession, target: str, table: str, rows: DataFrame
) -> Tables:
    """Insert rows into a published table atomically; a constraint violation inserts nothing.

    Columns are matched by name and cast to the table's schema. If the surrogate key is omitted,
    ids are assigned after the current maximum.
    """
    spec = {spec.name: spec for spec in WAREHOUSE_SPECS}[table]
    if unknown_cols := set(rows.columns) - set(spec.columns):
        raise ValueError(f"{table} has no columns {sorted(unknown_cols)}")
    release = Release(spark, target)
    typed_rows = rows.select(
        *(F.col(name).cast(spec.schema[name].dataType) for name in rows.columns)
    )
    snapshot = release.tables
    inserted = release.append(
        table, _add_surrogate_key(typed_rows, spec, snapshot[table])
    ).read(spark)
    # Validate a plain union, so that a pending upsert cannot mask a new row with the same key.
    enforce_constraints(
        [spec], ChainMap({table: snapshot[table].unionByName(inserted)}, snapshot)
    )
    return release.publish()


def _add_surrogate_key(
    rows: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> DataFrame:
    key, *other_keys = spec.primary_key
    if other_keys or key in rows.columns or (key, "bigint") not in existing_df.dtypes:
        return rows
    return add_row_numbers(
        materialize(rows), rows.columns, key, get_max_id(existing_df, key)
    ).rows
