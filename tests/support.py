"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemart.model.schema import SCHEMAS
from pulsemart.model.seeds import build_seed_rows
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Tables

PROFILE = {
    "gender": "Female",
    "age": 30,
    "height_m": 1.7,
    "weight_kg": 70.0,
    "fat_pct": 20.0,
    "bmi": 24.22,
}
MEASURES = {
    "max_bpm": 190,
    "avg_bpm": 130,
    "resting_bpm": 60,
    "duration_hours": 1.0,
    "calories": 500.0,
    "water_liters": 2.0,
    "days_per_week": 3,
}

_DUCKDB_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def member(member_id: int, **changes) -> dict:
    """Build a valid ``dim_member`` row."""
    return {"member_id": member_id, "gym_id": 1, **PROFILE, **changes}


def session(session_id: int | None, **changes) -> dict:
    """Build a valid ``fact_session`` row for member 1."""
    foreign_keys = {
        "member_id": 1,
        "workout_type_id": 1,
        "experience_id": 1,
        "bmi_category_id": 2,
    }
    return {
        "session_id": session_id,
        "date_key": date(2025, 3, 10),
        **foreign_keys,
        **MEASURES,
        **changes,
    }


def make_raw_record(row_id: int, **changes) -> dict:
    """Build a valid ``raw_sessions`` row."""
    categories = {"workout_type": "Cardio", "experience_id": 1}
    return {"row_id": row_id, **categories, **PROFILE, **MEASURES, **changes}


def make_feed_record(feed_id: int, session_id: int | None = None, **changes) -> dict:
    """Build a valid ``session_feed`` row."""
    metadata = {"feed_id": feed_id, "batch_id": 1, "sent_at": datetime(2025, 3, 11, 8)}
    return metadata | session(session_id) | changes


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(source_dir: Path, **tables: Iterable[dict | tuple] | None) -> str:
    """Write all source tables. Catalogs default to their seed rows, and other tables to empty.

    A table passed as None is created as an empty directory, so files can be added later.
    """
    rows_by_table = build_seed_rows() | tables
    for name in SCHEMAS.keys() - {"dim_calendar"}:
        rows = rows_by_table.get(name, [])
        if rows is None:
            (source_dir / f"{name}.parquet").mkdir(parents=True)
        else:
            write_table(source_dir / f"{name}.parquet", name, rows)
    return str(source_dir)


def run_query(source_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the tables in ``source_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - {"dim_calendar"}:
        # Parquet statistics exclude NaN, so load the tables to avoid predicate pushdown.
        connection.from_arrow(pq.read_table(f"{source_dir}/{name}.parquet")).create(
            name
        )
    return connection.execute(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that rows match, tolerating only floating-point error from summation order."""
    actual, expected = (
        [*rows] if ordered else _sort_rows(rows) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str, ordered=False) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected = run_query(source_dir, sql)
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes
    assert_same_rows(map(tuple, df.collect()), expected.fetchall(), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_at_publish(
    num_successes: int, published: bool = False
) -> AbstractContextManager:
    """Patch ``Release.publish`` to raise ``Stopped`` after ``num_successes`` successful calls.

    The failing call raises before publishing, or just after it if ``published`` is True.
    """
    original_publish = Release.publish
    call_counter = count()

    def publish_or_fail(release: Release) -> Tables:
        if next(call_counter) < num_successes:
            return original_publish(release)
        if published:
            original_publish(release)
        raise Stopped

    return patch.object(Release, "publish", publish_or_fail)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    return sorted(rows, key=lambda row: [*map(sort_key, row)])
