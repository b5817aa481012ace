"""Tests that the wide export writes monthly partitions without buffering rows for a sort."""

from datetime import date
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from pulsemart.plans import reporting
from tests.support import member, collect_sorted_rows, session, write_tables


def test_export_skips_sort_and_restores_spark_conf(spark, awkward):
    original_write = DataFrameWriter.parquet
    plans = []
    spark.sql(
        "CREATE TABLE by_month (id BIGINT) USING parquet PARTITIONED BY (month BIGINT)"
    )

    def explain_partitioned_write() -> str:
        return spark.sql(
            "EXPLAIN INSERT INTO by_month SELECT id, id % 3 FROM range(9)"
        ).first()[0]

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(explain_partitioned_write())
        original_write(writer, path)

    original_conf = spark.conf.getAll
    try:
        with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            reporting.export_sessions_wide(spark, awkward)
        assert ["Sort [" in plan for plan in plans] == [False]
        assert "Sort [" in explain_partitioned_write()
        assert spark.conf.getAll == original_conf
    finally:
        spark.sql("DROP TABLE by_month")


def test_export_handles_null_keys_and_more_partitions_than_open_writers(
    spark, tmp_path
):
    months = [(year, month) for year in range(2022, 2026) for month in range(1, 13)] * 2
    sessions = [session(1, date_key=date(*month, 1)) for month in months]
    sessions.append(session(None, date_key=None, member_id=None))
    source = write_tables(tmp_path, dim_member=[member(1)], fact_session=sessions)
    export_df = reporting.export_sessions_wide(spark, source)
    expected = [(None, None, None), *((*month, 1) for month in sorted(months))]
    assert collect_sorted_rows(export_df, "year", "month", "gym_id") == expected
