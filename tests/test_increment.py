"""Tests that an incremental load builds its result from stored output without a full rescan."""

from pulsemart.plans import load
from tests.support import (
    get_physical_plan,
    make_raw_record,
    collect_sorted_rows,
    write_tables,
)


def test_first_incremental_load_reads_each_stored_record_once(spark, tmp_path):
    records = [
        make_raw_record(1),
        make_raw_record(2),
        make_raw_record(3, gender=None),
        make_raw_record(None),
    ]
    source = write_tables(tmp_path / "in", raw_sessions=records * 2)
    target = str(tmp_path / "out")
    result_df = load.load_extract_increment(spark, source, target)
    expected = [(None, "date", None), (1, None, 1), (2, None, 2), (3, "profile", None)]
    assert collect_sorted_rows(result_df, "row_id", "reason", "session_id") == expected
    assert "Join" not in get_physical_plan(result_df)
    assert spark.read.parquet(*result_df.inputFiles()).count() == len(records)

    next_source = write_tables(
        tmp_path / "next", raw_sessions=[*records[1:], make_raw_record(2, calories=9.0)]
    )
    result_df = load.load_extract_increment(spark, next_source, target)
    expected = [(None, "date", None), (2, None, 2), (2, None, 3), (3, "profile", None)]
    assert collect_sorted_rows(result_df, "row_id", "reason", "session_id") == expected
