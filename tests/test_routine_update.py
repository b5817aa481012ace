"""The routine update avoids extra fact table scans without changing results for edge-case rows."""

from datetime import date

import pytest

from pulsemart.model.subtotals import with_subtotals
from pulsemart.operators.constraints import ConstraintError
from pulsemart.plans import maintain, reporting
from pulsemart.plans.maintain.append import append_new_sessions
from pulsemart.plans.maintain.target import start_next_release
from pulsemart.sources.tables import open_tables
from tests.support import (
    assert_same_rows,
    make_feed_record,
    member,
    get_physical_plan,
    collect_sorted_rows,
    session,
    write_tables,
)


def test_corrections_and_repairs_are_applied_in_single_rewrite(
    spark, tmp_path, without_broadcasts
):
    existing_sessions = [
        session(1),
        session(2, workout_type_id=2),
        session(3),
        session(4, workout_type_id=2),
    ]
    source = write_tables(
        tmp_path / "in",
        bridge_gym_workout=[(1, 1)],
        dim_member=[member(1)],
        fact_session=[*existing_sessions, session(None), session(5, member_id=None)],
        session_feed=[
            make_feed_record(1, 2),
            make_feed_record(2, 3, workout_type_id=2),
            make_feed_record(3, 9),
        ]
        * 2
        + [make_feed_record(4)],
    )
    updated_df = maintain.feed_to_reports(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(
        updated_df, "session_id", "workout_type_id", "outcome", "repaired"
    ) == [
        (None, 1, "kept", False),
        (1, 1, "kept", False),
        (2, 1, "updated", False),
        (3, 1, "updated", True),
        (4, 1, "kept", True),
        (5, 1, "kept", False),
        (9, 1, "inserted", False),
        (10, 1, "appended", False),
    ]
    assert not open_tables(spark, tmp_path / "out").locate("fact_session").pending
    all_writes_df = spark.read.parquet(
        *map(str, (tmp_path / "out/fact_session").iterdir())
    )
    assert all_writes_df.filter("session_id = 1").count() == 1


def test_duplicate_id_is_rejected_unless_replaced_by_pending_upsert(spark, tmp_path):
    tables = open_tables(
        spark, write_tables(tmp_path, fact_session=[session(1), session(1)])
    )
    release = start_next_release(tables, None)
    with pytest.raises(ConstraintError, match="session_id:primary_key in 1 rows"):
        append_new_sessions(release, tables["session_feed"])
    release.upsert(
        "fact_session", tables["fact_session"].distinct(), ["session_id"], deferred=True
    )
    append_new_sessions(release, tables["session_feed"])
    assert collect_sorted_rows(release.tables["fact_session"], "session_id") == [(1,)]


def test_top_sessions_prefiltered_by_daily_maximums_match_full_ranking(spark, tmp_path):
    calories_by_type = {
        1: [float("nan"), 9.0, 9.0, 9.0, 8.0, 7.0, None, 1.0],
        2: [3.0],
        3: [5.0, None, None, None, 4.0],
        None: [10.0, 11.0],
    }
    sessions = [
        session(
            i,
            workout_type_id=type_id,
            calories=value,
            date_key=date(2025, 3, 1 + i % 4),
        )
        for type_id, values in calories_by_type.items()
        for i, value in enumerate(values)
    ]
    sessions.append(session(None, date_key=None, calories=9.0))
    tables = open_tables(spark, write_tables(tmp_path, fact_session=sessions))
    top_df = reporting.report_top_sessions(spark, with_subtotals(tables), k=2)
    assert not any("fact_session" in file for file in top_df.inputFiles())
    assert_same_rows(
        collect_sorted_rows(top_df),
        collect_sorted_rows(reporting.report_top_sessions(spark, tables, k=2)),
    )
