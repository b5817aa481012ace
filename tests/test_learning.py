"""Tests that models beat a naive baseline on held-out rows, without leaking them into training."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pulsemart.model.schema import SCHEMAS
from pulsemart.plans import learning
from tests.support import (
    assert_same_rows,
    member,
    run_query,
    make_raw_record,
    collect_sorted_rows,
    session,
    write_tables,
)


@pytest.fixture(params=["small", "medium", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def join_ground_truth(result_df, source_dir: str, truth_sql: str) -> pd.DataFrame:
    """Join a result to the ground truth, asserting that both cover exactly the same rows."""
    result_pdf = result_df.toArrow().to_pandas(date_as_object=False)
    truth_pdf = run_query(source_dir, truth_sql).df()
    joined_pdf = result_pdf.merge(truth_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(result_pdf) == len(truth_pdf)
    return joined_pdf


def copy_source_with_changes(
    source_dir: str, target_dir, table_name: str, get_overrides
) -> str:
    """Copy a source, updating each row of one table with the values from ``get_overrides(row)``."""
    table_names = SCHEMAS.keys() - {"dim_calendar"}
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    tables[table_name] = [row | get_overrides(row) for row in tables[table_name]]
    return write_tables(target_dir, **tables)


def assert_beats_majority_baseline(
    pdf: pd.DataFrame, label_col: str, prediction_col: str
):
    train = pdf[pdf.row_role == "train"]
    test = pdf[pdf.row_role == "test"]
    assert set(pdf[prediction_col]) <= set(train[label_col])
    baseline_errors = (test[label_col] != train[label_col].mode()[0]).sum()
    assert (test[label_col] != test[prediction_col]).sum() <= 0.6 * baseline_errors


def test_five_imbalanced_workout_mixes_yield_five_segments(spark, tmp_path):
    member_workouts = [(i, 1) for i in range(500)] + [
        (500, 2),
        (501, 3),
        (502, 4),
        (503, 4),
        (503, 3),
    ]
    source_dir = write_tables(
        tmp_path,
        dim_member=[member(i) for i in range(504)],
        fact_session=[
            session(i, member_id=m, workout_type_id=t)
            for i, (m, t) in enumerate(member_workouts)
        ],
    )
    segments = learning.segment_members(spark, source_dir).collect()
    assert {row.segment for row in segments} == {1, 2, 3, 4, 5}


def test_injected_anomalies_are_flagged_and_attributed(spark, small, tmp_path):
    def inject_anomaly(row: dict) -> dict:
        # Synthetic errors: a misplaced decimal point and a stuck heart-rate sensor.
        errors = {0: {"calories": row["calories"] * 10}, 1: {"resting_bpm": 120}}
        return errors.get(row["session_id"] % 400, {})

    source_dir = copy_source_with_changes(
        small, tmp_path, "fact_session", inject_anomaly
    )
    scores_df = learning.score_session_anomalies(spark, source_dir)
    pdf = join_ground_truth(
        scores_df,
        source_dir,
        "SELECT session_id, session_id % 400 AS kind FROM fact_session",
    )
    injected_pdf = pdf[pdf.kind < 2]
    clean_pdf = pdf[pdf.kind >= 2]
    is_correct_measure = injected_pdf.main_measure == injected_pdf.kind.map(
        {0: "calories", 1: "resting_bpm"}
    )
    assert (injected_pdf.needs_review & is_correct_measure).mean() >= 0.8
    assert clean_pdf.needs_review.mean() < 0.03
    assert 0.6 < clean_pdf.anomaly_score.median() < 1.1


def test_anomaly_is_attributed_to_the_corrupted_measure(spark, medium, tmp_path):
    # Synthetic errors, one per measure.
    corruptions = {
        "max_bpm": lambda value: 250,
        "avg_bpm": lambda value: max(value - 70, 40),
        "resting_bpm": lambda value: 120,
        "duration_hours": lambda value: value / 10,
        "calories": lambda value: value * 10,
        "water_liters": lambda value: 10.0,
        "days_per_week": lambda value: 0 if value > 3 else 7,
    }
    measure_by_index = dict(enumerate(corruptions))

    def inject_anomaly(row: dict) -> dict:
        measure = measure_by_index.get(row["session_id"] % 500)
        return {measure: corruptions[measure](row[measure])} if measure else {}

    source_dir = copy_source_with_changes(
        medium, tmp_path, "fact_session", inject_anomaly
    )
    scores_df = learning.score_session_anomalies(spark, source_dir)
    pdf = join_ground_truth(
        scores_df,
        source_dir,
        "SELECT session_id, session_id % 500 AS kind FROM fact_session",
    )
    accuracy_by_measure = {
        name: (pdf.main_measure[pdf.kind == i] == name).mean()
        for i, name in measure_by_index.items()
    }
    assert min(accuracy_by_measure.values()) >= 0.8, accuracy_by_measure


@pytest.mark.parametrize(
    "job", [learning.predict_member_lapse, learning.segment_members]
)
def test_fit_raises_when_not_converged(spark, small, job):
    with pytest.raises(RuntimeError, match="not converged"):
        job(spark, small, max_rounds=2)


def test_anomalies_are_relative_to_member_baseline(spark, tmp_path):
    sessions = [
        session(i, member_id=i % 20, resting_bpm=45 + 2 * (i % 20) + i % 3)
        for i in range(600)
    ]
    sessions += [session(600 + i, member_id=i, resting_bpm=84) for i in (0, 19)]
    source_dir = write_tables(
        tmp_path, dim_member=map(member, range(20)), fact_session=sessions
    )
    flagged_df = learning.score_session_anomalies(spark, source_dir).where(
        "needs_review"
    )
    assert collect_sorted_rows(flagged_df, "session_id", "main_measure") == [
        (600, "resting_bpm")
    ]


def reassign_member_from_month(month: int):
    return lambda row: (
        {"member_id": 1} if row["date_key"] >= date(2025, month, 1) else {}
    )


def change_every_fifth_row(**changes):
    return lambda row: changes if row["row_id"] % 5 == 0 else {}


def reversed_test_levels(row: dict) -> dict:
    return (
        {"experience_id": 4 - row["experience_id"]} if row["member_id"] % 5 == 0 else {}
    )


@pytest.mark.parametrize(
    ("name", "table", "change", "outcomes"),
    [
        (
            "predict_member_lapse",
            "fact_session",
            reassign_member_from_month(10),
            ["lapsed"],
        ),
        ("recommend_workout_types", "fact_session", reassign_member_from_month(7), []),
        (
            "forecast_gym_sessions",
            "fact_session",
            reassign_member_from_month(12),
            ["actual_sessions"],
        ),
        (
            "impute_missing_calories",
            "raw_sessions",
            change_every_fifth_row(calories=1.0),
            ["row_role"],
        ),
        (
            "infer_workout_type",
            "raw_sessions",
            change_every_fifth_row(workout_type="?"),
            ["row_role"],
        ),
        (
            "predict_experience_level",
            "fact_session",
            reversed_test_levels,
            ["experience_id"],
        ),
    ],
)
def test_held_out_rows_do_not_affect_predictions(
    spark, small, tmp_path, name, table, change, outcomes
):
    job = getattr(learning, name)
    modified_dir = copy_source_with_changes(small, tmp_path, table, change)
    assert_same_rows(
        *(
            collect_sorted_rows(job(spark, source_dir).drop(*outcomes))
            for source_dir in (small, modified_dir)
        )
    )


@pytest.mark.parametrize(
    "name", sorted(set(learning.__all__) - {"fit_calorie_baseline"})
)
def test_predictions_handle_edge_case_minimal_and_empty_inputs(
    spark, awkward, empty, tmp_path, name
):
    minimal_dir = write_tables(
        tmp_path,
        dim_member=[member(1)],
        fact_session=[session(1)],
        raw_sessions=[make_raw_record(1)],
    )
    job = getattr(learning, name)
    for source_dir in (awkward, minimal_dir):
        rows = collect_sorted_rows(job(spark, source_dir).drop("workout_type"))
        values = [value for row in rows for value in row]
        assert rows and None not in values
        assert all(math.isfinite(value) for value in values if isinstance(value, float))
    assert job(spark, empty).count() == (310 if name == "forecast_gym_sessions" else 0)
