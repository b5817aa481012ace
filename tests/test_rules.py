"""Tests that audits count every type of constraint violation and failed loads write nothing."""

import math
from datetime import date

import pytest

from pulsemart.model.seeds import build_seed_rows
from pulsemart.operators.constraints import ConstraintError
from pulsemart.plans import load, quality
from pulsemart.sources.tables import open_tables
from tests.support import member, collect_sorted_rows, session, write_tables

CATALOGS = build_seed_rows()


def test_audit_counts_each_injected_violation(spark, tmp_path):
    source = write_tables(
        tmp_path,
        dim_gym=[
            *CATALOGS["dim_gym"],
            (11, "Gym 01", ""),
            (12, None, ""),
            (13, None, ""),
        ],
        bridge_gym_workout=[(1, 1), (1, 1), (1, 1), (99, 1)],
        dim_bmi_category=[(2, "Normal", 25.0, 25.0), (3, "Heavy", -1.0, math.nan)],
        dim_member=[
            member(1, age=10, fat_pct=0.0),
            member(2, age=90, fat_pct=60.0),
            member(3, age=9, height_m=2.5, weight_kg=20.0, bmi=100.0),
            member(4, gender="male"),
            member(5, gender="male"),
        ],
        fact_session=[
            session(1, duration_hours=5.0, calories=0.0),
            session(2, duration_hours=0.0, calories=None),
            session(2, calories=math.nan, experience_id=4),
            session(None, date_key=date(2026, 1, 1), member_id=None),
        ],
    )
    audit_df = quality.audit_warehouse(spark, source)
    assert {(table, rule): n for table, rule, n in audit_df.collect() if n} == {
        ("dim_gym", "gym_name:unique"): 1,
        ("dim_gym", "gym_name:null"): 2,
        ("bridge_gym_workout", "gym_id+workout_type_id:primary_key"): 2,
        ("bridge_gym_workout", "gym_id:reference"): 1,
        ("dim_bmi_category", "bmi_category:value"): 1,
        ("dim_bmi_category", "bmi_min:range"): 1,
        ("dim_bmi_category", "bmi_max:above_min"): 2,
        ("dim_member", "age:range"): 1,
        ("dim_member", "height_m:range"): 1,
        ("dim_member", "weight_kg:range"): 1,
        ("dim_member", "bmi:range"): 1,
        ("dim_member", "gender:value"): 2,
        ("dim_member", "gender+age+height_m+weight_kg+fat_pct+bmi:unique"): 1,
        ("fact_session", "session_id:primary_key"): 1,
        ("fact_session", "session_id:null"): 1,
        ("fact_session", "member_id:null"): 1,
        ("fact_session", "date_key:reference"): 1,
        ("fact_session", "experience_id:reference"): 1,
        ("fact_session", "duration_hours:range"): 1,
        ("fact_session", "calories:null"): 1,
        ("fact_session", "calories:range"): 1,
    }


def test_audit_includes_rules_with_no_violations(spark, empty):
    audit_rows = collect_sorted_rows(quality.audit_warehouse(spark, empty))
    assert {n for _, _, n in audit_rows} == {0}
    assert sum(rule.endswith(":primary_key") for _, rule, _ in audit_rows) == 8
    assert sum(rule.endswith(":reference") for _, rule, _ in audit_rows) == 8


def test_invalid_catalogs_are_not_written(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", dim_experience=[(4, "Expert")], bridge_gym_workout=[(1, 9)]
    )
    with pytest.raises(ConstraintError) as exc_info:
        load.load_catalogs(spark, source, str(tmp_path / "out"))
    assert exc_info.value.violations == {
        ("dim_experience", "experience_id:range"): 1,
        ("dim_experience", "label:value"): 1,
        ("bridge_gym_workout", "workout_type_id:reference"): 1,
    }
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [load.load_catalogs, load.warehouse_rebuild, load.extract_to_reports]
)
def test_duplicate_offer_fails_load(spark, tmp_path, job):
    source = write_tables(tmp_path / "in", bridge_gym_workout=[(1, 1), (1, 1)])
    with pytest.raises(ConstraintError, match="workout_type_id:primary_key"):
        job(spark, source, str(tmp_path))
    assert not open_tables(spark, tmp_path)


def test_offers_are_deduplicated_when_merge_is_enabled(spark, tmp_path):
    source = write_tables(tmp_path, bridge_gym_workout=[(1, 1), (1, 1)])
    catalogs_df = load.load_catalogs(spark, source, merge_repeated_offers=True)
    assert catalogs_df.filter("table_name = 'bridge_gym_workout'").count() == 1


def test_overlapping_bmi_ranges_are_rejected(spark, tmp_path):
    bmi_categories = [(1, "Normal", 18.5, 25.1), (2, "Overweight", 25.0, 30.0)]
    with pytest.raises(ConstraintError, match="bmi_min:overlap in 1 rows"):
        load.load_catalogs(
            spark, write_tables(tmp_path, dim_bmi_category=bmi_categories)
        )


@pytest.mark.parametrize(
    ("check", "evidence"),
    [
        (quality.check_not_null, "missing_values"),
        (quality.check_ranges, "out_of_range"),
        (quality.check_allowed_values, "unknown_values"),
        (quality.check_foreign_keys, "_orphans"),
    ],
)
def test_violation_counts_match_persisted_rows(
    spark, awkward, tmp_path, check, evidence
):
    total = sum(
        row.violations for row in check(spark, awkward, str(tmp_path)).collect()
    )
    error_dfs = [
        df
        for name, df in open_tables(spark, tmp_path).items()
        if name.endswith(evidence)
    ]
    assert 0 < total == sum(df.filter("rule IS NOT NULL").count() for df in error_dfs)


def test_duplicate_keys_are_persisted_with_row_counts(spark, awkward, tmp_path):
    quality.check_primary_keys(spark, awkward, str(tmp_path))
    output_tables = open_tables(spark, tmp_path)
    assert output_tables["fact_session_bad_keys"].isEmpty()
    assert (
        output_tables["session_feed_bad_keys"].filter("feed_id = 3").first().rows > 300
    )


def test_feed_audit_persists_violation_count_per_rule(spark, awkward, tmp_path):
    records = quality.audit_feed_rules(spark, awkward, str(tmp_path)).collect()
    violations = [rule for row in records for rule in row.broken_rules.split(", ")]
    summary_df = open_tables(spark, tmp_path)["feed_rule_summary"]
    assert collect_sorted_rows(summary_df) == [
        (rule, violations.count(rule)) for rule in sorted(set(violations))
    ]
