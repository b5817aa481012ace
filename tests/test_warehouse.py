"""End-to-end tests using a twelve-record warehouse with hand-calculated expected reports."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsemart.model.seeds import build_seed_rows
from pulsemart.operators.constraints import ConstraintError
from pulsemart.plans import load, quality, reporting
from pulsemart.plans.analysis import top_members_per_gym
from pulsemart.plans.load.rebuild import enforce_star_constraints
from pulsemart.plans.reporting.reports import REPORTS
from pulsemart.plans.reporting.stored_views import register_warehouse
from pulsemart.plans.reporting.views import VIEWS, drop_views, register_views
from pulsemart.sources.release import Release
from pulsemart.sources.tables import open_tables
from tests.support import (
    get_physical_plan,
    make_raw_record,
    collect_sorted_rows,
    settings,
    write_tables,
)

COLUMNS = (
    "gender",
    "age",
    "bmi",
    "workout_type",
    "avg_bpm",
    "calories",
    "duration_hours",
)
RECORDS = {
    1: ("Male", 60, 30.0, "Strength", 150, 900.0, 1.5),
    2: ("Male", 50, 25.0, "Cardio", 149, 800.0, 1.0),
    3: ("Male", 40, 18.5, "Yoga", 120, 700.0, 1.0),
    4: ("Male", 30, 18.49, "HIIT", 119, 600.0, 0.5),
    5: ("Male", 20, 24.99, "Cardio", 130, 500.0, 1.0),
    6: ("Female", 60, 29.99, "Cardio", 130, 500.0, 1.0),
    7: ("Female", 50, 22.0, "Cardio", 130, 400.0, 1.0),
    8: ("Female", 40, 22.0, "Cardio", 130, 300.0, 1.0),
    9: ("Female", 30, 22.0, "Cardio", 130, 300.0, 1.0),
    10: ("Female", 20, 22.0, "Cardio", 130, 200.0, 1.0),
    365: ("Female", 20, 22.0, "Yoga", 100, 250.0, 1.0),
    366: ("Male", 60, 30.0, "Strength", 160, 1000.0, 2.0),
}
EXTRACT = [
    make_raw_record(row_id, **dict(zip(COLUMNS, values)))
    for row_id, values in RECORDS.items()
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extract"), raw_sessions=EXTRACT)


@pytest.fixture(scope="module")
def warehouse(spark, source, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("warehouse"))
    load.warehouse_rebuild(spark, source, target)
    return target


def test_members_are_assigned_to_gyms_in_profile_order(spark, warehouse):
    members = collect_sorted_rows(
        open_tables(spark, warehouse)["dim_member"], "member_id", "gym_id", "age"
    )
    expected_gym_ids = [1, 1, 2, 2, 3, 4, 5, 6, 7, 10]
    assert members == list(
        zip(range(1, 11), expected_gym_ids, [20, 30, 40, 50, 60] * 2)
    )


def test_sessions_resolve_dimension_keys(spark, warehouse):
    sessions_df = open_tables(spark, warehouse)["fact_session"]
    ids, dates, member_ids, type_ids, _, bmi_ids, *_ = zip(
        *collect_sorted_rows(sessions_df)
    )
    assert ids == tuple(range(1, 13))
    assert member_ids == (10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 10)
    assert type_ids == (1, 3, 3, 2, 1, 1, 1, 1, 1, 1, 4, 4)
    assert bmi_ids == (4, 3, 2, 1, 2, 3, 2, 2, 2, 2, 2, 4)
    assert dates[-2:] == (date(2025, 12, 31), date(2025, 1, 1))


def test_report_totals_and_means(spark, warehouse):
    assert collect_sorted_rows(reporting.report_global_kpis(spark, warehouse)) == [
        (12, 6450.0, 537.5, 1.08)
    ]
    assert [
        row[:3] for row in reporting.report_by_type(spark, warehouse).collect()
    ] == [
        ("Strength", 2, 750.0),
        ("Yoga", 2, 625.0),
        ("HIIT", 1, 600.0),
        ("Cardio", 7, 442.86),
    ]
    first_member = reporting.report_member_lookup(spark, warehouse).first()
    assert first_member[7:] == (2, 450.0, 225.0, 1.0, 115.0)
    assert reporting.report_member_lookup(spark, warehouse, member_id=11).isEmpty()


def test_report_ranks_and_deviations(spark, warehouse):
    cardio_filter = "workout_type = 'Cardio'"
    top_sessions_df = reporting.report_top_sessions(spark, warehouse).filter(
        cardio_filter
    )
    assert [row.rnk for row in top_sessions_df.collect()] == [1, 2, 2, 4, 5, 5]
    first, *_, last = reporting.report_above_type_mean(spark, warehouse).collect()
    assert (first[0], first[-1], last[0], last[-1]) == (1, 457.14, 11, -375.0)
    gym_kpis_df = reporting.view_gym_kpis(spark, warehouse)
    assert (gym_kpis_df.count(), gym_kpis_df.filter("sessions = 0").count()) == (34, 24)
    ranks = collect_sorted_rows(
        gym_kpis_df.filter(cardio_filter), "rnk_total_calories_in_type", "gym_id"
    )
    assert ranks == [(1, 10), (2, 2), (3, 1), (3, 3), (3, 4), (6, 5), (6, 6), (6, 9)]


def test_warehouse_satisfies_all_constraints(spark, warehouse):
    assert (
        reporting.report_gym_offer(spark, warehouse).collect()[7][-1]
        == "HIIT, Strength"
    )
    assert collect_sorted_rows(reporting.report_invalid_sessions(spark, warehouse)) == [
        (0,)
    ]
    assert quality.audit_warehouse(spark, warehouse).filter("violations > 0").isEmpty()


def test_views_can_be_queried_in_sql_and_dropped(spark, warehouse):
    names = list(register_views(spark, warehouse))
    assert [
        spark.sql(f"SELECT sum(sessions) FROM {name}").first()[0] for name in names
    ] == [12] * 3
    drop_views(spark)
    assert not any(map(spark.catalog.tableExists, names))


def test_stored_views_match_computed_views_in_new_spark_session(
    spark, warehouse, awkward
):
    for path in (warehouse, awkward):
        new_spark = spark.newSession()
        register_warehouse(new_spark, path)
        for view in VIEWS:
            stored_df = new_spark.table(view.__name__)
            computed_df = view(spark, path)
            assert stored_df.dtypes == computed_df.dtypes and collect_sorted_rows(
                stored_df
            ) == collect_sorted_rows(computed_df)


def test_rebuild_is_atomic_and_idempotent(spark, source, warehouse, tmp_path):
    before = open_tables(spark, warehouse)
    # A single member is assigned to gym 10, which is missing from these catalogs.
    missing_gym_source = write_tables(
        tmp_path,
        raw_sessions=EXTRACT[:1],
        dim_gym=build_seed_rows()["dim_gym"][:9],
        bridge_gym_workout=[(1, 1)],
    )
    with pytest.raises(ConstraintError, match="dim_member breaks gym_id:reference"):
        load.warehouse_rebuild(spark, missing_gym_source, warehouse)
    assert open_tables(spark, warehouse).stored == before.stored

    load.warehouse_rebuild(spark, source, warehouse)
    after = open_tables(spark, warehouse)
    assert after.stored != before.stored
    assert all(
        collect_sorted_rows(after[name]) == collect_sorted_rows(before[name])
        for name in before
    )


def test_unoffered_sessions_violate_star_constraints(spark, awkward):
    with pytest.raises(ConstraintError, match="offered"):
        enforce_star_constraints(open_tables(spark, awkward))


def test_gym_quotas_and_date_distribution_for_larger_extract(spark, tmp_path):
    extract = [make_raw_record(i, weight_kg=40 + i / 10) for i in range(1, 974)]
    target = str(tmp_path / "out")
    sessions_df = load.build_sessions(
        spark, write_tables(tmp_path, raw_sessions=extract), target
    )
    gym_counts_df = open_tables(spark, target)["dim_member"].groupBy("gym_id").count()
    assert [n for _, n in collect_sorted_rows(gym_counts_df)] == [
        214,
        175,
        146,
        116,
        98,
        78,
        58,
        39,
        29,
        20,
    ]
    daily_counts = Counter(
        day for (day,) in collect_sorted_rows(sessions_df, "date_key")
    )
    assert len(daily_counts) == 365
    assert all(n == (3 if day.month <= 8 else 2) for day, n in daily_counts.items())


def test_loaded_rejected_and_malformed_records_reconcile(spark, awkward, tmp_path):
    load.extract_to_reports(spark, awkward, str(tmp_path), merge_repeated_offers=True)
    output_tables = open_tables(spark, tmp_path)
    loaded_ids, rejected_ids, staged_ids = (
        collect_sorted_rows(output_tables[name], "row_id")
        for name in ("loaded_records", "rejected_records", "raw_sessions")
    )
    assert (
        loaded_ids and rejected_ids and sorted(loaded_ids + rejected_ids) == staged_ids
    )

    malformed_lines = set(collect_sorted_rows(output_tables["malformed_lines"]))
    assert malformed_lines <= set(
        collect_sorted_rows(open_tables(spark, awkward)["extract_lines"])
    )
    file_stats = load.ingest_files_strict(spark, awkward).collect()
    assert len(malformed_lines) == sum(row.malformed_lines for row in file_stats) > 0


def test_reports_preserve_row_order_and_are_overwritten_on_rerun(
    spark, awkward, warehouse, tmp_path
):
    reporting.publish_report_pack(spark, warehouse, str(tmp_path))
    reporting.publish_report_pack(spark, awkward, str(tmp_path))
    published_tables = open_tables(spark, tmp_path)
    for report in REPORTS:
        (path,) = published_tables.locate(report.__name__).paths
        written_rows = pq.read_table(path.removeprefix("file:")).to_pylist()
        assert written_rows == [
            row.asDict() for row in report(spark, awkward).collect()
        ]


def test_export_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, awkward, warehouse, tmp_path
):
    reporting.export_sessions_wide(spark, awkward, str(tmp_path))
    export_df = reporting.export_sessions_wide(spark, warehouse, str(tmp_path))
    partitions = {Path(file).parts[-3:-1] for file in export_df.inputFiles()}
    assert partitions == {("year=2025", "month=1"), ("year=2025", "month=12")}
    assert export_df.count() == 12


def test_export_limits_file_count_per_partition(spark, small, tmp_path):
    tables = open_tables(spark, small)
    parallelism = spark.sparkContext.defaultParallelism
    fragmented_release = Release(spark, str(tmp_path))
    fragmented_release.replace(
        "fact_session", tables["fact_session"].repartition(4 * parallelism)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        export_df = reporting.export_sessions_wide(
            spark, tables | fragmented_release.publish()
        )
    assert (
        max(Counter(Path(file).parent for file in export_df.inputFiles()).values())
        <= parallelism
    )
    assert export_df.count() == tables["fact_session"].count()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    member_lookup_plan = get_physical_plan(
        reporting.report_member_lookup(spark, small, member_id=7)
    )
    assert member_lookup_plan.count("EqualTo(member_id,7)") == 2
    monthly_kpis_plan = get_physical_plan(reporting.view_monthly_kpis(spark, small))
    assert "GreaterThanOrEqual(date_key,2025-01-01)" in monthly_kpis_plan
    global_kpis_plan = get_physical_plan(reporting.report_global_kpis(spark, small))
    assert (
        "ReadSchema: struct<duration_hours:double,calories:double>" in global_kpis_plan
    )


def test_top_members_applies_window_group_limit_before_shuffle(spark, small):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(top_members_per_gym(spark, small)),
    )


def test_top_sessions_sort_avoids_third_fact_scan(spark, small):
    plan = get_physical_plan(reporting.report_top_sessions(spark, small))
    assert plan.count("fact_session.parquet") == 2
    assert re.search(r"Exchange rangepartitioning.*\n.*Exchange hashpartitioning", plan)
