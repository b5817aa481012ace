"""Tests for the tables that maintenance jobs write, including after reruns and interruptions."""

from datetime import date, datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from pulsemart import streaming
from pulsemart.operators.constraints import ConstraintError
from pulsemart.plans import analysis, load, maintain, quality, reporting
from pulsemart.plans.load.catalogs import seed_catalogs
from pulsemart.plans.maintain import sql
from pulsemart.plans.maintain.insert import insert_rows
from pulsemart.plans.reporting.reports import REPORTS
from pulsemart.plans.reporting.views import VIEWS
from pulsemart.sources.release import Release
from pulsemart.sources.tables import open_tables
from pulsemart.sources.workspace import temporary_intermediates
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_feed_record,
    member,
    make_raw_record,
    collect_sorted_rows,
    session,
    settings,
    fail_at_publish,
    write_tables,
    written_plans,
)


def read_fact_rows(spark, folder) -> list[tuple]:
    return collect_sorted_rows(open_tables(spark, folder)["fact_session"])


def write_single_member_source(folder, sessions: list[dict], feed: list[dict]) -> str:
    return write_tables(
        folder, dim_member=[member(1)], fact_session=sessions, session_feed=feed
    )


def test_append_is_idempotent_and_preserves_existing_rows(spark, awkward, tmp_path):
    appended_rows = collect_sorted_rows(
        maintain.append_sessions(spark, awkward, str(tmp_path)).drop("feed_id")
    )
    assert maintain.append_sessions(spark, awkward, str(tmp_path)).isEmpty()
    assert (
        read_fact_rows(spark, tmp_path)
        == read_fact_rows(spark, awkward) + appended_rows
    )

    incoming_df = (
        open_tables(spark, awkward)["session_feed"]
        .filter("session_id IS NULL")
        .distinct()
    )
    rejected_df = open_tables(spark, tmp_path)["rejected_sessions"]
    assert len(appended_rows) + rejected_df.count() == incoming_df.count()


def test_rejected_session_is_appended_once_its_member_exists(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    feed_source = write_tables(tmp_path / "early", session_feed=[make_feed_record(1)])
    assert maintain.append_sessions(spark, feed_source, target).isEmpty()
    member_source = write_tables(tmp_path / "later", raw_sessions=[make_raw_record(1)])
    load.merge_new_members(spark, member_source, target)
    appended_df = maintain.append_sessions(spark, feed_source, target)
    assert collect_sorted_rows(appended_df, "feed_id", "session_id") == [(1, 1)]
    assert open_tables(spark, target)["rejected_sessions"].isEmpty()


def test_feed_can_be_appended_again_after_full_reload(spark, tmp_path):
    source = write_tables(
        tmp_path, raw_sessions=[make_raw_record(1)], session_feed=[make_feed_record(1)]
    )
    target = str(tmp_path / "out")
    for _ in range(2):
        load.build_sessions(spark, source, target)
        assert collect_sorted_rows(
            maintain.append_sessions(spark, source, target), "session_id"
        ) == [(2,)]


def test_append_to_table_with_duplicate_ids_is_not_published(spark, tmp_path):
    source = write_single_member_source(
        tmp_path, [session(1)] * 2, [make_feed_record(1)]
    )
    with pytest.raises(ConstraintError, match="session_id:primary_key"):
        maintain.append_sessions(spark, source, str(tmp_path / "out"))
    assert not open_tables(spark, tmp_path / "out")


def test_rejected_batch_appends_no_rows(spark, tmp_path):
    feed = [
        make_feed_record(1),
        make_feed_record(2, calories=-1.0),
        make_feed_record(3, batch_id=2, calories=7.0),
    ]
    source = write_single_member_source(tmp_path, [session(-4)], feed)
    maintain.append_batches_atomic(spark, source, str(tmp_path / "out"))
    fact_df = open_tables(spark, tmp_path / "out")["fact_session"]
    assert collect_sorted_rows(fact_df, "session_id", "calories") == [
        (-4, 500.0),
        (-3, 7.0),
    ]


@pytest.mark.parametrize("finished", [0, 1, 2])
def test_backlog_resumes_after_interruption_in_any_month(spark, tmp_path, finished):
    feed = [
        make_feed_record(
            i,
            sent_at=datetime(2025, 1 + i % 3, 28),
            calories=-1.0 if i > 9 else float(i),
        )
        for i in range(12)
    ]
    source = write_single_member_source(tmp_path, [session(5)], feed * 2)
    target = str(tmp_path / "out")
    with fail_at_publish(finished), pytest.raises(Stopped):
        maintain.append_backlog(spark, source, target)
    interrupted_release = Release(spark, target)
    assert len(interrupted_release.progress.get("finished_months", [])) == finished

    assert_matches_sql(
        maintain.append_backlog(spark, source, target), source, sql.BACKLOG_BY_MONTH
    )
    assert [row[0] for row in read_fact_rows(spark, target)] == list(range(5, 16))
    final_tables = open_tables(spark, target).stored
    for name, table in interrupted_release.tables.stored.items():
        assert set(table.paths) <= set(final_tables[name].paths)
    maintain.append_backlog(spark, source, target)
    assert open_tables(spark, target).stored == final_tables


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (maintain.upsert_session_corrections, sql.CORRECTED_SESSIONS),
        (maintain.refresh_monthly_kpis, sql.REFRESHED_MONTHLY_KPIS),
    ],
    ids=["corrections", "summary"],
)
def test_overlapping_feeds_give_same_result_as_full_feed(
    spark, awkward, tmp_path, job, expected
):
    tables = generate_edge_case_tables()
    feed = tables["session_feed"]
    first_source = write_tables(
        tmp_path / "first", **tables | {"session_feed": feed[200:]}
    )
    second_source = write_tables(
        tmp_path / "second", **tables | {"session_feed": feed[:300]}
    )
    target = str(tmp_path / "out")
    job(spark, first_source, target)
    for source in (second_source, first_source):
        assert_matches_sql(job(spark, source, target), awkward, expected)


def test_interrupted_upsert_leaves_table_unchanged(spark, awkward, tmp_path):
    maintain.cluster_sessions_by_member(spark, awkward, str(tmp_path))
    with fail_at_publish(0), pytest.raises(Stopped):
        maintain.upsert_session_corrections(spark, awkward, str(tmp_path))
    assert read_fact_rows(spark, tmp_path) == read_fact_rows(spark, awkward)


def test_kpi_refresh_drops_group_emptied_by_correction(spark, tmp_path):
    correction = make_feed_record(
        1, session_id=1, date_key=date(2025, 7, 1), workout_type_id=4
    )
    source = write_single_member_source(tmp_path, [session(1)], [correction])
    kpis_df = maintain.refresh_monthly_kpis(spark, source)
    assert collect_sorted_rows(kpis_df, "month", "workout_type", "sessions") == [
        (7, "Yoga", 1)
    ]


def test_repair_updates_only_repairable_workout_types(spark, awkward, tmp_path):
    repairs = collect_sorted_rows(
        maintain.repair_unoffered_sessions(spark, awkward, str(tmp_path))
    )
    new_types = {
        session_id: new_type
        for session_id, _, _, new_type in repairs
        if new_type is not None
    }
    original_rows = read_fact_rows(spark, awkward)
    expected = [
        (*row[:3], new_types.get(row[0], row[3]), *row[4:]) for row in original_rows
    ]
    assert read_fact_rows(spark, tmp_path) == expected
    rerun_repairs = collect_sorted_rows(
        maintain.repair_unoffered_sessions(spark, awkward, str(tmp_path))
    )
    assert rerun_repairs == [row for row in repairs if row[-1] is None] != []


def test_deduplicating_reloaded_sessions_keeps_first_copy(spark, awkward, tmp_path):
    duplicates_df = maintain.remove_reloaded_sessions(spark, awkward, str(tmp_path))
    removed_ids = {row.session_id for row in duplicates_df.collect()}
    assert read_fact_rows(spark, tmp_path) == [
        row for row in read_fact_rows(spark, awkward) if row[0] not in removed_ids
    ]
    assert (
        removed_ids
        and maintain.remove_reloaded_sessions(spark, awkward, str(tmp_path)).isEmpty()
    )


def test_merge_new_members_is_idempotent(spark, awkward, tmp_path):
    first_df = load.merge_new_members(spark, awkward, str(tmp_path))
    second_df = load.merge_new_members(spark, awkward, str(tmp_path))
    assert second_df.filter("is_new").isEmpty()
    assert collect_sorted_rows(second_df.drop("is_new")) == collect_sorted_rows(
        first_df.drop("is_new")
    )


def test_insert_generates_ids_and_is_atomic(spark, tmp_path):
    def insert(table: str, values: str):
        return insert_rows(spark, str(tmp_path), table, spark.sql(f"VALUES {values}"))

    seed_catalogs(spark, str(tmp_path))
    tables = insert("dim_workout_type", "('Swim'), ('Row') AS t(workout_type)")
    assert collect_sorted_rows(tables["dim_workout_type"])[4:] == [
        (5, "Row"),
        (6, "Swim"),
    ]

    with pytest.raises(ConstraintError, match="workout_type:unique"):
        insert("dim_workout_type", "('Climb'), ('Yoga') AS t(workout_type)")
    with pytest.raises(ConstraintError, match="workout_type_id:reference"):
        insert("bridge_gym_workout", "(5, 1), (7, 1) AS t(workout_type_id, gym_id)")
    with pytest.raises(ValueError, match="no columns"):
        insert("dim_gym", "('x') AS t(colour)")
    assert open_tables(spark, tmp_path).stored == tables.stored


def test_monthly_kpis_stay_consistent_across_chained_jobs(spark, tmp_path):
    # The only member's gym does not offer workout type 2. Records 1 and 366 share a date.
    feed = [
        make_feed_record(1, workout_type_id=2),
        make_feed_record(2, session_id=2, calories=7.0),
    ]
    extract = [make_raw_record(1), make_raw_record(2), make_raw_record(366)]
    tables = {
        "raw_sessions": extract,
        "session_feed": feed,
        "bridge_gym_workout": [(10, 1)],
    }
    source = write_tables(tmp_path / "in", **tables)
    target = str(tmp_path / "out")

    def refresh_and_count_sessions() -> int:
        kpi_rows = collect_sorted_rows(
            maintain.refresh_monthly_kpis(spark, source, target)
        )
        assert kpi_rows == collect_sorted_rows(
            reporting.view_monthly_kpis(spark, target)
        )
        return sum(row[3] for row in kpi_rows)

    for _ in range(2):
        load.warehouse_rebuild(spark, source, target)
        maintain.append_sessions(spark, source, target)
        corrected_df = streaming.stream_session_upsert(spark, source, target)
        assert collect_sorted_rows(corrected_df, "session_id", "calories") == [(2, 7.0)]
        assert maintain.repair_unoffered_sessions(spark, source, target).count() == 1
        assert refresh_and_count_sessions() == 4
    maintain.remove_reloaded_sessions(spark, source, target)
    assert refresh_and_count_sessions() == refresh_and_count_sessions() == 3


def test_kpi_refresh_does_not_double_count_sessions_appended_later(spark, tmp_path):
    source = write_single_member_source(
        tmp_path / "in", [session(1)], [make_feed_record(1)]
    )
    kpis_before = collect_sorted_rows(
        maintain.refresh_monthly_kpis(spark, source, str(tmp_path))
    )
    maintain.append_sessions(spark, source, str(tmp_path))
    assert (
        collect_sorted_rows(maintain.refresh_monthly_kpis(spark, source, str(tmp_path)))
        == kpis_before
    )


def test_finished_month_accepts_late_arriving_and_newly_valid_records(spark, tmp_path):
    target = str(tmp_path / "out")
    early_source = write_tables(tmp_path / "early", session_feed=[make_feed_record(1)])
    outcome_df = maintain.append_backlog(spark, early_source, target)
    assert collect_sorted_rows(outcome_df, "appended", "rejected") == [(0, 1)]

    feed = [
        make_feed_record(1),
        make_feed_record(2),
        make_feed_record(3, calories=-1.0),
    ]
    later_source = write_tables(
        tmp_path / "later", raw_sessions=[make_raw_record(1)], session_feed=feed
    )
    load.merge_new_members(spark, later_source, target)
    outcome_df = maintain.append_backlog(spark, later_source, target)
    assert collect_sorted_rows(outcome_df, "appended", "rejected") == [(2, 1)]


def test_clustering_writes_files_with_non_overlapping_member_ranges(
    spark, small, tmp_path
):
    def has_overlapping_ranges(df) -> bool:
        arrow_tables = [
            pq.read_table(file.removeprefix("file://")) for file in df.inputFiles()
        ]
        member_ids_per_file = [
            table["member_id"].to_pylist() for table in arrow_tables if len(table)
        ]
        assert len(member_ids_per_file) > 3
        ranges = sorted((min(ids), max(ids)) for ids in member_ids_per_file)
        return any(high > low for (_, high), (low, _) in pairwise(ranges))

    release = Release(spark, str(tmp_path))
    release.replace(
        "fact_session", open_tables(spark, small)["fact_session"].repartition(6)
    )
    assert has_overlapping_ranges(release.publish()["fact_session"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert not has_overlapping_ranges(
            maintain.cluster_sessions_by_member(spark, small, str(tmp_path))
        )


def test_reports_include_dates_from_extended_calendar(spark, tmp_path):
    new_year = date(2026, 1, 1)
    feed = [
        make_feed_record(1, date_key=new_year),
        make_feed_record(2, date_key=date(2026, 1, 3)),
    ]
    source = write_single_member_source(
        tmp_path / "in", [session(1), session(2, date_key=new_year)], feed
    )
    target = str(tmp_path / "out")
    for folder in (source, source, target):
        monthly_df = maintain.extend_calendar(spark, folder, target, date(2026, 1, 2))
        assert collect_sorted_rows(monthly_df, "year", "month", "sessions") == [
            (2025, 3, 1),
            (2026, 1, 2),
        ]
    with pytest.raises(ConstraintError, match="year:range"):
        maintain.extend_calendar(spark, source, target, date(2101, 1, 1))

    assert collect_sorted_rows(
        reporting.view_monthly_kpis(spark, target)
    ) == collect_sorted_rows(monthly_df)
    assert collect_sorted_rows(
        open_tables(spark, target)["rejected_sessions"], "feed_id"
    ) == [(2,)]
    daily_counts = collect_sorted_rows(
        analysis.calendar_activity(spark, target), "date_key", "sessions"
    )
    assert len(daily_counts) == 367 and daily_counts[-2] == (new_year, 2)
    two_session_days_df = analysis.daily_offer_grid(spark, target).filter(
        "sessions = 2"
    )
    assert collect_sorted_rows(two_session_days_df, "date_key") == [(new_year,)]


def test_feed_to_reports_is_atomic_and_idempotent(spark, awkward, tmp_path):
    target = str(tmp_path)
    with fail_at_publish(0, published=True), pytest.raises(Stopped):
        maintain.feed_to_reports(spark, awkward, target)
    first_run_tables = open_tables(spark, target)
    view_rows = collect_sorted_rows(reporting.view_monthly_kpis(spark, target))
    assert (
        collect_sorted_rows(
            first_run_tables["report_monthly_trend"].drop("report_line")
        )
        == view_rows
    )
    assert (
        collect_sorted_rows(maintain.refresh_monthly_kpis(spark, awkward, target))
        == view_rows
    )

    rerun_df = maintain.feed_to_reports(spark, awkward, target)
    assert_matches_sql(rerun_df, awkward, sql.UPDATED_SESSIONS)
    rerun_tables = open_tables(spark, target)
    for name in ("fact_session", "rejected_sessions", "rejected_corrections"):
        assert_same_rows(
            collect_sorted_rows(rerun_tables[name]),
            collect_sorted_rows(first_run_tables[name]),
        )


def test_feed_to_reports_shares_fact_table_scans(spark, tmp_path):
    source = write_single_member_source(
        tmp_path, [session(1), session(2)], [make_feed_record(1)]
    )
    untruncated_paths = settings(spark, {"spark.sql.maxMetadataStringLength": "2000"})
    with untruncated_paths, written_plans() as plans:
        maintain.feed_to_reports(spark, source)
    # Scan budget: one each for corrections and repairs, two for subtotals, three for session lists.
    assert 0 < sum(plan.count("fact_session.parquet") for plan in plans) <= 7


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_feed_to_reports_matches_reports_computed_from_fact_table(
    spark, tmp_path, kind
):
    tables = {}
    if kind == "odd":
        tables = generate_edge_case_tables()
        tables["dim_member"] += [member(7, gym_id=4), member(None)]
        tables["dim_workout_type"].append((1, "Cardio"))
        tables["fact_session"] += [
            session(5000 + i) | {column: None} for i, column in enumerate(session(0))
        ]
    source = write_tables(tmp_path / "in", **tables)
    target = str(tmp_path / "out")
    with temporary_intermediates(spark):
        maintain.feed_to_reports(spark, source, target)

    for view in VIEWS:
        registered_rows = collect_sorted_rows(spark.table(view.__name__))
        assert registered_rows == collect_sorted_rows(view(spark, target))
    published_tables = open_tables(spark, target)
    for report in REPORTS:
        expected_df, (folder,) = (
            report(spark, published_tables),
            published_tables.locate(report.__name__).paths,
        )
        assert published_tables[report.__name__].dtypes == expected_df.dtypes
        written_rows = pq.read_table(folder.removeprefix("file:")).to_pylist()
        assert written_rows == [row.asDict() for row in expected_df.collect()]


def test_quarantine_preserves_orphan_rows_and_restores_referential_integrity(
    spark, awkward, tmp_path
):
    maintain.quarantine_orphan_rows(spark, awkward, str(tmp_path))
    assert maintain.quarantine_orphan_rows(spark, awkward, str(tmp_path)).isEmpty()
    source_tables = open_tables(spark, awkward)
    cleaned_tables = open_tables(spark, tmp_path)
    for table, quarantine_table in [
        ("dim_member", "orphaned_members"),
        ("fact_session", "orphaned_sessions"),
    ]:
        combined_df = cleaned_tables[table].unionByName(
            cleaned_tables[quarantine_table].drop("broken_rules")
        )
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            source_tables[table]
        )
    for view in (reporting.view_monthly_kpis, reporting.view_member_kpis):
        (session_count,) = view(spark, cleaned_tables).groupBy().sum("sessions").first()
        assert session_count == cleaned_tables["fact_session"].count()


def test_merging_duplicate_members_reassigns_their_sessions(spark, awkward, tmp_path):
    merges_df = maintain.merge_duplicate_members(spark, awkward, str(tmp_path))
    survivor_ids = dict(collect_sorted_rows(merges_df, "member_id", "kept_member_id"))
    expected = [
        (*row[:2], survivor_ids.get(row[2], row[2]), *row[3:])
        for row in read_fact_rows(spark, awkward)
    ]
    assert survivor_ids and read_fact_rows(spark, tmp_path) == expected
    assert quality.shared_profile_members(spark, str(tmp_path)).isEmpty()
    assert maintain.merge_duplicate_members(spark, awkward, str(tmp_path)).isEmpty()


def test_incremental_load_inserts_each_record_once_even_if_row_id_is_reused(
    spark, tmp_path
):
    target = str(tmp_path / "out")
    load.build_sessions(
        spark,
        write_tables(tmp_path / "first", raw_sessions=[make_raw_record(1)]),
        target,
    )
    extracts = {
        "same": [make_raw_record(1)],
        "next": [
            make_raw_record(1, calories=9.0),
            make_raw_record(2, age=50),
            make_raw_record(2, age=50),
            make_raw_record(3, age=5),
        ],
    }
    sources = {
        name: write_tables(tmp_path / name, raw_sessions=records)
        for name, records in extracts.items()
    }
    unchanged_df = load.load_extract_increment(spark, sources["same"], target)
    assert collect_sorted_rows(unchanged_df, "session_id") == [(1,)]
    for _ in range(2):
        outcome_df = load.load_extract_increment(spark, sources["next"], target)
        assert collect_sorted_rows(
            outcome_df, "row_id", "reason", "session_id", "member_id", "new_member"
        ) == [
            (1, None, 2, 1, False),
            (2, None, 3, 2, True),
            (3, "profile", None, None, None),
        ]
    assert len(read_fact_rows(spark, target)) == 3
    assert open_tables(spark, target)["rejected_increments"].count() == 1


def test_labels_are_standardized_only_on_unambiguous_match(spark, tmp_path):
    workout_types = ["Café latte", "Yoga", "YOGA", "Row"]
    cases = {
        " CAFE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\tlatte ": (
            "Café latte",
            "mended",
        ),
        "\N{FULLWIDTH LATIN CAPITAL LETTER R}ow": ("Row", "mended"),
        "YOGA": ("YOGA", "exact"),
        "yoga": ("yoga", "unknown"),
        "Cafe latte": ("Cafe latte", "unknown"),
        "male": ("male", "unknown"),
        "": ("", "unknown"),
        None: (None, "missing"),
    }
    extract = [
        make_raw_record(i, gender="male ", workout_type=label)
        for i, label in enumerate(cases)
    ]
    source = write_tables(
        tmp_path, dim_workout_type=enumerate(workout_types), raw_sessions=extract * 2
    )
    standardized_df = load.standardize_extract_labels(spark, source, source)
    expected = [
        (i, "Male", label, "mended", status)
        for i, (label, status) in enumerate(cases.values())
    ]
    assert collect_sorted_rows(standardized_df) == expected
    tables = open_tables(spark, source)
    assert ("gender", "male ", "Male", len(cases)) in collect_sorted_rows(
        tables["mended_spellings"]
    )
    rerun_df = load.standardize_extract_labels(spark, source)
    assert rerun_df.filter("'mended' IN (gender_status, type_status)").isEmpty()
