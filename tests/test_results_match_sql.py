"""Every job with an exact result matches its reference SQL query on several datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pulsemart import streaming
from pulsemart.plans import analysis, load, maintain, quality
from pulsemart.plans.analysis import sql as analysis_sql
from pulsemart.plans.load import sql as load_sql
from pulsemart.plans.maintain import sql as maintain_sql
from pulsemart.plans.quality import sql as quality_sql
from pulsemart.plans.reporting.reports import REPORTS
from pulsemart.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, get_physical_plan, settings

REFERENCE_SQL = {
    load.ingest_extract_files: load_sql.STAGED_EXTRACT,
    load.ingest_files_strict: load_sql.FILE_OUTCOMES,
    load.load_catalogs: load_sql.CATALOG_LISTING,
    load.build_members: load_sql.DERIVED_MEMBERS,
    load.merge_new_members: load_sql.MERGED_MEMBERS,
    load.resolve_member_ids: load_sql.PROFILE_IDS,
    load.build_sessions: load_sql.LOADED_SESSIONS,
    load.load_rejects: load_sql.REJECTED_RECORDS,
    load.load_extract_increment: load_sql.INCREMENT_OUTCOMES,
    load.load_remap_impact: load_sql.REMAP_IMPACT,
    load.warehouse_rebuild: load_sql.REBUILT_OBJECTS,
    load.extract_to_reports: load_sql.GYM_KPIS_FROM_FILES,
    maintain.append_sessions: maintain_sql.APPENDED_SESSIONS,
    maintain.append_batches_atomic: maintain_sql.BATCH_OUTCOMES,
    maintain.resume_interrupted_append: maintain_sql.BACKLOG_BY_MONTH,
    maintain.upsert_session_corrections: maintain_sql.CORRECTED_SESSIONS,
    maintain.refresh_monthly_kpis: maintain_sql.REFRESHED_MONTHLY_KPIS,
    maintain.repair_unoffered_sessions: maintain_sql.UNOFFERED_REPAIRS,
    maintain.remove_reloaded_sessions: maintain_sql.RELOADED_SESSIONS,
    maintain.cluster_sessions_by_member: maintain_sql.UNCHANGED_SESSIONS,
    maintain.extend_calendar: maintain_sql.TWO_YEAR_MONTHLY_KPIS,
    maintain.feed_to_reports: maintain_sql.UPDATED_SESSIONS,
    maintain.merge_duplicate_members: maintain_sql.MERGED_DUPLICATES,
    maintain.quarantine_orphan_rows: maintain_sql.ORPHANED_ROWS,
    quality.check_not_null: quality_sql.MISSING_VALUES,
    quality.check_ranges: quality_sql.RANGE_VIOLATIONS,
    quality.check_allowed_values: quality_sql.UNKNOWN_VALUES,
    quality.check_row_consistency: quality_sql.CONTRADICTIONS,
    quality.profile_extract: quality_sql.EXTRACT_PROFILE,
    quality.audit_feed_rules: quality_sql.FEED_VIOLATIONS,
    quality.check_band_bounds: quality_sql.BAND_VIOLATIONS,
    quality.check_band_coverage: quality_sql.BAND_COVERAGE,
    quality.check_primary_keys: quality_sql.KEY_VIOLATIONS,
    quality.check_foreign_keys: quality_sql.ORPHANS,
    quality.check_unique_profiles: quality_sql.SHARED_PROFILES,
    quality.shared_profile_members: quality_sql.SHARED_PROFILE_MEMBERS,
    quality.check_stored_bands: quality_sql.MISMATCHED_BANDS,
    analysis.calendar_activity: analysis_sql.CALENDAR_ACTIVITY,
    analysis.daily_offer_grid: analysis_sql.DAILY_OFFER_GRID,
    analysis.gym_monthly_change: analysis_sql.GYM_MONTHLY_CHANGE,
    analysis.weekday_profile: analysis_sql.WEEKDAY_PROFILE,
    analysis.kpi_subtotals: analysis_sql.KPI_SUBTOTALS,
    analysis.rolling_active_members: analysis_sql.ROLLING_ACTIVE_MEMBERS,
    analysis.cohort_retention: analysis_sql.COHORT_RETENTION,
    analysis.top_members_per_gym: analysis_sql.TOP_MEMBERS_PER_GYM,
    analysis.unoffered_demand: analysis_sql.UNOFFERED_DEMAND,
    analysis.idle_members: analysis_sql.IDLE_MEMBERS,
    analysis.member_type_lists: analysis_sql.MEMBER_TYPE_LISTS,
    analysis.declared_vs_actual_frequency: analysis_sql.DECLARED_VS_ACTUAL_FREQUENCY,
    analysis.experience_demographics: analysis_sql.EXPERIENCE_DEMOGRAPHICS,
    analysis.band_by_scheme: analysis_sql.BANDS_BY_SCHEME,
    analysis.link_drifting_profiles: analysis_sql.LINKED_PROFILES,
    analysis.rank_all_sessions: analysis_sql.SESSION_RANKS,
    analysis.number_member_sessions: analysis_sql.NUMBERED_MEMBER_SESSIONS,
    analysis.session_deviations: analysis_sql.SESSION_DEVIATIONS,
    analysis.calorie_fence_outliers: analysis_sql.CALORIE_FENCE_OUTLIERS,
    analysis.measure_correlations: analysis_sql.MEASURE_CORRELATIONS,
    streaming.stream_extract_ingest: streaming_sql.ACCEPTED_RECORDS,
    streaming.stream_session_upsert: streaming_sql.UPSERTED_SESSIONS,
    streaming.stream_unoffered_alerts: streaming_sql.UNOFFERED_ALERTS,
    streaming.stream_monthly_kpis: streaming_sql.LIVE_MONTHLY_KPIS,
    streaming.stream_gym_weekly_load: streaming_sql.GYM_WEEKLY_LOAD,
    streaming.stream_member_kpis: streaming_sql.LIVE_MEMBER_KPIS,
    streaming.stream_top_sessions: streaming_sql.TOP_SESSIONS_BOARD,
    streaming.stream_training_spells: streaming_sql.TRAINING_SPELLS,
    streaming.stream_daily_close: streaming_sql.DAILY_CLOSE,
}

# Spark settings per dataset. Edge-case rows run in a time zone with daylight saving time. Regular
# data runs with broadcast joins disabled, to exercise the joins that a large-scale run would use.
SPARK_CONF_BY_DATASET = {
    "awkward": {"spark.sql.session.timeZone": "America/Santiago"},
    "medium": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty": {},
}

# The edge-case tables contain a duplicate offer, which these jobs reject by default.
CATALOG_WRITING_JOBS = (
    load.load_catalogs,
    load.warehouse_rebuild,
    load.extract_to_reports,
)


def compare(spark, data: str, folder: str, job) -> None:
    deduplicate_offers = data == "awkward" and job in CATALOG_WRITING_JOBS
    result_df = (
        job(spark, folder, merge_repeated_offers=True)
        if deduplicate_offers
        else job(spark, folder)
    )
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, folder, REFERENCE_SQL[job], ordered=job in REPORTS)


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def comparisons(request, spark) -> dict[object, Future]:
    """Run the selected jobs in a thread pool, since a single job leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]
    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            job: pool.submit(compare, spark, request.param, folder, job) for job in jobs
        }


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(comparisons, job):
    comparisons[job].result()
