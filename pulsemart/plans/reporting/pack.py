"""Publishing the twelve reports together, and exporting the star as one flat table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsemart.functions.dates import month_of, weekday_of, year_of
from pulsemart.model.schema import MEASURE_COLUMNS
from pulsemart.model.star import join_catalog, join_member
from pulsemart.operators.joins import estimate_size_bytes
from pulsemart.operators.summaries import summarize_tables
from pulsemart.plans.reporting.reports import REPORTS
from pulsemart.session import run_concurrently, configured
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables

# An export task takes this much of the stored sessions: a good-sized file for each month of a year.
_EXPORT_TASK_BYTES = 12 * 64 * 1024 * 1024

# By default a task sorts all its rows by month to write one file at a time. With a file open for
# each month, rows pass straight through. The files share the 128 MB that one would buffer alone.
# A task that meets this many months closes its files and sorts the rows that remain.
_MAX_OPEN_WRITERS = 32
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_WRITERS,
    "parquet.block.size": 128 * 1024 * 1024 // _MAX_OPEN_WRITERS,
}


def publish_report_pack(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all twelve reports, and list each with its rows and the sessions that it covers."""
    published = write_reports(open_tables(spark, source), target)

    def size(report: DataFrame) -> list[str]:
        sessions = "sum(sessions)" if "sessions" in report.columns else "bigint(NULL)"
        return ["count(*) AS n", f"{sessions} AS sessions"]

    reports = {report.__name__: published[report.__name__] for report in REPORTS}
    return summarize_tables(reports, "report", size)


def write_reports(warehouse: Tables, target: str | None) -> Tables:
    """Write each report to its own folder and replace the earlier pack in one step.

    All reports see the same state of the warehouse. Those that read a view also register it.
    """
    release = Release(warehouse.spark, target)
    add_reports(release, warehouse)
    return release.publish()


def add_reports(release: Release, warehouse: Tables) -> None:
    """Add the twelve reports on a warehouse to a release."""

    def write(report: Callable[[SparkSession, Source], DataFrame]) -> None:
        release.replace(report.__name__, report(release.spark, warehouse))

    run_concurrently(release.spark, *(partial(write, report) for report in REPORTS))


def export_sessions_wide(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export every session with all its attributes as ``sessions_wide``, in folders by month.

    An unlisted id gives nulls and never drops a session. Rows are not regrouped by month: each task
    writes its own file into every month's folder, so a busy month holds nothing up, and takes many
    splits of the input, so those files are not small. Returns the export, read back.
    """
    tables = open_tables(spark, source)
    wide = join_member(
        tables["fact_session"], tables, ["gender", "age", "bmi", "gym_id"], "left"
    )
    for catalog in (
        "dim_gym",
        "dim_workout_type",
        "dim_experience",
        "dim_bmi_category",
    ):
        wide = join_catalog(wide, tables, catalog, "left")
    parts = {"year": year_of, "month": month_of, "weekday": weekday_of}
    wide = wide.withColumns(
        {name: part("date_key") for name, part in parts.items()}
    ).selectExpr(
        "session_id",
        "date_key",
        "year",
        "month",
        "weekday",
        "member_id",
        "gender",
        "age",
        "bmi",
        "gym_id",
        "gym_name",
        "workout_type",
        "label AS experience",
        "bmi_category",
        *MEASURE_COLUMNS,
    )
    full_tasks = estimate_size_bytes(tables["fact_session"]) // _EXPORT_TASK_BYTES
    tasks = max(full_tasks, spark.sparkContext.defaultParallelism)
    release = Release(spark, target)
    with configured(spark, _UNSORTED_WRITE_CONF):
        release.replace(
            "sessions_wide", wide.coalesce(tasks), partition_by=["year", "month"]
        )
    return release.publish()["sessions_wide"]
