"""Ingestion of the extract's CSV files into the typed staging table ``raw_sessions``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.model.schema import EXTRACT_LINES_SCHEMA, RAW_SESSIONS_SCHEMA
from pulsemart.operators.joins import densify, skew_aware_join
from pulsemart.session import run_concurrently
from pulsemart.sources.csv_lines import parse_lines, read_lines
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, Tables, open_tables
from pulsemart.sources.workspace import materialize


def receive_extract_files(
    spark: SparkSession, files: str, target: str | None = None
) -> Tables:
    """Write the raw lines of CSV files (a file, folder or glob) to the ``extract_lines`` table."""
    release = Release(spark, target)
    release.replace("extract_lines", read_lines(spark, files))
    return release.publish()


def ingest_extract_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage the CSV extract, quarantining malformed lines and deduplicating records.

    The first line received is kept for each ``row_id``. Values are cast to the schema but not
    range-checked. Returns the staging table, with each record's ``line_id``.
    """
    release = Release(spark, target)
    stage_extract(release, open_tables(spark, source)["extract_lines"])
    return release.publish()["raw_sessions"]


def ingest_files_strict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage only the CSV files with no malformed lines, and report each file's outcome.

    Records from accepted files are written to ``accepted_lines`` without deduplication.
    """
    lines = _parse_extract_lines(open_tables(spark, source)["extract_lines"])
    file_stats = materialize(
        lines.groupBy("file_name")
        .agg(
            F.expr("count_if(status <> 'skipped') AS data_lines"),
            F.expr("count_if(status = 'malformed') AS malformed_lines"),
            F.expr("min(if(status = 'malformed', line_no, NULL)) AS first_bad_line"),
        )
        .withColumn("accepted", F.expr("malformed_lines = 0"))
    )
    accepted_files = file_stats.filter("accepted").select("file_name")
    accepted_lines = skew_aware_join(
        lines.filter("status = 'good'"), accepted_files, ["file_name"], "left_semi"
    )

    release = Release(spark, target)
    release.replace(
        "accepted_lines",
        accepted_lines.select("file_name", "line_id", *RAW_SESSIONS_SCHEMA.names),
    )
    published_df = release.publish()["accepted_lines"]
    loaded_counts = published_df.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows")
    )
    return densify(file_stats, loaded_counts, ["file_name"], ["loaded_rows"])


def stage_extract(release: Release, extract_lines: DataFrame) -> None:
    """Write ``raw_sessions`` and the quarantine table ``malformed_lines`` to a release."""
    lines = _parse_extract_lines(extract_lines)
    first_received = F.min_by(
        F.struct("line_id", *RAW_SESSIONS_SCHEMA.names), "line_id"
    ).alias("record")
    deduplicated_df = (
        lines.filter("status = 'good'").groupBy("row_id").agg(first_received)
    )
    malformed_df = lines.filter("status = 'malformed'").select(
        *EXTRACT_LINES_SCHEMA.names
    )
    run_concurrently(
        release.spark,
        lambda: release.replace("raw_sessions", deduplicated_df.select("record.*")),
        lambda: release.replace("malformed_lines", malformed_df),
    )


def _parse_extract_lines(extract_lines: DataFrame) -> DataFrame:
    """Parse and materialize the lines, so the expensive parsing runs once for all outputs."""
    return materialize(
        parse_lines(extract_lines, RAW_SESSIONS_SCHEMA, required="row_id")
    )
