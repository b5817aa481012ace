"""Jobs store the same rows whether their tables lie flat or in folders by column."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulsemart import streaming
from pulsemart.plans import load, maintain
from pulsemart.session import run_concurrently
from pulsemart.sources.tables import open_tables
from tests.support import collect_sorted_rows, settings

PARTITION_COLUMNS = {"fact_session": "date_key", "dim_member": "gym_id"}
JOBS = [
    load.load_extract_increment,
    load.merge_new_members,
    maintain.append_batches_atomic,
    maintain.append_sessions,
    maintain.feed_to_reports,
    maintain.merge_duplicate_members,
    maintain.quarantine_orphan_rows,
    maintain.remove_reloaded_sessions,
    maintain.repair_unoffered_sessions,
    maintain.resume_interrupted_append,
    maintain.upsert_session_corrections,
    streaming.stream_session_upsert,
]


def collect_job_outputs(spark, source: str, targets: Path) -> dict[str, list]:
    def published(job) -> list:
        target = str(targets / job.__name__)
        job(spark, source, target)
        stored = open_tables(spark, target)
        return [
            collect_sorted_rows(stored[table])
            for table in PARTITION_COLUMNS
            if table in stored
        ]

    results = run_concurrently(spark, *(partial(published, job) for job in JOBS))
    return {job.__name__: tables for job, tables in zip(JOBS, results)}


@pytest.fixture(scope="module")
def from_flat_tables(spark, awkward, tmp_path_factory) -> dict[str, list]:
    return collect_job_outputs(spark, awkward, tmp_path_factory.mktemp("flat"))


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_partitioned_tables_end_up_like_flat_ones(
    spark, awkward, from_flat_tables, tmp_path, broadcast_bytes
):
    files = [f"{table}.parquet" for table in PARTITION_COLUMNS]
    source = shutil.copytree(
        awkward, tmp_path / "año 100%", ignore=shutil.ignore_patterns(*files)
    )
    for file, column in zip(files, PARTITION_COLUMNS.values()):
        pq.write_to_dataset(pq.read_table(Path(awkward, file)), source / file, [column])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        published = collect_job_outputs(spark, str(source), tmp_path)
    assert [
        name for name, tables in published.items() if tables != from_flat_tables[name]
    ] == []
