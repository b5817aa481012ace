"""Tests that streaming results are independent of input order, batching and crash recovery."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulsemart import streaming
from pulsemart.sources import release as releases
from pulsemart.sources.release import Release
from pulsemart.sources.tables import open_tables
from pulsemart.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_feed_record,
    member,
    collect_sorted_rows,
    session,
    settings,
    fail_at_publish,
    write_table,
    write_tables,
    written_plans,
)
from tests.test_results_match_sql import REFERENCE_SQL

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def add_file_atomically(
    source: str, table: str, file_index: int, rows: list[dict]
) -> None:
    """Write a hidden Parquet file, then rename it, since file sources require atomic uploads."""
    temp_path = Path(source, f"{table}.parquet", f".{file_index}.parquet")
    write_table(temp_path, table, rows)
    temp_path.replace(temp_path.with_name(f"{file_index}.parquet"))


@pytest.mark.parametrize("name", streaming.__all__)
def test_matches_sql_after_out_of_order_batches_and_two_failures(
    spark, awkward, tmp_path, name
):
    job = getattr(streaming, name)
    table = "raw_sessions" if job is streaming.stream_extract_ingest else "session_feed"
    tables = generate_edge_case_tables()
    rows = random.Random(name).sample(tables[table], len(tables[table]))
    source = write_tables(tmp_path / "in", **tables | {table: None})
    target = str(tmp_path / "out")
    assert job(spark, source, target).isEmpty()

    add_file_atomically(source, table, 0, rows[0::3])
    add_file_atomically(source, table, 1, rows[1::3])
    # First failure: a batch is published but not committed to the checkpoint, so Spark replays it.
    # Second failure: a batch's rows are written but not published.
    for failure in (fail_at_publish(0, published=True), fail_at_publish(1)):
        with failure, pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, source, target, ONE_FILE_PER_BATCH)
    add_file_atomically(source, table, 2, rows[2::3])
    assert_matches_sql(
        job(spark, source, target, ONE_FILE_PER_BATCH), awkward, REFERENCE_SQL[job]
    )
    assert list(Release(spark, target).progress.values()) == [2]

    outputs = open_tables(spark, target)
    for side_table in outputs.keys() & {
        "refused_records",
        "rejected_corrections",
        "late_sessions",
    }:
        ids = collect_sorted_rows(outputs[side_table], outputs[side_table].columns[0])
        assert 0 < len(ids) == len(set(ids))


def test_deduplicates_after_seen_ids_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "MAX_PIECES", 2)
    source = write_tables(
        tmp_path / "in", dim_member=[member(1, gym_id=8)], session_feed=None
    )
    ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    for file_index, feed_ids in enumerate([ids[::3], ids[1::3], ids[:3], ids]):
        add_file_atomically(
            source,
            "session_feed",
            file_index,
            [make_feed_record(feed_id) for feed_id in feed_ids],
        )
    target = str(tmp_path / "out")
    alerts_df = streaming.stream_unoffered_alerts(
        spark, source, target, ONE_FILE_PER_BATCH
    )
    assert [feed_id for (feed_id,) in collect_sorted_rows(alerts_df, "feed_id")] == ids
    assert len(open_tables(spark, target).locate("unoffered_alerts_seen").paths) <= 2


def test_target_restored_without_checkpoint_does_not_double_count(
    spark, awkward, tmp_path
):
    job = streaming.stream_daily_close
    job(spark, awkward, str(tmp_path / "original"))
    ignore_checkpoints = shutil.ignore_patterns("_checkpoints")
    shutil.copytree(
        tmp_path / "original", tmp_path / "restored", ignore=ignore_checkpoints
    )
    assert_matches_sql(
        job(spark, awkward, str(tmp_path / "restored")), awkward, REFERENCE_SQL[job]
    )


def test_upsert_leaves_unmatched_sessions_unchanged(spark, awkward, tmp_path):
    upserted_df = streaming.stream_session_upsert(spark, awkward, str(tmp_path))
    before_df, after_df = (
        open_tables(spark, path)["fact_session"] for path in (awkward, tmp_path)
    )
    unmatched = [
        collect_sorted_rows(df.join(upserted_df, "session_id", "anti"))
        for df in (before_df, after_df)
    ]
    assert unmatched[0] == unmatched[1] != []


def test_streams_feed_stored_in_multiple_directories(spark, awkward, tmp_path):
    job = streaming.stream_daily_close
    tables = open_tables(spark, awkward)
    feed_df = tables["session_feed"]
    feed_release = Release(spark)
    feed_release.replace(
        "session_feed", feed_df.filter("feed_id % 3 = 0"), ["experience_id"]
    )
    for remainder in (1, 2):
        feed_release.append(
            "session_feed", feed_df.filter(f"feed_id % 3 = {remainder}")
        )
        result_df = job(spark, tables | feed_release.publish(), str(tmp_path))
    assert_matches_sql(result_df, awkward, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (streaming.stream_unoffered_alerts, "unoffered_alerts_seen", "word"),
        (streaming.stream_session_upsert, "fact_session", "session_id"),
    ],
)
def test_batch_key_range_is_pushed_down_to_history_scans(
    spark, tmp_path, job, table, key
):
    tables = {
        "dim_member": [member(1)],
        "fact_session": [session(1)],
        "session_feed": None,
    }
    source = write_tables(tmp_path / "in", **tables)
    target = str(tmp_path / "out")
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ), written_plans() as plans:
        for batch_id in (0, 1):
            add_file_atomically(
                source,
                "session_feed",
                batch_id,
                [make_feed_record(1000 * batch_id, session_id=batch_id)],
            )
            job(spark, source, target)
    scans = [
        line for plan in plans for line in plan.splitlines() if f"/{table}" in line
    ]
    assert scans and all(f"LessThanOrEqual({key}," in scan for scan in scans)


def test_running_stream_alerts_on_members_added_after_startup(spark, tmp_path):
    source = write_tables(tmp_path / "in", dim_member=None, session_feed=None)
    target = str(tmp_path / "out")

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while Release(spark, target).progress.get("unoffered_alerts") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(every="200 milliseconds")
        future = pool.submit(
            streaming.stream_unoffered_alerts, spark, source, target, trigger
        )
        try:
            for batch_id in (0, 1):
                add_file_atomically(
                    source, "dim_member", batch_id, [member(batch_id, gym_id=8)]
                )
                add_file_atomically(
                    source,
                    "session_feed",
                    batch_id,
                    [make_feed_record(batch_id, member_id=batch_id)],
                )
                await_batch(batch_id)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "feed_id", "member_id") == [
        (0, 0),
        (1, 1),
    ]
