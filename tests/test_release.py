"""Releases update tables atomically, and workspace cleanup deletes only the files it created."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from pulsemart.operators.joins import build_id_range_filter
from pulsemart.session import run_concurrently
from pulsemart.sources import release as releases
from pulsemart.sources.release import Release
from pulsemart.sources.tables import StoredTable, open_tables
from pulsemart.sources.upkeep import compact_table, superseded_folders
from pulsemart.sources.workspace import (
    materialize,
    get_checkpoint_dir,
    temporary_intermediates,
)
from tests.support import create_df, collect_sorted_rows, settings

PEOPLE_SCHEMA = "id long, name string"


@pytest.fixture
def target(spark, tmp_path) -> str:
    """Return a directory containing one published table stored as two files."""
    folder = str(tmp_path / "año 100%")
    release = Release(spark, folder)
    release.append(
        "people", create_df(spark, [(1, "a"), (2, "b")], PEOPLE_SCHEMA).coalesce(1)
    )
    release.append("people", create_df(spark, [(3, "c")], PEOPLE_SCHEMA).coalesce(1))
    release.publish()
    return folder


def read_people(spark, folder: str) -> list[tuple]:
    return collect_sorted_rows(open_tables(spark, folder)["people"])


def test_changes_become_visible_atomically_on_publish(spark, target):
    old_snapshot = open_tables(spark, target)
    release = Release(spark, target)
    release.replace("people", create_df(spark, [(9, "z")], PEOPLE_SCHEMA))
    release.replace("others", spark.range(1))
    assert (
        set(open_tables(spark, target)) == {"people"}
        and len(read_people(spark, target)) == 3
    )

    release.publish()
    assert set(open_tables(spark, target)) == {"people", "others"}
    assert read_people(spark, target) == [(9, "z")]
    assert old_snapshot["people"].count() == 3


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, target):
    release = Release(spark, target)
    release.append(
        "people",
        create_df(spark, [("d", True, 4)], "name string, extra boolean, id long"),
    )
    with pytest.raises(TypeError, match="id:bigint"):
        release.append(
            "people", create_df(spark, [("5", "e")], "id string, name string")
        )
    assert collect_sorted_rows(release.publish()["people"])[2:] == [(3, "c"), (4, "d")]


def test_upsert_rewrites_only_paths_with_matching_keys(spark, target):
    release = Release(spark, target)
    original_files = set(release.tables["people"].inputFiles())
    release.upsert(
        "people", create_df(spark, [(2, "new"), (4, "d")], PEOPLE_SCHEMA), ["id"]
    )
    upserted_df = release.publish()["people"]
    assert collect_sorted_rows(upserted_df) == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
        (4, "d"),
    ]
    assert len(original_files & set(upserted_df.inputFiles())) == 1


def test_deferred_upserts_skip_rewrite_until_broadcast_threshold_is_exceeded(
    spark, target
):
    def upsert(*rows: tuple) -> StoredTable:
        release = Release(spark, target)
        release.upsert(
            "people", create_df(spark, rows, PEOPLE_SCHEMA), ["id"], deferred=True
        )
        return release.publish().locate("people")

    original_paths = open_tables(spark, target).locate("people").paths
    upsert((2, "first"), (4, "d"))
    assert upsert((2, "second")).paths == original_paths
    assert read_people(spark, target) == [(1, "a"), (2, "second"), (3, "c"), (4, "d")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert upsert((4, "e")).pending == ()
    assert read_people(spark, target) == [(1, "a"), (2, "second"), (3, "c"), (4, "e")]


def test_delete_append_and_compaction_account_for_pending_upserts(spark, target):
    release = Release(spark, target)
    release.upsert(
        "people",
        create_df(spark, [(1, "x"), (2, "y")], PEOPLE_SCHEMA),
        ["id"],
        deferred=True,
    )
    release.exclude("people", spark.range(1, 2))
    release.append("people", create_df(spark, [(4, "d")], PEOPLE_SCHEMA))
    pending_paths = release.publish().locate("people").pending
    assert not any(
        path.startswith(tuple(superseded_folders(spark, target)))
        for path in pending_paths
    )
    assert read_people(spark, target) == [(2, "y"), (3, "c"), (4, "d")]
    assert compact_table(spark, target, "people").locate("people").pending == ()
    assert read_people(spark, target) == [(2, "y"), (3, "c"), (4, "d")]


@pytest.mark.parametrize("files", [2, 40])
def test_manifest_path_count_is_independent_of_file_count(spark, files):
    release = Release(spark)
    release.replace("numbers", spark.range(0, 80, numPartitions=files))
    release.upsert("numbers", spark.range(1), ["id"])
    stored_table = release.publish().locate("numbers")
    assert len(stored_table.paths) == 2 and stored_table.read(spark).count() == 80


def test_partially_rewritten_table_keeps_partition_columns_and_is_relocatable(
    spark, tmp_path
):
    target = str(tmp_path / "año=100%")
    names = ["a b", "50%/é=+", None, "plain"]
    rows = [(i, names[i % 4], i // 4 % 2) for i in range(32)]
    release = Release(spark, target)
    df = create_df(spark, rows, f"{PEOPLE_SCHEMA}, half long")
    (original_path,) = release.replace(
        "people", df, partition_by=["name", "half"]
    ).paths
    for deleted_ids_df in (spark.range(3), spark.range(4, 9)):
        release.exclude("people", deleted_ids_df)
    paths = release.publish().locate("people").paths
    untouched_paths = [path for path in paths if path.startswith(original_path)]
    assert untouched_paths == [f"{original_path}/name=plain/half=0"]
    assert superseded_folders(spark, target) == []

    copied_df = open_tables(spark, shutil.copytree(target, tmp_path / "elsewhere"))[
        "people"
    ]
    assert collect_sorted_rows(copied_df) == [rows[3], *rows[9:]]
    assert all(
        "/elsewhere/" in file and "/half=" in file for file in copied_df.inputFiles()
    )


def test_appends_keep_path_count_bounded_without_rewriting_largest_path(
    spark, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_PIECES", 4)
    release = Release(spark)
    (largest_path,) = release.append("numbers", spark.range(-5000, 0)).paths
    for number in range(11):
        release.append("numbers", spark.range(number, number + 1, numPartitions=1))
        release.publish()
        paths = open_tables(spark, str(release.folder)).locate("numbers").paths
        assert paths == release.tables.locate("numbers").paths
        assert largest_path in paths and len(paths) <= 4
    assert collect_sorted_rows(release.tables["numbers"]) == [
        (i,) for i in range(-5000, 11)
    ]


def test_id_range_filter_matches_all_given_ids_and_excludes_distant_ids(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1, *(3**n for n in range(30)), *range(5000, 5100)]
    range_filter = build_id_range_filter(
        create_df(spark, [(i,) for i in ids], "id long")
    )
    assert create_df(spark, [(i,) for i in ids], "id long").filter(
        range_filter
    ).count() == len(ids)
    assert spark.range(10**12, 10**12 + 1000).filter(range_filter).isEmpty()
    assert spark.range(10).filter(build_id_range_filter(spark.range(0))).isEmpty()


def test_latest_release_is_found_when_oldest_manifest_is_missing(
    spark, target, tmp_path
):
    release = Release(spark, target)
    release.exclude("people", spark.range(3))
    release.publish()
    copied_dir = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("*01.json*")
    )
    assert read_people(spark, copied_dir) == [(3, "c")]


def test_second_concurrent_writer_fails_to_publish(spark, target):
    first_writer = Release(spark, target)
    second_writer = Release(spark, target)
    first_writer.exclude("people", spark.range(3))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert read_people(spark, target) == [(3, "c")]


def test_compaction_supersedes_old_folders_but_not_unpublished_writes(spark, target):
    original_paths = open_tables(spark, target).locate("people").paths
    assert superseded_folders(spark, target) == []
    assert len(compact_table(spark, target, "people")["people"].inputFiles()) == 1
    Release(spark, target).append("people", create_df(spark, [(4, "d")], PEOPLE_SCHEMA))
    assert superseded_folders(spark, target) == sorted(original_paths)
    assert read_people(spark, target) == [(1, "a"), (2, "b"), (3, "c")]


def test_errors_name_the_missing_path_or_table(spark, target, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        open_tables(spark, tmp_path / "nowhere")
    with pytest.raises(KeyError, match="no table 'fact_session'"):
        open_tables(spark, target).locate("fact_session")


def test_cleanup_removes_only_intermediates_created_in_context(spark):
    def materialize_to_file(df) -> Path:
        return Path(unquote(urlparse(materialize(df).inputFiles()[0]).path))

    existing_file = materialize_to_file(spark.range(1))
    with temporary_intermediates(spark):
        temp_files = [
            materialize_to_file(spark.range(1)),
            *run_concurrently(spark, lambda: materialize_to_file(spark.range(1))),
        ]
        release = Release(spark)
        release.replace("result", spark.range(2))
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert existing_file.exists() and existing_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert release.publish()["result"].count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
