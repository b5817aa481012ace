"""Tests for substring deduplication against a brute-force sliding-window reference."""

import re
from hashlib import sha256

import pytest

from pulsemart.llm import packs, queries
from pulsemart.llm.substring_dedup import remove_duplicate_substrings, deduplicate_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def reference_substring_dedup(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for i in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[i : i + window_size], doc_id)
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[i : i + window_size]] < doc_id
            ):
                removal_mask[i : i + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), removal_mask.count(b"x"), spans, remaining_bytes)
        )
    return results


def make_repeated_substring_rows() -> list[tuple]:
    """Build exact and near-duplicates, a widely shared passage, 49-51 byte matches and a long text."""
    base_text = generate_text(0, 200)
    passage = generate_text(1, 14)
    long_text = generate_text(2, 20_000)
    boundary_cases = [f"<{long_text[900 * n :][:n]}>" for n in (49, 50, 51)] + [
        long_text[:30],
        long_text[30:60],
        long_text[:50],
    ]
    texts_with_passage = [
        f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, 8)}"
        for seed in range(100, 160)
    ]
    near_duplicates = [mutate_text(base_text, seed, seed) for seed in range(20)]
    near_duplicates += [long_text, mutate_text(long_text, 0, 900)]
    return make_document_rows(
        [
            *near_duplicates,
            *[base_text] * 20,
            *texts_with_passage,
            *boundary_cases,
            *EDGE_CASE_TEXTS,
        ]
    )


@pytest.mark.parametrize(
    ("fan_out", "options"),
    [
        (512, {}),
        (3, {"pack_bytes": 20_000, "hot_documents": 4}),
        (512, {"min_bytes": 13, "pack_bytes": 100_000}),
        (512, {"min_bytes": 100}),
    ],
)
def test_removes_substrings_seen_in_earlier_documents(
    spark, monkeypatch, fan_out, options
):
    monkeypatch.setattr(packs, "FAN_OUT", fan_out)
    rows = make_repeated_substring_rows()
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), **options
    ).drop("document")
    assert_same_rows(
        collect_sorted_rows(result_df),
        reference_substring_dedup(rows, options.get("min_bytes", 50)),
    )


def test_result_is_correct_after_losing_all_shuffle_output(spark):
    rows, actual = make_repeated_substring_rows(), []
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shuffled_df = create_documents_df(spark, rows).repartition("text")
        for row in (
            remove_duplicate_substrings(shuffled_df, pack_bytes=20_000)
            .drop("document")
            .toLocalIterator()
        ):
            actual.append(tuple(row))
            if len(actual) == len(rows) // 2:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    assert_same_rows(actual, reference_substring_dedup(rows))


def test_deduplication_preserves_valid_utf8_and_schema(spark):
    passage = generate_text(0, 20)
    rows = [
        (1, f"é{passage}é"),
        (2, f"a Ĩ©{passage}è z"),
        (3, passage),
        (4, "short"),
        (5, None),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = deduplicate_text(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "a Ĩ z"),
        (4, "short"),
        (5, ""),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, "x" * 80)], [(1, generate_text(0, 99))]]
)
def test_handles_input_without_duplicates(spark, rows):
    result_df = remove_duplicate_substrings(create_documents_df(spark, rows)).drop(
        "document"
    )
    assert_same_rows(collect_sorted_rows(result_df), reference_substring_dedup(rows))


def test_query_hashes_remaining_text_and_scans_documents_once(spark, small):
    rows = collect_sorted_rows(
        queries.read_table(spark, small, "documents"), "doc_id", "text"
    )
    expected = [
        (*id_and_counts, len(spans), sha256(remaining_bytes).hexdigest())
        for *id_and_counts, spans, remaining_bytes in reference_substring_dedup(rows)
    ]
    result_df = queries.repeated_substrings(spark, small)
    assert_same_rows(collect_sorted_rows(result_df), expected)
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
