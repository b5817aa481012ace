"""Stage-by-stage pipeline tests on a corpus seeded with one example of each defect."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pulsemart.llm.__main__ import main
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

EXTRA_COLUMNS_SCHEMA = ", lang string, source string, n_chars long"
PASSAGE = generate_text(100, 60)
QUESTION = generate_text(101, 30)
CLEAN_TEXTS = {
    i: generate_text(i, 200, "sch ung ei tz ör" if i % 2 else "ba ko mi ne ru sa")
    for i in range(40)
}
BAD_TEXTS = {
    50: "1234 5678 !!!",
    51: None,
    52: CLEAN_TEXTS[2],
    53: mutate_text(CLEAN_TEXTS[4], 0, 3),
    54: f"{generate_text(54, 100)}.{PASSAGE}.",
    55: f"{generate_text(55, 100)}:{PASSAGE}!",
    56: f"{generate_text(56, 100)} {QUESTION}",
    57: generate_text(57, 60_000),
}


def write_source(spark, source_dir, rows: list[tuple]) -> str:
    language_by_id = {i: "ab"[i % 2] for i in CLEAN_TEXTS}
    rows_with_metadata = [
        (i, text, language_by_id.get(i), None, len(text or "")) for i, text in rows
    ]
    create_documents_df(spark, rows_with_metadata, EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    benchmark_df = create_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, tmp_path):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (0, CLEAN_TEXTS[0]),
        (None, generate_text(58, 50)),
    ]
    source_dir = write_source(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *BAD_TEXTS.items(), *edge_case_rows]
    )
    documents_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    expected_dtypes = documents_df.dtypes
    remaining_ids = {*CLEAN_TEXTS, *BAD_TEXTS}
    *filter_stages, (_, encode_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [{50, 51}, {52, 53}, set(), {56}], strict=True
    ):
        stage(spark, documents_df, source_dir).write.parquet(f"{source_dir}/{name}")
        documents_df, remaining_ids = (
            spark.read.parquet(f"{source_dir}/{name}"),
            remaining_ids - removed_ids,
        )
        assert documents_df.dtypes == expected_dtypes
        assert {
            i
            for (i,) in collect_sorted_rows(
                documents_df.filter("doc_id < 100"), "doc_id"
            )
        } == remaining_ids

    rows = collect_sorted_rows(documents_df, "doc_id", "text", "n_chars")
    text_by_id = {i: text for i, text, _ in rows}
    assert len(text_by_id) == len(rows) and all(
        len(text) == n_chars for _, text, n_chars in rows
    )
    expected = CLEAN_TEXTS | {
        54: BAD_TEXTS[54],
        55: f"{generate_text(55, 100)}:!",
        None: generate_text(58, 50),
    }
    assert {i: text_by_id[i] for i in expected} == expected
    digests = [(i, sha256(text.encode()).hexdigest()) for i, text, _ in rows]
    assert (
        collect_sorted_rows(
            encode_stage(spark, documents_df, source_dir), "doc_id", "decoded_sha256"
        )
        == digests
    )


@pytest.mark.parametrize("rows", [[], [(0, CLEAN_TEXTS[0]), (2, CLEAN_TEXTS[0])]])
def test_runs_end_to_end_on_empty_or_minimal_input(spark, tmp_path, rows):
    tokens_df = corpus_pipeline.run(spark, write_source(spark, tmp_path, rows))
    assert collect_sorted_rows(tokens_df, "doc_id") == [row[:1] for row in rows[:1]]


def test_cli_writes_output(spark, small, tmp_path):
    main(["page_texts", small, "--target", str(tmp_path / "texts")])
    assert len(pq.read_table(tmp_path / "texts")) == len(
        pq.read_table(f"{small}/pages.parquet")
    )
