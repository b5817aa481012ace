"""Tests for decontamination against a brute-force n-gram matching reference."""

from collections import defaultdict

import pytest
import regex

from pulsemart.llm import queries, sql
from pulsemart.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_documents_df,
    run_duckdb_query,
    make_document_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(0, 40)
QUESTION_13_GRAM = " ".join(QUESTION.split()[:13])
BENCHMARK = [
    (2, QUESTION),
    (10, f"{generate_text(1, 9)} {QUESTION_13_GRAM}"),
    (10, generate_text(2, 20)),
    (2, QUESTION),
    (None, generate_text(3, 15)),
    (4, "just five words in all"),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
ROWS = make_document_rows(
    [
        *(
            f"{generate_text(seed, 30)} {mutate_text(QUESTION, seed, seed % 5)}"
            for seed in range(10, 40)
        ),
        QUESTION.upper().replace(" ", "_-\n"),
        " ".join(reversed(QUESTION.split())),
        QUESTION_13_GRAM.rpartition(" ")[0],
        QUESTION_13_GRAM.partition(" ")[2],
        f"{QUESTION_13_GRAM} {'filler ' * 247}",
        f"{QUESTION_13_GRAM} {'filler ' * 248}",
        f"{generate_text(4, 50_000)} {generate_text(2, 20)} Just five words, in all. {generate_text(3, 15)}",
        "just five",
        "words in all",
    ]
)


def reference_contamination(rows: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            regex.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        for i in range(max(len(item_words := tokenize(text)) - 12, bool(item_words))):
            ngram_index[item_words[i : i + 13]].add(item_id)
    results = []
    for doc_id, text in rows:
        doc_words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for n in set(map(len, ngram_index)):
            for i in range(len(doc_words) - n + 1):
                if doc_words[i : i + n] in ngram_index:
                    hit_positions.update(range(i, i + n))
                    item_ids |= ngram_index[doc_words[i : i + n]] - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        sorted_ids = sorted(map(str, item_ids))
        results.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(hit_positions),
                sorted_ids,
                contaminated,
            )
        )
    return results


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_hits_match_brute_force_reference(spark, block_bytes):
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, ROWS), benchmark_df, block_bytes=block_bytes
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("document")),
        reference_contamination(ROWS, BENCHMARK),
    )


def test_multi_block_benchmark_materializes_only_hits(spark):
    benchmark_df = create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, ROWS), benchmark_df, block_bytes=1500
    )
    materialized_df = spark.read.option("mergeSchema", True).parquet(
        *result_df.inputFiles()
    )
    assert materialized_df.columns == ["row_key", "hit_words", "item_ids"]
    assert materialized_df.filter("size(hit_words) = 0").isEmpty()


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK), (ROWS, []), (ROWS, [(1, None)])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result_df = find_contamination(
        create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("document")),
        reference_contamination(rows, items),
    )


def test_job_matches_reference_sql_without_shuffle(spark, medium):
    tables = {
        name: queries.read_table(spark, medium, name)
        for name in ("documents", "benchmark")
    }
    result_df = queries.benchmark_overlap(spark, medium)
    assert_same_rows(
        collect_sorted_rows(result_df),
        run_duckdb_query(sql.BENCHMARK_OVERLAP_SQL, **tables),
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        get_physical_plan(result_df.filter("contaminated")).count("ArrowEvalPython")
        == 1
    )
