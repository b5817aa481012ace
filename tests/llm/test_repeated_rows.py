"""Data skew tests: heavily duplicated rows are distributed evenly without changing results."""

import pytest
from pyspark.sql import functions as F

from pulsemart.llm.html_extraction import extract_main_text
from pulsemart.llm.jaccard_join import find_near_duplicate_groups
from pulsemart.llm.lm_scoring import NgramSettings, score_corpus
from pulsemart.llm.steps import with_salted_hash
from pulsemart.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import mutate_text, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, collect_sorted_rows

TEXT = generate_text(0, 80)
ROWS = [
    *[(5, TEXT)] * 150,
    *[(None, None)] * 150,
    *((seed, mutate_text(TEXT, seed, seed % 4)) for seed in range(1, 12)),
    *((seed, generate_text(seed, 80)) for seed in range(12, 40)),
]
OPERATORS = {
    "groups": lambda df, pack_bytes: find_near_duplicate_groups(
        df, pack_bytes=pack_bytes
    ),
    "repeats": lambda df, pack_bytes: remove_duplicate_substrings(
        df, pack_bytes=pack_bytes
    ),
    "scores": lambda df, pack_bytes: score_corpus(
        df, F.lit(True), NgramSettings(pack_bytes=pack_bytes)
    ),
}


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salting_distributes_hot_key_evenly(spark, hot_key):
    skewed_df = spark.range(30_000).selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS key")
    salted_df, total_weight = with_salted_hash(skewed_df, ["key"], F.lit(1), 1000)
    bucket_sizes = [
        size
        for _, size in collect_sorted_rows(salted_df.groupBy(F.pmod("lot", 30)).count())
    ]
    assert total_weight == sum(bucket_sizes) == 30_000
    assert max(bucket_sizes) < 1200


def test_single_heavy_row_and_few_duplicates_are_not_materialized(spark):
    df = create_df(spark, [(1, 5000), (2, 400), (2, 400)], "key long, weight long")
    salted_df, total_weight = with_salted_hash(df, ["key"], F.col("weight"), 1000)
    assert (total_weight, salted_df.inputFiles()) == (5800, [])


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_duplicate_row_results_are_independent_of_pack_size(spark, operator):
    documents_df = create_documents_df(spark, ROWS)
    assert_same_rows(
        collect_sorted_rows(operator(documents_df, 8 << 10)),
        collect_sorted_rows(operator(documents_df, 1 << 20)),
    )


def test_page_duplicated_across_cohorts_keeps_its_text(spark):
    expected = [
        (seed, "http://a.example/", generate_text(seed, 40))
        for seed in [0] * 60 + [*range(1, 60)]
    ]
    menu = f"<div>{generate_text(99, 20)}</div>"
    rows = [(i, url, f"{menu}<div><p>{text}</p></div>") for i, url, text in expected]
    pages_df = create_df(spark, rows, "page_id long, url string, html string")
    assert_same_rows(
        collect_sorted_rows(extract_main_text(pages_df, cohort_pages=20)), expected
    )
