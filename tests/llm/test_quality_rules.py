"""Tests for the quality rules: exact counts, robust estimates and keep/reject decisions."""

import numpy as np
import pytest

from pulsemart.llm import queries, sql
from pulsemart.llm.quality_rules import apply_quality_rules, text_statistics
from pulsemart.llm.robust_covariance import estimate_mcd, squared_mahalanobis_distance
from tests.llm.support import (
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

GROUP_COLUMNS_SCHEMA = ", lang string, source string"


def test_counts_match_reference_sql_on_edge_cases(spark):
    texts = [
        *(generate_text(seed, 3 * seed, "a b") for seed in range(25)),
        "x y\nx y\r\nx y\n \n \n\n#*$%&|<> é\nx y",
        "a b c d a b c",
        f"{generate_text(0, 25)} {generate_text(1, 50)} {generate_text(0, 25)}",
        generate_text(2, 60_000),
    ]
    documents_df = create_documents_df(
        spark,
        [(*row, None, None) for row in make_document_rows(texts)],
        GROUP_COLUMNS_SCHEMA,
    )
    result_df = apply_quality_rules(documents_df)
    expected = run_duckdb_query(sql.BASE_QUALITY_RULES_SQL, documents=documents_df)
    assert_same_rows(
        collect_sorted_rows(result_df), [(*row, not row[-1], None) for row in expected]
    )
    assert "Python" not in get_physical_plan(text_statistics(documents_df))


def test_mcd_estimates_are_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    clean = rng.multivariate_normal([5, -3], covariance, 4000)
    contaminated = np.concatenate([clean[:2800], rng.normal([9, -7], 0.3, (1200, 2))])
    groups = {1: clean, 2: contaminated, 3: np.ones((60, 2)), 4: clean[:10]}
    vectors = [
        (group, *point) for group, points in groups.items() for point in points.tolist()
    ]
    features_df = create_df(spark, vectors, "group long, x double, y double")
    floors = {"x": 0.01, "y": 0.01}
    estimates_df = estimate_mcd(features_df, floors)

    estimates_by_group = {row.group: row for row in estimates_df.collect()}
    assert sorted(estimates_by_group) == [1, 2, 3]
    for group, expected_mean in {1: (5, -3), 2: (5, -3), 3: (1, 1)}.items():
        assert (
            estimates_by_group[group].mean_0,
            estimates_by_group[group].mean_1,
        ) == pytest.approx(expected_mean, abs=0.2)
    precision = [
        estimates_by_group[1][f"precision_{entry}"]
        for entry in ("0_0", "0_1", "0_1", "1_1")
    ]
    assert precision == pytest.approx(np.linalg.inv(covariance).ravel(), rel=0.2)
    outliers_df = features_df.join(estimates_df, "group").filter(
        squared_mahalanobis_distance(floors) > 30
    )
    assert collect_sorted_rows(outliers_df.groupBy("group").count()) == [(2, 1200)]


def test_outliers_are_detected_per_source(spark):
    def make_listing(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", "| ")

    rows = [(i, generate_text(i, 60 + i), "aa", "news") for i in range(200)]
    rows += [(i, make_listing(i), "aa", None) for i in range(200, 260)]
    rows += [
        (300, generate_text(300, 80), "aa", "rare"),
        (301, generate_text(301, 80), None, "rare"),
    ]
    outliers = [(i, make_listing(i), "aa", "news") for i in range(400, 420)]
    outliers += [
        (420, generate_text(0, 90), "aa", None),
        (421, generate_text(0, 90).upper(), "bb", "rare"),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows + outliers, GROUP_COLUMNS_SCHEMA)
    )
    assert collect_sorted_rows(result_df.filter("NOT kept"), "doc_id") == [
        row[:1] for row in outliers
    ]


def test_duplicate_lines_alone_reject_document_only_if_nearly_all_lines_repeat(spark):
    rows = [(i, generate_text(i, 100 + i), "aa", "news") for i in range(100)]
    rows += [(100, generate_text(100, 200) + "\nbakomi" * 2, "aa", "news")]
    rows += [(101, generate_text(101, 200) + "\nbakomi" * 19, "aa", "news")]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows, GROUP_COLUMNS_SCHEMA)
    )
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(101, False)]


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            create_documents_df(spark, [], GROUP_COLUMNS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_sql_and_separates_high_and_low_quality(spark, medium):
    result_df = queries.quality_verdicts(spark, medium)
    documents_df = queries.read_table(spark, medium, "documents")
    expected = run_duckdb_query(sql.BASE_QUALITY_RULES_SQL, documents=documents_df)
    assert_same_rows(collect_sorted_rows(result_df.drop("kept", "distance")), expected)
    labels_df = queries.read_table(spark, medium, "labels")
    labeled_df = result_df.filter("NOT base_failed").join(labels_df, "doc_id")
    outcomes = np.array(collect_sorted_rows(labeled_df, "quality", "kept"))
    assert (
        outcomes[outcomes[:, 0] == 1, 1].mean() > 0.99
        and outcomes[outcomes[:, 0] == 0, 1].mean() < 0.05
    )
