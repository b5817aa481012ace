"""Tests that approximate counts and samples stay within their stated error bounds."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pulsemart.operators.sampling import stratified_sample
from pulsemart.plans import estimates
from pulsemart.sources.release import Release
from pulsemart.sources.tables import open_tables
from tests.support import run_query, collect_sorted_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_and_estimates(result_df, exact_sql: str, source_dir: str):
    expected = {row[:2]: row[2:] for row in run_query(source_dir, exact_sql).fetchall()}
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert actual.keys() == expected.keys()
    for key, (session_count, member_count) in expected.items():
        assert actual[key][0] == session_count
        assert abs(actual[key][1] - member_count) <= (
            max(2, 0.05 * member_count) if member_count else 0
        )


def test_duplicate_sessions_do_not_change_member_estimates(spark, large):
    tables = open_tables(spark, large)
    sessions_df = tables["fact_session"]
    release = Release(spark)
    release.replace("fact_session", sessions_df.union(sessions_df).repartition(5))
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimates.approx_gym_members(spark, source).drop("sessions")
        )
        for source in (tables, tables | release.tables)
    )
    assert baseline == with_duplicates


def test_stratified_sample_sizes_and_weights(spark, folder):
    population = run_query(
        folder,
        """SELECT workout_type_id, experience_id, session_id, date_key, calories, duration_hours
           FROM fact_session""",
    ).fetchall()
    sample = collect_sorted_rows(estimates.sample_sessions_stratified(spark, folder))
    sampled_sessions = {row[:2] + row[3:7] for row in sample}
    assert len(sampled_sessions) == len(sample) and sampled_sessions <= set(population)

    expected = []
    for stratum, stratum_size in sorted(Counter(row[:2] for row in population).items()):
        sample_size = min(stratum_size, max(30, -(-stratum_size // 100)))
        expected += [
            (*stratum, draw_no, stratum_size, stratum_size / sample_size)
            for draw_no in range(1, sample_size + 1)
        ]
    assert [row[:3] + row[7:] for row in sample] == expected
    estimated_hours = sum(row[6] * row[8] for row in sample)
    assert estimated_hours == pytest.approx(sum(row[5] for row in population), rel=0.05)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    def draw_sample(num_partitions: int):
        df = spark.range(0, 20_000, numPartitions=num_partitions)
        df = df.selectExpr("id", "id div 20 AS stratum", "id % 20 AS place")
        return stratified_sample(
            df, ["stratum"], "id", Fraction(3, 20), 1, spread_over="place"
        )

    sample_df = draw_sample(1)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(draw_sample(7))
    counts = [n for _, n in sample_df.groupBy("place").count().collect()]
    assert len(counts) == 20 and all(105 < n < 195 for n in counts)


def test_resamples_when_prefilter_keeps_too_few_rows(spark):
    df = spark.range(1000).withColumn("stratum", F.col("id") % 2)
    fraction = Fraction(1, 10)
    sample_df = stratified_sample(
        df, ["stratum"], "id", fraction, 1, "stratum", oversampling=0.4
    )
    assert collect_sorted_rows(sample_df, "stratum", "draw_no") == [
        (s, n) for s in (0, 1) for n in range(1, 51)
    ]
