"""Tests that results stay correct when all shuffle output is lost mid-read."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.operators.joins import skew_aware_join
from pulsemart.operators.ordering import add_row_numbers, add_running_totals
from tests.support import get_physical_plan, settings

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark, without_broadcasts) -> Iterator[DataFrame]:
    """Skewed rows, shuffled so that their order is nondeterministic."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NUM_ROWS).withColumn(
            "key", F.expr("if(id % 3 = 0, 0, id)")
        ).repartition("id")


def collect_with_shuffle_loss(df: DataFrame) -> list[tuple]:
    """Collect by partition, periodically dropping all shuffle output to force recomputation."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    collected_rows = []
    for row in df.toLocalIterator():
        collected_rows.append(tuple(row))
        if len(collected_rows) % (NUM_ROWS // 4) == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return sorted(collected_rows)


def test_salted_join_does_not_drop_or_duplicate_rows(spark, rows):
    joined_df = skew_aware_join(
        rows, spark.range(NUM_ROWS).toDF("key"), ["key"]
    ).select("id")
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_with_shuffle_loss(joined_df) == [(i,) for i in range(NUM_ROWS)]


def test_row_numbers_are_stable_after_shuffle_loss(rows):
    numbered_df = add_row_numbers(rows, ["id"], "n", slices=64).rows.select("id", "n")
    assert collect_with_shuffle_loss(numbered_df) == [
        (i, i + 1) for i in range(NUM_ROWS)
    ]


def test_positions_in_skewed_group_are_stable_after_shuffle_loss(rows):
    positions_df = add_running_totals(
        rows, ["key"], ["id"], position="n", slices=64
    ).select("id", "n")
    assert collect_with_shuffle_loss(positions_df) == [
        (i, 1 if i % 3 else i // 3 + 1) for i in range(NUM_ROWS)
    ]
