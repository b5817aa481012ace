"""Spark helpers for multi-step operators."""

from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.arrays import run_start_mask
from pulsemart.operators.joins import estimate_size_bytes, skew_aware_join
from pulsemart.sources.workspace import materialize, temporary_intermediates

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Broadcast threshold as on-disk size, for tables of hashes and metrics that barely compress.
_MAX_BROADCAST_BYTES = 2 << 20


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_steps(
    transform: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> DataFrame:
    """Materialize ``transform(rows)`` and delete the intermediates it wrote."""
    outer_context = copy_context()
    with temporary_intermediates(rows.sparkSession):
        return outer_context.run(stored, transform(rows))


def join_materialized(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a materialized table, broadcasting it if small or else salting hot keys."""
    if estimate_size_bytes(lookup_df) <= _MAX_BROADCAST_BYTES:
        return rows.join(lookup_df.hint("broadcast"), list(keys), how)
    return skew_aware_join(rows, lookup_df, keys, how)


def with_salted_hash(
    rows: DataFrame, keys: Sequence[str], weight: Column, target_group_weight: int
) -> tuple[DataFrame, int]:
    """Add a ``lot`` hash column for even partitioning, and return the rows and their total weight.

    ``lot`` is normally the hash of ``keys``. If the duplicates of any key exceed
    ``target_group_weight``, every row gets its own hash instead, and the result is materialized so
    that task retries partition the rows the same way.
    """
    key_hash = F.xxhash64(*keys)
    weights_df = rows.groupBy(key_hash).agg(
        F.sum(weight).alias("total"), F.max(weight).alias("heaviest")
    )
    total_weight, max_duplicate_weight = weights_df.selectExpr(
        "sum(total)", "max(total - heaviest)"
    ).first()
    if (max_duplicate_weight or 0) <= target_group_weight:
        return rows.withColumn("lot", key_hash), total_weight or 0
    return (
        stored(rows.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))),
        total_weight,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow``, but efficient for many small groups. Keys must be non-null integers."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, group_batches = None, []
        for batch in filter(len, batches):
            key_columns, results = [batch[key].to_numpy() for key in keys], []
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*key_columns)), len(batch)]
            ):
                group_key = [column[start] for column in key_columns]
                if group_batches and group_key != current_key:
                    results += func(pa.Table.from_batches(group_batches)).to_batches()
                    group_batches = []
                current_key = group_key
                group_batches.append(batch[start:end])
            if results:
                yield pa.concat_batches(results)
        if group_batches:
            yield from func(pa.Table.from_batches(group_batches)).to_batches()

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
