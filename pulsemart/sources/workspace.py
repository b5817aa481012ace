"""Folders for intermediate results, inside the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pulsemart.sources.files import Location

_scoped_temp_paths: ContextVar[list[str]] = ContextVar("written_in_block")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/pulsemart/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column
    pruning, and joins get accurate size statistics.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "intermediate")
    df.write.partitionBy(*partition_by).parquet(path)
    _scoped_temp_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary files that ``materialize`` wrote within this context.

    DataFrames built within the context must be written or consumed before it exits.
    """
    temp_paths: list[str] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            Location(spark, path).remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsemart-"))
    return sc.getCheckpointDir()
