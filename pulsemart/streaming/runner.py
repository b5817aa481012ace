"""Stream incoming files into published tables with exactly-once semantics.

Each micro-batch is published as one release. After a restart, Spark may replay the last batch, or
every batch if the checkpoint is lost. Replays are safe because steps are idempotent: each skips the
records already in its tables, which it must do to handle duplicates anyway.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.functions.values import bitmap_bit_mask, bitmap_word_index
from pulsemart.operators.joins import build_id_range_filter, with_join_hint
from pulsemart.session import run_concurrently
from pulsemart.sources.files import Location
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Source, StoredTable, Tables, open_tables
from pulsemart.sources.workspace import (
    materialize,
    new_temp_path,
    temporary_intermediates,
)

# Writes a batch to a release. Tables is a snapshot of the source as of the start of the batch.
type Step = Callable[[Release, DataFrame, Tables], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a file stream.

    If ``every`` is unset, the stream processes the available files and returns, and the next run
    resumes from the checkpoint. With an interval such as ``"1 minute"``, it runs until stopped.
    ``files_per_batch`` overrides ``bytes_per_batch``.
    """

    every: str | None = None
    bytes_per_batch: int = 256 * 1024**3
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    spark: SparkSession,
    source: Source,
    target: str | None,
    trigger_config: TriggerConfig,
    *,
    name: str,
    reads: str,
    step: Step,
    generation: int = 0,
) -> Tables:
    """Run ``step`` on each micro-batch of the table ``reads`` and return the final target tables.

    ``name`` is the step's main output table and also names the checkpoint directory in the target.
    All files are reprocessed when ``generation`` or the input table's number of paths changes.
    """
    target = target or new_temp_path(spark, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        release = Release(spark, target)
        with temporary_intermediates(spark):
            step(release, batch_df, open_tables(spark, source))
        release.progress[name] = batch_id
        release.publish()

    table = open_tables(spark, source).locate(reads)
    stream_df = read_table_stream(spark, table, trigger_config)
    checkpoint = f"{target}/_checkpoints/{name}/{generation}-{len(table.paths)}"
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if name not in open_tables(spark, target):
        # No files have arrived yet. Publish empty tables so that readers can still query them.
        process_batch(StoredTable(stream_df.schema, ()).read(spark), -1)
    return open_tables(spark, target)


def read_table_stream(
    spark: SparkSession, table: StoredTable, trigger_config: TriggerConfig
) -> DataFrame:
    """Read all of a table's paths as a single file stream with the table's declared schema."""

    def read_path_stream(path: str, base_path: str) -> DataFrame:
        # By default, Spark ignores files that are over a week older than the newest file.
        options = {"maxFileAge": "36500d"} | (
            {} if path == base_path else {"basePath": base_path}
        )
        if trigger_config.files_per_batch:
            options["maxFilesPerTrigger"] = trigger_config.files_per_batch
        else:
            options["maxBytesPerTrigger"] = trigger_config.bytes_per_batch
        if Location(spark, path).is_file():
            # The file source accepts a directory or a glob, but not the path of a single file.
            directory, _, filename = path.rpartition("/")
            path = f"{directory}/{{{filename}}}"
        return spark.readStream.schema(table.schema).options(**options).parquet(path)

    streams = [
        read_path_stream(path, base)
        for base, piece in table.pieces.items()
        for path in piece.paths
    ]
    return reduce(DataFrame.unionByName, streams).select(*table.schema.names)


def with_deduplication(
    name: str,
    id_column: str,
    select_records: Callable[[DataFrame, Tables], DataFrame],
    step: Step,
) -> Step:
    """Wrap a step so that it receives each selected record once, however late duplicates arrive.

    ``select_records`` returns the rows and columns that the step needs. Only a record's first
    arrival is considered.

    A watermark cannot handle unbounded lateness, and a state store would need one entry per record
    and send all of a record's duplicates to a single task. Instead, duplicates within a batch are
    collapsed before the shuffle, and seen IDs are stored as a bitmap, 64 per row, in the table
    ``<name>_seen``. It is published atomically with the step's output, so the two stay consistent.
    """
    seen_table = f"{name}_seen"

    def deduplicating_step(
        release: Release, batch_df: DataFrame, tables: Tables
    ) -> None:
        records_df = select_records(batch_df, tables).distinct()
        if seen_table in release.tables:
            records_df = _filter_unseen_records(
                records_df, batch_df, id_column, release.tables[seen_table]
            )
        run_concurrently(
            release.spark,
            lambda: step(release, records_df, tables),
            lambda: _mark_as_seen(release, seen_table, batch_df, id_column),
        )

    return deduplicating_step


def _filter_unseen_records(
    records_df: DataFrame, batch_df: DataFrame, id_column: str, seen_df: DataFrame
) -> DataFrame:
    word_index = bitmap_word_index(id_column).alias("word")
    batch_words_df = materialize(batch_df.select(word_index).distinct())
    # Most of a batch's bitmap words are new, so few of them match the seen table.
    in_range_df = seen_df.filter(build_id_range_filter(batch_words_df))
    seen_words_df = materialize(
        _merge_bitmap_words(
            in_range_df.join(with_join_hint(batch_words_df), "word", "left_semi")
        )
    )
    is_new = F.zeroifnull("bits").bitwiseAND(bitmap_bit_mask(id_column)) == 0
    joined_df = records_df.select("*", word_index).join(
        with_join_hint(seen_words_df), "word", "left"
    )
    return joined_df.filter(is_new).select(records_df.columns)


def _mark_as_seen(
    release: Release, seen_table: str, batch_df: DataFrame, id_column: str
) -> None:
    bitmap_df = batch_df.select(
        bitmap_word_index(id_column).alias("word"),
        bitmap_bit_mask(id_column).alias("bits"),
    )
    release.append(
        seen_table, _merge_bitmap_words(bitmap_df).sortWithinPartitions("word")
    )


def _merge_bitmap_words(bitmap_df: DataFrame) -> DataFrame:
    return bitmap_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
