"""Atomic updates across multiple Parquet tables, using the write-audit-publish pattern.

Data is always written to a new directory, ``<table>/<release>-<random>``. Publishing adds a small
manifest that lists the directories of every table. Readers use the latest manifest, so a job that
fails or stops before publishing has no visible effect. Files are never overwritten or deleted.
"""

import dataclasses
import logging
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.operators.joins import (
    build_id_range_filter,
    with_join_hint,
    estimate_size_bytes,
    fits_broadcast,
)
from pulsemart.sources.files import Location
from pulsemart.sources.tables import (
    RELEASES_DIR,
    Manifest,
    StoredTable,
    Tables,
    get_manifest_path,
)
from pulsemart.sources.workspace import new_temp_path

# Maximum number of pieces (outputs of a single write) per table. Exceeding it triggers compaction.
MAX_PIECES = 32

_log = logging.getLogger(__name__)


class Release:
    """A transaction that stages the next snapshot of a directory of tables.

    Each directory supports one writer at a time. If ``folder`` is omitted, the release is written
    to a new directory in the session's shared workspace.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = Location(spark, folder or new_temp_path(spark, "output"))
        manifest = Manifest.latest(self.folder)
        self.progress = dict(manifest.progress)
        self._number = manifest.number + 1
        self._stored = dict(manifest.tables)

    @property
    def tables(self) -> Tables:
        """A snapshot of the tables, including staged changes."""
        return Tables(self.spark, self._stored)

    def adopt(self, source: Tables, names: Iterable[str]) -> None:
        """Shallow-clone the named source tables that are not yet in this release.

        A clone references the source's files. They are never modified and must remain in place.
        """
        for name in names:
            if name in source:
                self._stored.setdefault(name, source.locate(name))

    def replace(
        self, name: str, rows: DataFrame | StoredTable, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Replace the table's entire contents with ``rows``."""
        self._stored[name] = self._write(name, rows, partition_by)
        return self._stored[name]

    def append(self, name: str, rows: DataFrame | StoredTable) -> StoredTable:
        """Append rows to a table, matching columns by name, and return their storage location."""
        if name not in self._stored:
            return self.replace(name, rows)
        appended = self._write_matching(name, rows)
        table = self._stored[name]
        self._stored[name] = dataclasses.replace(
            table, paths=table.paths + appended.paths
        )
        self._merge_small_pieces(name)
        return appended

    def append_unseen(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose unique key is not already in the table."""
        if name in self._stored:
            existing_df = self.tables[name].filter(
                _build_pruning_filter(rows.select(*keys))
            )
            rows = rows.join(existing_df.select(*keys), list(keys), "left_anti")
        self.append(name, rows)

    def upsert(
        self,
        name: str,
        rows: DataFrame | StoredTable,
        key: Sequence[str],
        deferred: bool = False,
        rewrite_follows: bool = False,
    ) -> StoredTable:
        """Upsert rows by key and return their storage location.

        By default, directories containing matching keys are rewritten (copy-on-write), which is too
        expensive for every streaming micro-batch. With ``deferred``, the new rows stay pending and
        are merged on read until they span too many pieces or their keys are too large to broadcast.
        Both modes produce the same rows.

        With ``rewrite_follows``, the rows stay pending regardless of size, so that a later upsert
        in the same release can apply them together with its own rows.
        """
        if name not in self._stored:
            return self.replace(name, rows)
        table = self._stored[name]
        if table.pending and table.key != tuple(key):
            raise ValueError(f"{name} has pending rows by the key {table.key}")

        def read_keys(paths: tuple[str, ...]) -> DataFrame:
            return StoredTable(table.schema, paths).read(self.spark).select(*key)

        upserted = self._write_matching(name, rows)
        pending_paths = (
            self._without(name, table.pending, read_keys(upserted.paths))
            + upserted.paths
        )
        changed_keys = read_keys(pending_paths)
        if rewrite_follows or (
            deferred
            and len(pending_paths) <= MAX_PIECES
            and fits_broadcast(changed_keys)
        ):
            self._stored[name] = StoredTable(
                table.schema, table.paths, pending_paths, tuple(key)
            )
        else:
            retained_paths = self._without(name, table.paths, changed_keys)
            self._stored[name] = StoredTable(
                table.schema, retained_paths + pending_paths
            )
            self._merge_small_pieces(name)
        return upserted

    def exclude(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching ``keys`` from a table, rewriting the affected directories."""
        if name not in self._stored:
            return
        table = self._stored[name]
        self._stored[name] = dataclasses.replace(
            table,
            paths=self._without(name, table.paths, keys),
            pending=self._without(name, table.pending, keys),
        )

    def drop(self, name: str) -> None:
        """Drop a table from the release if it exists, without deleting its files."""
        self._stored.pop(name, None)

    def publish(self) -> Tables:
        """Commit all changes atomically. Fails if a concurrent writer has published first."""
        manifest = Manifest(self._number, self._stored, self.progress)
        draft_path = self.folder / f"{RELEASES_DIR}/{uuid.uuid4().hex}.draft"
        draft_path.write_text(manifest.to_json(self.folder))
        draft_path.rename(get_manifest_path(self.folder, self._number))
        _log.info("published release %d of %s", self._number, self.folder)
        self._number += 1
        return self.tables

    def _write(
        self, name: str, rows: DataFrame | StoredTable, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        if isinstance(rows, StoredTable):
            return rows
        path = f"{self.folder}/{name}/{self._number:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return StoredTable(rows.schema.toNullable(), (path,))

    def _write_matching(self, name: str, rows: DataFrame | StoredTable) -> StoredTable:
        schema = self._stored[name].schema
        written = self._write(name, rows.select(schema.names))
        if written.schema != schema:
            expected = schema.simpleString()
            actual = written.schema.simpleString()
            raise TypeError(f"rows for {name} must be {expected}, not {actual}")
        return written

    def _merge_small_pieces(self, name: str) -> None:
        """If a table exceeds ``MAX_PIECES``, compact the smaller half of its pieces into one."""
        table = self._stored[name]
        if len(table.pieces) > MAX_PIECES:
            pieces = list(table.pieces.values())
            pieces.sort(key=lambda piece: estimate_size_bytes(piece.read(self.spark)))
            small_paths = {
                path for piece in pieces[: -(MAX_PIECES // 2)] for path in piece.paths
            }
            small_df = StoredTable(table.schema, tuple(sorted(small_paths))).read(
                self.spark
            )
            retained_paths = [path for path in table.paths if path not in small_paths]
            compacted = self._write(name, small_df)
            self._stored[name] = dataclasses.replace(
                table, paths=(*retained_paths, *compacted.paths)
            )

    def _without(
        self, name: str, paths: tuple[str, ...], keys: DataFrame
    ) -> tuple[str, ...]:
        """Rewrite ``paths`` without the rows matching ``keys`` and return the resulting paths.

        Assumes each key matches few rows. An unpartitioned piece with a match is rewritten in full.
        In a partitioned piece, only the affected partitions are rewritten, with the same partition
        columns. Individual files are never listed or collected.
        """
        table = StoredTable(self._stored[name].schema, paths)
        affected_dirs = self._folders_with(table, keys)
        if not affected_dirs:
            return paths
        retained_paths, partition_cols = [], []
        for base_path, piece in table.pieces.items():
            if base_path not in affected_dirs:
                retained_paths += piece.paths
            elif (
                path_segments := min(affected_dirs[base_path])
                .removeprefix(base_path)
                .split("/")[1:]
            ):
                partition_cols = [
                    segment.partition("=")[0] for segment in path_segments
                ]
                partition_dirs = piece.paths
                if partition_dirs == (base_path,):
                    partition_dirs = Location(self.spark, base_path).paths(
                        "/".join(f"{c}=*" for c in partition_cols)
                    )
                retained_paths += [
                    path
                    for path in partition_dirs
                    if path not in affected_dirs[base_path]
                ]
        to_rewrite = StoredTable(
            table.schema, tuple(sorted(set().union(*affected_dirs.values())))
        )
        remaining_df = to_rewrite.read(self.spark).join(
            with_join_hint(keys), keys.columns, "left_anti"
        )
        if partition_cols:
            remaining_df = remaining_df.hint("rebalance", *partition_cols)
        return (*retained_paths, *self._write(name, remaining_df, partition_cols).paths)

    def _folders_with(self, table: StoredTable, keys: DataFrame) -> dict[str, set[str]]:
        """Map each piece containing ``keys`` to its matching partitions, or itself if unpartitioned.

        Joining on more IDs than can be broadcast shuffles the table. In that case, an unpartitioned
        piece counts as affected if any of its rows passes the ID range filter. At worst, this
        causes an unnecessary rewrite.
        """
        if not table.paths:
            return {}
        file_col = F.col("_metadata.file_path").alias("_file")
        pruning_filter = _build_pruning_filter(keys)
        partition_suffix = F.regexp_extract(
            "_file", f"({table.partition_pattern})/[^/]*$", 1
        )
        is_large_id_set = _is_single_bigint_key(keys) and not fits_broadcast(keys)
        affected_dirs: dict[str, set[str]] = {}
        scans = []
        for base_path, piece in table.pieces.items():
            piece_df = piece.read(self.spark).select(
                *keys.columns, F.lit(base_path).alias("_piece"), file_col
            )
            candidates_df = piece_df.filter(pruning_filter)
            if is_large_id_set:
                first_row = candidates_df.select(
                    partition_suffix.alias("partition")
                ).first()
                if first_row is None:
                    continue
                if not first_row.partition:
                    affected_dirs[base_path] = {base_path}
                    continue
            scans.append(candidates_df)
        if scans:
            matched_df = reduce(DataFrame.union, scans).join(
                with_join_hint(keys), keys.columns, "left_semi"
            )
            for base_path, suffix in (
                matched_df.select("_piece", partition_suffix).distinct().collect()
            ):
                affected_dirs.setdefault(base_path, set()).add(
                    base_path + unquote(suffix)
                )
        return affected_dirs


def _is_single_bigint_key(keys: DataFrame) -> bool:
    return [dtype for _, dtype in keys.dtypes] == ["bigint"]


def _build_pruning_filter(keys: DataFrame) -> Column:
    """Build an ID range filter to prune the scan, or a no-op unless the key is a single bigint."""
    return build_id_range_filter(keys) if _is_single_bigint_key(keys) else F.lit(True)
