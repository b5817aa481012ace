"""Named Parquet tables stored in a directory.

Tables are discovered in two ways. Input tables are files or directories named ``<table>.parquet``.
Tables written by a job are listed in the latest release manifest, a small JSON file under
``_releases`` (see ``pulsemart.sources.release``), and take precedence.
"""

import json
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsemart.model.schema import SCHEMAS
from pulsemart.operators.joins import with_join_hint
from pulsemart.sources.files import Location

RELEASES_DIR = "_releases"


def get_manifest_path(folder: Location, release_number: int) -> Location:
    """Return the path of the manifest file for a release."""
    return folder / f"{RELEASES_DIR}/{release_number:010d}.json"


def _find_latest_release_number(folder: Location) -> int:
    """Find the latest release number by exponential search. Relies on consecutive numbering."""

    def is_missing(release_number: int) -> bool:
        return not get_manifest_path(folder, release_number).exists()

    if is_missing(1):
        # Either there are no releases or the oldest were deleted, so fall back to a listing.
        return int(
            next((folder / RELEASES_DIR).names("*.json"), "0").removesuffix(".json")
        )
    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the Parquet files or directories that contain its data.

    A *piece* is the output of a single write or input delivery. It may be partitioned into
    directories such as ``date_key=2025-01-01``; once some partitions are replaced, the remaining
    ones are listed individually. ``pending`` holds a small set of upserts that are merged on read,
    superseding base rows with the same ``key``.
    """

    schema: StructType
    paths: tuple[str, ...]
    pending: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def select(self, columns: Sequence[str]) -> "StoredTable":
        """Return a projection onto ``columns``, backed by the same files."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    @property
    def partition_pattern(self) -> str:
        """A regular expression matching the ``column=value`` partition segments of a path."""
        return f"(?:/(?:{'|'.join(map(re.escape, self.schema.names))})=[^/]*)*"

    @property
    def pieces(self) -> dict[str, "StoredTable"]:
        """The base (non-pending) data, grouped by the base path of each piece."""
        paths_by_base: dict[str, list[str]] = {}
        for path in self.paths:
            paths_by_base.setdefault(
                re.sub(f"{self.partition_pattern}$", "", path), []
            ).append(path)
        return {
            base_path: StoredTable(self.schema, tuple(paths))
            for base_path, paths in paths_by_base.items()
        }

    @property
    def layers(self) -> list["StoredTable"]:
        """The base data and the pending upserts as separate tables, omitting any with no paths."""
        return [
            StoredTable(self.schema, paths)
            for paths in (self.paths, self.pending)
            if paths
        ]

    @property
    def all_versions(self) -> "StoredTable":
        """The table including superseded rows. It has the same keys and needs no join to read."""
        return StoredTable(self.schema, self.paths + self.pending)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with pending upserts applied and columns in schema order."""

        def read_piece(base_path: str | None, piece: StoredTable) -> DataFrame:
            # Spark only discovers partition values from directories below the base path.
            options = (
                {"basePath": base_path}
                if base_path and piece.paths != (base_path,)
                else {}
            )
            return (
                spark.read.schema(self.schema).options(**options).parquet(*piece.paths)
            )

        pieces = self.pieces or {None: self}
        df = reduce(DataFrame.unionByName, map(read_piece, pieces, pieces.values()))
        if self.pending:
            pending_df = StoredTable(self.schema, self.pending).read(spark)
            unchanged_df = df.join(
                with_join_hint(pending_df.select(*self.key)),
                list(self.key),
                "left_anti",
            )
            df = unchanged_df.unionByName(pending_df)
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def search(
        self, spark: SparkSession, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``filter_fn(self.read(spark))``, filtering before the anti-join on pending keys.

        ``filter_fn`` must evaluate each row independently and preserve its columns.
        """
        if not self.pending:
            return filter_fn(self.read(spark))
        base_df, pending_df = (
            StoredTable(self.schema, x).read(spark) for x in (self.paths, self.pending)
        )
        versions_df = base_df.selectExpr("*", "true AS _older").union(
            pending_df.selectExpr("*", "false")
        )
        matched_df = filter_fn(versions_df)
        superseded_keys = with_join_hint(
            pending_df.selectExpr(*self.key, "true AS _older")
        )
        current_df = matched_df.join(
            superseded_keys, superseded_keys.columns, "left_anti"
        )
        return current_df.select(matched_df.columns).drop("_older")


@dataclass(frozen=True)
class Manifest:
    """The metadata of one release: its tables and the job state recorded in ``progress``.

    Paths inside the root directory are serialized as relative paths so that it can be moved.
    """

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: Location) -> "Manifest":
        """Load the latest manifest, or return an empty one if nothing has been published."""
        latest_number = _find_latest_release_number(folder)
        if not latest_number:
            return cls()
        content = json.loads(get_manifest_path(folder, latest_number).read_text())
        root = str(folder)

        def to_absolute(paths: Sequence[str]) -> tuple[str, ...]:
            return tuple(
                root + path[1:] if path.startswith("./") else path for path in paths
            )

        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                to_absolute(table["paths"]),
                to_absolute(table["pending"]),
                tuple(table["key"]),
            )
            for name, table in content["tables"].items()
        }
        return cls(content["number"], tables, content["progress"])

    def to_json(self, folder: Location) -> str:
        """Serialize the manifest to JSON."""
        root = f"{folder}/"

        def to_relative(paths: Sequence[str]) -> list[str]:
            return [
                f"./{path[len(root) :]}" if path.startswith(root) else path
                for path in paths
            ]

        tables = {
            name: {
                "paths": to_relative(table.paths),
                "pending": to_relative(table.pending),
                "key": table.key,
                "schema": table.schema.jsonValue(),
            }
            for name, table in sorted(self.tables.items())
        }
        return json.dumps(
            {"number": self.number, "progress": self.progress, "tables": tables}
        )


class Tables(Mapping[str, DataFrame]):
    """A snapshot of tables as of the time they were opened, keyed by name."""

    def __init__(self, spark: SparkSession, stored: Mapping[str, StoredTable]) -> None:
        self.spark = spark
        self.stored = dict(stored)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.locate(name).read(self.spark)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def __or__(self, other: "Tables") -> "Tables":
        """Merge two sets of tables, with ``other`` taking precedence on name conflicts."""
        return Tables(self.spark, self.stored | other.stored)

    def locate(self, name: str) -> StoredTable:
        """Return a table's storage metadata."""
        if name not in self.stored:
            raise KeyError(f"there is no table {name!r}, only {sorted(self.stored)}")
        return self.stored[name]


type Source = str | os.PathLike[str] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in a directory. An existing ``Tables`` instance is returned unchanged."""
    if isinstance(source, Tables):
        return source
    folder = Location(spark, os.fspath(source))
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    root = str(folder)
    file_names = folder.names("{" + ",".join(SCHEMAS) + "}.parquet")
    table_names = [file_name.removesuffix(".parquet") for file_name in file_names]
    input_tables = {
        name: StoredTable(SCHEMAS[name], (f"{root}/{name}.parquet",))
        for name in table_names
    }
    return Tables(spark, {**input_tables, **Manifest.latest(folder).tables})
