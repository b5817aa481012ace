"""Compaction and retention helpers for published tables."""

from pyspark.sql import SparkSession

from pulsemart.sources.files import Location, get_path_and_ancestors
from pulsemart.sources.release import Release
from pulsemart.sources.tables import Manifest, Tables


def compact_table(spark: SparkSession, target: str, table: str) -> Tables:
    """Compact a table fragmented by repeated appends into evenly sized files."""
    release = Release(spark, target)
    release.replace(table, release.tables[table].hint("rebalance"))
    return release.publish()


def superseded_folders(spark: SparkSession, target: str) -> list[str]:
    """List data directories not referenced by the latest release, for use by a retention policy.

    Directories of a release that may still be in progress are excluded. Readers of an earlier
    release, and targets shallow-cloned from one, may still depend on the listed directories.
    """
    folder = Location(spark, target)
    manifest = Manifest.latest(folder)
    paths = {
        path
        for table in manifest.tables.values()
        for path in table.paths + table.pending
    }
    referenced_paths = {
        parent for path in paths for parent in get_path_and_ancestors(path)
    }
    data_dirs = {
        f"{folder}/{table}/{dir_name}"
        for table in folder.names("[a-z]*")
        for dir_name in (folder / table).names("[0-9]" * 6 + "*-" + "[0-9a-f]" * 12)
        if int(dir_name.partition("-")[0]) <= manifest.number
    }
    return sorted(data_dirs - referenced_paths)
