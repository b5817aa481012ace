"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import SparkSession


def get_path_and_ancestors(path: str) -> set[str]:
    """Return a path and all of its ancestor directories."""
    return set(accumulate(path.split("/"), "{}/{}".format))


class Location:
    """A file or directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.getFileStatus(self._path).isFile()

    def names(self, pattern: str) -> Iterator[str]:
        """Yield entry names matching a glob in reverse order; none if the directory is missing."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return (matches[i].getPath().getName() for i in reversed(range(len(matches))))

    def paths(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob, which may span several levels."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return [match.getPath().toString() for match in matches]

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename a file, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def remove(self) -> None:
        """Recursively delete a directory. Use only for intermediate results written by this run."""
        self._files.delete(self._path, True)
