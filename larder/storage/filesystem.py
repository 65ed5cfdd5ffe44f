"""File operations missing from the DataFrame API, for any file system Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unique_name() -> str:
    """Generate a directory or namespace name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def read_paths(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read literal file or directory paths. ``paths`` may be empty if a schema is given."""
    patterns = [escape_glob(path) for path in paths]
    if patterns:
        return spark.read.load(patterns, file_format, schema)
    return (
        spark.range(0).select(from_json(lit("{}"), schema).alias("row")).select("row.*")
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, resolved against the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` below the file system root."""
        return self._hadoop.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in name order, or None if nothing matches."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._hadoop.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{unique_name()}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)
