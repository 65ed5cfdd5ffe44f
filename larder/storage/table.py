"""Versioned, copy-on-write Parquet tables registered in the catalog.

Overwriting Parquet in place corrupts the table if the job fails midway, and is impossible while
the existing rows are an input. Each write therefore goes to a new directory and then commits a
small manifest listing the table's directories. Readers see the previous version until that
manifest exists. Files are never deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from larder.storage import catalog
from larder.storage.catalog import PARTITION, UNPARTITIONED
from larder.storage.filesystem import FileSystem, escape_glob, read_paths, unique_name

PartitionFolders = Mapping[str, str]


@dataclass(frozen=True)
class Version:
    """Manifest of a committed table version."""

    number: int
    columns: str
    #: Directory for each partition value. An unpartitioned table has one key, ``UNPARTITIONED``.
    folders: PartitionFolders
    #: Directory of each processed input, for incrementally maintained tables.
    log: PartitionFolders

    def with_paths(self, transform: Callable[[str], str]) -> Version:
        """Return a copy with ``transform`` applied to every partition and log path."""
        locations = {
            partition: transform(path) for partition, path in self.folders.items()
        }
        log = {label: transform(path) for label, path in self.log.items()}
        return Version(self.number, self.columns, locations, log)

    def same_shape(self, other: Version) -> bool:
        """Return whether the schemas match and both versions are partitioned or neither is."""
        return self.columns == other.columns and (UNPARTITIONED in self.folders) == (
            UNPARTITIONED in other.folders
        )


def partition_value(value: Column) -> Column:
    """Convert a date or bucket number to a string partition value, mapping null to "none"."""
    return coalesce(value.cast("string"), lit("none"))


def collect_partition_values(df: DataFrame, partition_by: Column) -> set[str]:
    """Return the distinct partition values in ``df``."""
    return {
        value
        for (value,) in df.select(partition_value(partition_by)).distinct().collect()
    }


class Table:
    """A versioned table stored under ``root`` and registered in the catalog as ``name``."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._version_files = f"{escape_glob(self.root)}/_versions/[0-9]*.json"

    def version(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        manifest_path = self.files.last_match(self._version_files)
        if manifest_path is None:
            return None
        manifest = Version(**json.loads(self.files.read_text(manifest_path)))
        return manifest.with_paths(lambda path: f"{self.root}/{path}")

    def folders(self) -> PartitionFolders:
        """Return the partition directories, keyed by partition value."""
        current = self.version()
        return current.folders if current else {}

    def log(self) -> PartitionFolders:
        """Return the directories of processed inputs, keyed by label."""
        current = self.version()
        return current.log if current else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions, unaffected by later writes."""
        current = self._stored_version()
        selected = [
            value
            for value in current.folders
            if partitions is None or value in partitions
        ]
        return read_paths(
            self.spark, (current.folders[value] for value in selected), current.columns
        )

    def new_folder(self) -> str:
        """Return a new data directory path. Its files are invisible to readers until committed."""
        return f"{self.root}/{unique_name()}"

    def reset(self, schema_ddl: str, *paths: str) -> None:
        """Reset to a partitioned table with the given schema, containing only ``paths``."""
        self._commit(schema_ddl, {unique_name(): path for path in paths}, {})

    def replace(
        self,
        df: DataFrame,
        partition_by: Column | None = None,
        log: PartitionFolders | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the entire table with ``df``.

        With ``rebalance=False`` there is no shuffle, and each task writes a file for every
        partition it has rows for. This suits large tables with few partitions.
        """
        self._commit(
            _schema_ddl(df), self._write(df, partition_by, rebalance), log or {}
        )

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        partition_by: Column,
        log: PartitionFolders | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` without rewriting the other partitions."""
        unchanged = {
            value: path
            for value, path in self.folders().items()
            if value not in partitions
        }
        written = self._write(df, partition_by, rebalance=True) if partitions else {}
        self._commit(_schema_ddl(df), {**unchanged, **written}, log or {})

    def append(
        self, df: DataFrame, partition_by: Column, log: PartitionFolders
    ) -> None:
        """Append ``df`` as new ``<value>~<suffix>`` partitions without rewriting existing ones."""
        current = self._stored_version()
        suffix = unique_name()
        written = self._write(df, partition_by, rebalance=True)
        added = {f"{value}~{suffix}": path for value, path in written.items()}
        self._commit(current.columns, {**current.folders, **added}, log)

    def add_partition(self, path: str) -> None:
        """Add a fully written Parquet directory as a new partition."""
        current = self._stored_version()
        self._commit(
            current.columns, {**current.folders, unique_name(): path}, current.log
        )

    def sink_folder(self, stream_df: DataFrame) -> str:
        """Return the table's streaming sink directory, creating the table on first use."""
        if self.version() is None:
            path = self.new_folder()
            self.files.make_folder(path)
            self._commit(_schema_ddl(stream_df), {UNPARTITIONED: path}, {})
        self.publish()
        return self.folders()[UNPARTITIONED]

    def replace_log(self, log: PartitionFolders) -> None:
        """Commit new locations for the processed inputs without changing the table's data."""
        current = self._stored_version()
        self._commit(current.columns, current.folders, log)

    def publish(self) -> None:
        """Sync the catalog entry with the latest committed version, as needed in a new session."""
        current = self.version()
        if current and not self._is_published(current):
            self._register(current)

    def superseded_paths(self) -> list[str]:
        """List old manifests and unreferenced directories left by earlier or incomplete writes."""
        referenced = [*self.folders().values(), *self.log().values()]
        data_dirs = self.files.matches(f"{escape_glob(self.root)}/[0-9a-f]*")
        unreferenced = [
            data_dir
            for data_dir in data_dirs
            if not any(path.startswith(data_dir) for path in referenced)
        ]
        return unreferenced + self.files.matches(self._version_files)[:-1]

    def _stored_version(self) -> Version:
        current = self.version()
        if current is None:
            raise FileNotFoundError(
                f"table {self.name} has not been stored in {self.root}"
            )
        return current

    def _write(
        self, df: DataFrame, partition_by: Column | None, rebalance: bool
    ) -> PartitionFolders:
        output_dir = self.new_folder()
        if partition_by is None:
            df.write.parquet(output_dir)
            return {UNPARTITIONED: output_dir}
        output_df = df.withColumn(PARTITION, partition_value(partition_by))
        if rebalance:
            # Write each small partition as one file and split large ones across multiple tasks.
            output_df = output_df.hint("rebalance", PARTITION)
        output_df.write.partitionBy(PARTITION).parquet(output_dir)
        partition_paths = self.files.matches(f"{escape_glob(output_dir)}/{PARTITION}=*")
        return {path.rpartition("=")[2]: path for path in partition_paths}

    def _commit(
        self, schema_ddl: str, locations: PartitionFolders, log: PartitionFolders
    ) -> None:
        current = self.version()
        version = Version(
            current.number + 1 if current else 1, schema_ddl, locations, log
        )
        # Relative paths remain valid if the warehouse is moved or accessed through another URI.
        manifest = version.with_paths(lambda path: path.removeprefix(f"{self.root}/"))
        manifest_path = f"{self.root}/_versions/{version.number:012d}.json"
        self.files.write_text(manifest_path, json.dumps(asdict(manifest), indent=1))
        if current and current.same_shape(version) and self._is_published(current):
            comment = self._comment(version)
            catalog.update_table_locations(
                self.spark, self.name, comment, current.folders, locations
            )
        else:
            self._register(version)

    def _register(self, version: Version) -> None:
        comment = self._comment(version)
        catalog.register_table(
            self.spark, self.name, comment, version.columns, self.root, version.folders
        )

    def _is_published(self, version: Version) -> bool:
        return catalog.get_table_comment(self.spark, self.name) == self._comment(
            version
        )

    def _comment(self, version: Version) -> str:
        return f"Version {version.number} of {self.root}"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {spark_type}" for name, spark_type in df.dtypes)
