"""Per-ID state for incremental reports, organized for efficient lookups of a few IDs.

The log maps labels to folders. Each new increment is written to an unbucketed folder. Compaction
hashes entries by ID into buckets of bounded size, so a lookup reads only the buckets for its IDs.
It also merges in compacted folders that are no larger than its output, so both the number of
compacted folders and write amplification grow logarithmically with the size of the history.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from larder.settings import LOG_BUCKET_ROWS
from larder.storage.filesystem import FileSystem, escape_glob, read_paths
from larder.storage.table import PartitionFolders, Table

#: A compacted folder's label is this prefix followed by its bucket count, a power of two.
_COMPACTED_PREFIX = "merged-into-"


@dataclass(frozen=True)
class EntryLog:
    """The entry log of ``table``, keyed by the column named in ``entry_id``."""

    table: Table
    entry_id: str

    @property
    def spark(self) -> SparkSession:
        """The table's Spark session."""
        return self.table.spark

    def candidates(self, incoming: DataFrame) -> DataFrame:
        """Read the part of the log that may contain earlier entries for the IDs in ``incoming``."""
        log, paths = self.table.log(), []
        compacted = _get_compacted_folders(log)
        if compacted:
            bucket_ids = {
                n
                for (n,) in incoming.select(self._bucket(max(compacted)))
                .distinct()
                .collect()
            }
            bucket_paths = {
                f"{folder}/bucket={n % num_buckets}"
                for num_buckets, folder in compacted.items()
                for n in bucket_ids
            }
            paths = list(
                filter(FileSystem(self.spark, self.table.root).exists, bucket_paths)
            )
        paths += [folder for folder in log.values() if folder not in compacted.values()]
        # When IDs increase over time, the range filter also lets the scan skip older row groups.
        min_id, max_id = incoming.agg(
            F.min(self.entry_id), F.max(self.entry_id)
        ).first()
        in_range = col(self.entry_id).between(min_id, max_id)
        return read_paths(self.spark, paths, incoming.schema).where(in_range)

    def merge(self, keep: str, at: int) -> None:
        """Compact increments except ``keep`` once there are ``at`` of them or they fill a bucket.

        Compaction discards their labels, so these increments must not be replayed.
        """
        log = self.table.log()
        rows_per_bucket = LOG_BUCKET_ROWS.of(self.spark)
        compacted = _get_compacted_folders(log)
        input_folders = [
            log[label]
            for label in log.keys() - {keep}
            if not label.startswith(_COMPACTED_PREFIX)
        ]
        num_rows = self._read(input_folders).count() if input_folders else 0
        if len(input_folders) < at and num_rows < rows_per_bucket:
            return
        num_buckets = 1 << (max(num_rows - 1, 0) // rows_per_bucket).bit_length()
        while any(size <= num_buckets for size in compacted):
            input_folders += [
                compacted.pop(size) for size in sorted(compacted) if size <= num_buckets
            ]
            num_buckets = (
                1
                << (
                    max(self._read(input_folders).count() - 1, 0) // rows_per_bucket
                ).bit_length()
            )
        new_log = {
            label: folder
            for label, folder in log.items()
            if folder not in input_folders
        }
        entries = self._read(input_folders)
        output_folder = self.table.new_folder()
        if not entries.isEmpty():
            bucketed = entries.withColumn(
                "bucket", self._bucket(num_buckets)
            ).repartition("bucket")
            sorted_entries = bucketed.sortWithinPartitions("bucket", self.entry_id)
            sorted_entries.write.partitionBy("bucket").parquet(output_folder)
            new_log[f"{_COMPACTED_PREFIX}{num_buckets}"] = output_folder
        self.table.replace_log(new_log)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.entry_id), lit(num_buckets))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(
            *map(escape_glob, folders), recursiveFileLookup=True
        )


def _get_compacted_folders(log: PartitionFolders) -> dict[int, str]:
    """Return the compacted folders keyed by bucket count, which is unique per folder."""
    labels = (label for label in log if label.startswith(_COMPACTED_PREFIX))
    return {int(label.removeprefix(_COMPACTED_PREFIX)): log[label] for label in labels}
