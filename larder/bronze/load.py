"""Load landed files into the bronze tables.

A *load* ingests a batch of files from one source. In a single pass, with no shuffle, it writes
the accepted and rejected rows to a new folder, along with a file manifest. Adding that folder to
the table commits the rows and the load history atomically, so an interrupted run never leaves a
file partially loaded, and the next run resumes with the remaining files.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, expr, lit

from larder.concurrency import parallel_map
from larder.functions.measures import sum_or_zero
from larder.settings import FILES_PER_LOAD
from larder.sources.landing import list_files, read_volumes
from larder.sources.schemas import SOURCE_BY_FILE_NAME, SOURCES, Source
from larder.storage.catalog import PARTITION
from larder.storage.filesystem import read_paths
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse

# Layout of a load folder.
_ROWS_DIR = "rows"
_ACCEPTED_DIR = f"{_ROWS_DIR}/outcome=accepted"
_REJECTED_DIR = f"{_ROWS_DIR}/outcome=rejected"
_MANIFEST_FILE = "files.json"


@dataclass(frozen=True)
class StagedLoad:
    """A fully written load, invisible to readers until ``append`` or ``replace_all`` commits it."""

    table: Table
    source: Source
    folder: str

    def rows(self) -> DataFrame:
        """Read the accepted rows."""
        return read_paths(
            self.table.spark, [f"{self.folder}/{_ACCEPTED_DIR}"], self.source.ddl
        )

    def append(self) -> None:
        """Append the accepted rows to the table as a new partition."""
        self.table.add_partition(f"{self.folder}/{_ACCEPTED_DIR}")

    def replace_all(self) -> None:
        """Overwrite the table with this load."""
        self.table.reset(self.source.ddl, f"{self.folder}/{_ACCEPTED_DIR}")


def stage_load(warehouse: Warehouse, source: str, files: Sequence[Row]) -> StagedLoad:
    """Stage the rows and manifest of the given landed files in a new folder."""
    volumes = (volume for file in files for volume in file.volumes)
    validated_df = read_volumes(warehouse.spark, volumes, SOURCES[source])
    outcome = expr("IF(reason IS NULL, 'accepted', 'rejected')")
    writer = validated_df.withColumn("outcome", outcome).write.partitionBy("outcome")
    return _write(warehouse, source, writer, _ROWS_DIR, files)


def seed_table(warehouse: Warehouse, source: str, df: DataFrame) -> None:
    """Initialize a bronze table from a typed DataFrame instead of landed files."""
    _write(warehouse, source, df.write, _ACCEPTED_DIR, []).replace_all()


def reset_tables(warehouse: Warehouse, sources: Iterable[str] = SOURCES) -> None:
    """Create empty bronze tables with their declared schemas and no load history."""
    parallel_map(
        warehouse.spark,
        lambda source: warehouse.table("bronze", source).reset(SOURCES[source].ddl),
        sources,
    )


def find_pending_files(
    warehouse: Warehouse, landing: str, sources: Collection[str] = SOURCES
) -> DataFrame:
    """Return the landed files for ``sources`` that have not been loaded yet."""
    file_names = [name for source in sources for name in SOURCES[source].file_names]
    return (
        list_files(warehouse.spark, landing)
        .where(col("file_name").isin(file_names))
        .join(
            read_load_history(warehouse, sources), ["folder", "file_name"], "left_anti"
        )
    )


def find_latest_export(warehouse: Warehouse, landing: str, source: str) -> Row | None:
    """Return the source's latest landed file by folder name, unless a later one was loaded."""
    (watermark,) = read_load_history(warehouse, [source]).agg(F.max("folder")).first()
    files_df = list_files(warehouse.spark, landing)
    exports_df = files_df.where(col("file_name").isin(*SOURCES[source].file_names))
    return (
        exports_df.where(col("folder") >= (watermark or ""))
        .orderBy(desc("folder"))
        .first()
    )


def load_files(
    warehouse: Warehouse,
    landing: str,
    sources: Collection[str] = SOURCES,
    max_files: int | None = None,
) -> int:
    """Load pending files, up to ``max_files`` if given, and return the number loaded."""
    parallel_map(
        warehouse.spark, lambda source: register_table(warehouse, source), sources
    )
    pending = islice(
        find_pending_files(warehouse, landing, sources).toLocalIterator(), max_files
    )
    loaded_count = 0
    while batch := list(islice(pending, FILES_PER_LOAD.of(warehouse.spark))):
        files_by_source: dict[str, list[Row]] = {}
        for file in batch:
            files_by_source.setdefault(
                SOURCE_BY_FILE_NAME[file.file_name].name, []
            ).append(file)
        parallel_map(
            warehouse.spark,
            lambda item: _load(warehouse, *item),
            files_by_source.items(),
        )
        loaded_count += len(batch)
    return loaded_count


def read_load_history(
    warehouse: Warehouse, sources: Iterable[str] = SOURCES
) -> DataFrame:
    """Return one ``(folder, file_name, source, file_paths)`` row per loaded file."""
    manifests = [
        f"{folder}/{_MANIFEST_FILE}"
        for folder in _list_load_folders(warehouse, sources)
    ]
    schema = "folder string, file_name string, source string, file_paths array<string>"
    return read_paths(warehouse.spark, manifests, schema, "json")


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return the number of records read, loaded and rejected for each loaded file."""
    counts_df = (
        _read_loads(
            warehouse, [_ACCEPTED_DIR, _REJECTED_DIR], "file_path string, reason string"
        )
        .groupBy("file_path")
        .agg(count("*").alias("records"), count("reason").alias("rejects"))
    )
    return (
        _read_loaded_paths(warehouse)
        .join(counts_df, "file_path", "left")
        .groupBy("folder", "file_name", "source")
        .agg(
            sum_or_zero("records").alias("records_read"),
            sum_or_zero(col("records") - col("rejects")).alias("rows_loaded"),
            sum_or_zero("rejects").alias("rows_rejected"),
        )
    )


def list_load_labels(warehouse: Warehouse) -> list[str]:
    """Return the partition label of every committed load."""
    return [
        label
        for source in SOURCES
        for label in warehouse.table("bronze", source).folders()
    ]


def build_table_report(
    warehouse: Warehouse, previous_loads: Sequence[str]
) -> DataFrame:
    """Return each bronze table's file count, row count and rows added since ``previous_loads``."""

    def count_rows(source: str) -> DataFrame:
        return warehouse.spark.table(warehouse.table("bronze", source).name).agg(
            lit(source).alias("source"),
            count("*").alias("row_count"),
            count_if(~col(PARTITION).isin(*previous_loads)).alias(
                "rows_added_last_run"
            ),
        )

    file_counts_df = (
        read_load_history(warehouse)
        .groupBy("source")
        .agg(count("*").alias("files_loaded"))
    )
    return (
        reduce(DataFrame.union, map(count_rows, SOURCES))
        .join(file_counts_df, "source", "left")
        .fillna(0, "files_loaded")
        .select("source", "files_loaded", "row_count", "rows_added_last_run")
    )


def read_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Return rejected records with their source file, rejection reason and failing column."""
    schema = "file_path string, reason string, column_name string, record_text string"
    rejected_df = _read_loads(warehouse, [_REJECTED_DIR], schema)
    return (
        _read_loaded_paths(warehouse).join(rejected_df, "file_path").drop("file_path")
    )


def register_table(warehouse: Warehouse, source: str) -> None:
    """Register a bronze table in the catalog, creating it if it does not exist."""
    table = warehouse.table("bronze", source)
    if table.version():
        table.publish()
    else:
        table.reset(SOURCES[source].ddl)


def _write(
    warehouse: Warehouse,
    source: str,
    writer: DataFrameWriter,
    subdir: str,
    files: Sequence[Row],
) -> StagedLoad:
    table = warehouse.table("bronze", source)
    folder = table.new_folder()
    writer.parquet(f"{folder}/{subdir}")
    for outcome_dir in (_ACCEPTED_DIR, _REJECTED_DIR):
        table.files.make_folder(f"{folder}/{outcome_dir}")
    entries = (
        {
            "folder": file.folder,
            "file_name": file.file_name,
            "source": source,
            "file_paths": [volume.file_path for volume in file.volumes],
        }
        for file in files
    )
    table.files.write_text(
        f"{folder}/{_MANIFEST_FILE}", "\n".join(map(json.dumps, entries))
    )
    return StagedLoad(table, SOURCES[source], folder)


def _load(warehouse: Warehouse, source: str, files: Sequence[Row]) -> None:
    stage_load(warehouse, source, files).append()


def _list_load_folders(warehouse: Warehouse, sources: Iterable[str]) -> list[str]:
    return [
        folder.removesuffix(f"/{_ACCEPTED_DIR}")
        for source in sources
        for folder in warehouse.table("bronze", source).folders().values()
    ]


def _read_loads(warehouse: Warehouse, subdirs: Sequence[str], schema: str) -> DataFrame:
    paths = [
        f"{folder}/{subdir}"
        for folder in _list_load_folders(warehouse, SOURCES)
        for subdir in subdirs
    ]
    return read_paths(warehouse.spark, paths, schema)


def _read_loaded_paths(warehouse: Warehouse) -> DataFrame:
    return read_load_history(warehouse).select(
        "folder", "file_name", "source", explode("file_paths").alias("file_path")
    )
