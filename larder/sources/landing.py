"""List and read the landing area, a directory tree of CSV files awaiting ingestion.

A file is identified by its folder, relative to the landing area, and its name. A large file may be
split at record boundaries into parts called volumes: ``x.csv`` with the header, then ``x.csv~1``,
``x.csv~2`` and so on. The file counts as complete once ``x.csv`` exists, so that volume must be
written last. Characters that are unsafe in file names are percent-encoded.

Spark tasks cannot choose their output file names, so a volume may also be the only file in a
partition directory named ``landed=<folder>~<name>~<volume index>``, anywhere in the tree.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from larder.settings import FILES_PER_BATCH, LARGE_FILE_BYTES
from larder.sources import csv
from larder.sources.records import read_records
from larder.sources.schemas import Source
from larder.storage.filesystem import FileSystem, escape_glob

#: Partition column used when Spark writes volumes.
LANDED_COLUMN = "landed"
# Both patterns capture the folder, the file name and a suffix that is empty for the first volume.
_FILE_PATH_PATTERN = r"(?s)^(?:(.*)/)?(.*?)(~\d+)?\z"
_PARTITION_PATH_PATTERN = rf"(?:^|/){LANDED_COLUMN}=([^/~]*)~([^/~]*)~0?(\d*)/[^/]*\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def volume_partition_value(folder: str, file_name: str, volume_index: Column) -> Column:
    """Build the ``LANDED_COLUMN`` value for a volume.

    Names are URL-encoded and cannot produce hidden files or path traversal.
    """
    return concat_ws("~", url_encode(folder), url_encode(file_name), volume_index)


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List landed files as ``(folder, file_name, size_bytes, volumes)`` without opening them."""
    return (
        _list_volumes(spark, spark.read, landing_dir)
        .groupBy("folder", "file_name")
        .agg(
            F.sum("volume.size_bytes").alias("size_bytes"),
            collect_list("volume").alias("volumes"),
        )
        .where(array_contains("volumes.has_header", True))
    )


def stream_volumes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a stream with one ``(folder, file_name, volume)`` row per incoming volume."""
    return _list_volumes(spark, create_file_stream_reader(spark), landing_dir)


def read_volumes(
    spark: SparkSession, volumes: Iterable[Row], source: Source
) -> DataFrame:
    """Parse and validate the records in the given volumes, keeping each row's ``file_path``."""
    large_file_bytes = LARGE_FILE_BYTES.of(spark)
    paths_by_options: dict[tuple[bool, bool], list[str]] = {}
    for volume in volumes:
        options = (volume.has_header, volume.size_bytes > large_file_bytes)
        paths_by_options.setdefault(options, []).append(escape_glob(volume.path))
    dfs = (
        read_records(spark, paths, *options)
        for options, paths in paths_by_options.items()
    )
    return csv.parse_records(reduce(DataFrame.union, dfs), source)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits files per micro-batch and accepts files of any age."""
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH.of(spark))
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d")


def _list_volumes(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    relative_path = _relative_path(FileSystem(spark, landing_dir).depth(landing_dir))

    def extract_part(group: int) -> Column:
        from_partition = try_url_decode(
            _percent_decode(regexp_extract("relative", _PARTITION_PATH_PATTERN, group))
        )
        from_path = _percent_decode(
            regexp_extract("relative", _FILE_PATH_PATTERN, group)
        )
        return when(
            col("relative").rlike(_PARTITION_PATH_PATTERN), from_partition
        ).otherwise(from_path)

    # Keep both paths: readers take the plain path, but their output identifies files by URI.
    volume = struct(
        "path", "file_path", "size_bytes", (extract_part(3) == "").alias("has_header")
    )
    return (
        reader.load(
            escape_glob(landing_dir),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
        )
        .select("path", "_metadata.file_path", "length", relative_path)
        .toDF("path", "file_path", "size_bytes", "relative")
        .select(extract_part(1), extract_part(2), volume)
        .toDF("folder", "file_name", "volume")
    )


def _relative_path(depth: int) -> Column:
    """Strip the scheme, host and first ``depth`` directories from a listed file's path."""
    prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/"
    return _percent_decode(regexp_replace("_metadata.file_path", prefix_pattern, ""))


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoding, leaving plus signs and text that cannot be decoded unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
