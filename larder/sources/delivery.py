"""Parse and unpack deliveries. A delivery stores CSV files as a table with one row per record.

Its columns are ``record_id``, ``folder``, ``file_name``, ``record_no`` (1 for a file's header)
and ``record_text``. It can be parsed directly or unpacked into a landing area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    inline,
    when,
)

from larder.sources import csv
from larder.sources.landing import LANDED_COLUMN, list_files, volume_partition_value
from larder.sources.schemas import SOURCES, Source
from larder.storage.filesystem import FileSystem, unique_name

#: Columns that identify a file, both in a delivery and in the landing area.
FILE_KEY_COLUMNS = ["folder", "file_name"]
DELIVERY_DDL = "record_id bigint, folder string, file_name string, record_no bigint, record_text string"
#: Files with more records than this are split into multiple volumes (file parts).
RECORDS_PER_VOLUME = 100_000


def get_source_records(delivery: DataFrame, source: Source) -> DataFrame:
    """Return the records from one source's files, including headers."""
    return delivery.where(col("file_name").isin(*source.file_names))


def get_accepted_records(delivery: DataFrame, source: Source) -> DataFrame:
    """Return a source's typed rows, excluding headers and invalid records."""
    records = (
        get_source_records(delivery, source)
        .where("record_no > 1")
        .select("record_text")
    )
    return csv.select_valid_rows(csv.parse_records(records, source), source)


def get_rejected_records(delivery: DataFrame) -> DataFrame:
    """Return the records a load would reject, with the reason and failing column, in one scan."""
    validation_exprs = (
        when(
            col("file_name").isin(*source.file_names),
            csv.build_validation_column(source),
        )
        for source in SOURCES.values()
    )
    return delivery.where("record_no > 1").select(
        "record_id",
        "folder",
        "file_name",
        "record_no",
        inline(array_compact(array(coalesce(*validation_exprs)))),
        "record_text",
    )


def unpack_delivery(
    delivery: DataFrame,
    landing_dir: str,
    verbatim: bool = False,
    records_per_volume: int = RECORDS_PER_VOLUME,
) -> None:
    """Write the delivery's files to the landing area, skipping files that already exist.

    Large files are split into volumes so they can be written and read in parallel. Tasks write to
    a hidden staging directory, and a single rename then publishes all files together.
    Readers skip blank lines, so empty records are quoted unless ``verbatim`` is set.
    """
    spark = delivery.sparkSession
    dir_name = f"delivery-{unique_name()}"
    fs = FileSystem(spark, landing_dir)
    if fs.exists(landing_dir):
        delivery = delivery.join(
            list_files(spark, landing_dir), FILE_KEY_COLUMNS, "left_anti"
        )
    if not verbatim:
        delivery = delivery.replace("", '""', "record_text")
    volume_index = floor((col("record_no") - 1) / records_per_volume)
    (
        delivery.repartition(*FILE_KEY_COLUMNS, volume_index)
        .withColumn(
            LANDED_COLUMN, volume_partition_value(*FILE_KEY_COLUMNS, volume_index)
        )
        .sortWithinPartitions(LANDED_COLUMN, "record_no", "record_id")
        .select(LANDED_COLUMN, "record_text")
        .write.partitionBy(LANDED_COLUMN)
        .option("maxRecordsPerFile", 0)
        .text(f"{landing_dir}/_{dir_name}", compression="none", lineSep="\n")
    )
    fs.move(f"{landing_dir}/_{dir_name}", f"{landing_dir}/{dir_name}")
