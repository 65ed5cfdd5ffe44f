"""Run vectorized NumPy and Arrow code on executors, in blocks of a few megabytes of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import larder
from larder.llm.arrays import find_run_offsets
from larder.storage.filesystem import FileSystem
from larder.storage.scratch import new_scratch_path

#: Target block size. A task's working memory is a fixed multiple of this or of its longest text.
BLOCK_BYTES = 3 * 1024**2
_CODE_ARCHIVE = "larder-code.zip"

Columns = Mapping[str, pa.Array | np.ndarray | list]


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows from ``df``, whose ``text`` column must not be null.

    ``func`` returns the columns of ``schema`` keyed by name, with any number of rows.
    """
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            columns = func(block)
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks of about ``BLOCK_BYTES`` of text."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]).to_numpy())


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` whose ``row_sizes`` sum to about ``BLOCK_BYTES``."""
    for start, stop in pairwise(
        find_run_offsets(np.cumsum(row_sizes, dtype=np.int64) // BLOCK_BYTES)
    ):
        yield batch.slice(start, stop - start)


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors via shared storage, once per application."""
    sc = spark.sparkContext
    package_dir = Path(larder.__file__).parent
    if not package_dir.is_dir() or any(
        file.endswith(_CODE_ARCHIVE) for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    archive_path = f"{new_scratch_path(spark, 'code')}/{_CODE_ARCHIVE}"
    FileSystem(spark, archive_path).write_bytes(archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
