"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from larder.concurrency import parallel_map
from larder.storage.filesystem import read_paths, unique_name


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for this application under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/larder/{app_id}/{prefix}-{unique_name()}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, optionally in the ``reader`` session.

    This truncates the lineage. Unlike an RDD checkpoint, the Parquet output is compressed,
    supports column pruning, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return read_paths(reader or rows.sparkSession, [path], rows.schema)


def snapshot_queries(spark: SparkSession, queries: Iterable[str]) -> DataFrame:
    """Snapshot and union SQL query results. Queries run separately to parallelize planning."""
    snapshots = parallel_map(
        spark, lambda query: materialize(spark.sql(query)), queries
    )
    return reduce(DataFrame.union, snapshots)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition``, for iterative algorithms."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.where(condition).count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, leaving no files. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
