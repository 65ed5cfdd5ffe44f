"""Materialize intermediate tables to shared storage and salt joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from larder.session import get_shuffle_partitions
from larder.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The target size of a salt bucket is the average row count per task divided by this value.
_SLICES_PER_TASK = 2
#: Keys with at most this many rows are never salted.
_MIN_SLICE_SIZE = 64


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss.

    Shuffle files are cleaned up right after the write, since nothing reads them again. Shuffle
    disk usage for a multi-step job is then bounded by its largest step, not the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store_with_metrics(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Call ``store`` and return the result with its aggregate ``metrics``, using 0 for null."""
    # An Observation would avoid this small job, but in Spark 4.1 it leaves the session unable to
    # apply fitted MLlib models.
    stored = store(rows)
    return stored, [value or 0 for value in stored.agg(*metrics).collect()[0]]


class KeyCounts:
    """A materialized summary with one row per key and that key's row count in ``n_rows``.

    The counts are used to salt hot keys. A key is hot if its rows exceed one salt bucket, so there
    are at most twice as many hot keys as shuffle partitions, which is few enough to broadcast.
    """

    def __init__(self, summary: DataFrame, keys: list[str], *metrics: Column) -> None:
        """Materialize ``summary`` and expose any extra aggregate ``metrics`` as ``measured``."""
        count_metrics = F.sum("n_rows"), F.max("n_rows")
        self.table, (total_rows, max_rows, *self.measured) = store_with_metrics(
            summary, *count_metrics, *metrics
        )
        self.keys = keys
        n_buckets = _SLICES_PER_TASK * get_shuffle_partitions(summary.sparkSession)
        self._slice_rows = max(_MIN_SLICE_SIZE, -(-total_rows // n_buckets))
        self._has_hot_keys = max_rows > self._slice_rows

    def hot(self) -> DataFrame:
        """Return the summary rows for hot keys."""
        return self.table.where(col("n_rows") > self._slice_rows)

    def sliced(self, rows: DataFrame, salt_columns: list[str]) -> DataFrame:
        """Add a salt column, ``slice``, that distributes hot keys by a hash of ``salt_columns``."""
        hot_keys = self.hot().select(*self.keys, self._slices().alias("slices"))
        salt = pmod(xxhash64(*salt_columns), coalesce("slices", lit(1)))
        joined = rows.join(broadcast(hot_keys), self.keys, "left")
        return joined.withColumn("slice", salt).drop("slices")

    def join(self, rows: DataFrame, table: DataFrame | None = None) -> DataFrame:
        """Inner join ``rows`` to the summary, or to a ``table`` with its counts, salting hot keys."""
        table = self.table if table is None else table
        if not self._has_hot_keys:
            return rows.join(table, self.keys)
        replicated = table.withColumn(
            "slice", explode(sequence(lit(0), self._slices() - 1))
        )
        return (
            self.sliced(rows, rows.columns)
            .join(replicated, [*self.keys, "slice"])
            .drop("slice")
        )

    def _slices(self) -> Column:
        return ceil(col("n_rows") / self._slice_rows)


def n_rows() -> Column:
    """Return the row count aggregate required by a ``KeyCounts`` summary."""
    return count("*").alias("n_rows")
