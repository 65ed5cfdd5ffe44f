"""Library settings. They are read from the Spark config, so they can be set with ``--conf``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", int, str)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    """A Spark config key and its default value."""

    key: str
    default: Value

    def of(self, spark: SparkSession) -> Value:
        """Return the value configured in the session, or the default if unset."""
        return type(self.default)(spark.conf.get(self.key, str(self.default)))


#: Name prefix for the warehouse's three namespaces.
WAREHOUSE_NAME = Setting("spark.larder.warehouseName", "larder")
#: Minimum row count for a hot key. Smaller keys are not worth splitting.
HOT_KEY_ROWS = Setting("spark.larder.hotKeyRows", 100_000)
#: CSV files above this size are read by multiple tasks instead of one, with identical results.
LARGE_FILE_BYTES = Setting("spark.larder.largeFileBytes", 32 * 1024**2)
#: Maximum number of files per load commit, which bounds the work lost on failure.
FILES_PER_LOAD = Setting("spark.larder.filesPerLoad", 50_000)
#: Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.larder.filesPerBatch", 1000)
#: Approximate rows per bucket. An incremental report reads one bucket per compacted log for an id.
LOG_BUCKET_ROWS = Setting("spark.larder.logBucketRows", 100_000)
#: Fact tables with up to this many input rows are shuffled by month to avoid small files.
LARGE_FACT_ROWS = Setting("spark.larder.largeFactRows", 1_000_000)
