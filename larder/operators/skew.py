"""Detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from larder.session import get_shuffle_partitions
from larder.settings import HOT_KEY_ROWS

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 100
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 4


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key with more rows than the average shuffle partition.

    There are fewer such keys than partitions, which bounds the list. Counts are estimated from a
    sample and only affect partitioning, so a misclassified key costs time but never changes results.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS / hot_key_threshold)
    sample_counts = dict(
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .count()
        .where(col("count") >= hot_key_threshold * fraction)
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = sample_counts.pop(None, 0) / num_partitions
    return [
        key_hash
        for key_hash, count in sample_counts.items()
        if count > avg_partition_rows
    ]


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets used to split hot keys."""
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
