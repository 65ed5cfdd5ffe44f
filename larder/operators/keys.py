"""Detect primary key violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.storage.scratch import materialize


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key_value, row_count)`` for each duplicate or null key."""
    counts = df.groupBy(col(key).alias("key_value")).agg(count("*").alias("row_count"))
    return counts.where("row_count > 1 OR key_value IS NULL")


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the ``find_invalid_keys`` result with string keys and a ``distinct_rows`` count.

    ``distinct_rows`` is 1 for exact duplicates. Keys are counted first so that only the few rows
    with an invalid key are compared on all columns.
    """
    invalid_keys = materialize(find_invalid_keys(df, key).select("key_value"))
    return (
        df.join(invalid_keys, col(key).eqNullSafe(col("key_value")), "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).cast("string").alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
    )
