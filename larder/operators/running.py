"""Running sums and previous values over ordered groups of any size.

A window function processes each group in a single task, so oversized groups are range-partitioned
into consecutive slices instead. Each slice is scanned independently, and a one-row summary per
slice propagates totals and last values to the following slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from larder.functions.measures import zero_if_null
from larder.operators.skew import find_hot_key_hashes, get_salt_bucket_count
from larder.storage.scratch import materialize

NamedColumns = Mapping[str, Column]


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: NamedColumns | None = None,
    latest: NamedColumns | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    Each expression in ``sums`` is summed over the preceding rows, giving 0 if there are none.
    Each expression in ``latest`` yields its last non-null value among the preceding rows.
    Ties in ``order`` are ordered arbitrarily. ``df`` is evaluated more than once.
    """
    sums, latest = sums or {}, latest or {}
    window_cols = _build_window_columns(keys, order, sums, latest)
    hot_hashes = find_hot_key_hashes(df, keys)
    if not hot_hashes:
        return df.withColumns(window_cols)
    is_hot = xxhash64(*keys).isin(hot_hashes)
    hot_df = _add_running_aggregates_by_slice(
        _slices(df.where(is_hot), keys, order), sums, latest
    )
    return df.where(~is_hot).withColumns(window_cols).unionByName(hot_df)


def _build_window_columns(
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: NamedColumns,
    latest: NamedColumns,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: zero_if_null(F.sum(value).over(window))
            for name, value in sums.items()
        },
        **{
            name: last(value, ignorenulls=True).over(window)
            for name, value in latest.items()
        },
    }


def _slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's ``_slice`` (group and partition number) and its ``_position`` in that slice.

    The result is materialized because Spark resamples the range boundaries for each query.
    """
    group = struct(*keys).alias("group")
    # Break ties by source partition ID so that even large runs of duplicates are split.
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_salt_bucket_count(df.sparkSession), *keys, *order, "_origin"
        )
        .sortWithinPartitions(*keys, *order)
        .select(
            *df.columns,
            struct(group, spark_partition_id().alias("number")).alias("_slice"),
            monotonically_increasing_id().alias("_position"),
        )
    )


def _add_running_aggregates_by_slice(
    df: DataFrame, sums: NamedColumns, latest: NamedColumns
) -> DataFrame:
    summaries = df.groupBy("_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), col("_position"))).alias(name)
            for name, value in latest.items()
        ),
    )
    prefix_cols = _build_window_columns(
        ["_slice.group"],
        ["_slice.number"],
        {name: col(name) for name in sums},
        {name: col(name) for name in latest},
    )
    # Safe to broadcast: with one row per slice, the size scales with task count, not data volume.
    prefix_aggregates = summaries.withColumns(prefix_cols).select(
        "_slice", struct(*prefix_cols).alias("_carried")
    )
    return (
        df.withColumns(_build_window_columns(["_slice"], ["_position"], sums, latest))
        .join(broadcast(prefix_aggregates), "_slice")
        .withColumns({name: col(name) + col("_carried")[name] for name in sums})
        .withColumns({name: coalesce(name, col("_carried")[name]) for name in latest})
        .drop("_slice", "_position", "_carried")
    )
