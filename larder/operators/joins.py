"""Skew-tolerant joins of headers to lines and of events to versions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from larder.operators.running import add_running_aggregates
from larder.operators.skew import find_hot_key_hashes, get_salt_bucket_count
from larder.storage.scratch import materialize

JoinType = Literal["inner", "left"]

#: Up to this many versions per key, a range join is cheaper than a window-based join.
MAX_RANGE_JOIN_VERSIONS = 64


def salted_join(
    headers: DataFrame, lines: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join headers and lines with a non-null ``key``, salting hot keys to spread them across tasks.

    When a key is hot on one side, those rows are hashed into salt buckets and its rows on the other
    side are replicated to every bucket. Spark's built-in skew handling cannot do this for the right
    side of a left join. Without hot keys this is a plain sort-merge join, since both sides grow
    with the data.
    """
    headers = headers.dropna(subset=key)
    lines = lines.dropna(subset=key)
    tagged_keys = headers.select(key, lit("headers")).union(
        lines.select(key, lit("lines"))
    )
    hot_hashes = find_hot_key_hashes(tagged_keys.toDF("key", "side"), ["key", "side"])
    if not hot_hashes:
        return headers.hint("merge").join(lines, key, how)
    is_hot_in_lines = xxhash64(key, lit("lines")).isin(hot_hashes)
    is_hot_in_headers = (
        xxhash64(key, lit("headers")).isin(hot_hashes) & ~is_hot_in_lines
    )
    headers = _add_salt(headers, dealt=is_hot_in_headers, copied=is_hot_in_lines)
    lines = _add_salt(lines, dealt=is_hot_in_lines, copied=is_hot_in_headers)
    return (
        headers.hint("merge")
        .join(lines.withColumn("_matched", lit(True)), [key, "_piece"], how)
        # Drop unmatched header replicas: their lines are in other salt buckets.
        .where(col("_matched") | ~is_hot_in_lines)
        .drop("_piece", "_matched")
    )


def _add_salt(df: DataFrame, dealt: Column, copied: Column) -> DataFrame:
    num_buckets = lit(get_salt_bucket_count(df.sparkSession))
    # Use a hash instead of a random number so the salt is deterministic across task retries.
    row_salt = pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)
    salts = (
        when(dealt, array(row_salt))
        .when(copied, sequence(lit(0), num_buckets - 1))
        .otherwise(array(lit(0)))
    )
    return df.withColumn("_piece", explode(salts))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has just been reduced to one row per string ``key``.

    Spark only splits a skewed join partition if both sides come directly from a shuffle, which is
    not the case while the lookup is still partitioned by its key. Recomputing the key forces a new
    shuffle, so a hot key in ``df`` can be spread across many tasks.
    """
    return df.join(lookup_df.withColumn(key, concat(key, lit(""))), key, how)


def prefilter_by_key_hash(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``other_df``; hash collisions may add false positives.

    The hashes are joined first, so the full rows are not shuffled when few keys are shared.
    """
    key_hash = xxhash64(key)
    left_hashes, right_hashes = (
        side.dropna(subset=key).select(key_hash.alias("_hash"))
        for side in (df, other_df)
    )
    shared_hashes = materialize(
        left_hashes.join(right_hashes, "_hash", "left_semi").distinct()
    )
    return materialize(df.join(shared_hashes, key_hash == col("_hash"), "left_semi"))


def pre_aggregated_join(
    headers: DataFrame,
    lines: DataFrame,
    key: str,
    sums: Sequence[str] = (),
    how: JoinType = "inner",
) -> DataFrame:
    """Compute the totals of a header-line join without producing every matching pair.

    Each side is first grouped by all its columns, excluding the line columns in ``sums``. Each
    output row represents ``line_count`` rows of the plain join, and its ``sums`` columns hold their
    totals. Duplicates on both sides therefore multiply counts instead of causing join fan-out.
    """
    header_counts = (
        headers.dropna(subset=key)
        .groupBy(*headers.columns)
        .agg(count("*").alias("_copies"))
    )
    line_totals = (
        lines.dropna(subset=key)
        .groupBy(*(column for column in lines.columns if column not in sums))
        .agg(
            count("*").alias("line_count"),
            *(F.sum(column).alias(column) for column in sums),
        )
    )
    return (
        header_counts.join(line_totals, key, how)
        .withColumn("line_count", coalesce("line_count", lit(1)))
        .withColumns(
            {name: col(name) * col("_copies") for name in ["line_count", *sums]}
        )
        .drop("_copies")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    max_versions: int = MAX_RANGE_JOIN_VERSIONS,
) -> DataFrame:
    """Join each event to the latest version of its key at or before ``time_col``.

    ``versions`` must have one row per non-null ``key`` and ``valid_from_col``. Unmatched events get
    nulls. Only events whose key has more than ``max_versions`` versions are sorted by time.
    """
    output_cols = [
        *events.columns,
        *(column for column in versions.columns if column != key),
    ]
    long_history_keys = versions.groupBy(key).count().where(col("count") > max_versions)
    if long_history_keys.isEmpty():
        return _as_of_range_join(
            events, versions, key, time_col, valid_from_col
        ).select(output_cols)
    long_history_keys, events = materialize(long_history_keys), materialize(events)
    range_inputs, window_inputs = (
        [df.join(long_history_keys, key, how) for df in (events, versions)]
        for how in ("left_anti", "left_semi")
    )
    range_joined = _as_of_range_join(
        *range_inputs, key, time_col, valid_from_col
    ).select(output_cols)
    return range_joined.union(
        _as_of_window_join(*window_inputs, key, time_col, valid_from_col).select(
            output_cols
        )
    )


def _as_of_range_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Match each event against the validity interval of every version of its key."""
    valid_to = lead(valid_from_col).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    # Materializing gives the intervals a known size, and their own shuffle if there are many.
    intervals = materialize(
        versions.withColumn("_until", valid_to).withColumnRenamed(key, "_key")
    )
    join_condition = expr(
        f"{key} = _key AND {valid_from_col} <= {time_col} AND coalesce({time_col} < _until, true)"
    )
    return events.join(intervals, join_condition, "left")


def _as_of_window_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """Union versions and events into one timeline per key and forward-fill the versions."""
    version = struct(*versions.drop(key).columns).alias("_version")
    timeline = versions.select(
        key, col(valid_from_col).alias(time_col), version
    ).unionByName(events, allowMissingColumns=True)
    is_event = col("_version").isNull()
    filled = add_running_aggregates(
        timeline, [key], [time_col, is_event], latest={"_found": col("_version")}
    )
    return filled.where(is_event).select(*events.columns, "_found.*")
