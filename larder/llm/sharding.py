"""Partition a corpus into size-bounded shards using extendible hashing in pure Spark SQL.

Each shard holds the documents whose hashes start with its prefix. Starting from a single bucket
with an empty prefix, only buckets over the byte limit are split on the next hash bit. As the
corpus grows, documents are therefore reassigned only when their shard overflows.

A bucket id is its prefix with a leading 1 bit. The root is 1, bucket ``n`` splits into ``2n`` and
``2n + 1``, and a document's hash *path* is its bucket id at the maximum depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from larder.llm.documents import text_or_empty
from larder.llm.working import KeyCounts, n_rows, store, store_with_metrics
from larder.storage.filesystem import read_paths

MAX_SHARD_BYTES = 16 * 1024**2
#: Broadcast the shard index up to this many shards; use a shuffle join above that.
MAX_BROADCAST_SHARDS = 1_000_000
_PATH_BITS = 60
#: Number of split levels resolved in each pass over the document sizes.
_BITS_PER_PASS = 12


def build_shard_index(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return one row per shard: ``shard_id``, ``prefix``, ``depth``, ``n_rows``, ``shard_bytes``.

    Sizes are UTF-8 bytes of text. Null text counts as 0 bytes, so ``max_bytes`` also caps the row
    count to keep shards bounded. Empty buckets are omitted. Texts are never split, and this
    function keeps rows with the same id and text together: if they alone exceed the limit, they
    get a dedicated shard flagged ``oversized``. All other shards stay within the limit.
    """
    return _build_index(_with_hash_paths(docs), max_bytes).drop("path")


def assign_shards(
    docs: DataFrame,
    shard_index: DataFrame,
    max_broadcast_shards: int = MAX_BROADCAST_SHARDS,
) -> DataFrame:
    """Add a ``shard_id`` column to ``docs`` using their index from ``build_shard_index``.

    All rows are preserved, including duplicates and rows with a null id or text. Empty input gives
    empty output, and an existing ``shard_id`` column is overwritten.
    """
    return _join_shard_ids(_with_hash_paths(docs), shard_index, max_broadcast_shards)


def partition_by_shard(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add a ``shard_id`` column and repartition by it to co-locate each shard's rows.

    Rows are assigned as in ``assign_shards``, except that duplicates too numerous for one shard
    are salted by their input position. A shard therefore exceeds the limit only if it holds a
    single text larger than ``max_bytes``.
    """
    return _build_shards(docs, max_bytes)[0]


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write the ``partition_by_shard`` output and its index to a new directory and read both back.

    Each shard is written as one Parquet file.
    """
    sharded_docs, shard_index = _build_shards(docs, max_bytes)
    sharded_docs.write.partitionBy("shard_id").parquet(f"{output_dir}/shards")
    shard_index.write.parquet(f"{output_dir}/directory")
    return (
        read_paths(docs.sparkSession, [f"{output_dir}/shards"], sharded_docs.schema),
        read_paths(docs.sparkSession, [f"{output_dir}/directory"], shard_index.schema),
    )


def _build_shards(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the partitioned rows for ``partition_by_shard`` and their shard index."""
    hashed_docs = _with_hash_paths(docs)
    shard_index = _build_index(hashed_docs, max_bytes)
    hot_paths = shard_index.where(col("oversized") & (col("n_rows") > 1)).select("path")
    if n_hot_paths := hot_paths.count():
        hashed_docs = _salt_hot_paths(
            hashed_docs,
            broadcast(hot_paths) if n_hot_paths <= MAX_BROADCAST_SHARDS else hot_paths,
        )
        shard_index = _build_index(hashed_docs, max_bytes)
    return _repartition_and_sort(
        _join_shard_ids(hashed_docs, shard_index, MAX_BROADCAST_SHARDS)
    ), shard_index.drop("path")


def _salt_hot_paths(hashed_docs: DataFrame, hot_paths: DataFrame) -> DataFrame:
    """Salt the rows that match ``hot_paths`` so that each gets its own hash path.

    The salted paths are materialized to keep retried tasks consistent with the shard index.
    """
    salted_path = _path("path", monotonically_increasing_id())
    salted_docs = store(
        hashed_docs.join(hot_paths, "path", "left_semi").withColumn("path", salted_path)
    )
    return hashed_docs.join(hot_paths, "path", "left_anti").unionByName(salted_docs)


def _build_index(hashed_docs: DataFrame, max_bytes: int) -> DataFrame:
    """Build the shard index from hashed rows, including each shard's minimum ``path``."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = store(hashed_docs.select("path", "bytes"))
    shards = []
    for depth in range(_BITS_PER_PASS, _PATH_BITS + 1, _BITS_PER_PASS):
        needs_next_pass = col("splits") & (col("depth") == depth)
        buckets = _build_candidate_buckets(sizes, depth, max_bytes)
        buckets, (n_pending,) = store_with_metrics(buckets, count_if(needs_next_pass))
        shards.append(buckets.where(col("exists") & ~col("splits")))
        if not n_pending:
            break
        bucketed_sizes = sizes.withColumn("shard_id", _bucket(col("path"), depth))
        pending_buckets = KeyCounts(
            buckets.where(needs_next_pass).select("shard_id", "n_rows"), ["shard_id"]
        )
        sizes = store(pending_buckets.join(bucketed_sizes).select("path", "bytes"))
    return reduce(DataFrame.unionByName, shards).select(
        "shard_id",
        substr(F.bin("shard_id"), lit(2)).alias("prefix"),
        "depth",
        "n_rows",
        "shard_bytes",
        "oversized",
        col("low").alias("path"),
    )


def _join_shard_ids(
    hashed_docs: DataFrame, shard_index: DataFrame, max_broadcast_shards: int
) -> DataFrame:
    n_shards, depths = shard_index.agg(count("*"), collect_set("depth")).first()
    doc_columns = hashed_docs.select("row.*").drop("shard_id").columns
    prefixes = array(*(_bucket(col("path"), depth) for depth in depths)).cast(
        "array<long>"
    )
    shard_ids = shard_index.select("shard_id")
    if n_shards <= max_broadcast_shards:
        candidates = hashed_docs.withColumn("shard_id", explode(prefixes))
        matched = candidates.join(broadcast(shard_ids), "shard_id")
    else:
        paths = (
            hashed_docs.select("path")
            .distinct()
            .withColumn("shard_id", explode(prefixes))
        )
        matched = hashed_docs.join(paths.join(shard_ids, "shard_id"), "path")
    return matched.select(
        *(col("row")[name].alias(name) for name in doc_columns), "shard_id"
    )


def _with_hash_paths(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add its text size in ``bytes`` and hash ``path``.

    Hashing both the id and the text avoids skew from duplicate texts or null ids.
    """
    return docs.select(
        struct("*").alias("row"),
        octet_length(text_or_empty()).alias("bytes"),
        _path("doc_id", text_or_empty()).alias("path"),
    )


def _path(*cols: Column | str) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(*cols), 64 - _PATH_BITS)
    return hash_bits.bitwiseOR(lit(1 << _PATH_BITS))


def _bucket(path: Column, depth: int) -> Column:
    return shiftright(path, _PATH_BITS - depth)


def _repartition_and_sort(df: DataFrame) -> DataFrame:
    return df.repartition("shard_id").sortWithinPartitions("shard_id", "doc_id")


def _build_candidate_buckets(
    sizes: DataFrame, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the candidate buckets at each depth of one pass, flagged with ``splits`` (the bucket
    must be split) and ``exists`` (it is the root or its parent is split)."""
    leaf_stats = sizes.groupBy(_bucket(col("path"), max_depth)).agg(
        n_rows(),
        F.sum("bytes").alias("bytes"),
        F.min("path").alias("low"),
        F.max("path").alias("high"),
    )
    min_depth = 0 if max_depth == _BITS_PER_PASS else max_depth - _BITS_PER_PASS + 1
    levels = [
        struct(lit(depth).alias("depth"), _bucket(col("low"), depth).alias("shard_id"))
        for depth in range(min_depth, max_depth + 1)
    ]
    buckets = (
        leaf_stats.select("*", inline(array(*levels)))
        .groupBy("depth", "shard_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("bytes").alias("shard_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    parent_window = Window.partitionBy(shiftright("shard_id", 1))
    size_columns = ["shard_bytes", "n_rows"]
    oversized = greatest(*size_columns) > max_bytes
    parent_oversized = (
        greatest(*(F.sum(name).over(parent_window) for name in size_columns))
        > max_bytes
    )
    parent_splittable = F.min("low").over(parent_window) < F.max("high").over(
        parent_window
    )
    return buckets.withColumns(
        {
            "oversized": oversized,
            "splits": oversized & (col("low") < col("high")),
            "exists": (col("depth") == 0) | (parent_oversized & parent_splittable),
        }
    )
