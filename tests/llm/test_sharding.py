"""Test sharding by extendible hashing against a recursive reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from larder.llm.documents import text_or_empty
from larder.llm.sharding import (
    partition_by_shard,
    assign_shards,
    build_shard_index,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_no_python_udfs, make_corpus, results
from tests.support import assert_same_rows, collect_rows, written_plans

MAX_SHARD_BYTES = 1000
# No two of the large texts fit in one shard, so some buckets split far deeper than the others.
ROWS = [*EDGE_CASE_ROWS, *((n, "é" * (300 if n % 2 else n % 40)) for n in range(600))]


def _assign_shard_prefixes(entries, prefix=""):
    """Return ``(doc_id, bytes, shard prefix)`` for each ``(hash bits, bytes, doc_id)`` entry."""
    if (
        sum(size for _, size, _ in entries) <= MAX_SHARD_BYTES
        or len({bits for bits, _, _ in entries}) == 1
    ):
        return [(doc_id, size, prefix) for _, size, doc_id in entries]
    children = (
        (prefix + bit, [x for x in entries if x[0][len(prefix)] == bit]) for bit in "01"
    )
    return [
        assignment
        for child_prefix, bucket in children
        for assignment in _assign_shard_prefixes(bucket, child_prefix)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus(spark, ROWS, ["shard_id"])


@pytest.fixture(scope="module")
def directory(docs):
    return build_shard_index(docs, MAX_SHARD_BYTES)


@pytest.mark.parametrize("broadcast_shards", [0, 10_000])
def test_splits_only_overflowing_buckets(docs, directory, broadcast_shards):
    hashed_rows = collect_rows(
        docs, xxhash64("doc_id", text_or_empty()), text_or_empty(), "doc_id"
    )
    expected = _assign_shard_prefixes(
        [(f"{x % 2**64:064b}", len(text.encode()), n) for x, text, n in hashed_rows]
    )
    assert max(len(prefix) for *_, prefix in expected) > 12
    actual = results(
        assign_shards(docs, directory, broadcast_shards), "doc_id", "shard_id"
    )
    assert_same_rows(actual, [(n, int(f"1{prefix}", 2)) for n, _, prefix in expected])
    shard_bytes = Counter()
    for _, size, prefix in expected:
        shard_bytes[prefix] += size
    index_rows = collect_rows(directory, "prefix", "shard_bytes", "oversized")
    assert_same_rows(
        index_rows,
        [
            (prefix, size, size > MAX_SHARD_BYTES)
            for prefix, size in shard_bytes.items()
        ],
    )
    assert sum(oversized for *_, oversized in index_rows) == 1


def test_writes_one_file_per_shard_and_preserves_all_rows(docs, tmp_path):
    with written_plans() as plans:
        sharded_df, index_df = write_shards(docs, str(tmp_path), 40_000)
    assert_no_python_udfs(plans)
    assert_same_rows(results(sharded_df, "doc_id", "text"), ROWS)
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == index_df.count() > 2


def test_spreads_duplicate_rows_across_shards_when_over_size_limit(spark, tmp_path):
    max_bytes = 3000
    duplicate_rows = (
        [(7, "x" * 100)] * 200 + [(None, "y" * 300)] * 50 + [(None, None)] * 4000
    )
    input_rows = [
        *duplicate_rows,
        *[(8, "z" * 3001)] * 2,
        *((n, "é" * n) for n in range(10, 40)),
    ]
    with written_plans() as plans:
        sharded_df, index_df = write_shards(
            make_corpus(spark, input_rows, ["bytes"]), str(tmp_path), max_bytes
        )
    assert_no_python_udfs(plans)
    actual = results(sharded_df, "doc_id", "text", "shard_id")
    assert Counter(row[:2] for row in actual) == Counter(input_rows)
    row_counts, shard_bytes = Counter(), Counter()
    for _, text, shard_id in actual:
        row_counts[shard_id] += 1
        shard_bytes[shard_id] += len((text or "").encode())
    index_rows = collect_rows(
        index_df, "shard_id", "n_rows", "shard_bytes", "oversized"
    )
    assert_same_rows(
        index_rows,
        [
            (n, row_counts[n], shard_bytes[n], shard_bytes[n] > max_bytes)
            for n in row_counts
        ],
    )
    assert [
        row_counts[shard_id]
        for shard_id in row_counts
        if shard_bytes[shard_id] > max_bytes
    ] == [1, 1]
    assert max(row_counts.values()) < 1000


def test_handles_empty_corpus(spark, tmp_path):
    assert partition_by_shard(make_corpus(spark, [])).isEmpty()
    assert all(
        df.isEmpty() for df in write_shards(make_corpus(spark, []), str(tmp_path))
    )
