"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on it.

1. Compute PartEnum signatures for each document. A document with too few shared signatures cannot
   be similar to any other, so a single aggregation prunes most of the corpus.
2. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
3. Bucket the remaining documents by signature. Buckets with the same smallest id form a
   neighbourhood, within which candidates are verified by comparing their shingle sets.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)
from xxhash import xxh3_128_digest

from larder.llm.arrays import RaggedArray, find_run_offsets
from larder.llm.components import connected_components
from larder.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_results,
    select_key_and_text,
    only,
    prefilter_by_keys,
    deduplicate_by_id,
)
from larder.llm.neighbourhoods import Neighbourhoods
from larder.llm.shingles import SimilarityConfig
from larder.llm.tasks import Columns, map_text_blocks
from larder.llm.working import KeyCounts, n_rows, store, store_with_metrics

#: Approximate number of signatures per hash range. Each range is sorted independently.
_RANGE_SIGNATURES = 250_000
_ENTRY_DDL = "id long, tag long, band long, n_needed long"
_PROFILE_DDL = f"{_ENTRY_DDL}, n_signatures long, n_shingles long, fingerprint binary"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Edges connect ids, so rows with the same id share a component even if their texts differ. A row
    with a null id has no edges and gets a null ``component_id``.
    Texts are not truncated, empty input gives empty output, and same-named columns are overwritten.
    """
    return join_results(docs, _assign_components(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster.

    Ties are broken deterministically. All rows with a null id are kept. Columns are unchanged.
    """
    representatives = _assign_components(docs, similarity).where(
        coalesce("component_id", "id") == col("id")
    )
    return deduplicate_by_id(only(docs, representatives), among=docs)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return distinct similar pairs as ``doc_id``, ``other_id`` (the larger id) and ``is_copy``.

    A document with the same shingles as one with a smaller id is listed only as a copy of the
    smallest such id, whose pairs also apply to it. All similar pairs of distinct sets are listed,
    so unlike ``cluster_near_duplicates`` this is quadratic in cluster size. Null ids are excluded.
    """
    _, duplicates, neighbourhoods = _find_candidates(docs, similarity)
    similar_pairs = (
        neighbourhoods.all_links().where("one < other").select("*", lit(False))
    )
    all_pairs = similar_pairs.union(duplicates.select("first_id", "id", lit(True)))
    return all_pairs.toDF("doc_id", "other_id", "is_copy").distinct()


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_counts, duplicates, neighbourhoods = _find_candidates(docs, similarity)
    edges = neighbourhoods.connecting_links().union(duplicates.select("id", "first_id"))
    labelled = shingle_counts.join(connected_components(edges), "id", "left")
    component = when(col("id") != NULL_ID_SENTINEL, coalesce("component", "id"))
    return labelled.select(*DOC_KEY, "n_shingles", component.alias("component_id"))


def _find_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, Neighbourhoods]:
    """Return per-document ``n_shingles``, the duplicates from ``_copies`` and the candidates to verify."""
    texts = select_key_and_text(docs)
    has_id = col("id") != NULL_ID_SENTINEL
    profiled = map_text_blocks(
        texts, lambda block: _compute_profiles(block, similarity), _PROFILE_DDL
    )
    profiles, (n_signatures,) = store_with_metrics(profiled, F.sum("n_signatures"))
    valid_profiles = profiles.where(has_id & (col("n_shingles") > 0))
    duplicates = store(_copies(valid_profiles))
    shared_counts = _count_shared_signatures(
        texts.where(has_id), n_signatures, similarity
    )
    entries = valid_profiles.withColumn("side", col("band").bitwiseAND(1)).join(
        shared_counts, ["id", "side"]
    )
    candidate_entries = entries.where("n_shared >= n_needed")
    candidate_keys = store(
        candidate_entries.select(*DOC_KEY).join(duplicates, DOC_KEY, "left_anti")
    )
    candidates = store(
        prefilter_by_keys(texts, candidate_keys)
        .join(candidate_keys, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
    )
    neighbourhoods = Neighbourhoods(
        _members(candidates, similarity), candidates, similarity
    )
    return (
        profiles.select(*DOC_KEY, "n_shingles").distinct(),
        duplicates,
        neighbourhoods,
    )


def _compute_profiles(block: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    sets = similarity.shingle_sets(block["text"])
    entries = similarity.scheme.entries(sets.sizes)
    fingerprints = [
        xxh3_128_digest(sets.values[slice(*span)]) for span in pairwise(sets.bounds)
    ]
    return {
        **{name: block[name].take(entries.owner) for name in DOC_KEY},
        **entries._asdict(),
        "n_signatures": entries.n_signatures,
        "n_shingles": sets.sizes[entries.owner],
        "fingerprint": pa.array(fingerprints).take(entries.owner),
    }


def _copies(profiles: DataFrame) -> DataFrame:
    """Return documents that duplicate a smaller id's shingle set, with the smallest as ``first_id``."""
    min_id = F.min("id").alias("first_id")
    max_id = F.max("id").alias("last_id")
    duplicate_groups = (
        profiles.groupBy("fingerprint")
        .agg(min_id, max_id, n_rows())
        .where("first_id < last_id")
    )
    members = KeyCounts(duplicate_groups, ["fingerprint"]).join(
        profiles.select(*DOC_KEY, "fingerprint")
    )
    return members.where("first_id < id").select(*DOC_KEY, "first_id")


def _count_shared_signatures(
    texts: DataFrame, n_signatures: int, similarity: SimilarityConfig
) -> DataFrame:
    """Count signatures shared with another row, per ``id`` and ``side`` (the band's lowest bit).

    Signatures are the job's largest dataset, so they are shuffled as one array per text block and
    hash range. One that repeats within a block is known to be shared and goes to its range only once.
    """
    n_ranges = np.uint64(n_signatures // _RANGE_SIGNATURES + 1)

    def pack_signatures(block: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(block["text"])
        entries = similarity.scheme.entries(sets.sizes)
        signatures = similarity.scheme.signatures(sets, entries)
        order = np.argsort(signatures.values)
        values = signatures.values[order]
        ids = np.repeat(block["id"].to_numpy()[entries.owner], signatures.sizes)[order]
        runs = RaggedArray(values, find_run_offsets(values))
        distinct = values[runs.starts]
        is_repeated = np.repeat(runs.sizes > 1, runs.sizes)
        range_ids = (distinct >> np.uint64(32)) * n_ranges >> np.uint64(32)
        # Send ids with repeated signatures to an arbitrary range. The side bit suffices, as it also repeats.
        range_ids = np.append(
            range_ids, np.full(is_repeated.sum(), values.sum() % n_ranges)
        ).astype(np.int64)
        offsets = find_run_offsets(range_ids)
        packed_ids = np.append(
            np.where(runs.sizes > 1, NULL_ID_SENTINEL, ids[runs.starts]),
            ids[is_repeated],
        )
        packed_signatures = np.append(distinct, values[is_repeated] & np.uint64(1))
        return {
            "range": range_ids[offsets[:-1]],
            "signatures": RaggedArray(packed_signatures, offsets).to_arrow(),
            "ids": RaggedArray(packed_ids, offsets).to_arrow(),
        }

    def find_shared_signatures(table: pa.Table) -> pa.Table:
        values, ids = (pc.list_flatten(table[name]) for name in ("signatures", "ids"))
        sorted_values = np.sort(values.to_numpy())
        is_shared = pc.is_in(
            values, pa.array(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
        )
        return pa.table({"id": ids, "side": pc.bit_wise_and(values, 1)}).filter(
            is_shared
        )

    packed = map_text_blocks(
        texts, pack_signatures, "range long, signatures array<long>, ids array<long>"
    )
    shared = packed.groupBy("range").applyInArrow(
        find_shared_signatures, "id long, side long"
    )
    return shared.groupBy("id", "side").agg(count("*").alias("n_shared"))


def _members(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``leader``, ``DOC_KEY`` and ``n_bytes`` such that any two similar texts share a leader.

    Two entries that share ``n_needed`` signatures still share one after each drops its
    ``n_needed - 1`` most frequent. This prefix filter stops boilerplate from grouping unrelated texts.
    """

    def compute_signatures(block: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(block["text"])
        entries = similarity.scheme.entries(sets.sizes)
        return {
            **{name: block[name].take(entries.owner) for name in DOC_KEY},
            **entries._asdict(),
            "n_bytes": pc.binary_length(block["text"]).take(entries.owner),
            "signatures": similarity.scheme.signatures(sets, entries).to_arrow(),
        }

    entries = store(
        map_text_blocks(
            candidates,
            compute_signatures,
            f"{_ENTRY_DDL}, n_bytes long, signatures array<long>",
        )
    )
    exploded = entries.withColumn("signature", explode("signatures")).drop("signatures")
    buckets = exploded.groupBy("signature").agg(n_rows(), F.min("id").alias("leader"))
    members = KeyCounts(buckets.where(col("n_rows") > 1), ["signature"]).join(exploded)
    frequency_window = Window.partitionBy(*DOC_KEY, "band").orderBy(
        desc("n_rows"), "signature"
    )
    ranked = members.withColumn("rank", row_number().over(frequency_window))
    filtered = ranked.where("rank >= n_needed OR id = leader")
    return filtered.select("leader", *DOC_KEY, "n_bytes").distinct()
