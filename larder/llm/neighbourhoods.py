"""Connect similar texts within candidate groups without enumerating all pairs.

A *neighbourhood* is a candidate group identified by its smallest id, the *leader*. Its texts are
sent to one task, which compares them exactly and emits at most one edge per text. A neighbourhood
too large for one task is split into blocks. Each block is first compared together with the leader
only, which connects a near-duplicate cluster at linear cost. Only members still outside the
largest component are then compared with the other blocks.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from larder.llm.arrays import find_run_offsets, concat_ragged
from larder.llm.components import connected_components
from larder.llm.documents import DOC_KEY
from larder.llm.shingles import SimilarityConfig
from larder.llm.tasks import iter_text_blocks
from larder.llm.working import KeyCounts, n_rows, store, store_with_metrics

#: Approximate per-block limits on total text size and number of texts.
BLOCK_BYTES, BLOCK_TEXTS = 4 * 1024**2, 500
#: Small tiles are batched into bins, with this many bins per block of load on average.
_BINS_PER_BLOCK = 8


class Neighbourhoods:
    """Candidate groups of ``texts``. ``members`` maps a ``leader`` to each text's ``DOC_KEY`` and ``n_bytes``."""

    def __init__(
        self, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
    ) -> None:
        self._texts, self._similarity = texts, similarity
        # A member's load is the fraction of a block's capacity that it uses.
        load = greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS))
        members = store(
            members.select("leader", *DOC_KEY, least(load, lit(1)).alias("load"))
        )
        summary = members.groupBy("leader").agg(
            n_rows(), F.sum("load").alias("all_load")
        )
        summary = summary.withColumn("n_blocks", ceil("all_load"))
        leaders = KeyCounts(summary, ["leader"], F.sum("all_load"), F.max("n_blocks"))
        self._members, (self._load, self._most_blocks) = (
            leaders.join(members),
            leaders.measured,
        )

    def connecting_links(self) -> DataFrame:
        """Return id pairs that yield the same connected components as the full similarity graph."""
        all_blocks = sequence(lit(0), col("n_blocks") - 1)
        assigned_block = array(_assign_block("n_blocks"))
        block = explode(
            when(col("id") == col("leader"), all_blocks).otherwise(assigned_block)
        )
        block_members = self._members.withColumn("block", block)
        edges = self._compare(
            block_members.withColumn("tile", xxhash64("leader", "block")), self._load
        )
        if self._most_blocks <= 1:
            return edges
        components = store(connected_components(edges))
        tiles, (total_load,) = store_with_metrics(
            self._outsider_tiles(components), F.sum("load")
        )
        return components.union(self._compare(tiles, total_load))

    def all_links(self) -> DataFrame:
        """Return the id pairs of all similar texts, smaller id first. May contain duplicates."""
        tiles = _replicate_to_tiles(
            self._members, _assign_block("n_blocks"), col("n_blocks")
        )
        tiles, (total_load,) = store_with_metrics(tiles, F.sum("load"))
        return self._compare(tiles, total_load, every=True)

    def _outsider_tiles(self, components: DataFrame) -> DataFrame:
        """Build tiles pairing each block outside the largest component with all blocks in its neighbourhood."""
        multi_block_members = self._members.where(col("n_blocks") > 1).select(
            "leader", *DOC_KEY, "load"
        )
        labelled = multi_block_members.join(components, "id", "left")
        members = store(labelled.withColumn("component", coalesce("component", "id")))
        component_stats = members.groupBy("leader", "component").agg(
            n_rows(), F.sum("load").alias("load")
        )
        summary = component_stats.groupBy("leader").agg(
            F.sum("n_rows").alias("n_rows"),
            max_by("component", "load").alias("main"),
            ceil(F.max("load")).alias("n_inner"),
            ceil(F.sum("load") - F.max("load")).alias("n_outer"),
        )
        is_outside = col("component") != col("main")
        n_outer = col("n_outer")
        split_group_members = KeyCounts(summary.where(n_outer > 0), ["leader"]).join(
            members
        )
        assigned_block = when(is_outside, _assign_block(n_outer)).otherwise(
            n_outer + _assign_block("n_inner")
        )
        return _replicate_to_tiles(
            split_group_members,
            assigned_block,
            n_outer + when(is_outside, col("n_inner")).otherwise(0),
        )

    def _compare(
        self, tiles: DataFrame, total_load: float, every: bool = False
    ) -> DataFrame:
        """Find similarity edges within each ``tile``. ``total_load`` is the input size in blocks."""
        similarity = self._similarity

        def find_edges(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("tile", "ascending"), ("id", "ascending")])
            blocks = iter_text_blocks(rows.to_batches())
            sets = concat_ragged(
                similarity.shingle_sets(block["text"]) for block in blocks
            )
            pairs = (
                (start + left, start + right)
                for start, stop in pairwise(find_run_offsets(rows["tile"].to_numpy()))
                for left, right in similarity.links(
                    sets.take(np.arange(start, stop)), every
                )
            )
            id_pairs = rows["id"].to_numpy()[np.fromiter(pairs, (np.int64, 2))]
            return pa.table({"one": id_pairs[:, 0], "other": id_pairs[:, 1]})

        rows = tiles.select(*DOC_KEY, "tile").join(self._texts, DOC_KEY)
        binned = rows.withColumn(
            "bin", pmod("tile", lit(int(total_load * _BINS_PER_BLOCK) + 1))
        )
        return binned.groupBy("bin").applyInArrow(find_edges, "one long, other long")


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("leader", *DOC_KEY), n_blocks)


def _replicate_to_tiles(
    members: DataFrame, assigned_block: Column, n_paired_blocks: Column
) -> DataFrame:
    """Replicate each member to the *tiles* that pair its block with the first ``n_paired_blocks`` blocks."""
    tile = xxhash64(
        "leader", least(assigned_block, "met"), greatest(assigned_block, "met")
    )
    replicated = members.withColumn(
        "met", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    return replicated.select(*DOC_KEY, tile.alias("tile"), "load")
