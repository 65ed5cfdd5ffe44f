"""Count item co-occurrences across groups without enumerating each group's pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    lit,
    pmod,
    xxhash64,
)

#: Approximate number of distinct items per matrix tile.
ITEMS_PER_TILE = 256
_GROUPS_PER_MATRIX = 20_000


def count_cooccurrences(
    df: DataFrame, group_col: str, item_col: str, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return ``(item_a, item_b, groups)`` per co-occurring pair of string items, with ``a <= b``.

    A self-pair gives the number of groups containing that item. Each task encodes its groups as a
    binary incidence matrix and multiplies it by its transpose, so a group of a hundred items costs
    the same as a group of two. Large item sets are hashed into tiles to bound array and matrix sizes.
    """
    memberships = df.select(
        col(group_col).alias("group"), col(item_col).alias("item")
    ).dropna()
    num_tiles = (
        memberships.agg(approx_count_distinct("item")).first()[0] // items_per_tile + 1
    )
    item_sets = memberships.groupBy(
        "group", pmod(xxhash64("item"), lit(num_tiles)).alias("tile")
    ).agg(collect_set("item").alias("items"))
    if num_tiles == 1:
        blocks = item_sets.selectExpr(
            "0L AS block", "items AS items_a", "items AS items_b"
        )
    else:
        blocks = (
            item_sets.toDF("group", "tile_a", "items_a")
            .join(item_sets.toDF("group", "tile_b", "items_b"), "group")
            .selectExpr(f"tile_a * {num_tiles} + tile_b AS block", "items_a", "items_b")
            .sortWithinPartitions("block")
        )
    return (
        _multiply_blocks(blocks)
        .where("item_a <= item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("groups").alias("groups"))
    )


def _multiply_blocks(blocks: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors need numpy and Arrow but not this package.
    def build_incidence_matrix(item_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        encoded = item_lists.flatten().dictionary_encode()
        matrix = np.zeros((len(item_lists), len(encoded.dictionary)), np.float32)
        row_indices = np.repeat(
            np.arange(len(item_lists)), item_lists.value_lengths().to_numpy()
        )
        matrix[row_indices, encoded.indices.to_numpy()] = 1
        return encoded.dictionary, matrix

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GROUPS_PER_MATRIX):
                chunk = batch.slice(start, _GROUPS_PER_MATRIX)
                block_ids = chunk["block"].to_numpy()
                for block_id in np.unique(block_ids):
                    groups = chunk.filter(pa.array(block_ids == block_id))
                    items_a, matrix_a = build_incidence_matrix(groups["items_a"])
                    items_b, matrix_b = build_incidence_matrix(groups["items_b"])
                    pair_counts = (matrix_a.T @ matrix_b).astype(np.int64)
                    a, b = np.nonzero(pair_counts)
                    yield pa.record_batch(
                        [items_a.take(a), items_b.take(b), pa.array(pair_counts[a, b])],
                        names=["item_a", "item_b", "groups"],
                    )

    return blocks.mapInArrow(count_pairs, "item_a string, item_b string, groups bigint")
