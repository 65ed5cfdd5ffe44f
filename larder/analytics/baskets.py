"""Market basket analysis. A basket is the set of distinct products in a transaction."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    size,
    sort_array,
)

from larder.operators.cooccurrence import count_cooccurrences
from larder.storage.scratch import materialize

_SETS_DDL = "product_ids string, set_size int, basket_count bigint, support double"


def _select_basket_items(lines: DataFrame) -> DataFrame:
    return lines.select("transaction_id", "product_id").dropna()


def compute_product_pairs(lines: DataFrame) -> DataFrame:
    """Compute confidence and lift for each pair of products that co-occur in a basket."""
    items = _select_basket_items(lines)
    cooccurrences = materialize(
        count_cooccurrences(items, "transaction_id", "product_id")
    )
    item_counts = cooccurrences.where("item_a = item_b").select("item_a", "groups")
    total_baskets = items.agg(count_distinct("transaction_id")).scalar()
    confidence = col("pair_baskets") / col("baskets_a")
    return (
        cooccurrences.where("item_a < item_b")
        .toDF("product_a", "product_b", "pair_baskets")
        .join(item_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(item_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("baskets_b")).alias("lift"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must appear in at least ``min_baskets`` baskets and have support of at least
    ``1 / support_denominator``. FP-growth avoids enumerating the subsets of each basket.
    """
    items = _select_basket_items(lines)
    total_baskets = items.select("transaction_id").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets / support_denominator))
    # A product on fewer than ``min_count`` lines cannot be in a frequent itemset. Pruning these
    # caps basket size at ``support_denominator`` times the mean number of lines per transaction.
    candidates = materialize(
        items.groupBy("product_id").count().where(col("count") >= min_count)
    )
    baskets = materialize(
        items.join(candidates, "product_id", "left_semi")
        .groupBy("transaction_id")
        .agg(collect_set("product_id").alias("items"))
        .where(size("items") > 1)
        .select("items")
    )
    if (filtered_basket_count := baskets.count()) < min_count:
        return lines.sparkSession.createDataFrame([], _SETS_DDL)
    # Subtract 0.5 because FPGrowth multiplies minSupport by the basket count and rounds up.
    model = FPGrowth(minSupport=(min_count - 0.5) / filtered_basket_count).fit(baskets)
    return model.freqItemsets.where(size("items") > 1).select(
        array_join(sort_array("items"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / total_baskets).alias("support"),
    )
