"""Cluster stores into segments by sales mix."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_list,
    expr,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from larder.concurrency import parallel_map
from larder.operators.joins import pre_aggregated_join
from larder.operators.running import add_running_aggregates
from larder.storage.scratch import materialize

#: Number of seeds to try, since k-means can converge to a poor local optimum.
KMEANS_RUNS = 4


def segment_stores(
    transactions: DataFrame,
    lines: DataFrame,
    dim_stores: DataFrame,
    dim_products: DataFrame,
    n_segments: int = 4,
) -> DataFrame:
    """Assign each store a segment using k-means on its share of sale lines per menu category.

    ``distance`` is the Euclidean distance from the store's sales mix to its segment's centroid.
    """
    categorized_products = dim_products.where("category IS NOT NULL")
    categorized_lines = lines.join(
        materialize(categorized_products.select("product_id", "category")), "product_id"
    )
    line_counts = materialize(
        pre_aggregated_join(
            transactions.select("transaction_id", "store_id"),
            categorized_lines.select("transaction_id", "category"),
            "transaction_id",
        )
        .groupBy("store_id", "category")
        .agg(F.sum("line_count").alias("lines"))
        .join(dim_stores, "store_id", "left_semi")
    )
    categories = line_counts.select("category").distinct().withColumn("menu", lit(0))
    category_index = materialize(
        add_running_aggregates(
            categories, ["menu"], ["category"], sums={"place": lit(1)}
        )
    )
    sales_mix = _compute_category_shares(line_counts.join(category_index, "category"))
    distances = map(
        _distance_to, _fit_centroids(sales_mix, category_index.count(), n_segments)
    )
    return sales_mix.withColumn(
        "distances", array(*distances).cast("array<double>")
    ).selectExpr(
        "store_id",
        "line_count",
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
        "array_min(distances) AS distance",
    )


def _compute_category_shares(line_counts: DataFrame) -> DataFrame:
    """Build each store's sparse ``mix``: the index (``place``) and ``share`` of each category sold."""
    entries = sort_array(collect_list(struct("place", "lines")))
    mix_sql = "transform(sold, x -> struct(int(x.place) AS place, x.lines / line_count AS share))"
    return (
        line_counts.groupBy("store_id")
        .agg(F.sum("lines").alias("line_count"), entries.alias("sold"))
        .selectExpr("store_id", "line_count", f"{mix_sql} AS mix")
    )


def _distance_to(centre: list[float]) -> Column:
    """Compute the distance to ``centre`` by adjusting its squared norm for each entry in ``mix``."""
    centroid_col = from_json(lit(json.dumps(centre)), "array<double>")

    def add_entry(acc: Column, entry: Column) -> Column:
        return acc + entry.share * (entry.share - 2 * get(centroid_col, entry.place))

    squared_distance = aggregate(
        "mix", lit(sum(mean * mean for mean in centre)), add_entry
    )
    return sqrt(greatest(F.round(squared_distance, 15), lit(0.0)))


def _fit_centroids(
    sales_mix: DataFrame, n_categories: int, n_segments: int
) -> list[list[float]]:
    """Run k-means to convergence from several seeds and return the best run's centroids."""
    # Spark has no SQL function to build a sparse vector, but it can parse one from JSON.
    vector_fields = (
        f"0 AS type, {n_categories} AS size, mix.place AS indices, mix.share AS values"
    )
    vector_json = expr(f"to_json(struct(struct({vector_fields}) AS features))")
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    train_df = materialize(
        sales_mix.groupBy("mix").count().select(features.alias("features"), "count")
    )
    sample = train_df.take(n_segments + 1)
    if len(sample) <= n_segments:
        return sorted(point.features.toArray().tolist() for point in sample)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_segments,
            seed=seed,
            weightCol="count",
            initSteps=n_segments,
            tol=1e-9,
            maxIter=500,
        ).fit(train_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best_model = min(
        parallel_map(sales_mix.sparkSession, fit_kmeans, range(KMEANS_RUNS)),
        key=selection_key,
    )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
