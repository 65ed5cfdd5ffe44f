"""Expiring and expired stock analytics. ``near_expiry`` is the expiry report without empty rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, when

from larder.analytics.stock import IS_USAGE, STORE_INGREDIENT_KEY
from larder.functions.measures import sum_or_zero
from larder.operators.grid import cross_join_dates
from larder.operators.latest import top_n_per_key


def aggregate_cost_by_category(
    near_expiry: DataFrame,
    dim_date: DataFrame,
    dim_stores: DataFrame,
    dim_ingredients: DataFrame,
) -> DataFrame:
    """Aggregate expiring stock cost and the number of affected stores per day and category."""
    categories = (
        dim_ingredients.select("category").distinct().where(dim_stores.exists())
    )
    date_category_grid = cross_join_dates(
        categories, dim_date.selectExpr("date AS snapshot_date")
    )
    affected_store_id = when(col("expiring_cost") > 0, col("store_id"))
    return (
        near_expiry.unionByName(date_category_grid, allowMissingColumns=True)
        .groupBy("snapshot_date", "category")
        .agg(
            sum_or_zero("expiring_cost").alias("expiring_cost"),
            sum_or_zero("batch_count_near_expiry").alias("batch_count"),
            count_distinct(affected_store_id).alias("stores_affected"),
        )
    )


def get_top_expiring_ingredients(near_expiry: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` ingredients by expiring cost for each store and day."""
    order_by = [F.round("expiring_cost", 6).desc(), col("ingredient_id")]
    expiring_stock = near_expiry.where("expiring_cost > 0")
    return top_n_per_key(
        expiring_stock, ["snapshot_date", "store_id"], order_by, top_n, "place"
    ).select(
        "snapshot_date",
        "store_id",
        "place",
        "ingredient_id",
        "ingredient_name",
        "expiring_cost",
        "remaining_quantity",
    )


def find_batches_used_after_expiry(
    movements: DataFrame, dim_batches: DataFrame
) -> DataFrame:
    """Find batches used after expiry, with the quantity used and the maximum days past expiry.

    Usage is pre-aggregated per batch and day, so even heavily used batches add few rows to the join.
    """
    return (
        movements.where(f"{IS_USAGE} AND quantity_change < 0")
        .groupBy("batch_id", "transaction_date")
        .agg(
            count("*").alias("movements"), F.sum(-col("quantity_change")).alias("used")
        )
        .join(dim_batches, "batch_id")
        .where("transaction_date > expiry_date")
        .groupBy("batch_id", *STORE_INGREDIENT_KEY, "expiry_date")
        .agg(
            F.sum("movements").alias("movement_count"),
            F.sum("used").alias("quantity_used"),
            datediff(F.max("transaction_date"), "expiry_date").alias("most_days_over"),
        )
    )
