"""Stock levels over time and inventory valuation, keyed by store and ingredient."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from larder.functions.measures import sum_or_zero
from larder.operators.latest import latest_per_key
from larder.operators.running import add_running_aggregates
from larder.session import get_shuffle_partitions
from larder.silver.dimensions import get_tie_break_columns
from larder.sources.schemas import INVENTORY_BATCHES
from larder.storage.scratch import materialize

STORE_INGREDIENT_KEY = ["store_id", "ingredient_id"]
#: SQL predicate for inbound stock movements.
IS_RECEIPT = "transaction_type IN ('purchase', 'transfer_in') AND quantity_change > 0"
#: SQL predicate for movements that record kitchen usage.
IS_USAGE = "transaction_type = 'usage'"


def summarize_stock_by_store(
    stock_levels: DataFrame, dim_stores: DataFrame, dim_ingredients: DataFrame
) -> DataFrame:
    """Return each store's ingredient counts by stock status and its total inventory value."""
    status = col("stock_status")
    ingredient_count = dim_ingredients.agg(count("*")).scalar()
    stocked_df = stock_levels.dropna(subset=STORE_INGREDIENT_KEY).drop("store_name")
    return (
        dim_stores.join(stocked_df, "store_id", "left")
        .groupBy("store_id", "store_name")
        .agg(
            count_if(status == "LOW_STOCK").alias("low_count"),
            count_if(status == "OPTIMAL").alias("optimal_count"),
            count_if(status == "OVER_STOCK").alias("over_count"),
            (ingredient_count - count(status)).alias("unstocked_count"),
            sum_or_zero("inventory_value").alias("inventory_value"),
        )
    )


def _daily_stock_window() -> WindowSpec:
    return Window.partitionBy(*STORE_INGREDIENT_KEY).orderBy("transaction_date")


def _compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Return ``change`` and ``closing_quantity`` per store, ingredient and day with movements.

    Movements are aggregated by day first, so each window partition has at most one row per date.
    """
    return (
        movements.dropna(subset=STORE_INGREDIENT_KEY)
        .groupBy(*STORE_INGREDIENT_KEY, "transaction_date")
        .agg(sum_or_zero("quantity_change").alias("change"))
        .repartition(
            get_shuffle_partitions(movements.sparkSession), *STORE_INGREDIENT_KEY
        )
        .withColumn("closing_quantity", F.sum("change").over(_daily_stock_window()))
    )


def compute_closing_stock(movements: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the daily net change and closing quantity per store and ingredient.

    Covers every calendar day from each key's first movement. Balances are forward-filled by
    exploding the dates up to the next movement, so the dense result is never shuffled.
    """
    min_date = dim_date.agg(F.min("date")).scalar()
    max_date = dim_date.agg(F.max("date")).scalar()
    return (
        _compute_daily_balances(movements)
        .withColumn(
            "next_movement", lead("transaction_date").over(_daily_stock_window())
        )
        .withColumn("since", greatest("transaction_date", min_date))
        .withColumn("until", least(date_sub("next_movement", 1), max_date))
        .where("since <= until")
        .withColumn("date", explode(sequence("since", "until")))
        .join(dim_date, "date", "left_semi")
        .withColumn("net_change", expr("IF(date = transaction_date, change, 0)"))
        .select("date", *STORE_INGREDIENT_KEY, "net_change", "closing_quantity")
    )


def find_stockouts(movements: DataFrame, as_of_date: date) -> DataFrame:
    """Return the periods with zero or negative closing stock per store and ingredient.

    For an ongoing stockout, ``restocked_on`` is null and ``days_out`` runs up to ``as_of_date``.
    """
    is_out_of_stock = F.round("closing_quantity", 6) <= 0
    return (
        _compute_daily_balances(movements.where(col("transaction_date") <= as_of_date))
        .withColumn(
            "was_out", lag(is_out_of_stock, default=False).over(_daily_stock_window())
        )
        .where(is_out_of_stock != col("was_out"))
        .withColumn(
            "restocked_on", lead("transaction_date").over(_daily_stock_window())
        )
        .where(is_out_of_stock)
        .select(
            *STORE_INGREDIENT_KEY,
            col("transaction_date").alias("out_since"),
            "restocked_on",
        )
        .withColumn(
            "days_out", datediff(coalesce("restocked_on", lit(as_of_date)), "out_since")
        )
    )


def compute_fifo_valuation(movements: DataFrame) -> DataFrame:
    """Return the first-in, first-out (FIFO) inventory value per store and ingredient.

    Each receipt with a unit cost is a cost layer. All other movements are netted into one row that
    sorts first. That row consumes the layers from oldest to newest, so a single running sum gives
    the remaining quantity of each layer.
    """
    is_receipt = expr(f"{IS_RECEIPT} AND unit_cost IS NOT NULL")
    receipt = when(is_receipt, struct("transaction_date", "ledger_id", "unit_cost"))
    layers_df = materialize(
        movements.dropna(subset=STORE_INGREDIENT_KEY)
        .groupBy(*STORE_INGREDIENT_KEY, receipt.alias("receipt"))
        .agg(sum_or_zero("quantity_change").alias("quantity"))
    )
    remaining_sql = (
        "IF(receipt IS NULL, 0, least(quantity, greatest(balance + quantity, 0)))"
    )
    return (
        add_running_aggregates(
            layers_df,
            STORE_INGREDIENT_KEY,
            [asc_nulls_first("receipt")],
            {"balance": col("quantity")},
        )
        .withColumn("left_over", expr(remaining_sql))
        .groupBy(*STORE_INGREDIENT_KEY)
        .agg(
            F.sum("quantity").alias("on_hand"),
            F.sum("left_over").alias("valued_quantity"),
            sum_or_zero(col("left_over") * col("receipt.unit_cost")).alias(
                "fifo_value"
            ),
        )
    )


def compute_batch_status_periods(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each batch's status and remaining quantity.

    Snapshots are first deduplicated to one per batch and day to bound the window partition size.
    """
    dedup_key = ["batch_id", "created_at"]
    daily_df = latest_per_key(
        snapshots.dropna(subset=dedup_key),
        dedup_key,
        "created_at",
        get_tie_break_columns(INVENTORY_BATCHES),
    )
    batch_window = Window.partitionBy("batch_id").orderBy("created_at")
    state = struct("status", "quantity_remaining")
    return (
        daily_df.withColumn(
            "unchanged", lag(state).over(batch_window).eqNullSafe(state)
        )
        .where("NOT unchanged")
        .select(
            "batch_id",
            row_number().over(batch_window).alias("version_no"),
            "status",
            "quantity_remaining",
            col("created_at").alias("valid_from"),
            lead("created_at").over(batch_window).alias("valid_to"),
        )
    )
