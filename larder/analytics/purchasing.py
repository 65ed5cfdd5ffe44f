"""Supplier delivery performance, purchase price variance and reorder suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    datediff,
    expr,
    percentile,
    try_divide,
    when,
)

from larder.analytics.stock import STORE_INGREDIENT_KEY
from larder.functions.dates import month_start
from larder.functions.measures import sum_or_zero, sum_where
from larder.gold.stock import IN_STOCK
from larder.operators.grid import cross_join_items
from larder.operators.joins import pre_aggregated_join
from larder.silver.facts import delivery_status


def build_supplier_scorecard(
    orders: DataFrame, lines: DataFrame, dim_suppliers: DataFrame
) -> DataFrame:
    """Compute on-time rate, fill rate and spend per supplier, consistent with the purchasing fact."""
    fill_rate_condition = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("received_date", "quantity_ordered", "quantity_received")
    )
    deliveries = pre_aggregated_join(
        orders.select("purchase_order_id", "supplier_id", "expected_delivery_date"),
        lines.selectExpr(
            "purchase_order_id",
            "received_date",
            "line_total",
            f"IF({fill_rate_condition}, quantity_ordered, NULL) AS ordered",
            f"IF({fill_rate_condition}, quantity_received, NULL) AS received",
        ),
        "purchase_order_id",
        sums=["line_total", "ordered", "received"],
        how="left",
    )
    on_time_count, late_count, pending_count = (
        sum_where(delivery_status() == status, "line_count")
        for status in ("on_time", "late", "pending")
    )
    days_late = datediff("received_date", "expected_delivery_date")
    supplier_metrics = deliveries.groupBy("supplier_id").agg(
        on_time_count.alias("on_time_rows"),
        late_count.alias("late_rows"),
        pending_count.alias("pending_rows"),
        try_divide(on_time_count, on_time_count + late_count).alias("on_time_rate"),
        # The exact percentile uses little memory here: one count per distinct ``days_late`` value.
        percentile(days_late, 0.5, col("line_count")).alias("median_days_variance"),
        try_divide(F.sum("received"), F.sum("ordered")).alias("fill_rate"),
        sum_or_zero("line_total").alias("spend"),
    )
    order_counts = orders.groupBy(col("supplier_id").alias("ordered_from")).agg(
        count_distinct("purchase_order_id").alias("order_count")
    )
    return (
        supplier_metrics.join(order_counts, expr("supplier_id <=> ordered_from"))
        .join(dim_suppliers, "supplier_id", "left")
        .select(
            "supplier_id", "supplier_name", "order_count", *supplier_metrics.columns[1:]
        )
    )


def price_variance(
    orders: DataFrame, lines: DataFrame, dim_ingredients: DataFrame
) -> DataFrame:
    """Compute actual spend minus standard cost per month, supplier and ingredient."""
    receipts = lines.where(
        "received_date IS NOT NULL AND quantity_received > 0 AND unit_cost IS NOT NULL"
    ).select(
        "purchase_order_id",
        month_start("received_date").alias("month_start"),
        "ingredient_id",
        col("quantity_received").alias("quantity"),
        (col("quantity_received") * col("unit_cost")).alias("spend"),
    )
    order_suppliers = orders.select("purchase_order_id", "supplier_id")
    monthly_spend = (
        pre_aggregated_join(
            order_suppliers, receipts, "purchase_order_id", sums=["quantity", "spend"]
        )
        .groupBy("month_start", "supplier_id", "ingredient_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("spend").alias("spend"))
    )
    standard_costs = dim_ingredients.select("ingredient_id", "cost_per_unit")
    return monthly_spend.join(standard_costs, "ingredient_id", "left").selectExpr(
        *monthly_spend.columns,
        "quantity * cost_per_unit AS standard_cost",
        "spend - quantity * cost_per_unit AS price_variance",
    )


def build_reorder_list(
    dim_stores: DataFrame,
    dim_ingredients: DataFrame,
    dim_batches: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """List store-ingredient pairs whose on-hand plus on-order stock is below the minimum level.

    ``order_quantity`` is the amount needed to reach the maximum stock level.
    """
    on_hand = dim_batches.where(IN_STOCK).select(
        *STORE_INGREDIENT_KEY, "quantity_remaining"
    )
    on_order = pre_aggregated_join(
        orders.where("status IS DISTINCT FROM 'CANCELLED'").select(
            "purchase_order_id", "store_id"
        ),
        lines.where("received_date IS NULL").select(
            "purchase_order_id", "ingredient_id", "quantity_ordered"
        ),
        "purchase_order_id",
        sums=["quantity_ordered"],
    )
    inventory_position = (
        on_hand.unionByName(on_order, allowMissingColumns=True)
        .groupBy(*STORE_INGREDIENT_KEY)
        .agg(
            F.sum("quantity_remaining").alias("on_hand"),
            F.sum("quantity_ordered").alias("on_order"),
        )
    )
    stock_limits = dim_ingredients.where("minimum_stock_level IS NOT NULL").select(
        "ingredient_id", "supplier_id", "minimum_stock_level", "maximum_stock_level"
    )
    # Round so that floating-point error cannot push a quantity across an integer boundary.
    available_quantity = F.round(col("on_hand") + col("on_order"), 9)
    reorder_quantity = ceil(col("maximum_stock_level") - available_quantity)
    return (
        cross_join_items(dim_stores.select("store_id"), stock_limits)
        .join(inventory_position, STORE_INGREDIENT_KEY, "left")
        .fillna(0, ["on_hand", "on_order"])
        .where(available_quantity < col("minimum_stock_level"))
        .withColumn(
            "order_quantity", when(reorder_quantity < 0, 0).otherwise(reorder_quantity)
        )
        .select(
            *STORE_INGREDIENT_KEY,
            "supplier_id",
            "on_hand",
            "on_order",
            "order_quantity",
        )
    )
