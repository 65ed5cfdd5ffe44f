"""Month-end inventory close for each store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from larder.functions.dates import month_start
from larder.functions.measures import HALF_CENT, zero_if_null, sum_where

#: Movement types summed into each output column. All other types go to ``other_value``.
MOVEMENT_TYPES_BY_COLUMN = {
    "purchase_value": ["purchase"],
    "transfer_value": ["transfer_in", "transfer_out"],
    "usage_value": ["usage"],
    "waste_value": ["waste"],
}


def compute_month_end_close(
    movements: DataFrame, branch_revenue: DataFrame
) -> DataFrame:
    """Compute opening value, movement totals, closing value and revenue per store and month.

    Only store-months in the revenue report are returned. ``food_cost_share`` is usage plus waste
    cost, divided by revenue. Both inputs are summed per month in a single aggregation, so a store's
    running balance window has one row per month regardless of transaction volume.
    """
    movement_values = movements.select(
        "store_id",
        month_start("transaction_date").alias("month_start"),
        "transaction_type",
        col("transaction_value").alias("value"),
    )
    sales = branch_revenue.select(
        "store_id", month_start("date").alias("month_start"), "tot_rev"
    )
    movement_type = coalesce("transaction_type", lit(""))
    conditions = {
        name: movement_type.isin(types)
        for name, types in MOVEMENT_TYPES_BY_COLUMN.items()
    }
    conditions["other_value"] = ~movement_type.isin(
        [name for types in MOVEMENT_TYPES_BY_COLUMN.values() for name in types]
    )
    store_window = Window.partitionBy("store_id").orderBy("month_start")
    opening_value = zero_if_null(
        F.sum("change").over(store_window.rowsBetween(Window.unboundedPreceding, -1))
    )

    def round_amount(amount: Column | str, name: str) -> Column:
        return F.round(amount, 6).alias(name)

    food_cost_share = -(col("usage_value") + col("waste_value")) / col("revenue")
    return (
        movement_values.unionByName(sales, allowMissingColumns=True)
        .groupBy("store_id", "month_start")
        .agg(
            *(
                round_amount(sum_where(condition, "value"), name)
                for name, condition in conditions.items()
            ),
            zero_if_null(F.sum("value")).alias("change"),
            F.sum("tot_rev").alias("revenue"),
        )
        .select(
            "month_start",
            "store_id",
            round_amount(opening_value, "opening_value"),
            *conditions,
            round_amount(opening_value + col("change"), "closing_value"),
            round_amount("revenue", "revenue"),
        )
        # Months outside the calendar count towards the balance but are excluded from the output.
        .where(col("revenue").isNotNull())
        .withColumn(
            "food_cost_share", when(col("revenue") > HALF_CENT, food_cost_share)
        )
    )
