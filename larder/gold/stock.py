"""Stock on hand compared with each ingredient's minimum and maximum stock levels."""

from __future__ import annotations

from larder.gold.report import Report

#: Filter for in-stock batches. Excludes a null status but includes lowercase ``expired``.
IN_STOCK = "status != 'EXPIRED'"
#: Classifies the quantity on hand against the ingredient's limits. A null limit is never breached.
STOCK_STATUS = """
    CASE WHEN total_quantity_on_hand < minimum_stock_level THEN 'LOW_STOCK'
         WHEN total_quantity_on_hand > maximum_stock_level THEN 'OVER_STOCK'
         ELSE 'OPTIMAL' END"""

# Pre-aggregate batches before joining the dimensions. The output ids come from the dimensions, so
# the second aggregation groups the stock of unknown or closed stores and ingredients under null.
STOCK_LEVEL_METRICS = Report(
    name="stock_level_metrics",
    comment="Quantity, value and status of the stock of each store and ingredient",
    query=f"""
        WITH holdings AS (
            SELECT store_id AS held_at, ingredient_id AS held, count(*) AS batches,
                   sum(quantity_remaining) AS quantity,
                   sum(quantity_remaining * cost_per_unit) AS cost
            FROM {{dim_batches}}
            WHERE {IN_STOCK}
            GROUP BY ALL
        ),
        shelves AS (
            SELECT store_id, store_name, ingredient_id, ingredient_name, unit_of_measure, category,
                   sum(quantity) AS total_quantity_on_hand,
                   minimum_stock_level, maximum_stock_level,
                   sum(cost) AS cost, sum(batches) AS batches
            FROM holdings
            LEFT JOIN {{dim_ingredients}} ON ingredient_id = held
            LEFT JOIN {{dim_stores}} ON store_id = held_at
            GROUP BY ALL
        )
        SELECT * EXCEPT (cost, batches), {STOCK_STATUS} AS stock_status,
               cost AS inventory_value, batches AS batch_count
        FROM shelves""",
    amount="inventory_value",
)
