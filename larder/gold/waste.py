"""Waste cost reports based on the inventory ledger. Days without waste are omitted."""

from __future__ import annotations

from larder.gold.report import Report

#: Filter for waste transactions. Other spellings are data errors and are excluded.
IS_WASTE = "transaction_type = 'waste'"

# Waste is recorded as a negative change, so a positive change reverses an earlier incorrect entry.
WASTE_COST_METRICS = Report(
    name="waste_cost_metrics",
    comment="Cost, quantity and unit cost of waste per day, store and ingredient",
    query=f"""
        SELECT waste_date, store_id, store_name, ingredient_id, ingredient_name, category,
               coalesce(cost, 0) AS waste_cost,
               coalesce(quantity, 0) AS total_wasted,
               coalesce(try_divide(cost, quantity), 0) AS avg_cost_per_unit,
               {{run_time}} AS processed_at
        FROM (
            SELECT transaction_date AS waste_date, store_id, ingredient_id,
                   sum(-transaction_value) AS cost, sum(-quantity_change) AS quantity
            FROM {{fact_inventory_transactions}}
            WHERE {IS_WASTE}
            GROUP BY ALL
        )
        SEMI JOIN {{dim_date}} ON date = waste_date
        JOIN {{dim_ingredients}} USING (ingredient_id)
        JOIN {{dim_stores}} USING (store_id)""",
    amount="waste_cost",
    order=("waste_date", "store_id", "category", "ingredient_id"),
)


def _build_daily_cost_report(
    name: str, comment: str, *group_cols: str, descending: bool = False
) -> Report:
    group_cols_sql = ", ".join([*group_cols, "waste_date"])
    query = f"SELECT {group_cols_sql}, sum(waste_cost) AS tot_cost FROM {{waste_cost_metrics}} GROUP BY ALL"
    return Report(
        name, comment, query, "tot_cost", ("waste_date", *group_cols[:1]), descending
    )


WASTE_DAILY = _build_daily_cost_report(
    "waste_daily", "Waste cost of the whole chain per day", descending=True
)
WASTE_BY_INGREDIENT = _build_daily_cost_report(
    "waste_by_ingredient",
    "Waste cost per ingredient and day",
    "ingredient_id",
    "ingredient_name",
)
WASTE_BY_CATEGORY = _build_daily_cost_report(
    "waste_by_category", "Waste cost per ingredient category and day", "category"
)
WASTE_BY_BRANCH = _build_daily_cost_report(
    "waste_by_branch", "Waste cost per store and day", "store_id", "store_name"
)
