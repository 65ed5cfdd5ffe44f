"""Analytics queries that run against a warehouse or an extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import (
    baskets,
    closing,
    expiry,
    lineage,
    purchasing,
    recipes,
    revenue,
    sales,
    stock,
    waste,
)
from larder.gold.expiry import NEAR_EXPIRY
from larder.gold.revenue import BRANCH_REVENUE_PROFIT, TOTAL_REVENUE_PROFIT
from larder.gold.stock import STOCK_LEVEL_METRICS
from larder.gold.waste import WASTE_COST_METRICS
from larder.tables import Tables


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by monthly revenue, with their profit and share of chain revenue."""
    return revenue.rank_stores_by_month(
        Tables(spark, data_dir).gold(BRANCH_REVENUE_PROFIT)
    )


def total_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chain profit with its 7-day moving average, month-to-date sum and 7-day lag."""
    return revenue.compute_profit_trend(
        Tables(spark, data_dir).gold(TOTAL_REVENUE_PROFIT)
    )


def weather_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily store revenue by weather, store profile and business day flag."""
    tables = Tables(spark, data_dir)
    return revenue.compute_weather_effect(
        tables.gold(BRANCH_REVENUE_PROFIT),
        tables.silver("dim_date"),
        tables.silver("dim_stores"),
    )


def payment_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, revenue and tax by store, order channel and payment method."""
    return sales.compute_channel_mix(*Tables(spark, data_dir).sales())


def customization_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute no-rice and extra-sauce rates and the top spice level per product and channel."""
    return sales.compute_customization_shares(*Tables(spark, data_dir).sales())


def product_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, revenue and gross margin per product and month."""
    tables = Tables(spark, data_dir)
    return sales.compute_monthly_margins(*tables.sales(), tables.silver("dim_products"))


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale line with its point-in-time list price and discount."""
    tables = Tables(spark, data_dir)
    return sales.compute_discounts(*tables.sales(), tables.bronze("products"))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale value per store and chain-wide."""
    return sales.estimate_sale_value_quantiles(
        Tables(spark, data_dir).bronze("transactions")
    )


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sales containing each product, per week and overall."""
    return sales.estimate_distinct_sales(*Tables(spark, data_dir).sales())


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for each pair of menu items bought together."""
    return baskets.compute_product_pairs(
        Tables(spark, data_dir).bronze("transaction_lines")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more menu items."""
    return baskets.find_frequent_itemsets(
        Tables(spark, data_dir).bronze("transaction_lines")
    )


def waste_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total waste cost by branch, category and ingredient, with subtotals and shares."""
    return waste.compute_cost_breakdown(
        Tables(spark, data_dir).gold(WASTE_COST_METRICS)
    )


def waste_share_of_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's weekly waste cost as a share of revenue with its configured rate."""
    tables = Tables(spark, data_dir)
    return waste.compute_weekly_waste_rate(
        tables.gold(BRANCH_REVENUE_PROFIT),
        tables.gold(WASTE_COST_METRICS),
        tables.silver("dim_stores"),
    )


def expiring_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expiring stock cost and the number of affected stores per day and category."""
    tables = Tables(spark, data_dir)
    return expiry.aggregate_cost_by_category(
        tables.gold(NEAR_EXPIRY),
        tables.silver("dim_date"),
        tables.silver("dim_stores"),
        tables.silver("dim_ingredients"),
    )


def top_ingredients_near_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ingredients by expiring cost for each store and day."""
    return expiry.get_top_expiring_ingredients(
        Tables(spark, data_dir).gold(NEAR_EXPIRY)
    )


def expired_stock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were used after their expiry date."""
    silver = Tables(spark, data_dir).silver
    return expiry.find_batches_used_after_expiry(
        silver("fact_inventory_transactions"), silver("dim_batches")
    )


def stock_level_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's ingredients by stock level: low, optimal, overstocked or not stocked."""
    tables = Tables(spark, data_dir)
    return stock.summarize_stock_by_store(
        tables.gold(STOCK_LEVEL_METRICS),
        tables.silver("dim_stores"),
        tables.silver("dim_ingredients"),
    )


def daily_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct daily closing stock per store and ingredient from the ledger."""
    silver = Tables(spark, data_dir).silver
    return stock.compute_closing_stock(
        silver("fact_inventory_transactions"), silver("dim_date")
    )


def stockout_periods(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Find stockout periods and their durations per store and ingredient."""
    tables = Tables(spark, data_dir, run_time)
    return stock.find_stockouts(
        tables.silver("fact_inventory_transactions"), tables.today
    )


def fifo_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO value of each store's remaining stock from ledger receipts."""
    return stock.compute_fifo_valuation(
        Tables(spark, data_dir).silver("fact_inventory_transactions")
    )


def batch_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each batch's status and quantity were unchanged."""
    return stock.compute_batch_status_periods(
        Tables(spark, data_dir).bronze("inventory_batches")
    )


def supplier_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rate, fill rate and spend per supplier."""
    tables = Tables(spark, data_dir)
    return purchasing.build_supplier_scorecard(
        *tables.purchases(), tables.silver("dim_suppliers")
    )


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual spend minus standard cost per month, supplier and ingredient."""
    tables = Tables(spark, data_dir)
    return purchasing.price_variance(
        *tables.purchases(), tables.silver("dim_ingredients")
    )


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest reorder quantities for each store, accounting for stock on hand and open orders."""
    tables = Tables(spark, data_dir)
    return purchasing.build_reorder_list(
        tables.silver("dim_stores"),
        tables.silver("dim_ingredients"),
        tables.silver("dim_batches"),
        *tables.purchases(),
    )


def recipe_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipe's portion cost per month at actual purchase prices."""
    tables = Tables(spark, data_dir)
    return recipes.compute_portion_costs(
        tables.silver("dim_recipes"),
        tables.silver("bridge_recipes_ingredients"),
        tables.bronze("purchase_order_lines"),
        tables.silver("dim_ingredients"),
    )


def ingredient_usage_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ingredient usage expected from sales with recorded usage, per store and week."""
    tables = Tables(spark, data_dir)
    return recipes.compute_usage_variance(
        *tables.sales(),
        tables.silver("dim_recipes"),
        tables.silver("bridge_recipes_ingredients"),
        tables.silver("fact_inventory_transactions"),
    )


def batch_transfer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each supplier lot through any number of store-to-store transfers."""
    bronze = Tables(spark, data_dir).bronze
    return lineage.trace_lots(bronze("inventory_ledger"), bronze("inventory_batches"))


def inventory_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly inventory roll-forward and food cost share."""
    tables = Tables(spark, data_dir)
    movements = tables.silver("fact_inventory_transactions")
    return closing.compute_month_end_close(
        movements, tables.gold(BRANCH_REVENUE_PROFIT)
    )


def menu_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute available portions and the limiting ingredient per store and menu item."""
    tables = Tables(spark, data_dir)
    return recipes.compute_available_portions(
        tables.silver("dim_stores"),
        tables.silver("dim_products"),
        tables.silver("dim_recipes"),
        tables.silver("bridge_recipes_ingredients"),
        tables.gold(STOCK_LEVEL_METRICS),
    )
