"""Sales analytics: product demand, order channels, payment methods and pricing.

These functions take sale headers and lines rather than the sales fact. Counts match the fact's
grain of one row per header-line pair, but each side is projected or pre-aggregated before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from larder.functions.dates import month_start, week_start
from larder.functions.measures import prorate, sum_or_zero
from larder.operators.joins import (
    as_of_join,
    pre_aggregated_join,
    lookup_join,
    salted_join,
)
from larder.silver.facts import with_customization, with_payment_details

#: Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
#: Log2 of the HyperLogLog register count for distinct counts, giving a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_channel_mix(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate sales, lines, revenue and tax by store, order channel and payment method."""
    transaction_totals = lines.groupBy("transaction_id").agg(
        count("*").alias("lines"), F.sum("line_total").alias("line_total")
    )
    return (
        lookup_join(
            with_payment_details(transactions), transaction_totals, "transaction_id"
        )
        .groupBy("store_id", "order_source", "payment_method")
        .agg(
            count_distinct("transaction_id").alias("sale_count"),
            F.sum("lines").alias("line_count"),
            sum_or_zero("line_total").alias("revenue"),
            sum_or_zero(prorate("tax_amount", "line_total", "total_amount")).alias(
                "tax"
            ),
        )
    )


def compute_customization_shares(
    transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute no-rice and extra-sauce rates and the top spice level per product and channel."""
    customizations = with_customization(lines).selectExpr(
        "transaction_id",
        "product_id",
        "customization_spice_level AS spice",
        "int(customization_no_rice IS TRUE) AS no_rice",
        "int(customization_extra_sauce IS TRUE) AS extra_sauce",
    )
    channels = transactions.select("transaction_id", "order_source")
    count_columns = ["line_count", "no_rice", "extra_sauce"]
    spice_sort_key = when(col("spice").isNotNull(), struct(-col("line_count"), "spice"))
    return (
        pre_aggregated_join(
            channels, customizations, "transaction_id", sums=["no_rice", "extra_sauce"]
        )
        .groupBy("product_id", "order_source", "spice")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .groupBy("product_id", "order_source")
        .agg(
            F.sum("line_count").alias("line_count"),
            (F.sum("no_rice") / F.sum("line_count")).alias("no_rice_share"),
            (F.sum("extra_sauce") / F.sum("line_count")).alias("extra_sauce_share"),
            F.min(spice_sort_key)["spice"].alias("top_spice_level"),
        )
    )


def compute_monthly_margins(
    transactions: DataFrame, lines: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute units, revenue and gross margin per product and month, using current cost prices."""
    transaction_months = transactions.select(
        "transaction_id", month_start("transaction_datetime").alias("month_start")
    ).dropna()
    sale_lines = lines.where("product_id IS NOT NULL").select(
        "transaction_id", "product_id", "quantity", "line_total"
    )
    return (
        pre_aggregated_join(
            transaction_months,
            sale_lines,
            "transaction_id",
            sums=["quantity", "line_total"],
        )
        .groupBy("month_start", "product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("line_total").alias("revenue"),
        )
        .join(dim_products, "product_id", "left")
        .selectExpr(
            "month_start",
            "product_id",
            "product_name",
            "category",
            "units",
            "revenue",
            "units * cost_price AS product_cost",
            "revenue - units * cost_price AS gross_margin",
        )
    )


def compute_discounts(
    transactions: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each sale line with its point-in-time list price and discount.

    ``products`` is the bronze table, because the dimension does not retain price history.
    """
    price_history = (
        products.dropna(subset=["product_id", "updated_at"])
        .groupBy("product_id", col("updated_at").alias("price_since"))
        .agg(F.min("selling_price").alias("list_price"))
    )
    sale_lines = salted_join(
        transactions.select("transaction_id", "transaction_datetime"),
        lines.select("transaction_id", "product_id", "quantity", "unit_price"),
        "transaction_id",
    )
    return as_of_join(
        sale_lines, price_history, "product_id", "transaction_datetime", "price_since"
    ).selectExpr(
        "transaction_id",
        "product_id",
        "transaction_datetime",
        "quantity",
        "unit_price",
        "list_price",
        "price_since",
        "round((list_price - unit_price) * quantity, 6) AS discount",
    )


def estimate_sale_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 sale value per store and chain-wide."""
    sales = transactions.where("store_id IS NOT NULL AND total_amount IS NOT NULL")
    agg_exprs = [
        count("*").alias("sale_count"),
        percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "at"
        ),
    ]
    return (
        sales.groupBy("store_id")
        .agg(*agg_exprs)
        .unionByName(sales.agg(*agg_exprs), allowMissingColumns=True)
        .selectExpr(
            "store_id", "sale_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def estimate_distinct_sales(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate distinct sales per product and week, with subtotals for each and a grand total.

    One HyperLogLog sketch is built per product and week; the totals merge those sketches.
    """
    transaction_weeks = transactions.select(
        "transaction_id", week_start("transaction_datetime").alias("week_start")
    ).dropna()
    return (
        pre_aggregated_join(
            transaction_weeks,
            lines.select("transaction_id", "product_id").dropna(),
            "transaction_id",
        )
        .groupBy("product_id", "week_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg(xxhash64("transaction_id"), HLL_LG_CONFIG_K).alias("sales"),
        )
        .cube("product_id", "week_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sales")).alias("approx_sales"),
        )
    )
