"""The four silver fact tables and the recipe-ingredient bridge table. None is deduplicated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from larder.concurrency import run_concurrently
from larder.functions.documents import unpack_json
from larder.functions.measures import prorate
from larder.functions.values import BOOLEAN, TEXT
from larder.operators.joins import lookup_join, prefilter_by_key_hash, salted_join
from larder.silver.audit import with_audit


def valued_movements(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with a non-null ID and date, adding the signed transaction value."""
    return ledger.where(
        "ledger_id IS NOT NULL AND transaction_date IS NOT NULL"
    ).select(
        "ledger_id",
        "store_id",
        "ingredient_id",
        "batch_id",
        "transaction_type",
        "quantity_change",
        "quantity_after",
        "unit_cost",
        (col("quantity_change") * col("unit_cost")).alias("transaction_value"),
        "transaction_date",
    )


def fact_inventory_transactions(ledger: DataFrame, run_time: datetime) -> DataFrame:
    """Return stock movements with a non-null ID and date, including their value."""
    return with_audit(valued_movements(ledger), run_time)


def with_payment_details(transactions: DataFrame) -> DataFrame:
    """Flatten the ``payment_info`` JSON of sales headers into columns."""
    return unpack_json(
        transactions,
        "payment_info",
        payment_method=("method", TEXT),
        payment_card_type=("card_type", TEXT),
        payment_mobile_provider=("mobile_pay_provider", TEXT),
    )


def with_customization(lines: DataFrame) -> DataFrame:
    """Flatten the ``customization`` JSON of sales lines into columns."""
    return unpack_json(
        lines,
        "customization",
        customization_spice_level=("spice_level", TEXT),
        customization_no_rice=("no_rice", BOOLEAN),
        customization_extra_sauce=("extra_sauce", BOOLEAN),
    )


def fact_sales_transactions(
    transactions: DataFrame, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Join sales lines to their headers and prorate each header's tax across its lines.

    JSON is flattened before the join, so each header is parsed once and only the required fields
    are shuffled.
    """
    line_tax = prorate("tax_amount", part="line_total", whole="total_amount")
    joined_df = salted_join(
        with_payment_details(transactions), with_customization(lines), "transaction_id"
    )
    return joined_df.select(
        "transaction_id",
        "store_id",
        "staff_id",
        "product_id",
        "transaction_datetime",
        "quantity",
        "unit_price",
        "line_total",
        line_tax.alias("line_tax"),
        (col("line_total") + line_tax).alias("line_total_with_tax"),
        "order_source",
        "preparation_notes",
        "customization_spice_level",
        "customization_no_rice",
        "customization_extra_sauce",
        "payment_method",
        "payment_card_type",
        "payment_mobile_provider",
    ).transform(with_audit, run_time)


def build_sales_increment(
    old_headers: DataFrame,
    old_lines: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return the incremental sales fact rows for newly arrived ``headers`` and ``lines``.

    New headers are joined to both old and new lines; old headers are joined to new lines only.
    """
    candidate_lines, candidate_headers = run_concurrently(
        headers.sparkSession,
        lambda: prefilter_by_key_hash(old_lines, headers, "transaction_id"),
        lambda: prefilter_by_key_hash(old_headers, lines, "transaction_id"),
    )
    new_sales_df = fact_sales_transactions(
        headers, candidate_lines.unionByName(lines), run_time
    )
    return new_sales_df.union(
        fact_sales_transactions(candidate_headers, lines, run_time)
    )


def aggregate_sale_totals(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the store, timestamp and summed ``line_total`` per sales header.

    Revenue matches the sales fact exactly, but lines are pre-aggregated before the shuffle.
    """
    totals = lines.groupBy("transaction_id").agg(
        F.sum("line_total").alias("line_total")
    )
    headers = transactions.select("transaction_id", "store_id", "transaction_datetime")
    return lookup_join(headers, totals, "transaction_id")


def days_variance(run_time: datetime) -> Column:
    """Return the days from expected delivery to receipt, or to the run date if not yet received."""
    end_date = coalesce("received_date", lit(run_time.date()))
    return datediff(end_date, "expected_delivery_date")


def delivery_status() -> Column:
    """Classify a delivery as ``pending`` (not yet received), ``on_time`` or ``late``.

    A received line with a null expected date counts as ``late``.
    """
    return (
        when(col("received_date").isNull(), "pending")
        .when(col("received_date") <= col("expected_delivery_date"), "on_time")
        .otherwise("late")
    )


def fact_purchase_orders(
    orders: DataFrame, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Join orders to their lines and add delivery metrics; an order without lines keeps one row."""
    joined_df = salted_join(orders, lines, "purchase_order_id", "left")
    return joined_df.select(
        "purchase_order_line_id",
        "purchase_order_id",
        "store_id",
        "supplier_id",
        "ingredient_id",
        "quantity_ordered",
        "quantity_received",
        "unit_cost",
        "line_total",
        "order_date",
        "expected_delivery_date",
        "received_date",
        days_variance(run_time).alias("days_variance"),
        delivery_status().alias("delivery_status"),
        "status",
    ).transform(with_audit, run_time)


def fact_waste_tracking(waste_log: DataFrame, run_time: datetime) -> DataFrame:
    """Return staff-reported waste events with a non-null ID and date, keeping the logged cost."""
    return with_audit(
        waste_log.where("waste_id IS NOT NULL AND waste_date IS NOT NULL"), run_time
    )


def bridge_recipes_ingredients(links: DataFrame, run_time: datetime) -> DataFrame:
    """Return recipe-ingredient links with a non-null ID, including the quantity per serving."""
    return with_audit(
        links.where("recipe_ingredient_id IS NOT NULL").drop("created_at"), run_time
    )
