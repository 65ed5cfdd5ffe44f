"""Bronze jobs that ingest the files delivered in an extract.

Jobs write their tables under ``target``, or to a new scratch warehouse if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.bronze import load
from larder.sources import delivery, landing
from larder.sources.extract import Extract
from larder.storage.warehouse import Warehouse


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivery and list the landed files with their sizes in bytes."""
    return landing.list_files(spark, Extract(spark, data_dir).land(verbatim=True)).drop(
        "volumes"
    )


def bronze_layer_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reset all three layers, load every landed file and report record counts per file."""
    warehouse = Warehouse(spark, target)
    warehouse.reset()
    load.reset_tables(warehouse)
    load.load_files(warehouse, Extract(spark, data_dir).land())
    return load.build_load_report(warehouse)


def bronze_load_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load half the files, resume, rerun to check idempotency, and report counts per table."""
    warehouse = Warehouse(spark, target)
    landing_dir = Extract(spark, data_dir).land()
    load.load_files(
        warehouse,
        landing_dir,
        max_files=load.find_pending_files(warehouse, landing_dir).count() // 2,
    )
    load.load_files(warehouse, landing_dir)
    previous_loads = load.list_load_labels(warehouse)
    load.load_files(warehouse, landing_dir)
    return load.build_table_report(warehouse, previous_loads)


def rejected_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the delivery's invalid records and their rejection reasons to a quarantine table."""
    warehouse = Warehouse(spark, target)
    rejected_df = delivery.get_rejected_records(Extract(spark, data_dir).delivery())
    warehouse.table("bronze", "quarantine").replace(rejected_df)
    return warehouse.read("bronze", "quarantine")


def load_source(
    spark: SparkSession, data_dir: str, source: str, target: str | None
) -> DataFrame:
    """Land one source's files, load them incrementally and return its bronze table."""
    warehouse = Warehouse(spark, target)
    load.load_files(warehouse, Extract(spark, data_dir).land(source), [source])
    return warehouse.read("bronze", source)


def bronze_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load sales transaction headers, with payment details as JSON."""
    return load_source(spark, data_dir, "transactions", target)


def bronze_transaction_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load sales transaction lines, with customizations as JSON and free-text notes."""
    return load_source(spark, data_dir, "transaction_lines", target)


def bronze_inventory_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load stock movements from both parts of the ledger without deduplicating them."""
    return load_source(spark, data_dir, "inventory_ledger", target)


def bronze_inventory_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all snapshots of received inventory batches."""
    return load_source(spark, data_dir, "inventory_batches", target)


def bronze_purchase_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load purchase order headers."""
    return load_source(spark, data_dir, "purchase_orders", target)


def bronze_purchase_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load purchase order lines, with ordered and received quantities."""
    return load_source(spark, data_dir, "purchase_order_lines", target)


def bronze_stores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all versions of each store, with its configuration as JSON."""
    return load_source(spark, data_dir, "stores", target)


def bronze_suppliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all versions of each supplier, with delivery days and specialties as JSON."""
    return load_source(spark, data_dir, "suppliers", target)


def bronze_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all versions of each menu item, with its details as JSON."""
    return load_source(spark, data_dir, "products", target)


def bronze_ingredients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all versions of each ingredient, with stock limits and expiry warning days."""
    return load_source(spark, data_dir, "ingredients", target)


def bronze_recipes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all versions of each recipe, with instructions that may span multiple lines."""
    return load_source(spark, data_dir, "recipes", target)


def bronze_recipe_ingredients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ingredient quantities for each recipe."""
    return load_source(spark, data_dir, "recipe_ingredients", target)


def bronze_dates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the calendar with holidays and weather, rejecting rows that exceed a column's width."""
    return load_source(spark, data_dir, "dates", target)
