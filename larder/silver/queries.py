"""Silver layer jobs that read from a warehouse or an extract.

Each job writes its tables under ``target``, or to a new scratch warehouse if none is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.functions.phone import register_format_phone
from larder.silver import build
from larder.storage.warehouse import Warehouse
from larder.tables import Tables


def silver_layer_rebuild(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild all twelve silver tables and return the row and ID counts of each."""
    tables = Tables(spark, data_dir, run_time)
    warehouse = Warehouse(spark, target)
    build.rebuild_silver(warehouse, tables.bronze, tables.run_time)
    return build.count_silver_rows(warehouse)


def format_phone_function(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Register the phone formatter as a SQL function and apply it to store and supplier records."""
    tables = Tables(spark, data_dir)
    function_name = register_format_phone(
        spark, Warehouse(spark, target).namespace("silver")
    )
    return spark.sql(
        f"""
        SELECT *, {function_name}(phone_raw) AS phone
        FROM (
            SELECT 'store' AS entity, store_id AS entity_id, phone AS phone_raw FROM {{stores}}
            UNION ALL
            SELECT 'supplier', supplier_id, phone FROM {{suppliers}}
        )""",
        stores=tables.bronze("stores"),
        suppliers=tables.bronze("suppliers"),
    )


def rebuild_silver_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    target: str | None,
    run_time: datetime | None,
) -> DataFrame:
    """Overwrite one silver table and read it back."""
    tables = Tables(spark, data_dir, run_time)
    warehouse = Warehouse(spark, target)
    build.write_silver_tables(warehouse, tables.bronze, tables.run_time, [name])
    return warehouse.read("silver", name)


def dim_suppliers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the supplier dimension: latest active records with normalized phone numbers."""
    return rebuild_silver_table(spark, data_dir, "dim_suppliers", target, run_time)


def dim_stores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the store dimension: latest active records with flattened configuration."""
    return rebuild_silver_table(spark, data_dir, "dim_stores", target, run_time)


def dim_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the product dimension: last updated records with margin and nutrition columns."""
    return rebuild_silver_table(spark, data_dir, "dim_products", target, run_time)


def dim_ingredients(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the ingredient dimension: the latest active record per ingredient."""
    return rebuild_silver_table(spark, data_dir, "dim_ingredients", target, run_time)


def dim_batches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the batch dimension: the latest snapshot per inventory batch."""
    return rebuild_silver_table(spark, data_dir, "dim_batches", target, run_time)


def dim_recipes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the recipe dimension: the most recently created record per recipe."""
    return rebuild_silver_table(spark, data_dir, "dim_recipes", target, run_time)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the date dimension: the calendar with flattened weather fields and descriptions."""
    return rebuild_silver_table(spark, data_dir, "dim_date", target, run_time)


def fact_inventory_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the inventory fact: stock movements that have an ID and date, with signed values."""
    return rebuild_silver_table(
        spark, data_dir, "fact_inventory_transactions", target, run_time
    )


def fact_sales_transactions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the sales fact: lines with header, prorated tax, customization and payment fields."""
    return rebuild_silver_table(
        spark, data_dir, "fact_sales_transactions", target, run_time
    )


def fact_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the purchase order fact: lines with order fields, delivery variance and status."""
    return rebuild_silver_table(
        spark, data_dir, "fact_purchase_orders", target, run_time
    )


def fact_waste_tracking(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the waste fact: staff-reported waste events with a non-null ID and date."""
    return rebuild_silver_table(
        spark, data_dir, "fact_waste_tracking", target, run_time
    )


def bridge_recipes_ingredients(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the bridge table: recipe-ingredient links with a non-null ID."""
    return rebuild_silver_table(
        spark, data_dir, "bridge_recipes_ingredients", target, run_time
    )
