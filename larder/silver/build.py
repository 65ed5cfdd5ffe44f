"""Bronze dependencies of each silver table, and the jobs that build and write the silver layer."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from larder.concurrency import parallel_map
from larder.functions.dates import month_start
from larder.functions.phone import register_format_phone
from larder.settings import LARGE_FACT_ROWS
from larder.silver import dimensions, facts
from larder.silver.audit import has_current_audit_columns, refresh_audit_columns
from larder.storage.table import PartitionFolders
from larder.storage.warehouse import Warehouse

#: Returns the bronze table for a source name.
BronzeReader = Callable[[str], DataFrame]

# Schedule the largest tables first so that the smaller ones can use the idle capacity.
SILVER_TABLES: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "fact_sales_transactions": (
        facts.fact_sales_transactions,
        ["transactions", "transaction_lines"],
    ),
    "fact_inventory_transactions": (
        facts.fact_inventory_transactions,
        ["inventory_ledger"],
    ),
    "dim_batches": (dimensions.dim_batches, ["inventory_batches"]),
    "fact_purchase_orders": (
        facts.fact_purchase_orders,
        ["purchase_orders", "purchase_order_lines"],
    ),
    "fact_waste_tracking": (facts.fact_waste_tracking, ["waste_tracking"]),
    "dim_stores": (dimensions.dim_stores, ["stores"]),
    "bridge_recipes_ingredients": (
        facts.bridge_recipes_ingredients,
        ["recipe_ingredients"],
    ),
    "dim_recipes": (dimensions.dim_recipes, ["recipes"]),
    "dim_products": (dimensions.dim_products, ["products"]),
    "dim_suppliers": (dimensions.dim_suppliers, ["suppliers"]),
    "dim_ingredients": (dimensions.dim_ingredients, ["ingredients"]),
    "dim_date": (lambda dates, _run_time: dimensions.dim_date(dates), ["dates"]),
}
#: The two large fact tables are partitioned by month of this column to enable partition pruning.
PARTITION_DATE_COLUMNS = {
    "fact_sales_transactions": "transaction_datetime",
    "fact_inventory_transactions": "transaction_date",
}


def build_silver_table(
    name: str, read_bronze: BronzeReader, run_time: datetime
) -> DataFrame:
    """Return the lazily evaluated DataFrame for one silver table."""
    build, sources = SILVER_TABLES[name]
    return build(*map(read_bronze, sources), run_time)


def write_silver_tables(
    warehouse: Warehouse,
    read_bronze: BronzeReader,
    run_time: datetime,
    names: Collection[str],
) -> None:
    """Overwrite the named silver tables in parallel, since they depend only on bronze."""
    ordered_names = sorted(names, key=list(SILVER_TABLES).index)
    parallel_map(
        warehouse.spark,
        lambda name: _store(warehouse, name, read_bronze, run_time),
        ordered_names,
    )


def rebuild_silver(
    warehouse: Warehouse, read_bronze: BronzeReader, run_time: datetime
) -> None:
    """Register the SQL phone formatter and overwrite all twelve tables with a shared run time."""
    register_format_phone(warehouse.spark, warehouse.namespace("silver"))
    write_silver_tables(warehouse, read_bronze, run_time, SILVER_TABLES)


def update_silver(warehouse: Warehouse, run_time: datetime) -> None:
    """Update all twelve tables from stored bronze, with the same result as ``rebuild_silver``.

    The two large fact tables track their processed bronze loads and transform only the new ones.
    """

    def read_bronze(source: str) -> DataFrame:
        return warehouse.table("bronze", source).read()

    def update_table(name: str) -> None:
        loads = (
            _get_source_loads(warehouse, name) if name in PARTITION_DATE_COLUMNS else {}
        )
        processed_loads = warehouse.table("silver", name).log()
        if processed_loads and processed_loads.keys() <= loads.keys():
            _append_new_loads(warehouse, name, run_time, loads)
        else:
            _store(warehouse, name, read_bronze, run_time, loads)

    register_format_phone(warehouse.spark, warehouse.namespace("silver"))
    parallel_map(warehouse.spark, update_table, SILVER_TABLES)


def count_silver_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct ids (first column) in each stored silver table."""

    def count_table(name: str) -> DataFrame:
        df = warehouse.read("silver", name)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_ids"),
        )

    return reduce(DataFrame.union, map(count_table, SILVER_TABLES))


def _store(
    warehouse: Warehouse,
    name: str,
    read_bronze: BronzeReader,
    run_time: datetime,
    log: PartitionFolders | None = None,
) -> None:
    df = build_silver_table(name, read_bronze, run_time)
    if name in PARTITION_DATE_COLUMNS:
        estimated_rows = sum(
            read_bronze(source).count() for source in SILVER_TABLES[name][1]
        )
        _overwrite_partitioned_fact(warehouse, name, df, estimated_rows, log)
    else:
        warehouse.table("silver", name).replace(df)


def _overwrite_partitioned_fact(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    estimated_rows: int,
    log: PartitionFolders | None,
) -> None:
    """Overwrite a fact table, partitioned by month. Large tables skip the rebalance shuffle."""
    is_small = estimated_rows <= LARGE_FACT_ROWS.of(warehouse.spark)
    month = month_start(PARTITION_DATE_COLUMNS[name])
    warehouse.table("silver", name).replace(df, month, log, rebalance=is_small)


def _get_source_loads(warehouse: Warehouse, name: str) -> PartitionFolders:
    """Return a silver table's bronze loads, with paths anchored at the silver table's directory."""
    warehouse_root = warehouse.folder("silver", name, "..", "..")
    return {
        load_id: warehouse_root + load_dir.removeprefix(warehouse.target)
        for source in SILVER_TABLES[name][1]
        for load_id, load_dir in warehouse.table("bronze", source).folders().items()
    }


def _append_new_loads(
    warehouse: Warehouse, name: str, run_time: datetime, loads: PartitionFolders
) -> None:
    """Add unprocessed ``loads`` to a large fact table, committing its rows and log atomically."""
    fact_table = warehouse.table("silver", name)
    existing_df = fact_table.read()
    processed_ids = fact_table.log().keys()
    build, sources = SILVER_TABLES[name]

    def read_loads(load_ids: Collection[str]) -> list[DataFrame]:
        return [warehouse.table("bronze", source).read(load_ids) for source in sources]

    new_dfs = read_loads(loads.keys() - processed_ids)
    if name == "fact_sales_transactions":
        increment_df = facts.build_sales_increment(
            *read_loads(processed_ids), *new_dfs, run_time
        )
    else:
        increment_df = build(*new_dfs, run_time)
    if has_current_audit_columns(existing_df, run_time):
        fact_table.append(
            increment_df, month_start(PARTITION_DATE_COLUMNS[name]), loads
        )
    else:
        combined_df = refresh_audit_columns(existing_df, run_time).unionByName(
            increment_df
        )
        _overwrite_partitioned_fact(
            warehouse, name, combined_df, existing_df.count(), loads
        )
