"""Multi-step jobs over an extract. Without a ``target``, each uses a new temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import run_concurrently
from larder.gold.publish import get_first_row_dates
from larder.plans.batch_upsert import upsert_batches, store_batches, supports_upsert
from larder.plans.rebuild import (
    bootstrap_warehouse,
    summarize_warehouse,
    rebuild_warehouse,
    update_warehouse,
)
from larder.plans.revenue_refresh import BranchRevenueRefresh
from larder.sources.extract import DELIVERY_ONLY_SOURCES, EXTRACT_TIME, Extract
from larder.sources.schemas import INVENTORY_BATCHES
from larder.storage.scratch import materialize
from larder.storage.warehouse import Warehouse
from larder.tables import Tables


def warehouse_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Rebuild all three layers from the delivery alone and list the 35 objects with row counts."""
    return summarize_warehouse(
        rebuild_warehouse(spark, Extract(spark, data_dir).land(), target, run_time)
    )


def warehouse_routine_update(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Load the delivery into a live warehouse and list the 35 objects with old and new row counts.

    The first run on a target bootstraps the warehouse from the extract's bronze tables.
    ``first_date`` is the date in a report's first row when read without an explicit sort.
    """
    extract = Extract(spark, data_dir)

    def read_initial_bronze(source: str) -> DataFrame:
        df = extract.bronze(source)
        return df.limit(0) if source in DELIVERY_ONLY_SOURCES else df

    warehouse = bootstrap_warehouse(spark, read_initial_bronze, target, run_time)
    before_df, landing_dir = run_concurrently(
        spark, lambda: summarize_warehouse(warehouse, amounts=False), extract.land
    )
    update_warehouse(warehouse, landing_dir, run_time)
    first_dates, after_df = run_concurrently(
        spark,
        lambda: materialize(get_first_row_dates(warehouse)),
        lambda: summarize_warehouse(warehouse),
    )
    join_keys = ["layer", "object_name"]
    return (
        before_df.withColumnRenamed("row_count", "rows_before")
        .join(after_df, join_keys)
        .join(
            first_dates.selectExpr("'gold' AS layer", "*").toDF(
                *join_keys, "first_date"
            ),
            join_keys,
            "left",
        )
    )


def dim_batches_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Upsert the delivered snapshots into ``dim_batches`` and return it with each change type.

    The first run on a target initializes the dimension from the extract's bronze table.
    """
    extract = Extract(spark, data_dir)
    dimension = Warehouse(spark, target).table("silver", "dim_batches")
    if not supports_upsert(dimension):
        store_batches(dimension, extract.bronze("inventory_batches"), run_time)
    changes = upsert_batches(
        dimension, extract.delivered("inventory_batches"), run_time
    )
    return (
        dimension.read()
        .select(INVENTORY_BATCHES.columns)
        .join(changes, "batch_id", "left")
        .fillna("unchanged", "change_kind")
    )


def branch_revenue_late_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored branch revenue report with the delivered sales.

    The first run on a target initializes the report from the extract's bronze tables. Files are
    deduplicated across deliveries by folder and name, so each is counted only once.
    """
    extract = Extract(spark, data_dir)
    silver = Tables(spark, data_dir).silver
    table = Warehouse(spark, target).table("gold", "branch_revenue_refreshed")
    revenue = BranchRevenueRefresh(table, silver("dim_date"), silver("dim_stores"))
    revenue.start_from(
        extract.bronze("transactions"), extract.bronze("transaction_lines")
    )
    revenue.take_in(extract.delivery())
    return revenue.read()
