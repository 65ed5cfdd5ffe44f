"""Gold-layer jobs that run against a warehouse or an extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.gold.publish import (
    REPORTS,
    SILVER_INPUTS,
    validate_calendar,
    compute_control_totals,
    publish_reports,
)
from larder.silver.build import write_silver_tables
from larder.storage.warehouse import Warehouse
from larder.tables import Tables


def gold_layer_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the required silver tables, publish the nine reports and return their control totals.

    Without a ``target`` the job uses a new scratch warehouse. An invalid calendar fails the job
    before any table or view is modified.
    """
    tables = Tables(spark, data_dir, run_time)
    warehouse = Warehouse(spark, target)
    validate_calendar(tables.bronze("dates"))
    write_silver_tables(warehouse, tables.bronze, tables.run_time, SILVER_INPUTS)
    publish_reports(warehouse, tables.run_time)
    return compute_control_totals(warehouse)


def publish_report(
    spark: SparkSession, data_dir: str, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Register a report as a temporary view under its name and return its sorted rows.

    Runs the same query as the warehouse view, but persists nothing.
    """
    report = REPORTS[name]
    return report.in_order(Tables(spark, data_dir, run_time).gold(report, as_view=True))


def branch_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit of every store on every day, 0 on days without sales."""
    return publish_report(spark, data_dir, "branch_revenue_profit")


def total_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and profit across all stores."""
    return publish_report(spark, data_dir, "total_revenue_profit")


def waste_cost_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waste cost, quantity and average unit cost per day, store and ingredient."""
    return publish_report(spark, data_dir, "waste_cost_metrics")


def waste_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily waste cost across all stores, newest first."""
    return publish_report(spark, data_dir, "waste_daily")


def waste_by_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily waste cost per ingredient."""
    return publish_report(spark, data_dir, "waste_by_ingredient")


def waste_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily waste cost per ingredient category."""
    return publish_report(spark, data_dir, "waste_by_category")


def waste_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily waste cost per store."""
    return publish_report(spark, data_dir, "waste_by_branch")


def expiry_cost_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value, quantity and count of near-expiry batches per day, store and ingredient."""
    return publish_report(spark, data_dir, "expiry_cost_metrics")


def stock_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand, inventory value and stock status per store and ingredient."""
    return publish_report(spark, data_dir, "stock_level_metrics")
