"""Data quality checks over a warehouse or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.quality import integrity, json_drift, reconciliation, timeliness
from larder.tables import Tables


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in every keyed bronze table, including the calendar."""
    return integrity.find_primary_key_violations(spark, Tables(spark, data_dir).bronze)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, orphaned and inactive references for each bronze foreign key."""
    return integrity.count_orphans(Tables(spark, data_dir).bronze)


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension and ledger rows that cleaning keeps and drops, by reason."""
    return integrity.reconcile_row_counts(Tables(spark, data_dir).bronze)


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types observed in the JSON columns."""
    return json_drift.profile_json_keys(Tables(spark, data_dir).bronze)


def sale_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose header and lines disagree, which drops or double-counts revenue or tax."""
    return reconciliation.find_unbalanced_sales(*Tables(spark, data_dir).sales())


def ledger_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries whose balance is not the batch's previous balance plus the change."""
    return reconciliation.find_balance_gaps(
        Tables(spark, data_dir).bronze("inventory_ledger")
    )


def waste_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the waste logged by staff against the waste booked in the ledger."""
    silver = Tables(spark, data_dir).silver
    return reconciliation.reconcile_waste_log(
        silver("fact_inventory_transactions"), silver("fact_waste_tracking")
    )


def purchase_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase receipts whose quantity differs between the order and the inventory ledger."""
    read_bronze = Tables(spark, data_dir).bronze
    order_lines = read_bronze("purchase_order_lines")
    ledger = read_bronze("inventory_ledger")
    return reconciliation.find_receipt_mismatches(order_lines, ledger)


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-to-store transfers whose sent and received quantities differ."""
    return reconciliation.find_unbalanced_transfers(
        Tables(spark, data_dir).bronze("inventory_ledger")
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the days between event and arrival for sales, stock movements and orders."""
    return timeliness.compute_arrival_delays(Tables(spark, data_dir).bronze)
