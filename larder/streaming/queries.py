"""Streaming queries over an extract. Each processes the available files and then stops.

When rerun with the same ``target``, a query resumes from its checkpoint and reads only new files.
Without a target, it starts from the beginning in a new scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.revenue_refresh import union_headers_and_lines
from larder.sources.extract import Extract
from larder.sources.schemas import INVENTORY_LEDGER
from larder.storage.warehouse import Warehouse
from larder.streaming import live
from larder.streaming.ledger import LIVE_MOVEMENTS_TABLE, ingest_ledger
from larder.streaming.run import start_report_stream
from larder.tables import Tables


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage ledger files in the landing zone and stream them into a table of valued movements."""
    warehouse = Warehouse(spark, target)
    landing_dir = Extract(spark, data_dir).land(
        "inventory_ledger", warehouse.folder("landing")
    )
    feed = live.create_landing_feed(warehouse)
    feed.start(landing_dir)
    ingest_ledger(warehouse, feed.stream(INVENTORY_LEDGER)).awaitTermination()
    return warehouse.table("silver", LIVE_MOVEMENTS_TABLE).read()


def stream_branch_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily branch revenue from separate streams of sale headers and lines."""
    read_stream = Extract(spark, data_dir).stream
    report = live.create_branch_revenue_report(
        Warehouse(spark, target), Tables(spark, data_dir)
    )
    sales = union_headers_and_lines(
        read_stream("transactions"), read_stream("transaction_lines")
    )
    start_report_stream(report, sales).awaitTermination()
    return report.read()


def stream_hourly_takings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute hourly takings per store from a POS feed with duplicate and corrected headers."""
    report = live.create_hourly_takings_report(Warehouse(spark, target))
    start_report_stream(
        report, Extract(spark, data_dir).stream("transactions")
    ).awaitTermination()
    return report.read()


def stream_waste_cost(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily waste cost by store and category from a ledger stream, including late rows."""
    report = live.waste_cost(Warehouse(spark, target), Tables(spark, data_dir))
    report.track(Extract(spark, data_dir).stream("inventory_ledger")).awaitTermination()
    return report.read()


def stream_stock_levels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute stock status per store from batch snapshots that may arrive out of order."""
    report = live.create_stock_levels_report(
        Warehouse(spark, target), Tables(spark, data_dir)
    )
    start_report_stream(
        report, Extract(spark, data_dir).stream("inventory_batches")
    ).awaitTermination()
    return report.read()
