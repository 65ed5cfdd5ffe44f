"""Live report factories and the streaming job that updates the reports from the landing zone."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from larder.plans.revenue_refresh import BranchRevenue, union_headers_and_lines
from larder.sources.schemas import (
    INVENTORY_BATCHES,
    INVENTORY_LEDGER,
    TRANSACTION_LINES,
    TRANSACTIONS,
)
from larder.storage.warehouse import Warehouse
from larder.streaming.corrections import HourlyTakings, StockLevels
from larder.streaming.feed import Feed
from larder.streaming.ledger import ingest_ledger
from larder.streaming.run import start_report_stream
from larder.streaming.waste import WasteCost
from larder.tables import Tables


def create_landing_feed(warehouse: Warehouse) -> Feed:
    """Create the feed for all sources used by the live tables."""
    sources = [TRANSACTIONS, TRANSACTION_LINES, INVENTORY_LEDGER, INVENTORY_BATCHES]
    return Feed(warehouse.spark, warehouse.folder("feed"), sources)


def create_branch_revenue_report(warehouse: Warehouse, tables: Tables) -> BranchRevenue:
    """Create the ``live_branch_revenue`` report using the date and store dimensions."""
    table = warehouse.table("gold", "live_branch_revenue")
    return BranchRevenue(table, tables.silver("dim_date"), tables.silver("dim_stores"))


def create_hourly_takings_report(warehouse: Warehouse) -> HourlyTakings:
    """Create the ``live_hourly_takings`` report."""
    return HourlyTakings(warehouse.table("gold", "live_hourly_takings"))


def waste_cost(warehouse: Warehouse, tables: Tables) -> WasteCost:
    """Create the ``live_waste_cost`` report using the date, store and ingredient dimensions."""
    dimensions = map(tables.silver, ("dim_date", "dim_stores", "dim_ingredients"))
    return WasteCost(warehouse.table("gold", "live_waste_cost"), *dimensions)


def create_stock_levels_report(warehouse: Warehouse, tables: Tables) -> StockLevels:
    """Create the ``live_stock_levels`` report using the store and ingredient dimensions."""
    table = warehouse.table("gold", "live_stock_levels")
    return StockLevels(
        table, tables.silver("dim_stores"), tables.silver("dim_ingredients")
    )


def start_live_streams(
    warehouse: Warehouse, landing_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start CSV ingestion from ``landing_dir`` and the five downstream streaming queries.

    The queries use a snapshot of the built warehouse's dimensions, taken at startup.
    """
    tables = Tables(warehouse.spark, warehouse.target)
    feed = create_landing_feed(warehouse)
    sales = union_headers_and_lines(
        feed.stream(TRANSACTIONS), feed.stream(TRANSACTION_LINES)
    )
    return [
        feed.start(landing_dir, trigger_interval),
        ingest_ledger(warehouse, feed.stream(INVENTORY_LEDGER), trigger_interval),
        start_report_stream(
            create_branch_revenue_report(warehouse, tables), sales, trigger_interval
        ),
        start_report_stream(
            create_hourly_takings_report(warehouse),
            feed.stream(TRANSACTIONS),
            trigger_interval,
        ),
        start_report_stream(
            create_stock_levels_report(warehouse, tables),
            feed.stream(INVENTORY_BATCHES),
            trigger_interval,
        ),
        waste_cost(warehouse, tables).track(
            feed.stream(INVENTORY_LEDGER), trigger_interval
        ),
    ]
