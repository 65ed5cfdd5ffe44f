"""Streaming ingestion and valuation of stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.silver.facts import valued_movements
from larder.storage.warehouse import Warehouse
from larder.streaming.run import create_checkpointed_writer

LIVE_MOVEMENTS_TABLE = "live_inventory_transactions"


def ingest_ledger(
    warehouse: Warehouse, ledger_stream: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valued movements from ``ledger_stream`` to the silver ``LIVE_MOVEMENTS_TABLE``.

    The query is stateless and needs no shuffle. Spark's file sink commits each batch exactly once.
    """
    movements = valued_movements(ledger_stream)
    table = warehouse.table("silver", LIVE_MOVEMENTS_TABLE)
    return create_checkpointed_writer(movements, table.root, trigger_interval).start(
        table.sink_folder(movements), "parquet"
    )
