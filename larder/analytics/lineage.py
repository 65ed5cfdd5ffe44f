"""Trace supplier lots through store-to-store transfers to support recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from larder.operators.joins import lookup_join
from larder.operators.reachability import shortest_paths_from_roots
from larder.silver.dimensions import get_latest_versions
from larder.sources.schemas import INVENTORY_BATCHES
from larder.storage.scratch import materialize


def build_transfer_graph(ledger: DataFrame) -> DataFrame:
    """Build the edge list ``(source, target, hops)`` from sending batches to receiving batches.

    Batch nodes are named ``B<batch_id>``. A transfer with multiple senders gets an intermediate
    node, ``T<reference_id>``, so it needs one edge per batch instead of one per sender-receiver pair.
    """
    transfer_batches = materialize(
        ledger.where("transaction_type IN ('transfer_out', 'transfer_in')")
        .selectExpr(
            "'T' || reference_id AS transfer",
            "'B' || batch_id AS batch",
            "transaction_type = 'transfer_out' AS sends",
        )
        .dropna()
        .distinct()
    )
    transfers = (
        transfer_batches.groupBy("transfer")
        .agg(
            count_if("sends").alias("senders"),
            count_if(~col("sends")).alias("receivers"),
            F.min(when(col("sends"), col("batch"))).alias("sender"),
        )
        .where("senders > 0 AND receivers > 0")
        .selectExpr("transfer", "IF(senders = 1, sender, transfer) AS via")
    )
    return (
        lookup_join(transfer_batches, transfers, "transfer")
        .selectExpr(
            "IF(sends, batch, via) AS source",
            "IF(sends, via, batch) AS target",
            "IF(sends, 0, 1) AS hops",
        )
        .where("source != target")
        .distinct()
    )


def trace_lots(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the batches reachable from each origin batch, with the lot and remaining quantity."""
    reachable_batches = shortest_paths_from_roots(build_transfer_graph(ledger)).where(
        "node LIKE 'B%'"
    )
    lineage = reachable_batches.selectExpr(
        "substring(root, 2) AS origin_batch_id",
        "substring(node, 2) AS batch_id",
        "int(hops) AS hops",
    )
    batches = get_latest_versions(snapshots, INVENTORY_BATCHES)
    lots = batches.selectExpr(
        "batch_id AS origin_batch_id", "supplier_batch_number AS lot"
    )
    enriched_lineage = lookup_join(
        lookup_join(lineage, lots, "origin_batch_id", "left"),
        batches,
        "batch_id",
        "left",
    )
    return enriched_lineage.select(
        *lineage.columns, "lot", "store_id", "quantity_remaining"
    )
