"""Upsert new batch snapshots into the stored batch dimension.

To support upserts, the dimension retains all source columns: an incoming snapshot is compared with
the stored one by timestamp, with the other columns as tie-breakers. It is partitioned by month of
receipt. Incoming data mostly affects recent batches, so older partitions are rarely rewritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from larder.functions.dates import month_start
from larder.operators.latest import latest_per_key
from larder.silver.audit import with_audit
from larder.silver.dimensions import get_latest_versions, get_tie_break_columns
from larder.sources.schemas import INVENTORY_BATCHES
from larder.storage.scratch import materialize
from larder.storage.table import Table, partition_value, collect_partition_values


def supports_upsert(dimension: Table) -> bool:
    """Return whether the dimension exists and includes snapshot timestamps."""
    return dimension.version() is not None and "created_at" in dimension.read().columns


def store_batches(dimension: Table, snapshots: DataFrame, run_time: datetime) -> None:
    """Store the latest snapshot of each batch in the layout required by ``upsert_batches``."""
    latest_snapshots = get_latest_versions(snapshots, INVENTORY_BATCHES)
    dimension.replace(
        with_audit(latest_snapshots, run_time), month_start("received_date")
    )


def upsert_batches(
    dimension: Table, snapshots: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert new batches and update superseded ones; return ``(batch_id, change_kind)``.

    The result matches a full rebuild from all snapshots, so stale and duplicate ones have no effect.
    """
    if not supports_upsert(dimension):
        raise ValueError(
            f"{dimension.name} has no snapshot dates; store it with store_batches"
        )
    incoming = materialize(get_latest_versions(snapshots, INVENTORY_BATCHES))
    changes = materialize(_detect_changes(dimension.read(), incoming))
    month = month_start("received_date")
    # A corrected receipt date can move a batch, so rewrite both its old and new partitions.
    partitions = changes.select(
        explode(array(partition_value(month), "stored_in")).alias("place")
    )
    affected_months = collect_partition_values(partitions.dropna(), col("place"))
    if affected_months:
        unchanged = dimension.read(affected_months).join(
            changes, "batch_id", "left_anti"
        )
        upserts = with_audit(changes.select(INVENTORY_BATCHES.columns), run_time)
        dimension.replace_partitions(
            affected_months, unchanged.unionByName(upserts), month
        )
    else:
        dimension.publish()
    change_kind = when(col("stored_in").isNull(), "inserted").otherwise("updated")
    return changes.select("batch_id", change_kind.alias("change_kind"))


def _detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming inserts and updates, with the partition of any row they replace."""
    matched = existing.join(incoming, "batch_id", "left_semi").select(
        *INVENTORY_BATCHES.columns, lit(False).alias("is_new")
    )
    existing_partition = when(
        ~col("is_new"), partition_value(month_start("received_date"))
    )
    # Each batch has at most two rows here: the existing row and the latest incoming snapshot.
    candidates = matched.unionByName(
        incoming.withColumn("is_new", lit(True))
    ).withColumn(
        "stored_in", F.max(existing_partition).over(Window.partitionBy("batch_id"))
    )
    # Prefer the existing row when all columns are equal.
    tie_break_cols = [*get_tie_break_columns(INVENTORY_BATCHES), "is_new"]
    return latest_per_key(candidates, ["batch_id"], "created_at", tie_break_cols).where(
        "is_new"
    )
