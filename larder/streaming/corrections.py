"""Incremental reports over upsert feeds, where newer record versions supersede older ones.

When a record's latest version changes, its old measures are retracted and the new ones are
added. Stale and duplicate versions have no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, pmod, when, xxhash64

from larder.functions.dates import hour_start, week_start
from larder.gold.stock import IN_STOCK, STOCK_STATUS
from larder.plans.incremental import IncrementalReport
from larder.silver.dimensions import get_latest_versions
from larder.sources.schemas import INVENTORY_BATCHES, TRANSACTIONS
from larder.storage.table import Table
from larder.streaming.amounts import ReversibleSum

#: Approximate number of stores per stock report partition, based on the initial store count.
STORES_PER_PARTITION = 16

_TAKINGS, _TAX, _QUANTITY = map(ReversibleSum, ("takings", "tax", "quantity"))


class HourlyTakings(IncrementalReport):
    """Sale count, takings and tax per store and clock hour, aggregated from sale headers."""

    entry_id = "transaction_id"
    keys = ("store_id", "hour_start")
    sums = ("sale_count", *_TAKINGS.columns, *_TAX.columns)

    def partition_by(self) -> Column:
        return week_start("hour_start")

    def condense(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, TRANSACTIONS)

    def figures(self, entries: DataFrame) -> DataFrame:
        return entries.dropna(subset=["store_id", "transaction_datetime"]).select(
            "store_id",
            hour_start("transaction_datetime").alias("hour_start"),
            lit(1).alias("sale_count"),
            *_TAKINGS.parts("total_amount"),
            *_TAX.parts("tax_amount"),
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        return totals.where("sale_count > 0").withColumns(
            _TAKINGS.settled() | _TAX.settled()
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self.keys, "sale_count", "takings", "tax")


class StockLevels(IncrementalReport):
    """Batch count, quantity and stock status per store and ingredient, from batch snapshots."""

    entry_id = "batch_id"
    keys = ("store_id", "ingredient_id")
    sums = ("batch_count", "measured_batches", *_QUANTITY.columns)

    def __init__(
        self, table: Table, dim_stores: DataFrame, dim_ingredients: DataFrame
    ) -> None:
        super().__init__(table)
        self.dim_stores = dim_stores
        self.dim_ingredients = dim_ingredients

    def partition_by(self) -> Column:
        # Partition values encode the bucket count so later runs hash stores to the same buckets.
        if first_partition := min(self.table.folders(), default=None):
            num_buckets = int(first_partition.partition("of")[2])
        else:
            num_buckets = self.dim_stores.count() // STORES_PER_PARTITION + 1
        return concat(
            pmod(xxhash64("store_id"), lit(num_buckets)), lit(f"of{num_buckets}")
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, INVENTORY_BATCHES)

    def figures(self, entries: DataFrame) -> DataFrame:
        return entries.where(IN_STOCK).select(
            *self.keys,
            lit(1).alias("batch_count"),
            col("quantity_remaining").isNotNull().cast("int").alias("measured_batches"),
            *_QUANTITY.parts("quantity_remaining"),
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        on_hand = when(col("measured_batches") > 0, col("quantity"))
        return (
            totals.where("batch_count > 0")
            .join(self.dim_stores, "store_id", "left_semi")
            .join(self.dim_ingredients, "ingredient_id")
            .withColumns(_QUANTITY.settled())
            .withColumn("total_quantity_on_hand", on_hand)
            .withColumn("stock_status", expr(STOCK_STATUS))
            .select(*self.keys, *self.sums, "total_quantity_on_hand", "stock_status")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("measured_batches", *_QUANTITY.columns)
