"""Streaming aggregation of ledger rows into waste cost per day, store and category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import week_start
from larder.functions.measures import sum_or_zero
from larder.gold.waste import IS_WASTE
from larder.silver.facts import valued_movements
from larder.storage.scratch import materialize
from larder.storage.table import Table, collect_partition_values
from larder.streaming.run import create_checkpointed_writer

_GROUP_KEYS = ("waste_date", "store_id", "category")


@dataclass(frozen=True)
class WasteCost:
    """Waste cost report written to ``table``, with running totals in Spark's state store.

    There is no watermark because a movement counts toward its transaction date no matter how late
    it arrives. The state holds one entry per report row.
    """

    table: Table
    dim_date: DataFrame
    dim_stores: DataFrame
    dim_ingredients: DataFrame

    def track(
        self, ledger_stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the report from ``ledger_stream``."""
        totals = (
            valued_movements(ledger_stream)
            .where(IS_WASTE)
            .withColumnRenamed("transaction_date", "waste_date")
            .join(
                self.dim_date.selectExpr("date AS waste_date"),
                "waste_date",
                "left_semi",
            )
            .join(
                self.dim_ingredients.select("ingredient_id", "category"),
                "ingredient_id",
            )
            .groupBy(*_GROUP_KEYS)
            .agg(
                count("*").alias("movement_count"),
                sum_or_zero(-col("transaction_value")).alias("waste_cost"),
            )
        )
        writer = create_checkpointed_writer(
            totals, self.table.root, trigger_interval
        ).outputMode("update")
        return writer.foreachBatch(self._store).start()

    def read(self) -> DataFrame:
        """Read the current version of the report."""
        return self.table.read()

    def _store(self, totals: DataFrame, _batch_id: int) -> None:
        """Upsert updated totals. They are cumulative, not deltas, so replays are idempotent."""
        # Join stores after aggregating to avoid skew: even the busiest store has few rows by then.
        matched_df = totals.join(self.dim_stores, "store_id", "left_semi").select(
            totals.columns
        )
        # Stateful streams disable adaptive query execution, which the table write relies on.
        updates_df = materialize(matched_df, reader=self.table.spark)
        week = week_start("waste_date")
        if self.table.version() is None:
            self.table.replace(updates_df, week)
            return
        affected_weeks = collect_partition_values(updates_df, week)
        existing_df = self.table.read(affected_weeks)
        join_condition = [
            existing_df[key].eqNullSafe(updates_df[key]) for key in _GROUP_KEYS
        ]
        unchanged_df = existing_df.join(updates_df, join_condition, "left_anti")
        self.table.replace_partitions(
            affected_weeks, unchanged_df.unionByName(updates_df), week
        )
