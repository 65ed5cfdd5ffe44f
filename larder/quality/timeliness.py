"""Measure late-arriving data, which shows how long a day's figures are subject to restatement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from larder.silver.build import BronzeReader

#: The event time column of each source. The arrival time is in ``created_at``.
EVENT_TIME_COLUMNS = {
    "transactions": "transaction_datetime",
    "inventory_ledger": "transaction_date",
    "purchase_orders": "order_date",
}


def compute_arrival_delays(read_bronze: BronzeReader) -> DataFrame:
    """Return the row count and cumulative share of rows by source and delay in days.

    Rows with a null event or arrival time are excluded. The window functions run after
    aggregation, so each partition has only one row per distinct delay.
    """
    delays = (
        read_bronze(source).select(
            lit(source).alias("source"),
            datediff("created_at", time_col).alias("days_late"),
        )
        for source, time_col in EVENT_TIME_COLUMNS.items()
    )
    source_window = Window.partitionBy("source")
    cumulative_count = F.sum("row_count").over(source_window.orderBy("days_late"))
    return (
        reduce(DataFrame.union, delays)
        .dropna()
        .groupBy("source", "days_late")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "arrived_share", cumulative_count / F.sum("row_count").over(source_window)
        )
    )
