"""Store rankings, profit trends and weather effects derived from the daily branch revenue report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, desc, try_divide, when

from larder.functions.dates import month_start
from larder.operators.running import add_running_aggregates
from larder.storage.scratch import materialize


def rank_stores_by_month(branch_revenue: DataFrame) -> DataFrame:
    """Rank stores by monthly revenue, with their profit and share of chain revenue.

    A window partitioned by month would put every store in one task, so the rank is computed as a
    distributed running count.
    """
    monthly_revenue = materialize(
        branch_revenue.groupBy(
            month_start("date").alias("month_start"), "store_id", "store_name"
        )
        .agg(F.sum("tot_rev").alias("revenue"), F.sum("tot_prf").alias("profit"))
        .withColumn("in_cents", F.round("revenue", 2))
    )
    rank_offsets = add_running_aggregates(
        monthly_revenue.groupBy("month_start", "in_cents").count(),
        ["month_start"],
        [desc("in_cents")],
        sums={"stores_ahead": col("count")},
    )
    chain_totals = monthly_revenue.groupBy("month_start").agg(
        F.sum("revenue").alias("chain_revenue")
    )
    return (
        monthly_revenue.join(rank_offsets, ["month_start", "in_cents"])
        .join(chain_totals, "month_start")
        .select(
            "month_start",
            "store_id",
            "store_name",
            "revenue",
            "profit",
            try_divide("revenue", "chain_revenue").alias("revenue_share"),
            (col("stores_ahead") + 1).cast("int").alias("revenue_rank"),
        )
    )


def compute_profit_trend(total_revenue: DataFrame) -> DataFrame:
    """Return daily chain profit with its 7-day moving average, month-to-date sum and 7-day lag."""
    lag_days, profit = col("age"), col("tot_prf")
    month_window = Window.partitionBy(month_start("date")).orderBy("date")
    # Explode each row to its own date and the next seven, so date gaps need no special handling.
    return (
        total_revenue.selectExpr("date", "tot_prf", "explode(sequence(0, 7)) AS age")
        .groupBy(date_add("date", lag_days).alias("date"))
        .agg(
            F.max(when(lag_days == 0, profit)).alias("tot_prf"),
            avg(when(lag_days < 7, profit)).alias("mean_7d"),
            F.max(when(lag_days == 7, profit)).alias("week_before"),
        )
        .where("tot_prf IS NOT NULL")
        .withColumn("month_to_date", F.sum("tot_prf").over(month_window))
        .select("date", "tot_prf", "mean_7d", "month_to_date", "week_before")
        .orderBy("date")
    )


def compute_weather_effect(
    branch_revenue: DataFrame, dim_date: DataFrame, dim_stores: DataFrame
) -> DataFrame:
    """Compute mean daily store revenue by weather, store profile and business day flag.

    ``revenue_index`` is the ratio to the overall mean for the same profile and business day flag.
    """
    peer_window = Window.partitionBy("store_profile", "is_business_day")
    mean_revenue = col("revenue") / col("store_days")
    baseline_revenue = F.sum("revenue").over(peer_window) / F.sum("store_days").over(
        peer_window
    )
    return (
        branch_revenue.join(dim_stores, "store_id")
        .groupBy("store_profile", "date")
        .agg(count("*").alias("stores"), F.sum("tot_rev").alias("revenue"))
        .join(dim_date, "date")
        .groupBy("store_profile", "is_business_day", "weather_description")
        .agg(F.sum("stores").alias("store_days"), F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "mean_revenue": mean_revenue,
                "revenue_index": try_divide(mean_revenue, baseline_revenue),
            }
        )
        .drop("revenue")
    )
