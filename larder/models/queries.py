"""Entry points for running the models against a warehouse or an extract.

Forecasts and risk scores use the last weeks before ``run_time`` as a holdout period, so each
prediction can be compared with the actual outcome.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from larder.gold.revenue import BRANCH_REVENUE_PROFIT
from larder.gold.waste import WASTE_COST_METRICS
from larder.models.demand_forecast import forecast_demand
from larder.models.revenue_forecast import forecast_revenue
from larder.models.risk import score_lateness_risk, score_waste_risk
from larder.models.segments import segment_stores
from larder.models.transfers import plan_transfers
from larder.models.unusual_waste import detect_anomalous_weeks
from larder.tables import Tables


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Forecast each store's daily revenue for the last two weeks, training on earlier data."""
    tables = Tables(spark, data_dir, run_time)
    return forecast_revenue(
        tables.gold(BRANCH_REVENUE_PROFIT),
        tables.silver("dim_date"),
        tables.silver("dim_stores"),
        start=tables.today - timedelta(weeks=2),
    )


def ingredient_demand_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Forecast usage per store and ingredient for the last week, training on earlier data."""
    tables = Tables(spark, data_dir, run_time)
    return forecast_demand(
        tables.silver("fact_inventory_transactions"),
        tables.silver("dim_stores"),
        tables.silver("dim_ingredients"),
        start=tables.today - timedelta(weeks=1),
    )


def batch_waste_risk(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Score waste risk as of receipt for batches that expired in the last four weeks."""
    tables = Tables(spark, data_dir, run_time)
    return score_waste_risk(
        tables.silver("dim_batches"),
        tables.silver("fact_inventory_transactions"),
        tables.silver("dim_stores"),
        tables.silver("dim_ingredients"),
        start=tables.today - timedelta(weeks=4),
        end=tables.today,
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Score late delivery risk as of the order date for orders placed in the last five weeks."""
    tables = Tables(spark, data_dir, run_time)
    return score_lateness_risk(
        *tables.purchases(), start=tables.today - timedelta(weeks=5)
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by sales mix."""
    tables = Tables(spark, data_dir)
    return segment_stores(
        *tables.sales(), tables.silver("dim_stores"), tables.silver("dim_products")
    )


def unusual_waste_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect waste anomalies by store, ingredient and week, relative to history and peers."""
    gold = Tables(spark, data_dir).gold
    return detect_anomalous_weeks(gold(WASTE_COST_METRICS), gold(BRANCH_REVENUE_PROFIT))


def expiry_transfer_plan(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Plan transfers of near-expiry stock from overstocked to understocked stores."""
    tables = Tables(spark, data_dir, run_time)
    return plan_transfers(
        tables.silver("dim_batches"),
        tables.silver("fact_inventory_transactions"),
        tables.silver("dim_stores"),
        tables.silver("dim_ingredients"),
        today=tables.today,
    )
