"""Detect anomalously high weekly waste per store and ingredient, given sales, history and peers.

Expected waste is proportional to the store's weekly revenue and has two baselines: the other
stores' waste rate and the store's own historical rate for the ingredient. A week's score is its
excess over the higher baseline, in standard deviations. Waste occurs in discrete losses, so the
variance is that of a compound Poisson sum padded by one extra loss, and a single loss of typical
size is never flagged. Loss size is estimated from quantiles so that one outlier cannot mask another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from larder.analytics.stock import STORE_INGREDIENT_KEY
from larder.functions.dates import week_start
from larder.functions.measures import HALF_CENT, zero_if_null
from larder.storage.scratch import materialize

#: Ingredients with fewer weekly losses than this fall back to the chain-wide loss size.
MIN_LOSS_COUNT = 20


def detect_anomalous_weeks(
    waste_costs: DataFrame, branch_revenue: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return each store, ingredient and week with a waste ``score`` of at least ``threshold``."""
    weekly_revenue = materialize(_aggregate_weekly_revenue(branch_revenue))
    weekly_waste = materialize(_aggregate_weekly_waste(waste_costs))
    cost = col("waste_cost")
    ingredient_stats = weekly_waste.groupBy("ingredient_id").agg(
        F.sum(cost).alias("chain_cost"),
        when(count("*") >= MIN_LOSS_COUNT, _estimate_weighted_mean_loss(cost)).alias(
            "lump"
        ),
    )
    baselines = _expected_waste_costs(
        chain_revenue=weekly_revenue.agg(F.sum("revenue")).scalar()
    )
    expected = greatest(*baselines)
    loss_size = coalesce(
        "lump", weekly_waste.agg(_estimate_weighted_mean_loss(cost)).scalar()
    )
    return (
        weekly_waste.join(weekly_revenue, ["store_id", "week_start"])
        .join(materialize(ingredient_stats), "ingredient_id")
        .withColumns(baselines)
        .withColumn(
            "score",
            try_divide(cost - expected, sqrt(loss_size * (expected + loss_size))),
        )
        .where(col("score") >= threshold)
        .select(
            "week_start",
            *STORE_INGREDIENT_KEY,
            "waste_cost",
            "revenue",
            *baselines,
            "score",
        )
    )


def _estimate_weighted_mean_loss(cost: Column) -> Column:
    """Return a robust estimate of the cost-weighted mean loss, used to compute the variance.

    Uses the median, scaled by ``(upper quartile / median) ** 2`` when there are enough losses.
    """
    median, q3 = (percentile_approx(cost, [0.5, 0.75])[i] for i in (0, 1))
    return when(count("*") >= MIN_LOSS_COUNT, q3 * q3 / median).otherwise(median)


def _expected_waste_costs(chain_revenue: Column) -> dict[str, Column]:
    """Return the expected waste cost for a week's revenue at the historical and peer rates."""
    revenue = col("revenue")
    peer_revenue = chain_revenue - col("total_revenue")
    peer_cost = col("chain_cost") - col("total_waste_cost")
    peer_baseline = revenue * zero_if_null(
        when(peer_revenue > HALF_CENT, peer_cost / peer_revenue)
    )
    # Include the current week at the peer rate, as a prior for pairs with no history.
    historical_rate = try_divide(
        col("earlier_waste_cost") + peer_baseline, col("earlier_revenue") + revenue
    )
    return {
        "expected_by_history": revenue * zero_if_null(historical_rate),
        "expected_by_peers": peer_baseline,
    }


def _aggregate_weekly_revenue(branch_revenue: DataFrame) -> DataFrame:
    weekly_df = branch_revenue.groupBy(
        "store_id", week_start("date").alias("week_start")
    ).agg(greatest(F.sum("tot_rev"), lit(0)).alias("revenue"))
    return _with_overall_and_prior_totals(weekly_df, ["store_id"], "revenue")


def _aggregate_weekly_waste(waste_costs: DataFrame) -> DataFrame:
    weekly_df = waste_costs.groupBy(
        *STORE_INGREDIENT_KEY, week_start("waste_date").alias("week_start")
    ).agg(F.sum("waste_cost").alias("waste_cost"))
    return _with_overall_and_prior_totals(
        weekly_df.where(col("waste_cost") > HALF_CENT),
        STORE_INGREDIENT_KEY,
        "waste_cost",
    )


def _with_overall_and_prior_totals(
    weekly_df: DataFrame, keys: list[str], amount_col: str
) -> DataFrame:
    """Add per-key totals of ``amount_col`` over all weeks and over the preceding weeks."""
    key_window = Window.partitionBy(*keys)
    prior_window = key_window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return weekly_df.select(
        "*",
        F.sum(amount_col).over(key_window).alias(f"total_{amount_col}"),
        zero_if_null(F.sum(amount_col).over(prior_window)).alias(
            f"earlier_{amount_col}"
        ),
    )
