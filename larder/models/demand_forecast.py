"""Forecast next week's usage of each ingredient in each store.

Each store-ingredient series is short and lumpy, so one pooled regression is fitted across all of
them. Its features are recent usage, the usage expected from store size and ingredient popularity,
and stock on hand. Training examples are point-in-time snapshots of those features at the start of
each earlier week, labelled with that week's usage. High-volume series gain less from pooling, so
their forecasts give more weight to their own recent usage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from larder.analytics.stock import IS_RECEIPT, IS_USAGE, STORE_INGREDIENT_KEY
from larder.functions.measures import zero_if_null, sum_or_zero
from larder.models.learning import finite_or_zero, fit_linear
from larder.operators.grid import cross_join_dates, cross_join_items
from larder.storage.scratch import materialize

#: Half-life, in weeks, of the exponential decay applied to sample weights.
HALF_LIFE_WEEKS = 3
#: Number of usage movements at which a series' own recent usage gets 50% weight.
SHRINKAGE_PRIOR_MOVEMENTS = 300


def forecast_demand(
    movements: DataFrame, dim_stores: DataFrame, dim_ingredients: DataFrame, start: date
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``forecast`` usage per store and ingredient for one week.

    The week begins at ``start``, and only earlier movements are used for training. The baseline is
    the mean of the previous four weeks.
    """
    store_ingredients = cross_join_items(
        dim_stores.select("store_id"), dim_ingredients.select("ingredient_id")
    )
    snapshots = _with_peer_features(
        materialize(_build_weekly_snapshots(store_ingredients, movements, start))
    )
    train_df = snapshots.where("weeks_back > 0 AND baseline + peer_use + stock > 0")
    forecast = col("baseline") if train_df.isEmpty() else _fit_demand_model(train_df)
    return snapshots.where("weeks_back = 0").select(
        *STORE_INGREDIENT_KEY,
        "actual",
        "baseline",
        greatest(finite_or_zero(forecast), lit(0)).alias("forecast"),
    )


def _fit_demand_model(train_df: DataFrame) -> Column:
    """Fit the demand model and return the forecast as an expression over a weekly snapshot."""
    local_weight = col("movements") / (col("movements") + SHRINKAGE_PRIOR_MOVEMENTS)
    local_term = local_weight * (col("last_week") + col("baseline")) / 2
    features = [(1 - local_weight) * feature for feature in _feature_columns()]
    # Errors grow with volume, so downweight high-volume series to stop them dominating the fit.
    sample_weight = F.pow(0.5, col("weeks_back") / HALF_LIFE_WEEKS) / (
        1 + F.abs("peer_use")
    )
    residual = col("actual") - local_term
    return local_term + fit_linear(
        train_df, features, residual, 0.01, sample_weight, intercept=False
    )


def _feature_columns() -> list[Column]:
    stock = col("stock")
    turnover = col("turnover")
    return [
        col("last_week"),
        col("baseline"),
        col("peer_use"),
        col("peer_use") * turnover,
        stock,
        stock * turnover,
        # Missing ledger rows leave permanent phantom inventory, so cap stock by recent activity.
        least(stock, "received"),
        least(stock, "last_week"),
    ]


def _build_weekly_snapshots(
    store_ingredients: DataFrame, movements: DataFrame, start: date
) -> DataFrame:
    """Snapshot each series as of ``start`` and the start of every earlier week with movements."""
    weekly_totals = materialize(
        movements.selectExpr(
            *STORE_INGREDIENT_KEY,
            "quantity_change",
            f"floor(datediff(transaction_date, DATE '{start}') / 7) AS week",
            f"IF({IS_USAGE}, -quantity_change, 0) AS used",
            f"IF({IS_RECEIPT}, quantity_change, 0) AS received",
        )
        .where("week <= 0")
        .groupBy(*STORE_INGREDIENT_KEY, "week")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("quantity_change", "used", "received")
            ),
            count_if(col("used") > 0).alias("movements"),
        )
    )
    weeks = weekly_totals.select("week").union(weekly_totals.sparkSession.range(1))
    # For the earliest snapshots, a four-week mean would include weeks before the ledger starts.
    history_weeks = least(col("week") - weeks.agg(F.min("week")).scalar(), lit(4))
    baseline_weeks = when(col("week") < 0, greatest(history_weeks, lit(1))).otherwise(4)

    def trailing_sum(start_offset: int, column: str) -> Column:
        window = (
            Window.partitionBy(*STORE_INGREDIENT_KEY)
            .orderBy("week")
            .rangeBetween(start_offset, -1)
        )
        return zero_if_null(F.sum(column).over(window))

    balance = trailing_sum(Window.unboundedPreceding, "quantity_change")
    return (
        cross_join_dates(store_ingredients, weeks)
        .join(weekly_totals, [*STORE_INGREDIENT_KEY, "week"], "left")
        .withColumn("mean_over", baseline_weeks)
        .select(
            *STORE_INGREDIENT_KEY,
            (-col("week")).alias("weeks_back"),
            zero_if_null("used").alias("actual"),
            trailing_sum(-1, "used").alias("last_week"),
            (trailing_sum(-4, "used") / col("mean_over")).alias("baseline"),
            trailing_sum(-4, "movements").alias("movements"),
            trailing_sum(-1, "received").alias("received"),
            greatest(balance, lit(0)).alias("stock"),
        )
    )


def _with_peer_features(snapshots: DataFrame) -> DataFrame:
    """Add ingredient turnover and the usage expected from store size and ingredient popularity."""
    store_usage = snapshots.groupBy("weeks_back", "store_id").agg(
        F.sum("baseline").alias("store_use")
    )
    chain_usage = snapshots.groupBy("weeks_back").agg(
        F.sum("baseline").alias("chain_use")
    )
    ingredient_stats = materialize(
        snapshots.groupBy("weeks_back", "ingredient_id")
        .agg(F.sum("baseline").alias("use"), F.sum("stock").alias("held"))
        .join(chain_usage, "weeks_back")
        .selectExpr(
            "weeks_back",
            "ingredient_id",
            "try_divide(use, chain_use) AS popularity",
            "try_divide(use, use + held) AS turnover",
        )
    )
    return (
        snapshots.join(ingredient_stats, ["weeks_back", "ingredient_id"])
        .join(store_usage, ["weeks_back", "store_id"])
        .withColumn("peer_use", zero_if_null(col("store_use") * col("popularity")))
    )
