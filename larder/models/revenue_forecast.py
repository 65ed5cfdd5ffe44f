"""Forecast each store's daily revenue.

The model multiplies three factors, each estimated at a grain with enough data: the store's base
level, a chain-wide daily index (weekday, holiday, rain and trend), and a weekday factor for the
store's profile. They are fitted to the square root of revenue, which dampens outliers such as
one-off catering sales and targets the typical day rather than the mean.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from larder.functions.measures import zero_if_null
from larder.models.learning import finite_or_zero, fit_linear
from larder.storage.scratch import materialize

#: Number of trading days at which a profile's observed weekday factor gets 50% weight.
SHRINKAGE_PRIOR_DAYS = 8
HEAVY_RAIN_MM = 5


def forecast_revenue(
    branch_revenue: DataFrame,
    dim_date: DataFrame,
    dim_stores: DataFrame,
    start: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``forecast`` per store and calendar day from ``start``.

    Only sales before ``start`` are used for training. The baseline is the store's mean daily
    revenue over that training period.
    """
    is_train = col("date") < start
    sqrt_revenue = when(is_train, sqrt(greatest(finite_or_zero("tot_rev"), lit(0))))
    store_window = Window.partitionBy("store_id")
    store_days = materialize(
        branch_revenue.where(col("date") < start + timedelta(horizon_days))
        .join(dim_stores, "store_id")
        .select(
            "date",
            "store_id",
            coalesce("store_profile", lit("")).alias("profile"),
            F.weekday("date").alias("weekday"),
            col("tot_rev").alias("actual"),
            zero_if_null(avg(when(is_train, col("tot_rev"))).over(store_window)).alias(
                "baseline"
            ),
            sqrt_revenue.alias("root"),
            zero_if_null(avg(sqrt_revenue).over(store_window)).alias("level"),
        )
    )
    history = store_days.where(is_train)
    daily_indices = _compute_daily_indices(history, dim_date, start)
    sqrt_forecast = col("level") * col("expected_index") * coalesce("lean", lit(1))
    return (
        store_days.where(~is_train)
        .join(daily_indices, "date")
        .join(
            _compute_weekday_factors(history, daily_indices),
            ["profile", "weekday"],
            "left",
        )
        .withColumn(
            "forecast", F.pow(greatest(finite_or_zero(sqrt_forecast), lit(0)), 2)
        )
        .select("date", "store_id", "actual", "baseline", "forecast")
    )


def _compute_daily_indices(
    history: DataFrame, dim_date: DataFrame, start: date
) -> DataFrame:
    """Compute the observed and predicted chain-wide revenue index for each calendar day."""
    level = col("level")
    observed = history.groupBy("date").agg(
        try_divide(F.sum(col("root") * level), F.sum(level * level)).alias("index")
    )
    days = materialize(
        dim_date.select("date", "is_holiday", "precipitation_mm").join(
            observed, "date", "left"
        )
    )
    train_df = days.where("index IS NOT NULL")
    if train_df.isEmpty():
        return days.withColumn("expected_index", lit(1.0))
    rain = col("precipitation_mm")
    features = [
        *(F.weekday("date") == weekday for weekday in range(7)),
        col("is_holiday"),
        log1p(rain),
        rain > HEAVY_RAIN_MM,
        datediff("date", lit(start)),
    ]
    expected_index = fit_linear(train_df, features, col("index"), ridge=0.02)
    return days.withColumn("expected_index", expected_index)


def _compute_weekday_factors(history: DataFrame, daily_indices: DataFrame) -> DataFrame:
    """Compute each profile's weekday factors relative to the chain-wide index, shrunk towards 1."""
    level = col("level")
    trading_days = count_if(col("root") > 0)
    ratio = try_divide(F.sum(col("root") * level), F.sum(level * level * col("index")))
    sample_size = greatest(trading_days, count_if(level > 0) / 2)
    factor = (ratio * sample_size + SHRINKAGE_PRIOR_DAYS) / (
        sample_size + SHRINKAGE_PRIOR_DAYS
    )
    return (
        history.join(daily_indices, "date")
        .groupBy("profile", "weekday")
        .agg(factor.alias("lean"))
    )
