"""Score the risk of waste for batches and of late delivery for purchase orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    struct,
    to_date,
    try_divide,
    weekday,
)

from larder.gold.waste import IS_WASTE
from larder.models.learning import finite_or_zero, predict_risk
from larder.operators.joins import lookup_join
from larder.storage.scratch import materialize


def _log_scale(value: Column | str) -> Column:
    return finite_or_zero(log1p(greatest(value, lit(0))))


def score_waste_risk(
    dim_batches: DataFrame,
    movements: DataFrame,
    dim_stores: DataFrame,
    dim_ingredients: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Score batches expiring in ``[start, end)``, training on batches that expired earlier.

    Features use only information available on receipt. The ledger is used only for the label.
    """
    waste_labels = (
        movements.where(f"{IS_WASTE} AND quantity_change < 0")
        .selectExpr("batch_id", "true AS wasted")
        .distinct()
    )
    batches = dim_batches.where(col("expiry_date") < end).join(
        waste_labels, "batch_id", "left"
    )
    stores = dim_stores.select("store_id", "store_profile", "waste_rate")
    ingredients = dim_ingredients.select(
        "ingredient_id", "category", "maximum_stock_level"
    )
    batches_with_stores = lookup_join(batches, stores, "store_id", "left")
    enriched_batches = lookup_join(
        batches_with_stores, ingredients, "ingredient_id", "left"
    )
    categorical_features = ["store_id", "store_profile", "ingredient_id", "category"]
    # Scale numeric features so that their effects do not require large coefficients.
    numeric_features = {
        "waste_percent": least(finite_or_zero("waste_rate"), lit(1)) * 100,
        "no_waste_rate": finite_or_zero(col("waste_rate").isNull()) * 10,
        "shelf_life": _log_scale(datediff("expiry_date", "received_date")),
        "size": _log_scale("quantity_received"),
        "fullness": _log_scale(try_divide("quantity_received", "maximum_stock_level"))
        * 3,
        "price": _log_scale("cost_per_unit"),
    }
    dataset = materialize(
        enriched_batches.withColumns(numeric_features)
        .fillna(False, "wasted")
        .select(
            "batch_id",
            "expiry_date",
            "wasted",
            *categorical_features,
            *numeric_features,
        )
    )
    is_train = col("expiry_date") < start
    features = [*categorical_features, *numeric_features]
    scored = predict_risk(
        dataset.where(~is_train),
        dataset.where(is_train),
        features,
        "wasted",
        spread=0.25,
    )
    return scored.select("batch_id", "wasted", "risk")


def score_lateness_risk(orders: DataFrame, lines: DataFrame, start: date) -> DataFrame:
    """Score received orders placed on or after ``start``, training on earlier orders.

    Features use only information available at order time: supplier, due date and order size.
    """
    terms = struct("order_date", "expected_delivery_date", "supplier_id")
    order_headers = (
        orders.dropna(subset=["order_date", "expected_delivery_date"])
        .groupBy("purchase_order_id")
        .agg(F.min(terms).alias("terms"), F.min("expected_delivery_date").alias("due"))
    )
    line_totals = lines.groupBy("purchase_order_id").agg(
        count("*").alias("lines"),
        F.sum(col("quantity_ordered").cast("double")).alias("units"),
        F.max("received_date").alias("last_received"),
    )
    features = {
        "supplier": col("terms.supplier_id"),
        "due_on_weekend": finite_or_zero(weekday("due") >= 5),
        "lead_time": _log_scale(datediff("due", "terms.order_date")),
        "breadth": _log_scale("lines"),
        "size": _log_scale("units"),
    }
    dataset = materialize(
        order_headers.join(
            line_totals.where("last_received IS NOT NULL"), "purchase_order_id"
        ).select(
            "purchase_order_id",
            (to_date("terms.order_date") < start).alias("is_past"),
            (col("last_received") > col("due")).alias("was_late"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    train_df = dataset.where("is_past")
    scoring_df = dataset.where("NOT is_past")
    scored = predict_risk(scoring_df, train_df, list(features), "was_late", spread=0.7)
    return scored.select("purchase_order_id", "was_late", "risk")
