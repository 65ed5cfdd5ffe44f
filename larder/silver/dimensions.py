"""Transformations for the seven silver dimension tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, try_divide

from larder.functions.documents import unpack_json
from larder.functions.measures import zero_if_null
from larder.functions.phone import format_phone
from larder.functions.values import BIGINT, DOUBLE, JSON, TEXT
from larder.functions.weather import describe_weather
from larder.operators.latest import latest_per_key
from larder.silver.audit import with_audit
from larder.sources import schemas
from larder.sources.schemas import Source


def get_tie_break_columns(source: Source, time: str = "created_at") -> list[str]:
    """Return the columns that break timestamp ties, in schema order with JSON columns last."""
    candidate_columns = [column for column in source.columns[1:] if column != time]
    return sorted(candidate_columns, key=lambda column: source.fields[column] == JSON)


def get_latest_versions(
    df: DataFrame, source: Source, time: str = "created_at"
) -> DataFrame:
    """Deduplicate a source to the latest row per key, dropping rows with a null key."""
    keyed_df = df.where(col(source.key).isNotNull())
    return latest_per_key(
        keyed_df, [source.key], time, get_tie_break_columns(source, time)
    )


def dim_suppliers(suppliers: DataFrame, run_time: datetime) -> DataFrame:
    """Return the latest active record per supplier, with a normalized phone number."""
    latest_df = get_latest_versions(suppliers.where("is_active"), schemas.SUPPLIERS)
    return latest_df.select(
        "supplier_id",
        "supplier_name",
        "supplier_type",
        "contact_person",
        format_phone("phone").alias("phone"),
        "email",
        "address",
    ).transform(with_audit, run_time)


def dim_stores(stores: DataFrame, run_time: datetime) -> DataFrame:
    """Return the latest active record per store, with its JSON configuration flattened.

    Inactive rows are filtered out before deduplication, so a store that was ever active keeps its
    last active row and its historical sales stay in the reports.
    """
    latest_df = unpack_json(
        get_latest_versions(stores.where("is_active"), schemas.STORES),
        "store_config",
        store_profile=("profile", TEXT),
        seating_capacity=("seating_capacity", BIGINT),
        waste_rate=("waste_rate", DOUBLE),
    )
    return latest_df.select(
        "store_id",
        "store_name",
        concat("store_name", lit(" "), "city").alias("unique_name"),
        "address",
        "suburb",
        "city",
        "state",
        "postcode",
        format_phone("phone").alias("phone"),
        "manager_name",
        "opening_date",
        "store_profile",
        "seating_capacity",
        "waste_rate",
        "fixed_profit_rate",
    ).transform(with_audit, run_time)


def dim_products(products: DataFrame, run_time: datetime) -> DataFrame:
    """Return the last updated record per product, available or not, with margin and nutrition."""
    latest_df = unpack_json(
        get_latest_versions(products, schemas.PRODUCTS, time="updated_at"),
        "product_details",
        calories=("nutritional_info.calories", BIGINT),
        carbs=("nutritional_info.carbs", DOUBLE),
        protein=("nutritional_info.protein", DOUBLE),
        spice_level=("spice_level", BIGINT),
        popularity_score=("popularity_score", DOUBLE),
    )
    profit = zero_if_null(col("selling_price") - col("cost_price"))
    return latest_df.select(
        "product_id",
        "product_name",
        "category",
        "cost_price",
        "selling_price",
        profit.alias("gross_profit"),
        F.round(try_divide(profit, "selling_price") * 100, 2).alias(
            "profit_margin_pct"
        ),
        "prep_time_minutes",
        "calories",
        "carbs",
        "protein",
        "spice_level",
        "popularity_score",
    ).transform(with_audit, run_time)


def dim_ingredients(ingredients: DataFrame, run_time: datetime) -> DataFrame:
    """Return the latest active record per ingredient, with stock limits and expiry warning days."""
    latest_df = get_latest_versions(ingredients.where("is_active"), schemas.INGREDIENTS)
    return with_audit(latest_df.drop("created_at", "is_active"), run_time)


def dim_batches(batches: DataFrame, run_time: datetime) -> DataFrame:
    """Return the latest snapshot per inventory batch, regardless of status."""
    latest_df = get_latest_versions(batches, schemas.INVENTORY_BATCHES)
    return with_audit(latest_df.drop("supplier_batch_number", "created_at"), run_time)


def dim_recipes(recipes: DataFrame, run_time: datetime) -> DataFrame:
    """Return the most recently created record per recipe, regardless of version or active flag."""
    latest_df = get_latest_versions(recipes, schemas.RECIPES)
    dim_df = latest_df.select(
        "recipe_id", "product_id", "recipe_name", "version", "instructions"
    )
    return with_audit(dim_df, run_time)


def dim_date(dates: DataFrame) -> DataFrame:
    """Return the exported calendar with flattened weather fields and a weather description."""
    flattened_df = unpack_json(
        dates,
        "weather",
        max_temp=("temp_max_c", DOUBLE),
        min_temp=("temp_min_c", DOUBLE),
        mean_temp=("temp_mean_c", DOUBLE),
        precipitation_mm=("precipitation_mm", DOUBLE),
        weather_code=("weather_code", BIGINT),
    )
    enriched_df = flattened_df.withColumn(
        "weather_description", describe_weather("weather_code")
    )
    return enriched_df.drop("weather_code")
