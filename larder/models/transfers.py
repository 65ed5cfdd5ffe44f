"""Plan transfers of near-expiry stock from overstocked stores to understocked stores.

A store above an ingredient's maximum supplies active, near-expiry batches until it is down to the
maximum. A store below the minimum requests its average daily usage for each upcoming day, up to
its remaining capacity. Stock arrives tomorrow and only covers demand up to its expiry date, so a
transfer prevents waste instead of moving it to another store.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
)

from larder.analytics.stock import IS_USAGE, STORE_INGREDIENT_KEY
from larder.functions.measures import sum_or_zero
from larder.gold.stock import IN_STOCK
from larder.operators.allocation import allocate, cap_cumulative_amount
from larder.storage.scratch import materialize

#: Number of days over which a store's daily usage is averaged.
USAGE_LOOKBACK_DAYS = 28
#: Quantities use fixed-point integers (thousandths of a unit) so that sums are exact.
QUANTITY_SCALE = 1000

_FEFO_ORDER = ["expiry_date", "batch_id"]


def plan_transfers(
    dim_batches: DataFrame,
    movements: DataFrame,
    dim_stores: DataFrame,
    dim_ingredients: DataFrame,
    today: date,
) -> DataFrame:
    """Return the transfer quantity and value for each batch and receiving store.

    The earliest-expiring batches are allocated to the earliest days. Within a day, stores with the
    highest daily usage take priority.
    """
    is_unexpired = coalesce(col("expiry_date") >= today, lit(True))
    usable_batches = materialize(
        dim_batches.where(f"{IN_STOCK} AND quantity_remaining > 0").where(is_unexpired)
    )
    inventory = materialize(
        _summarize_inventory(
            usable_batches, movements, dim_stores, dim_ingredients, today
        )
    )
    surplus = materialize(_find_surplus_batches(usable_batches, inventory, today))
    demand = _compute_daily_demand(inventory, surplus)
    supply = _cap_supply_to_demand(surplus, demand)
    demand_order = ["day", desc("daily_use"), "store_id"]
    return (
        allocate(
            materialize(supply), demand, ["ingredient_id"], _FEFO_ORDER, demand_order
        )
        .groupBy("ingredient_id", "offer", col("need.store_id").alias("to_store_id"))
        .agg((F.sum("amount") / QUANTITY_SCALE).alias("quantity"))
        .selectExpr(
            "ingredient_id",
            "offer.batch_id",
            "offer.expiry_date",
            "offer.store_id AS from_store_id",
            "to_store_id",
            "quantity",
            "quantity * offer.cost_per_unit AS value",
        )
    )


def _to_fixed_point(quantity_expr: str) -> Column:
    return floor(F.round(expr(quantity_expr) * QUANTITY_SCALE, 3))


def _summarize_inventory(
    usable_batches: DataFrame,
    movements: DataFrame,
    dim_stores: DataFrame,
    dim_ingredients: DataFrame,
    today: date,
) -> DataFrame:
    """Return usable stock, daily usage and limits per store-ingredient pair with stock or usage."""
    in_lookback = datediff(lit(today), "transaction_date").between(
        1, USAGE_LOOKBACK_DAYS
    )
    usage = movements.where(IS_USAGE).where(in_lookback)
    limits = dim_ingredients.select(
        "ingredient_id",
        "minimum_stock_level",
        "maximum_stock_level",
        "expiry_countdown_days",
    )
    return (
        usable_batches.select(*STORE_INGREDIENT_KEY, "quantity_remaining")
        .unionByName(
            usage.select(*STORE_INGREDIENT_KEY, "quantity_change"),
            allowMissingColumns=True,
        )
        .groupBy(*STORE_INGREDIENT_KEY)
        .agg(
            sum_or_zero("quantity_remaining").alias("on_hand"),
            (F.round(-sum_or_zero("quantity_change"), 6) / USAGE_LOOKBACK_DAYS).alias(
                "daily_use"
            ),
        )
        .join(limits, "ingredient_id")
        .join(dim_stores, "store_id", "left_semi")
    )


def _compute_daily_demand(inventory: DataFrame, surplus: DataFrame) -> DataFrame:
    """Return the ``amount`` each understocked store-ingredient pair can accept per ``day``.

    Day 1 is tomorrow. Demand ends at the maximum stock level or when the last surplus batch expires.
    """
    daily_usage = _to_fixed_point("daily_use")
    capacity = _to_fixed_point("maximum_stock_level - on_hand")
    remaining_capacity = capacity - daily_usage * (col("day") - 1)
    horizons = surplus.groupBy("ingredient_id").agg(F.max("day").alias("last_day"))
    last_day = least("last_day", greatest(ceil(capacity / daily_usage), lit(1))).cast(
        "int"
    )
    return (
        inventory.where(
            (col("on_hand") < col("minimum_stock_level")) & (daily_usage > 0)
        )
        .join(horizons, "ingredient_id")
        .withColumn("day", explode(sequence(lit(1), last_day)))
        .select(
            *STORE_INGREDIENT_KEY,
            "day",
            "daily_use",
            least(daily_usage, remaining_capacity).alias("amount"),
        )
        .where("amount > 0")
    )


def _find_surplus_batches(
    usable_batches: DataFrame, inventory: DataFrame, today: date
) -> DataFrame:
    """Return surplus batches per store and ingredient, with the last ``day`` each can be used."""
    days_to_expiry = datediff("expiry_date", lit(today))
    candidates = (
        usable_batches.where("status = 'ACTIVE'")
        .join(inventory.where("on_hand > maximum_stock_level"), STORE_INGREDIENT_KEY)
        .where(days_to_expiry.between(1, col("expiry_countdown_days")))
        .select(
            *STORE_INGREDIENT_KEY,
            *_FEFO_ORDER,
            "cost_per_unit",
            days_to_expiry.alias("day"),
            _to_fixed_point("quantity_remaining").alias("amount"),
            _to_fixed_point("on_hand - maximum_stock_level").alias("surplus"),
        )
    )
    return cap_cumulative_amount(
        candidates, STORE_INGREDIENT_KEY, _FEFO_ORDER, "surplus"
    )


def _cap_supply_to_demand(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """Cap the supply expiring by each day at the cumulative demand of all understocked stores."""
    keys = ["ingredient_id", "day"]
    day_window = Window.partitionBy("ingredient_id").orderBy("day")
    quotas = (
        supply.selectExpr(*keys, "amount AS offered", "0 AS wanted")
        .union(demand.selectExpr(*keys, "0 AS offered", "amount AS wanted"))
        .groupBy(*keys)
        .agg(F.sum("offered").alias("offered"), F.sum("wanted").alias("wanted"))
        .withColumn("excess", F.sum(col("offered") - col("wanted")).over(day_window))
        # Supply that expires unallocated stays lost, even if later days have unmet demand.
        .withColumn("lost", greatest(F.max("excess").over(day_window), lit(0)))
        .withColumn("lost_before", lag("lost", default=0).over(day_window))
        .selectExpr(*keys, "offered - (lost - lost_before) AS quota")
    )
    return cap_cumulative_amount(
        supply.join(materialize(quotas), keys), keys, _FEFO_ORDER, "quota"
    )
