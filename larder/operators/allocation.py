"""Allocate supply to demand in priority order without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct

from larder.operators.running import add_running_aggregates
from larder.storage.scratch import materialize


def cap_cumulative_amount(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit_col: str
) -> DataFrame:
    """Keep each key's rows, in order, until the cumulative ``amount`` reaches ``limit_col``.

    The amount of the row that crosses the limit is reduced to fit.
    """
    return (
        add_running_aggregates(df, keys, order, sums={"_taken": col("amount")})
        .withColumn("amount", least("amount", col(limit_col) - col("_taken")))
        .where("amount > 0")
        .drop(limit_col, "_taken")
    )


def allocate(
    supply: DataFrame,
    demand: DataFrame,
    keys: Sequence[str],
    supply_order: Sequence[Column | str],
    demand_order: Sequence[Column | str],
) -> DataFrame:
    """Allocate supply to demand and return ``(*keys, offer, need, amount)`` rows.

    ``offer`` and ``need`` hold the supply and demand rows as structs. Both inputs must have a
    positive integer ``amount``. Within a key, each side's running total defines consecutive
    intervals. Each overlap of a supply and a demand interval is one allocation, so the output has
    fewer rows than the two inputs combined.
    """
    endpoints = materialize(
        _build_interval_endpoints(supply, keys, supply_order, "offer")
        .unionByName(
            _build_interval_endpoints(demand, keys, demand_order, "need"),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "position")
        .agg(F.max("offer").alias("offer"), F.max("need").alias("need"))
    )
    segments = add_running_aggregates(
        endpoints,
        keys,
        ["position"],
        latest={"since": col("position"), "giver": col("offer"), "taker": col("need")},
    )
    return segments.where(
        "position <= giver.until AND position <= taker.until"
    ).selectExpr(
        *keys,
        "giver.entry AS offer",
        "taker.entry AS need",
        "position - since AS amount",
    )


def _build_interval_endpoints(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], side: str
) -> DataFrame:
    """Emit two endpoints per row: a start holding the row's data and an end holding null."""
    with_offsets = add_running_aggregates(
        df, keys, order, sums={"_start": col("amount")}
    )
    interval_end = col("_start") + col("amount")
    payload = struct(interval_end.alias("until"), struct(*df.columns).alias("entry"))
    endpoints = array(
        struct(col("_start").alias("position"), payload.alias(side)),
        struct(interval_end.alias("position"), lit(None).alias(side)),
    )
    return with_offsets.select(*keys, inline(endpoints))
