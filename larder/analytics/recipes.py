"""What recipes cost, what the stock suffices for, and whether kitchens use what they call for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from larder.analytics.stock import IS_USAGE, STORE_INGREDIENT_KEY
from larder.functions.dates import month_start, week_start
from larder.functions.measures import (
    zero_if_null,
    sum_or_zero,
    sum_where,
    weighted_mean,
)
from larder.operators.grid import cross_join_dates, cross_join_items
from larder.operators.joins import pre_aggregated_join
from larder.storage.scratch import materialize


def _sum_required_ingredients(links: DataFrame) -> DataFrame:
    """The links that are not optional, summed per recipe and ingredient."""
    return (
        links.where("is_optional IS NOT TRUE")
        .groupBy("recipe_id", "ingredient_id")
        .agg(
            count("*").alias("links"),
            count("quantity_required").alias("measured_links"),
            F.sum("quantity_required").alias("per_portion"),
        )
    )


def _get_product_ingredients(dim_recipes: DataFrame, links: DataFrame) -> DataFrame:
    """What one portion of each product requires, by its recipe with the greatest id."""
    recipes = dim_recipes.groupBy("product_id").agg(
        F.max("recipe_id").alias("recipe_id")
    )
    return recipes.join(_sum_required_ingredients(links), "recipe_id")


def compute_available_portions(
    dim_stores: DataFrame,
    dim_products: DataFrame,
    dim_recipes: DataFrame,
    links: DataFrame,
    stock_levels: DataFrame,
) -> DataFrame:
    """How many portions of each product each store could make, and which ingredient limits that.

    Each product is judged alone, as if it had all the stock. A store brings its stock as one map
    and a product its needs as one array, so no row is made per store, product and ingredient.
    """
    amounts = links.where("ingredient_id IS NOT NULL AND quantity_required > 0")
    needs = (
        _get_product_ingredients(dim_recipes, amounts)
        .groupBy("product_id")
        .agg(collect_list(struct("ingredient_id", "per_portion")).alias("needs"))
    )
    held = collect_list(struct("ingredient_id", "total_quantity_on_hand"))
    stock = (
        stock_levels.dropna(subset=STORE_INGREDIENT_KEY)
        .where("total_quantity_on_hand > 0")
        .groupBy("store_id")
        .agg(map_from_entries(held).alias("stock"))
    )

    def allowance(need: Column) -> Column:
        share = (
            zero_if_null(try_element_at("stock", need.ingredient_id)) / need.per_portion
        )
        portions = floor(F.round(share, 6))
        return struct(portions.alias("portions"), need.ingredient_id.alias("id"))

    stores = dim_stores.select("store_id").join(stock, "store_id", "left")
    products = dim_products.select("product_id").join(needs, "product_id", "left")
    return (
        cross_join_items(stores, products)
        .withColumn("allowed", transform(coalesce("needs", array()), allowance))
        .selectExpr(
            "store_id",
            "product_id",
            "array_min(allowed).portions AS portions",
            "array_min(allowed).id AS limiting_ingredient_id",
            "bigint(size(filter(allowed, x -> x.portions = 0))) AS missing_ingredients",
        )
    )


def compute_portion_costs(
    dim_recipes: DataFrame,
    links: DataFrame,
    order_lines: DataFrame,
    dim_ingredients: DataFrame,
) -> DataFrame:
    """Each recipe's cost per month at the prices paid, or the list cost where nothing came in."""
    is_priced = expr("unit_cost IS NOT NULL AND quantity_received > 0")
    paid = materialize(
        order_lines.where("received_date IS NOT NULL")
        .withColumn("weight", when(is_priced, col("quantity_received")))
        .groupBy(month_start("received_date").alias("month_start"), "ingredient_id")
        .agg(weighted_mean("unit_cost", "weight").alias("price_paid"))
    )
    price = coalesce("price_paid", "cost_per_unit")
    priced_links = sum_where(price.isNotNull(), "measured_links")
    needs = (
        dim_recipes.select("recipe_id", "product_id")
        .join(_sum_required_ingredients(links), "recipe_id", "left")
        .join(
            dim_ingredients.select("ingredient_id", "cost_per_unit"),
            "ingredient_id",
            "left",
        )
    )
    return (
        cross_join_dates(needs, paid.select("month_start"))
        .join(paid, ["month_start", "ingredient_id"], "left")
        .groupBy("month_start", "recipe_id", "product_id")
        .agg(
            sum_or_zero("links").alias("link_count"),
            (sum_or_zero("links") - priced_links).alias("unpriced_links"),
            sum_or_zero(col("per_portion") * price).alias("portion_cost"),
        )
    )


def compute_usage_variance(
    transactions: DataFrame,
    lines: DataFrame,
    dim_recipes: DataFrame,
    links: DataFrame,
    movements: DataFrame,
) -> DataFrame:
    """Per week and shelf, the use that sales and recipes imply against the use that was booked.

    Sales are summed per week, store and product before they fan out over the recipe's links.
    """
    headers = transactions.select(
        "transaction_id",
        "store_id",
        week_start("transaction_datetime").alias("week_start"),
    )
    portions = lines.select("transaction_id", "product_id", "quantity")
    # Stored, the menu has a known size, so the sales need not be shuffled by their few products.
    menu = materialize(_get_product_ingredients(dim_recipes, links))
    expected = (
        pre_aggregated_join(
            headers.dropna(), portions, "transaction_id", sums=["quantity"]
        )
        .groupBy("week_start", "store_id", "product_id")
        .agg(F.sum("quantity").alias("portions"))
        .join(menu, "product_id")
        .selectExpr(
            "week_start", *STORE_INGREDIENT_KEY, "portions * per_portion AS expected"
        )
    )
    booked = movements.where(IS_USAGE).select(
        week_start("transaction_date").alias("week_start"),
        *STORE_INGREDIENT_KEY,
        (-col("quantity_change")).alias("booked"),
    )
    return (
        expected.unionByName(booked, allowMissingColumns=True)
        .dropna(subset=STORE_INGREDIENT_KEY)
        .groupBy("week_start", *STORE_INGREDIENT_KEY)
        .agg(
            sum_or_zero("expected").alias("expected_usage"),
            sum_or_zero("booked").alias("booked_usage"),
        )
        .selectExpr("*", "round(booked_usage - expected_usage, 6) AS variance")
    )
