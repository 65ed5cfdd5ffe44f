"""Waste cost breakdowns and waste as a share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, grouping, lit, try_divide, when

from larder.functions.dates import week_start
from larder.functions.measures import HALF_CENT, sum_or_zero
from larder.storage.scratch import materialize

_GROUPING_COLUMNS = ("store_id", "category", "ingredient_id")
#: The grouping columns for each aggregation level of the breakdown.
GROUPING_SETS = {
    "total": (),
    "store": ("store_id",),
    "category": ("category",),
    "ingredient": ("category", "ingredient_id"),
    "store_category": ("store_id", "category"),
}


def compute_cost_breakdown(waste_costs: DataFrame) -> DataFrame:
    """Aggregate waste cost over all dates by ``GROUPING_SETS`` and add its share of the total."""
    grouping_flags = array(*(grouping(column) == 1 for column in _GROUPING_COLUMNS))
    level = coalesce(
        *(
            when(
                grouping_flags
                == lit([column not in keys for column in _GROUPING_COLUMNS]),
                name,
            )
            for name, keys in GROUPING_SETS.items()
        )
    )
    costs_df = materialize(
        waste_costs.groupingSets(list(GROUPING_SETS.values()), *_GROUPING_COLUMNS).agg(
            level.alias("level"), F.sum("waste_cost").alias("waste_cost")
        )
    )
    total_cost = costs_df.where("level = 'total'").select("waste_cost").scalar()
    share = try_divide("waste_cost", total_cost)
    return costs_df.select(
        "level", *_GROUPING_COLUMNS, "waste_cost", share.alias("cost_share")
    )


def compute_weekly_waste_rate(
    branch_revenue: DataFrame, waste_costs: DataFrame, dim_stores: DataFrame
) -> DataFrame:
    """Return each store's weekly waste-to-revenue ratio and its configured waste rate."""
    revenue_df = branch_revenue.select("date", "store_id", "tot_rev")
    waste_df = waste_costs.selectExpr("waste_date AS date", "store_id", "waste_cost")
    return (
        revenue_df.unionByName(waste_df, allowMissingColumns=True)
        .groupBy(week_start("date").alias("week_start"), "store_id")
        .agg(
            F.sum("tot_rev").alias("revenue"),
            sum_or_zero("waste_cost").alias("waste_cost"),
        )
        .join(dim_stores, "store_id")
        .selectExpr(
            "week_start",
            "store_id",
            "revenue",
            "waste_cost",
            f"IF(revenue > {HALF_CENT}, waste_cost / revenue, NULL) AS waste_share",
            "waste_rate",
        )
    )
