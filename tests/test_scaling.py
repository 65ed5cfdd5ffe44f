"""Query plans push down filters, prune columns, and spread hot keys across partitions."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from larder.gold.expiry import EXPIRY_COST_METRICS
from larder.jobs import discover_all_jobs
from larder.operators.grid import cross_join_items
from larder.operators.joins import lookup_join, salted_join
from larder.operators.running import add_running_aggregates
from larder.tables import Tables
from tests.support import (
    assert_matches_spec,
    get_final_plan,
    get_physical_plan,
    collect_rows,
    write_extract,
)

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, configure, as_if_large):
    """Return a DataFrame with a third of its rows on one key, lowering AQE thresholds to match."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(ROW_COUNT, numPartitions=8)
    return ids_df.selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS key", "sha(string(id)) AS payload"
    )


def _max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partitions = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max("payload")).collect()
    )
    assert sum(size for _, size, _ in partitions) == ROW_COUNT
    return max(size for _, size, _ in partitions) / ROW_COUNT


def test_salted_left_join_spreads_hot_key_across_partitions(skewed):
    headers_df = skewed.select("key").distinct()
    assert _max_partition_share(headers_df.join(skewed, "key", "left")) > 1 / 3
    assert _max_partition_share(salted_join(headers_df, skewed, "key", "left")) < 1 / 5


def test_lookup_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert _max_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert _max_partition_share(lookup_join(skewed, lookup_df, "key")) < 1 / 5


def test_running_sum_spreads_hot_key_across_partitions(skewed):
    result_df = add_running_aggregates(
        skewed, ["key"], ["payload"], sums={"before": lit(1)}
    )
    assert _max_partition_share(result_df.where("before >= 0")) < 1 / 5


def test_cross_join_is_evenly_partitioned_without_broadcast(spark, as_if_large):
    grid_df = cross_join_items(
        spark.range(ROW_COUNT // 60), spark.range(60).toDF("payload")
    )
    assert _max_partition_share(grid_df) < 2 / 8


def test_expiry_grid_is_evenly_partitioned_and_pushes_down_date_filter(
    spark, extracts, as_if_large
):
    report_df = Tables(spark, extracts["sample"]).gold(EXPIRY_COST_METRICS)
    partition_sizes = collect_rows(
        report_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < 2 / 8 * sum(size for (size,) in partition_sizes)
    plan = get_physical_plan(report_df.where("snapshot_date = DATE '2024-03-01'"))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(date,2024-03-01\)", plan)


@pytest.fixture(scope="module")
def one_sale_resent(tmp_path_factory):
    """Write an extract where one sale's duplicate headers and lines join to billions of rows."""
    noon = datetime(2024, 3, 1, 12)
    sale = {"transaction_id": "T"}
    return write_extract(
        tmp_path_factory.mktemp("resent"),
        dates=[{"date": noon.date()}],
        stores=[{"store_id": "S", "is_active": True}],
        products=[{"product_id": "P", "category": "rolls"}],
        transactions=[{**sale, "store_id": "S", "transaction_datetime": noon}]
        * ROW_COUNT,
        transaction_lines=[{**sale, "product_id": "P", "line_total": 1}] * ROW_COUNT,
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("branch_revenue_profit", "tot_rev"),
        ("stream_branch_revenue", "line_count"),
        ("payment_channel_mix", "line_count"),
        ("customization_demand", "line_count"),
        ("product_margin_monthly", "revenue"),
        ("approx_distinct_sales", "line_count"),
        ("store_segments", "line_count"),
    ],
)
def test_duplicate_keys_are_counted_without_join_explosion(
    spark, one_sale_resent, name, column
):
    assert set(
        collect_rows(discover_all_jobs()[name](spark, one_sale_resent), column)
    ) == {(ROW_COUNT * ROW_COUNT,)}


def test_versions_are_partially_deduplicated_before_shuffle(spark, extracts):
    plan = get_final_plan(Tables(spark, extracts["small"]).silver("dim_batches"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_waste_filter_is_pushed_down_to_scan(spark, extracts, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(discover_all_jobs()["waste_daily"](spark, extracts["small"]))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(transaction_type,waste\)", plan)


def test_revenue_query_prunes_notes_and_payment_columns(spark, extracts):
    plan = get_final_plan(
        discover_all_jobs()["total_revenue_profit"](spark, extracts["small"])
    )
    assert not re.search("preparation_notes|payment_info|from_json", plan)


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales_transactions",
        "fact_purchase_orders",
        "expiry_cost_metrics",
        "ledger_balance_audit",
        "fifo_stock_valuation",
        "sales_by_branch",
    ],
)
def test_large_data_code_path_matches_spec(spark, extracts, as_if_large, name):
    assert_matches_spec(
        discover_all_jobs()[name](spark, extracts["awkward"]), name, extracts["awkward"]
    )
