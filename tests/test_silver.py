"""Tests for the silver-layer cleaning rules, using hand-calculated expected values."""

from datetime import date, datetime

from larder.silver import dimensions, facts, queries
from larder.silver.build import SILVER_TABLES
from larder.storage.warehouse import Warehouse
from tests.support import assert_same_rows, make_bronze_df, collect_rows

RUN_TIME = datetime(2024, 3, 10, 2, 30)
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)


def test_dim_stores_keeps_latest_active_row(spark):
    versions = [
        ("revised", "old", JANUARY, True),
        ("revised", "new", FEBRUARY, True),
        ("closed", "old", JANUARY, True),
        ("closed", "new", FEBRUARY, False),
        ("undated", "old", FEBRUARY, True),
        ("undated", "new", None, True),
        ("never active", "old", JANUARY, None),
        (None, "no id", JANUARY, True),
    ]
    columns = ("store_id", "store_name", "created_at", "is_active")
    stores_df = make_bronze_df(
        spark, "stores", [dict(zip(columns, version)) for version in versions]
    )
    store_names = collect_rows(
        dimensions.dim_stores(stores_df, RUN_TIME), "store_id", "store_name"
    )
    assert dict(store_names) == {"revised": "new", "closed": "old", "undated": "new"}


def test_deduplication_uses_json_as_last_tiebreaker(spark):
    store = {"store_id": "S", "is_active": True}
    tied_rows = [
        {**store, "store_config": '{"profile": "a"}', "fixed_profit_rate": 0.2},
        {**store, "store_config": '{"profile": "c"}', "fixed_profit_rate": 0.1},
        {**store, "store_config": '{"profile": "b"}', "fixed_profit_rate": 0.1},
    ]
    result_df = dimensions.dim_stores(
        make_bronze_df(spark, "stores", tied_rows), RUN_TIME
    )
    assert collect_rows(result_df, "store_profile") == [("b",)]


def test_margins_handle_null_and_zero_prices(spark):
    cases = [
        (2.0, 3.0, 1.0, 33.33),
        (5.0, 4.0, -1.0, -25.0),
        (2.0, 0.0, -2.0, None),
        (None, 4.0, 0.0, 0.0),
        (2.0, None, 0.0, None),
    ]
    products = [
        {"product_id": str(i), "cost_price": cost, "selling_price": price}
        for i, (cost, price, _, _) in enumerate(cases)
    ]
    result_df = dimensions.dim_products(
        make_bronze_df(spark, "products", products), RUN_TIME
    )
    columns = ("cost_price", "selling_price", "gross_profit", "profit_margin_pct")
    assert_same_rows(collect_rows(result_df, *columns), cases)


def test_tax_is_prorated_by_line_total(spark):
    headers = [
        {"transaction_id": txn_id, "total_amount": total, "tax_amount": 4}
        for txn_id, total in (("sound", 40), ("free", 0), ("no lines", 9))
    ]
    lines = [
        {"transaction_id": txn_id, "line_total": total}
        for txn_id, total in (
            ("sound", 30),
            ("sound", 10),
            ("free", 8),
            ("no header", 1),
        )
    ]
    sales_df = facts.fact_sales_transactions(
        make_bronze_df(spark, "transactions", headers),
        make_bronze_df(spark, "transaction_lines", lines),
        RUN_TIME,
    )
    assert_same_rows(
        collect_rows(sales_df, "transaction_id", "line_tax", "line_total_with_tax"),
        [("sound", 3.0, 33.0), ("sound", 1.0, 11.0), ("free", None, None)],
    )


def test_delivery_status_and_variance_use_expected_date(spark):
    due_date = date(2024, 3, 5)
    cases = [
        (due_date, date(2024, 3, 3), -2, "on_time"),
        (due_date, due_date, 0, "on_time"),
        (due_date, date(2024, 3, 7), 2, "late"),
        (due_date, None, 5, "pending"),
        (None, due_date, None, "late"),
    ]
    orders = [{"purchase_order_id": "no lines", "expected_delivery_date": due_date}]
    lines = []
    for i, (expected_date, received_date, _, _) in enumerate(cases):
        orders.append(
            {"purchase_order_id": str(i), "expected_delivery_date": expected_date}
        )
        lines.append({"purchase_order_id": str(i), "received_date": received_date})
    result_df = facts.fact_purchase_orders(
        make_bronze_df(spark, "purchase_orders", orders),
        make_bronze_df(spark, "purchase_order_lines", lines),
        RUN_TIME,
    )
    columns = (
        "expected_delivery_date",
        "received_date",
        "days_variance",
        "delivery_status",
    )
    assert_same_rows(
        collect_rows(result_df, *columns), [*cases, (due_date, None, 5, "pending")]
    )


def test_second_rebuild_overwrites_all_tables_with_single_run_time(
    spark, extracts, target
):
    first_run = collect_rows(
        queries.silver_layer_rebuild(spark, extracts["awkward"], target)
    )
    second_run = collect_rows(
        queries.silver_layer_rebuild(spark, extracts["awkward"], target, RUN_TIME)
    )
    assert_same_rows(second_run, first_run)
    warehouse = Warehouse(spark, target)
    for name in SILVER_TABLES.keys() - {"dim_date"}:
        audit_values = collect_rows(
            warehouse.read("silver", name), "processed_at", "dw_date"
        )
        assert set(audit_values) == {(RUN_TIME, RUN_TIME.date())}
