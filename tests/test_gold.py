"""Test gold report rows and ordering against hand-computed results for two stores and three days."""

import re
from datetime import date, datetime

import pytest

from larder.bronze.queries import bronze_layer_load
from larder.gold import queries
from larder.gold.publish import REPORTS, CalendarKeyError
from larder.sources.extract import EXTRACT_TIME
from larder.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_final_plan,
    records,
    collect_rows,
    write_extract,
)

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
ONE, TWO, CLOSED = "STR_001", "STR_002", "STR_003"
FISH = ("I1", None, "fish")
RICE = ("I2", None, "dry")
EXPIRING_FISH = {FIRST: (8, 4, 1), SECOND: (38, 7, 2), THIRD: (30, 3, 1)}
EXPECTED = {
    "branch_revenue_profit": [
        ("20240301001", FIRST, ONE, None, 40, 10),
        ("20240301002", FIRST, TWO, None, 0, 0),
        ("20240302001", SECOND, ONE, None, 0, 0),
        ("20240302002", SECOND, TWO, None, 8, 0),
        ("20240303001", THIRD, ONE, None, 0, 0),
        ("20240303002", THIRD, TWO, None, 0, 0),
    ],
    "total_revenue_profit": [
        ("RP20240301", FIRST, 40, 10),
        ("RP20240302", SECOND, 8, 0),
        ("RP20240303", THIRD, 0, 0),
    ],
    "waste_cost_metrics": [
        (FIRST, ONE, None, *FISH, 36, 8, 4.5, EXTRACT_TIME),
        (SECOND, ONE, None, *RICE, 0, 4, 0, EXTRACT_TIME),
    ],
    "waste_daily": [(SECOND, 0), (FIRST, 36)],
    "waste_by_ingredient": [("I1", None, FIRST, 36), ("I2", None, SECOND, 0)],
    "waste_by_category": [("fish", FIRST, 36), ("dry", SECOND, 0)],
    "waste_by_branch": [(ONE, None, FIRST, 36), (ONE, None, SECOND, 0)],
    "expiry_cost_metrics": [
        (day, store, None, *ingredient, *metrics, EXTRACT_TIME)
        for day, expiring in EXPIRING_FISH.items()
        for store, ingredient, metrics in (
            (ONE, RICE, (0, 0, 0)),
            (ONE, FISH, expiring),
            (TWO, RICE, (0, 0, 0)),
            (TWO, FISH, (0, 0, 0)),
        )
    ],
}


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("chain"),
        dates=records("date", [THIRD], [FIRST], [SECOND]),
        stores=records(
            "store_id is_active fixed_profit_rate",
            (TWO, True, None),
            (ONE, True, 0.25),
            (CLOSED, False, 0.5),
        ),
        ingredients=records(
            "ingredient_id category is_active minimum_stock_level maximum_stock_level"
            " expiry_countdown_days",
            ("I1", "fish", True, 5, 20, 1),
            ("I2", "dry", True, 10, 50, None),
        ),
        transactions=records(
            "transaction_id store_id transaction_datetime",
            ("T1", ONE, datetime(2024, 3, 1, 23, 59, 59)),
            ("T2", TWO, datetime(2024, 3, 2)),
            ("T3", CLOSED, datetime(2024, 3, 1, 12)),
            ("T4", ONE, datetime(2024, 3, 3, 12)),
        ),
        transaction_lines=records(
            "transaction_id line_total", ("T1", 30), ("T1", 10), ("T2", 8), ("T3", 5)
        ),
        inventory_ledger=records(
            "ledger_id store_id ingredient_id transaction_date transaction_type quantity_change"
            " unit_cost",
            ("L1", ONE, "I1", FIRST, "waste", -2, 3),
            ("L2", ONE, "I1", FIRST, "waste", -6, 5),
            ("L3", ONE, "I1", FIRST, "WASTE", -1, 9),
            ("L4", ONE, "I2", SECOND, "waste", -4, None),
            ("L5", TWO, "I1", SECOND, "usage", -7, 3),
        ),
        inventory_batches=records(
            "batch_id store_id ingredient_id quantity_remaining cost_per_unit expiry_date status",
            ("K1", ONE, "I1", 4, 2, SECOND, "ACTIVE"),
            ("K2", ONE, "I1", 3, 10, THIRD, "EXPIRED"),
            ("K3", TWO, "I2", 60, 0.5, SECOND, "expired"),
            ("K4", CLOSED, "I1", 5, 1, SECOND, "ACTIVE"),
            ("K5", TWO, "I1", 7, 1, None, None),
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows_in_order(spark, chain, name):
    assert collect_rows(queries.publish_report(spark, chain, name)) == EXPECTED[name]


def test_closed_store_stock_has_null_store_id(spark, chain):
    columns = ("store_id", "total_quantity_on_hand", "stock_status", "inventory_value")
    assert_same_rows(
        collect_rows(queries.stock_level_metrics(spark, chain), *columns),
        [
            (ONE, 4.0, "LOW_STOCK", 8.0),
            (TWO, 60.0, "OVER_STOCK", 30.0),
            (None, 5.0, "OPTIMAL", 5.0),
        ],
    )


def test_summary_and_detail_views_are_queryable_by_name(spark, chain):
    queries.waste_daily(spark, chain)
    query = "SELECT sum(tot_cost), (SELECT sum(waste_cost) FROM waste_cost_metrics) FROM waste_daily"
    assert collect_rows(spark.sql(query)) == [(36, 36)]


def test_published_views_are_sorted_and_survive_calendar_validation_failure(
    spark, chain, tmp_path, target
):
    for _ in range(2):
        queries.gold_layer_publish(spark, chain, target)
    for days in ([FIRST, FIRST], [FIRST, None]):
        invalid_extract = write_extract(
            tmp_path / "faulty", dates=[{"date": day} for day in days]
        )
        with pytest.raises(CalendarKeyError):
            queries.gold_layer_publish(spark, invalid_extract, target)
    warehouse = Warehouse(spark, target)
    assert _list_views(warehouse) == REPORTS.keys()
    for name, expected in EXPECTED.items():
        view = f"{warehouse.namespace('gold')}.{name}"
        df = spark.sql(f"SELECT * FROM {view}")
        assert collect_rows(df) == expected
        assert get_final_plan(df).count("rangepartitioning") == 1
        (view_ddl,) = spark.sql(f"SHOW CREATE TABLE {view}").first()
        assert not re.search(r"REPARTITION\(\s*\d", view_ddl)


def test_full_bronze_reload_clears_downstream_layers(spark, chain, target):
    queries.gold_layer_publish(spark, chain, target)
    bronze_layer_load(spark, chain, target)
    warehouse = Warehouse(spark, target)
    assert not _list_views(warehouse) and not warehouse.has("silver", "dim_date")


def _list_views(warehouse):
    views = warehouse.spark.sql(
        f"SHOW VIEWS IN {warehouse.namespace('gold')}"
    ).collect()
    return {view.viewName for view in views if not view.isTemporary}
