"""Test analytics and data quality jobs on a small synthetic chain against hand-computed results."""

from datetime import date, datetime

import pytest

from larder.concurrency import parallel_map
from larder.jobs import discover_all_jobs
from larder.quality.queries import (
    purchase_receipt_reconciliation,
    transfer_reconciliation,
)
from tests.support import (
    assert_same_rows,
    csv_record,
    records,
    collect_rows,
    write_extract,
)

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
WEEK_1 = date(2024, 2, 26)
WEEK_2 = date(2024, 3, 4)
BEFORE = date(2024, 2, 28)
D1, D2, D8 = (date(2024, 3, day) for day in (1, 2, 8))

#: Maps each job to the columns to compare (with an optional WHERE clause) and the expected rows.
EXPECTED = {
    "key_check": ("key_value row_count distinct_rows", [("K1", 3, 3), ("roll", 2, 2)]),
    "orphan_references": (
        "table_name column_name unknown_rows WHERE unknown_rows > 0",
        [
            ("raw_ingredients", "supplier_id", 1),
            ("raw_transaction_lines", "transaction_id", 1),
        ],
    ),
    "silver_row_accounting": (
        "table_name inactive superseded kept WHERE kept < rows_in",
        [
            ("raw_stores", 1, 0, 2),
            ("raw_products", 0, 1, 3),
            ("raw_inventory_batches", 0, 2, 3),
        ],
    ),
    "json_key_profile": (
        "json_key value_type row_count share WHERE column_name = 'customization'",
        [("no_rice", "boolean", 1, 0.5), ("spice_level", "string", 2, 1.0)],
    ),
    "sale_total_reconciliation": (
        "transaction_id problem",
        [("T2", "total_mismatch"), ("T4", "no_lines"), ("T9", "no_header")],
    ),
    "ledger_balance_audit": ("ledger_id previous_after gap", [("L6", 4.0, -1.0)]),
    "waste_log_reconciliation": (
        "store_id ledger_quantity logged_quantity outcome",
        [("A", 1.0, 1.0, "matched"), ("B", None, 3.0, "log_only")],
    ),
    "purchase_receipt_reconciliation": ("*", [("O2", "fish", 5.0, 4.0, "different")]),
    "transfer_reconciliation": ("*", []),
    "arrival_delay_profile": (
        "*",
        [("transactions", 0, 3, 0.75), ("transactions", 2, 1, 1.0)],
    ),
    "sales_by_branch": (
        "store_id revenue profit revenue_share revenue_rank",
        [("A", 37.0, 18.5, 37 / 46, 1), ("B", 9.0, 2.25, 9 / 46, 2)],
    ),
    "total_profit_trend": (
        "*",
        [
            (D1, 12.5, 12.5, 12.5, None),
            (D2, 2.25, 7.375, 14.75, None),
            (D8, 6.0, 4.125, 20.75, 12.5),
        ],
    ),
    "weather_sales_effect": (
        "store_days mean_revenue revenue_index",
        [(4, 9.25, 9.25 * 6 / 46), (2, 4.5, 4.5 * 6 / 46)],
    ),
    "payment_channel_mix": (
        "store_id payment_method sale_count line_count revenue tax",
        [("A", "card", 2, 3, 37.0, 3.7), ("B", "cash", 1, 1, 9.0, 0.9)],
    ),
    "customization_demand": (
        "product_id line_count no_rice_share top_spice_level",
        [("roll", 3, 1 / 3, "hot"), ("soup", 1, 0.0, None)],
    ),
    "product_margin_monthly": (
        "product_id units revenue product_cost gross_margin",
        [("roll", 4, 41.0, 16.0, 25.0), ("soup", 1, 5.0, None, None)],
    ),
    "list_price_at_sale": (
        "transaction_id list_price discount",
        [("T1", 10.0, 0.0), ("T1", 5.0, 0.0), ("T2", 10.0, 1.0), ("T3", 12.0, 0.0)],
    ),
    "basket_product_pairs": ("*", [("roll", "soup", 1, 3, 2, 1 / 3, 2 / 3)]),
    "waste_cost_breakdown": (
        "level waste_cost cost_share",
        [
            (x, 3.0, 1.0)
            for x in ("total", "store", "category", "ingredient", "store_category")
        ],
    ),
    "waste_share_of_revenue": (
        "week_start store_id waste_share",
        [
            (WEEK_1, "A", 0.12),
            (WEEK_1, "B", 0.0),
            (WEEK_2, "A", 0.0),
            (WEEK_2, "B", None),
        ],
    ),
    "expiring_cost_trend": (
        "snapshot_date expiring_cost batch_count stores_affected WHERE category = 'fish'",
        [(D1, 3.0, 2, 1), (D2, 3.0, 2, 1), (D8, 20.0, 1, 1)],
    ),
    "top_ingredients_near_expiry": (
        "snapshot_date store_id place expiring_cost",
        [(D1, "A", 1, 3.0), (D2, "A", 1, 3.0), (D8, "A", 1, 20.0)],
    ),
    "stock_level_overview": (
        "*",
        [("A", None, 0, 1, 0, 1, 23.0), ("B", None, 1, 0, 0, 1, 0.0)],
    ),
    "daily_stock_on_hand": (
        "date net_change closing_quantity WHERE store_id = 'A'",
        [(D1, -6.0, 4.0), (D2, -1.0, 3.0), (D8, 3.0, 6.0)],
    ),
    "fifo_stock_valuation": (
        "store_id on_hand fifo_value",
        [("A", 6.0, 26.0), ("B", 0.0, 0.0)],
    ),
    "batch_version_history": (
        "version_no quantity_remaining valid_from valid_to WHERE batch_id = 'K1'",
        [(1, 10.0, BEFORE, D8), (2, 1.0, D8, None)],
    ),
    "supplier_delivery_scorecard": (
        "*",
        [("U", None, 3, 1, 1, 1, 0.5, 1.0, 0.75, 84.0)],
    ),
    "reorder_suggestions": (
        "store_id ingredient_id on_order order_quantity",
        [("A", "rice", 0, 50), ("B", "fish", 0, 20), ("B", "rice", 4, 46)],
    ),
    "recipe_costing": (
        "month_start recipe_id portion_cost",
        [
            (FEBRUARY, "R1", 6.0),
            (FEBRUARY, "R2", 1.0),
            (MARCH, "R1", 10.0),
            (MARCH, "R2", 1.0),
        ],
    ),
    "ingredient_usage_variance": (
        "* WHERE variance != 0",
        [(WEEK_1, "A", "rice", 1.0, 0.0, -1.0), (WEEK_2, "A", "fish", 2.0, 1.0, -1.0)],
    ),
    "batch_transfer_lineage": (
        "*",
        [("K1", "K1", 0, "lot 1", "A", 1.0), ("K1", "K2", 1, "lot 1", "B", 0.0)],
    ),
    "expired_stock_usage": ("*", [("K1", "A", "fish", D2, 1, 1.0, 6)]),
    "stockout_periods": ("*", [("B", "fish", D2, None, 34)]),
    "purchase_price_variance": (
        "month_start quantity spend standard_cost price_variance",
        [(FEBRUARY, 10, 30.0, 30.0, 0.0), (MARCH, 5, 25.0, 15.0, 10.0)],
    ),
    "inventory_month_close": (
        "*",
        [
            (MARCH, "A", 30.0, 20.0, -6.0, -15.0, -3.0, 0.0, 26.0, 37.0, 18 / 37),
            (MARCH, "B", 0.0, 0.0, 6.0, -6.0, 0.0, 0.0, 0.0, 9.0, 6 / 9),
        ],
    ),
    "menu_availability": (
        "* WHERE store_id = 'A'",
        [
            ("A", "roll", 2, "fish", 0),
            ("A", "soup", 0, "rice", 1),
            ("A", "tea", None, None, 0),
        ],
    ),
}


def _noon(day):
    return datetime(day.year, day.month, day.day, 12)


def _make_source_file(source, columns, *rows):
    csv_lines = [csv_record(source, row) for row in records(columns, *rows)]
    return {("master", f"{source}.csv"): ["header", *csv_lines]}


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    card = '{"method": "card"}'
    cash = '{"method": "cash"}'
    clear_sky = '{"weather_code": 0}'
    recipe_ingredient_columns = (
        "recipe_ingredient_id recipe_id ingredient_id quantity_required is_optional"
    )
    waste_columns = "waste_id store_id ingredient_id waste_date quantity_wasted"
    return write_extract(
        tmp_path_factory.mktemp("by_hand"),
        _make_source_file(
            "recipes", "recipe_id product_id", ("R1", "roll"), ("R2", "soup")
        )
        | _make_source_file(
            "waste_tracking",
            waste_columns,
            ("W1", "A", "fish", D2, 1),
            ("W2", "B", "fish", D2, 3),
        )
        | _make_source_file(
            "recipe_ingredients",
            recipe_ingredient_columns,
            (1, "R1", "fish", 2, False),
            (2, "R1", "rice", 1, True),
            (3, "R2", "rice", 1, None),
        ),
        dates=records("date weather", (D1, clear_sky), (D2, None), (D8, clear_sky)),
        stores=records(
            "store_id is_active fixed_profit_rate",
            ("A", True, 0.5),
            ("B", True, 0.25),
            ("X", False, 1),
        ),
        suppliers=records("supplier_id is_active", ("U", True)),
        ingredients=records(
            "ingredient_id category is_active minimum_stock_level maximum_stock_level"
            " expiry_countdown_days cost_per_unit supplier_id",
            ("fish", "fish", True, 5, 20, 1, 3, "U"),
            ("rice", "dry", True, 10, 50, None, 1, "gone"),
        ),
        products=records(
            "product_id selling_price cost_price updated_at",
            ("roll", 10, 3, _noon(FEBRUARY)),
            ("roll", 12, 4, _noon(WEEK_2)),
            ("soup", 5, None, _noon(FEBRUARY)),
            ("tea", 2, 1, _noon(FEBRUARY)),
        ),
        transactions=records(
            "transaction_id store_id transaction_datetime total_amount tax_amount payment_info"
            " created_at",
            ("T1", "A", _noon(D1), 25, 2.5, card, _noon(D1)),
            ("T2", "B", _noon(D2), 12, 1.2, cash, _noon(WEEK_2)),
            ("T3", "A", _noon(D8), 12, 1.2, card, _noon(D8)),
            ("T4", "A", _noon(D8), 3, 0.3, card, _noon(D8)),
        ),
        transaction_lines=records(
            "transaction_id product_id quantity unit_price line_total customization",
            ("T1", "roll", 2, 10, 20, '{"no_rice": true, "spice_level": "hot"}'),
            ("T1", "soup", 1, 5, 5, None),
            ("T2", "roll", 1, 9, 9, '{"spice_level": "mild"}'),
            ("T3", "roll", 1, 12, 12, None),
            ("T9", "soup", 1, 5, 5, None),
        ),
        inventory_ledger=records(
            "ledger_id store_id ingredient_id batch_id transaction_type quantity_change"
            " quantity_after unit_cost reference_id transaction_date",
            ("L1", "A", "fish", "K1", "purchase", 10, 10, 3, "O1", BEFORE),
            ("L2", "A", "fish", "K1", "usage", -4, 6, 3, None, D1),
            ("L3", "A", "fish", "K1", "transfer_out", -2, 4, 3, "M1", D1),
            ("L4", "B", "fish", "K2", "transfer_in", 2, 2, 3, "M1", D1),
            ("L5", "B", "fish", "K2", "usage", -2, 0, 3, None, D2),
            ("L6", "A", "fish", "K1", "waste", -1, 2, 3, None, D2),
            ("L7", "A", "fish", "K3", "purchase", 4, 4, 5, "O2", D8),
            ("L8", "A", "fish", "K1", "usage", -1, 1, 3, None, D8),
        ),
        inventory_batches=records(
            "batch_id store_id ingredient_id quantity_remaining cost_per_unit expiry_date status"
            " supplier_batch_number created_at",
            ("K1", "A", "fish", 10, 3, D2, "ACTIVE", "lot 1", BEFORE),
            ("K1", "A", "fish", 10, 3, D2, "ACTIVE", "lot 1", date(2024, 2, 29)),
            ("K1", "A", "fish", 1, 3, D2, "ACTIVE", "lot 1", D8),
            ("K2", "B", "fish", 0, 3, D2, "DEPLETED", None, D2),
            ("K3", "A", "fish", 4, 5, date(2024, 3, 9), "ACTIVE", "lot 2", D8),
        ),
        purchase_orders=records(
            "purchase_order_id store_id supplier_id expected_delivery_date",
            ("O1", "A", "U", BEFORE),
            ("O2", "A", "U", date(2024, 3, 6)),
            ("O3", "B", "U", date(2024, 3, 20)),
        ),
        purchase_order_lines=records(
            "purchase_order_line_id purchase_order_id ingredient_id quantity_ordered unit_cost"
            " line_total quantity_received received_date",
            ("1", "O1", "fish", 10, 3, 30, 10, BEFORE),
            ("2", "O2", "fish", 10, 5, 50, 5, D8),
            ("3", "O3", "rice", 4, 1, 4, None, None),
        ),
    )


@pytest.fixture(scope="module")
def results(spark, chain):
    """Collect every job's rows. Jobs run concurrently because each is too small to saturate Spark."""

    def run_job(name):
        columns, _, condition = EXPECTED[name][0].partition(" WHERE ")
        return collect_rows(
            discover_all_jobs()[name](spark, chain).where(condition or "true"),
            *columns.split(),
        )

    return dict(zip(EXPECTED, parallel_map(spark, run_job, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name][1])


def test_reconciliation_reports_unmatched_records_and_distinguishes_duplicates(
    spark, tmp_path
):
    ledger = records(
        "ledger_id reference_id transaction_type quantity_change",
        ("1", "no quantity", "transfer_out", None),
        ("2", "zero", "transfer_in", 0),
        *[("3", "copy", "transfer_out", -2)] * 2,
        ("4", "copy", "transfer_in", 2),
        ("5", "booked twice", "transfer_out", -2),
        ("6", "booked twice", "transfer_out", -2),
        ("7", "booked twice", "transfer_in", 2),
        ("8", "O1", "purchase", 5),
    )
    order_lines = records(
        "purchase_order_id ingredient_id quantity_received received_date",
        *[("O1", "fish", 5, D1)] * 2,
        ("O2", "fish", None, D1),
    )
    ledger = [{**movement, "ingredient_id": "fish"} for movement in ledger]
    extract = write_extract(
        tmp_path, inventory_ledger=ledger, purchase_order_lines=order_lines
    )
    assert dict(
        collect_rows(transfer_reconciliation(spark, extract), "transfer_id", "problem")
    ) == {
        "no quantity": "not_received",
        "zero": "not_sent",
        "copy": "resent",
        "booked twice": "different",
    }
    assert_same_rows(
        collect_rows(purchase_receipt_reconciliation(spark, extract)),
        [("O1", "fish", 10.0, 5.0, "resent"), ("O2", "fish", 0.0, None, "not_booked")],
    )
