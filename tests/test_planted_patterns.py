"""Each model recovers a known pattern from a small synthetic dataset that includes edge cases."""

from datetime import datetime, timedelta

import pytest

from larder.models import queries
from larder.sources.extract import EXTRACT_TIME
from tests.support import records, collect_rows, write_extract

TODAY = EXTRACT_TIME.date()
TIMESTAMPS = [datetime(2024, 1, 1, 12) + timedelta(day) for day in range(95)]


def _make_active_rows(key_col, *ids):
    return [{key_col: row_id, "is_active": True} for row_id in ids]


def test_revenue_forecast_learns_store_size_and_weekday_effects(spark, tmp_path):
    sales = [
        (f"{store} {ts}", store, ts, base_revenue * (3 if ts.weekday() == 5 else 1))
        for ts in TIMESTAMPS
        for store, base_revenue in (
            ("small", 100),
            ("large", 900),
            ("unknown", 5),
            (None, 5),
        )
    ]
    extract = write_extract(
        tmp_path,
        dates=[{"date": ts.date()} for ts in TIMESTAMPS],
        stores=_make_active_rows("store_id", "small", "large", "without sales"),
        transactions=[
            {
                "transaction_id": transaction_id,
                "store_id": store,
                "transaction_datetime": ts,
            }
            for transaction_id, store, ts, _ in sales
        ],
        transaction_lines=[
            {"transaction_id": sale[0], "line_total": sale[3]} for sale in sales
        ],
    )
    rows = queries.store_revenue_forecast(spark, extract).collect()
    assert len(rows) == 3 * 14
    assert [row.forecast for row in rows] == pytest.approx(
        [row.actual for row in rows], rel=0.1
    )


def test_demand_forecast_learns_that_usage_follows_purchases(spark, tmp_path):
    ledger = [
        {
            "ledger_id": "L",
            "store_id": f"S{store}",
            "ingredient_id": ingredient,
            "transaction_type": "usage" if (week + store) % 2 else "purchase",
            "quantity_change": (store + 5) * (-1 if (week + store) % 2 else 1),
            "transaction_date": TODAY - timedelta(weeks=12 - week),
        }
        for store in range(8)
        for week in range(store % 2, 12)
        for ingredient in ("fish", "unknown", None)
    ]
    extract = write_extract(
        tmp_path,
        stores=_make_active_rows("store_id", *(f"S{store}" for store in range(8))),
        ingredients=_make_active_rows("ingredient_id", "fish", "never used"),
        inventory_ledger=ledger,
    )
    rows = queries.ingredient_demand_forecast(spark, extract).collect()
    assert len(rows) == 8 * 2
    assert [row.forecast for row in rows] == pytest.approx(
        [row.actual for row in rows], abs=0.5
    )


def test_always_wasted_ingredient_has_highest_risk(spark, tmp_path):
    batches = [
        {
            "batch_id": f"{ingredient} {ts}",
            "ingredient_id": ingredient,
            "expiry_date": ts.date(),
        }
        for ts in TIMESTAMPS[:60]
        for ingredient in ("fish", "rice")
    ]
    waste_row = {
        "ledger_id": "L",
        "transaction_type": "waste",
        "transaction_date": TODAY,
    }
    ledger = [
        {**waste_row, "batch_id": batch["batch_id"], "quantity_change": -1}
        for batch in batches[::2]
    ]
    batches += [
        {
            "batch_id": str(ingredient),
            "ingredient_id": ingredient,
            "expiry_date": TODAY - timedelta(1),
        }
        for ingredient in ("fish", "rice", "new", None)
    ]
    extract = write_extract(
        tmp_path, inventory_batches=batches, inventory_ledger=ledger
    )
    risk = dict(
        collect_rows(queries.batch_waste_risk(spark, extract), "batch_id", "risk")
    )
    assert risk["rice"] < risk["new"] == risk["None"] < risk["fish"]


def test_always_late_supplier_has_highest_risk(spark, tmp_path):
    orders = [
        (f"{supplier} {ts}", supplier, ts)
        for ts in TIMESTAMPS[:40]
        for supplier in ("slow", "prompt")
    ]
    orders += [
        (str(supplier), supplier, TIMESTAMPS[-9])
        for supplier in ("slow", "prompt", "new", None)
    ]
    extract = write_extract(
        tmp_path,
        purchase_orders=[
            {
                "purchase_order_id": order_id,
                "supplier_id": supplier,
                "order_date": ts,
                "expected_delivery_date": ts.date(),
            }
            for order_id, supplier, ts in orders * 2
        ],
        purchase_order_lines=[
            {
                "purchase_order_id": order_id,
                "received_date": ts.date() + timedelta(supplier == "slow"),
            }
            for order_id, supplier, ts in orders
        ],
    )
    risk = dict(
        collect_rows(
            queries.late_delivery_risk(spark, extract), "purchase_order_id", "risk"
        )
    )
    assert risk["prompt"] < risk["new"] == risk["None"] < risk["slow"]


@pytest.mark.parametrize("favourites", ["aabbccdd", "aab"])
def test_segments_separate_stores_with_different_top_categories(
    spark, tmp_path, favourites
):
    stores = {f"S{n}": top_category for n, top_category in enumerate(favourites)}
    extract = write_extract(
        tmp_path,
        stores=_make_active_rows("store_id", *stores, "without sales"),
        products=[{"product_id": name, "category": name} for name in "abcd"],
        transactions=[{"transaction_id": store, "store_id": store} for store in stores],
        transaction_lines=[
            {"transaction_id": store, "product_id": product}
            for line_count, (store, top_category) in enumerate(stores.items(), 10)
            for product in [*top_category * line_count, *"abcd", "unknown", None]
        ],
    )
    segments = dict(
        collect_rows(queries.store_segments(spark, extract), "store_id", "segment")
    )
    assert segments.keys() == stores.keys()
    segment_categories = {
        (segment, stores[store]) for store, segment in segments.items()
    }
    assert sorted(segment for segment, _ in segment_categories) == list(
        range(min(4, len(stores)))
    )


def test_segments_handle_high_cardinality_categories(spark, tmp_path):
    stores = [f"S{n}" for n in range(6)]
    products = list(map(str, range(12_000)))
    extract = write_extract(
        tmp_path,
        stores=_make_active_rows("store_id", *stores),
        products=[{"product_id": name, "category": name} for name in products],
        transactions=[
            {"transaction_id": f"T{n % 4}", "store_id": x} for n, x in enumerate(stores)
        ]
        + [{"transaction_id": "extra", "store_id": "S5"}],
        transaction_lines=[
            {"transaction_id": f"T{int(x) % 4}", "product_id": x} for x in products
        ]
        + [{"transaction_id": "extra", "product_id": "1"}],
    )
    segments = dict(
        collect_rows(queries.store_segments(spark, extract), "store_id", "segment")
    )
    assert {segments[store] for store in stores[:4]} == {0, 1, 2, 3}
    assert (segments["S4"], segments["S5"]) == (segments["S0"], segments["S1"])


@pytest.mark.parametrize("n_spikes", [1, 2, 5])
def test_waste_detection_flags_spikes_but_not_large_stores_or_busy_weeks(
    spark, tmp_path, n_spikes
):
    mondays = TIMESTAMPS[:70:7]
    stores = [f"S{store}" for store in range(10)]
    revenue = {(monday, store): 1000 for monday in mondays for store in stores}
    revenue |= {(monday, "large"): 10_000 for monday in mondays} | {
        (mondays[5], "S9"): 8000
    }
    spikes = {(mondays[4 + n], f"S{n % 3}", "fish"): 4000 for n in range(n_spikes)}
    spikes[mondays[0], "S4", "never lost before"] = 99_999
    waste = {(*key, "fish"): amount / 100 for key, amount in revenue.items()} | spikes
    extract = write_extract(
        tmp_path,
        dates=[{"date": monday.date()} for monday in mondays],
        stores=_make_active_rows("store_id", "large", *stores),
        ingredients=_make_active_rows("ingredient_id", "fish", "never lost before"),
        transactions=records(
            "transaction_id transaction_datetime store_id",
            *((str(key), *key) for key in revenue),
        ),
        transaction_lines=records(
            "transaction_id line_total",
            *((str(key), total) for key, total in revenue.items()),
        ),
        inventory_ledger=records(
            "ledger_id transaction_type quantity_change transaction_date store_id ingredient_id"
            " unit_cost",
            *(
                ("L", "waste", -1, ts.date(), *key, cost)
                for (ts, *key), cost in waste.items()
            ),
        ),
    )
    anomalies_df = queries.unusual_waste_detection(spark, extract)
    assert sorted(
        collect_rows(anomalies_df, "week_start", "store_id", "ingredient_id")
    ) == sorted((ts.date(), *key) for ts, *key in spikes)


def test_transfer_covers_more_than_one_week_of_usage_when_expiry_allows(
    spark, tmp_path
):
    limits = {
        "minimum_stock_level": 5,
        "maximum_stock_level": 20,
        "expiry_countdown_days": 30,
    }
    extract = write_extract(
        tmp_path,
        stores=_make_active_rows("store_id", "full", "short"),
        ingredients=[{"ingredient_id": "fish", "is_active": True, **limits}],
        inventory_batches=records(
            "batch_id store_id ingredient_id quantity_remaining expiry_date status",
            ("B", "full", "fish", 100, TODAY + timedelta(12), "ACTIVE"),
        ),
        inventory_ledger=records(
            "ledger_id store_id ingredient_id transaction_type quantity_change transaction_date",
            ("L", "short", "fish", "usage", -28, TODAY - timedelta(3)),
        ),
    )
    transfers_df = queries.expiry_transfer_plan(spark, extract)
    assert collect_rows(transfers_df, "to_store_id", "quantity") == [("short", 12)]


@pytest.mark.parametrize(
    ("fast_use", "expected"),
    [
        pytest.param(
            3,
            {"tomorrow": {"fast": 3, "slow": 1}, "soon": {"fast": 3, "slow": 1}},
            id="limited by use before expiry",
        ),
        pytest.param(
            12,
            {"tomorrow": {"fast": 10}, "soon": {"fast": 9, "slow": 1}},
            id="limited by the surplus",
        ),
    ],
)
def test_surplus_is_allocated_by_usage_before_expiry(
    spark, tmp_path, fast_use, expected
):
    batches = [
        ("spoiled", "full", 50, -1),
        ("tomorrow", "full", 10, 1),
        ("soon", "full", 30, 2),
        ("fresh", "full", 25, 30),
        ("little", "slow", 4, 30),
        ("unused", "idle", 1, 30),
    ]
    limits = {
        "minimum_stock_level": 10,
        "maximum_stock_level": 45,
        "expiry_countdown_days": 2,
    }
    extract = write_extract(
        tmp_path,
        stores=[
            {"store_id": name, "is_active": True}
            for name in ("full", "fast", "slow", "idle")
        ],
        ingredients=[{"ingredient_id": "fish", "is_active": True, **limits}],
        inventory_batches=[
            {
                "batch_id": batch_id,
                "store_id": store,
                "ingredient_id": "fish",
                "quantity_remaining": quantity,
                "cost_per_unit": 2,
                "expiry_date": TODAY + timedelta(days_to_expiry),
                "status": "ACTIVE",
            }
            for batch_id, store, quantity, days_to_expiry in batches
        ],
        inventory_ledger=[
            {
                "ledger_id": store,
                "store_id": store,
                "ingredient_id": "fish",
                "transaction_type": "usage",
                "quantity_change": -28 * daily_usage,
                "transaction_date": TODAY - timedelta(3),
            }
            for store, daily_usage in (("fast", fast_use), ("slow", 1))
        ],
    )
    transfers_df = queries.expiry_transfer_plan(spark, extract)
    assert sorted(
        collect_rows(transfers_df.drop("ingredient_id", "expiry_date"))
    ) == sorted(
        (batch_id, "full", store, quantity, 2 * quantity)
        for batch_id, allocations in expected.items()
        for store, quantity in allocations.items()
    )
