"""Tests that incremental updates match a full rebuild without reprocessing history (synthetic data)."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from larder.plans.queries import warehouse_routine_update
from larder.plans.rebuild import rebuild_warehouse, update_warehouse
from larder.settings import LARGE_FACT_ROWS
from larder.silver.build import (
    PARTITION_DATE_COLUMNS,
    build_silver_table,
    write_silver_tables,
)
from larder.sources.extract import EXTRACT_TIME, Extract
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_same_rows,
    csv_record,
    collect_rows,
    crash_on_call,
    write_extract,
    written_plans,
)


def _make_delivery_files(folder, sales, lines):
    """Build a delivery with a header and ledger row per ID in ``sales`` and a line per ID in ``lines``."""
    rows_by_file = {
        ("transactions", "transactions.csv"): [
            {
                "transaction_id": txn_id,
                "transaction_datetime": f"2024-0{month}-01 12:00:00",
            }
            for month, txn_id in enumerate(sales, 1)
        ],
        ("transaction_lines", "transaction_lines.csv"): [
            {"transaction_id": txn_id, "line_total": total}
            for total, txn_id in enumerate(lines)
        ],
        ("inventory_ledger", "inventory_ledger_part1.csv"): [
            {"ledger_id": txn_id, "transaction_date": "2024-03-01"} for txn_id in sales
        ],
    }
    return {
        (folder, name): ["header", *(csv_record(source, row) for row in records)]
        for (source, name), records in rows_by_file.items()
    }


def _assert_matches_rebuild(warehouse, run_time, sales, movements):
    for name, expected_count in zip(PARTITION_DATE_COLUMNS, (sales, movements)):
        stored_df = warehouse.read("silver", name)
        rebuilt_df = build_silver_table(
            name, partial(warehouse.read, "bronze"), run_time
        )
        assert (
            stored_df.dtypes == rebuilt_df.dtypes
            and stored_df.count() == expected_count
        )
        assert_same_rows(collect_rows(stored_df), collect_rows(rebuilt_df))


def test_routine_update_builds_history_and_aggregates_reports_once(
    spark, tmp_path, target
):
    extract = write_extract(
        tmp_path / "extract",
        _make_delivery_files("monday", ["B"], ["B"]),
        transactions=[
            {"transaction_id": "A", "transaction_datetime": datetime(2024, 1, 2)}
        ],
        transaction_lines=[{"transaction_id": "A"}],
        inventory_ledger=[{"ledger_id": "A", "transaction_date": date(2024, 3, 2)}],
    )
    with written_plans() as plans:
        warehouse_routine_update(spark, extract, target)
    warehouse = Warehouse(spark, target)
    _assert_matches_rebuild(warehouse, EXTRACT_TIME, sales=2, movements=2)
    for name in PARTITION_DATE_COLUMNS:
        superseded_paths = warehouse.table("silver", name).superseded_paths()
        assert [path for path in superseded_paths if not path.endswith(".json")] == []
    assert sum("sum(expiring_cost" in plan for plan in plans) == 1


@pytest.mark.parametrize("pause", [timedelta(0), timedelta(days=1)])
def test_update_with_late_and_duplicate_rows_matches_rebuild(
    spark, tmp_path, target, pause
):
    def land_delivery(folder, sales, lines):
        return Extract(
            spark,
            write_extract(
                tmp_path / folder, _make_delivery_files(folder, sales, lines)
            ),
        ).land()

    monday_dir = land_delivery("monday", ["A", "B", None], ["A", "C", "C", None])
    warehouse = rebuild_warehouse(spark, monday_dir, target, EXTRACT_TIME)
    tuesday_dir = land_delivery(
        "tuesday", ["A", "C", "D", None], ["A", "B", "D", "E", None]
    )
    run_time = EXTRACT_TIME + pause
    with pytest.raises(Stop), crash_on_call(Table, "replace" if pause else "append"):
        update_warehouse(warehouse, tuesday_dir, run_time)
    update_warehouse(warehouse, tuesday_dir, run_time)
    _assert_matches_rebuild(warehouse, run_time, sales=8, movements=5)

    rebuild_warehouse(spark, monday_dir, target, run_time)
    _assert_matches_rebuild(warehouse, run_time, sales=1, movements=2)


def test_large_fact_is_partitioned_by_month_without_shuffle(
    spark, tmp_path, warehouse, configure
):
    configure({LARGE_FACT_ROWS.key: "2"})
    name = "fact_inventory_transactions"
    ledger = [
        {"ledger_id": "L", "transaction_date": date(2024, month, 9)}
        for month in (1, 2, 2)
    ]
    read_bronze = Extract(
        spark, write_extract(tmp_path, inventory_ledger=ledger)
    ).bronze
    with written_plans() as plans:
        write_silver_tables(warehouse, read_bronze, EXTRACT_TIME, [name])
    (plan,) = plans
    assert "Exchange" not in plan
    assert warehouse.table("silver", name).folders().keys() == {
        "2024-01-01",
        "2024-02-01",
    }
    expected = collect_rows(build_silver_table(name, read_bronze, EXTRACT_TIME))
    assert_same_rows(collect_rows(warehouse.read("silver", name)), expected)
