"""Upserts and refreshes are idempotent, recover from crashes, and rewrite only changed data."""

import random
from datetime import date, datetime, timedelta
from math import inf, isnan

import pytest

from larder.plans.batch_upsert import upsert_batches, store_batches
from larder.plans.queries import branch_revenue_late_refresh, dim_batches_upsert
from larder.settings import LOG_BUCKET_ROWS
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse
from larder.streaming.corrections import HourlyTakings, StockLevels
from tests.support import (
    Stop,
    assert_matches_spec,
    assert_same_rows,
    csv_record,
    make_bronze_df,
    records,
    collect_rows,
    crash_on_call,
    write_extract,
)

RUN_TIME = datetime(2024, 4, 5)


def _rerun_after_crash(spark, job, extract, target):
    with pytest.raises(Stop), crash_on_call(Table, "_commit", call=2):
        job(spark, extract, target)
    return job(spark, extract, target)


def test_refresh_recovers_from_crash_and_is_idempotent(spark, extracts, target):
    job = branch_revenue_late_refresh
    extract = extracts["awkward"]
    assert_matches_spec(
        _rerun_after_crash(spark, job, extract, target), job.__name__, extract
    )
    assert_matches_spec(job(spark, extract, target), job.__name__, extract)


def test_refresh_deduplicates_files_across_overlapping_deliveries(
    spark, tmp_path, target
):
    sale = {
        "transaction_id": "T",
        "store_id": "S",
        "transaction_datetime": "2024-03-01 12:00:00",
    }

    def make_lines_file(folder, total):
        line = csv_record(
            "transaction_lines", {"transaction_id": "T", "line_total": total}
        )
        return {(folder, "transaction_lines.csv"): ["header", line]}

    header = csv_record("transactions", sale)
    initial_files = {
        ("a", "transactions.csv"): ["header", header],
        **make_lines_file("a", 10),
    }
    deliveries = [
        (initial_files, 10),
        (initial_files | {("a", "stores.csv"): ["header"]}, 10),
        (dict(reversed(initial_files.items())), 10),
        (initial_files | make_lines_file("b", 10), 20),
        (make_lines_file("b", 10) | make_lines_file("c", 5), 25),
    ]
    dates = [{"date": date(2024, 3, 1)}]
    stores = [{"store_id": "S", "is_active": True}]
    for index, (files, expected_revenue) in enumerate(deliveries):
        extract = write_extract(
            tmp_path / str(index), files, dates=dates, stores=stores
        )
        refreshed_df = branch_revenue_late_refresh(spark, extract, target)
        assert collect_rows(refreshed_df, "tot_rev") == [(expected_revenue,)]


def test_upsert_recovers_from_crash_and_is_idempotent(spark, extracts, target):
    job = dim_batches_upsert
    extract = extracts["awkward"]
    assert_matches_spec(
        _rerun_after_crash(spark, job, extract, target), job.__name__, extract
    )
    dim_table = Warehouse(spark, target).table("silver", "dim_batches")
    version_after_upsert = dim_table.version()
    assert set(collect_rows(job(spark, extract, target), "change_kind")) == {
        ("unchanged",)
    }
    assert dim_table.version() == version_after_upsert


def test_corrected_received_date_moves_batch_without_rewriting_other_partitions(
    spark, warehouse
):
    def make_snapshots_df(*batches):
        rows = [
            {
                "batch_id": batch_id,
                "received_date": date(2024, month, 1),
                "created_at": created_at,
            }
            for batch_id, month, created_at in batches
        ]
        return make_bronze_df(spark, "inventory_batches", rows)

    old, new = date(2024, 4, 1), date(2024, 4, 2)
    dim_table = warehouse.table("silver", "dim_batches")
    store_batches(
        dim_table, make_snapshots_df(("current", 1, new), ("moved", 2, old)), RUN_TIME
    )
    january_folder = dim_table.folders()["2024-01-01"]
    incoming_df = make_snapshots_df(
        ("current", 3, old), ("moved", 3, new), ("unseen", 3, old)
    )
    changes_df = upsert_batches(dim_table, incoming_df, RUN_TIME)
    assert dict(collect_rows(changes_df)) == {"moved": "updated", "unseen": "inserted"}
    dim_df = warehouse.read("silver", "dim_batches").selectExpr(
        "batch_id", "month(received_date)"
    )
    assert_same_rows(
        collect_rows(dim_df), [("current", 1), ("moved", 3), ("unseen", 3)]
    )
    assert dim_table.folders()["2024-01-01"] == january_folder


def test_upsert_rejects_dimension_without_snapshot_dates(spark, warehouse):
    empty_df = make_bronze_df(spark, "inventory_batches", [])
    with pytest.raises(ValueError, match="store_batches"):
        upsert_batches(warehouse.table("silver", "dim_batches"), empty_df, RUN_TIME)


def test_correction_fully_retracts_previous_values(spark, warehouse):
    def make_header(transaction_id, hour, amount, created_day):
        return {
            "transaction_id": transaction_id,
            "store_id": "S",
            "transaction_datetime": datetime(2024, 3, 1, hour, 30),
            "total_amount": amount,
            "created_at": datetime(2024, 3, created_day),
        }

    takings = HourlyTakings(warehouse.table("gold", "takings"))
    micro_batches = {
        "sound": [make_header("sound", 9, 0.1, 2)],
        "mistakes": [make_header("typo", 9, 1e15, 2), make_header("hour", 3, 5, 2)],
        "corrections": [make_header("typo", 9, 0.2, 3), make_header("hour", 15, 5, 3)],
        "stale": [make_header("typo", 9, 7, 1)],
        "nothing": [],
    }
    for label, headers in micro_batches.items():
        takings.add(label, make_bronze_df(spark, "transactions", headers))
    hourly_df = takings.read().selectExpr("hour(hour_start)", "sale_count", "takings")
    assert sorted(collect_rows(hourly_df)) == [(9, 2, 0.3), (15, 1, 5.0)]


def test_huge_and_infinite_amounts_can_be_aggregated_and_retracted(spark, warehouse):
    amounts = {"huge": [1e24, 2e24], "infinite": [inf, 1.5], "both": [inf, -inf]}
    takings = HourlyTakings(warehouse.table("gold", "takings"))
    stock = StockLevels(
        warehouse.table("gold", "stock"),
        make_bronze_df(spark, "stores", [{"store_id": store} for store in amounts]),
        make_bronze_df(
            spark, "ingredients", [{"ingredient_id": "I", "maximum_stock_level": 9}]
        ),
    )

    def ingest_and_read_totals(sent_at, entries):
        sales = [
            (entry_id, store, RUN_TIME, amount, sent_at)
            for entry_id, store, amount in entries
        ]
        columns = "transaction_id store_id transaction_datetime total_amount created_at"
        takings.add(
            str(sent_at.day),
            make_bronze_df(spark, "transactions", records(columns, *sales)),
        )
        batches = [(*entry, "I", "ACTIVE", sent_at.date()) for entry in entries]
        columns = "batch_id store_id quantity_remaining ingredient_id status created_at"
        stock.add(
            str(sent_at.day),
            make_bronze_df(spark, "inventory_batches", records(columns, *batches)),
        )
        yield dict(collect_rows(takings.read(), "store_id", "takings"))
        yield dict(collect_rows(stock.read(), "store_id", "total_quantity_on_hand"))

    entries = [
        (f"{store} {n}", store, amounts[store][n]) for store in amounts for n in (0, 1)
    ]
    for totals in ingest_and_read_totals(datetime(2024, 3, 1), entries):
        assert (totals["huge"], totals["infinite"]) == (1e24 + 2e24, inf) and isnan(
            totals["both"]
        )
    assert set(collect_rows(stock.read(), "stock_status")) == {("OVER_STOCK",)}
    for totals in ingest_and_read_totals(
        datetime(2024, 3, 2), [(f"{store} 0", store, 1) for store in amounts]
    ):
        assert totals == {"huge": pytest.approx(2e24), "infinite": 2.5, "both": -inf}


def test_micro_batch_io_does_not_grow_with_history_size(spark, warehouse, configure):
    configure({LOG_BUCKET_ROWS.key: "50"})
    rng = random.Random(1)

    def make_weekly_sales(week, count):
        sold_at = datetime(2020, 1, 6, 12) + timedelta(weeks=week)
        sales = [
            (f"{rng.getrandbits(60):x}", f"S{n}", sold_at, 1, sold_at)
            for n in range(count)
        ]
        columns = "transaction_id store_id transaction_datetime total_amount created_at"
        return records(columns, *sales)

    def count_rows_read_and_rewritten(num_weeks):
        takings = HourlyTakings(warehouse.table("gold", f"takings_{num_weeks}"))
        history = [
            sale for week in range(num_weeks) for sale in make_weekly_sales(week, 100)
        ]
        takings.add("history", make_bronze_df(spark, "transactions", history))
        takings.log.merge(keep="none", at=1)
        correction = {**history[0], "total_amount": 5, "created_at": RUN_TIME}
        incoming_df = make_bronze_df(
            spark, "transactions", [correction, *make_weekly_sales(num_weeks, 3)]
        )
        rows_read = spark.read.parquet(
            *takings.log.candidates(incoming_df).inputFiles()
        ).count()
        folders_before = takings.table.folders()
        takings.add("arrival", incoming_df)
        assert (
            sum(amount for (amount,) in collect_rows(takings.read(), "takings"))
            == 100 * num_weeks + 7
        )
        rewritten_folders = dict(
            takings.table.folders().items() - folders_before.items()
        )
        return rows_read, takings.table.read(rewritten_folders).count()

    for num_weeks in (2, 32):
        rows_read, rows_rewritten = count_rows_read_and_rewritten(num_weeks)
        assert rows_read < 300 and rows_rewritten == 103
