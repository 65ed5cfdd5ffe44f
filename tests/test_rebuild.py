"""End-to-end tests from landing files to reports via the Python API and CLI, on synthetic data."""

from datetime import datetime

import pytest

from larder import cli
from larder.analytics.queries import sales_by_branch
from larder.gold.publish import CalendarKeyError
from larder.jobs import discover_all_jobs
from larder.plans.queries import warehouse_routine_update
from larder.plans.rebuild import rebuild_warehouse, update_warehouse
from larder.silver.build import SILVER_TABLES
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse
from tests.support import Stop, csv_record, collect_rows, crash_on_call, write_extract

RUN_TIME = datetime(2024, 3, 2, 6)
DAY = csv_record("dates", {"date": "2024-03-01"})
STORE = csv_record(
    "stores", {"store_id": "S", "is_active": "yes", "fixed_profit_rate": 0.5}
)
SALE = csv_record(
    "transactions",
    {
        "transaction_id": "T",
        "store_id": "S",
        "transaction_datetime": "2024-03-01 12:00:00",
    },
)
LINE = csv_record("transaction_lines", {"transaction_id": "T", "line_total": 10})


def _write_landing_files(folder, **files):
    folder.mkdir(parents=True)
    for name, records in files.items():
        (folder / f"{name}.csv").write_text("\n".join(["header", *records]))


@pytest.fixture
def landing(tmp_path):
    _write_landing_files(
        tmp_path / "landing" / "master", dim_date_with_weather=[DAY], stores=[STORE]
    )
    _write_landing_files(
        tmp_path / "landing" / "monday",
        transactions=[SALE],
        transaction_lines=[LINE, "broken"],
    )
    return tmp_path / "landing"


def _read_revenue(warehouse):
    return collect_rows(
        warehouse.read("gold", "total_revenue_profit"), "tot_rev", "tot_prf"
    )


def test_rebuild_after_crash_does_not_double_count(spark, landing, target):
    with pytest.raises(Stop), crash_on_call(Table, "replace", call=5):
        rebuild_warehouse(spark, str(landing), target, RUN_TIME)
    assert _read_revenue(rebuild_warehouse(spark, str(landing), target, RUN_TIME)) == [
        (10, 5)
    ]
    assert collect_rows(sales_by_branch(spark, target), "store_id", "revenue") == [
        ("S", 10)
    ]


def test_uses_latest_calendar_export_and_leaves_tables_unchanged_if_invalid(
    spark, landing, target, tmp_path
):
    warehouse = rebuild_warehouse(spark, str(landing), target, RUN_TIME)
    _write_landing_files(
        landing / "tuesday", dim_date_with_weather=[DAY, DAY], transaction_lines=[LINE]
    )
    versions = [table.version() for table in warehouse.stored_tables()]
    with pytest.raises(CalendarKeyError, match="2024-03-01"):
        update_warehouse(warehouse, str(landing), RUN_TIME)
    assert [table.version() for table in warehouse.stored_tables()] == versions
    assert _read_revenue(warehouse) == [(10, 5)]

    extended_calendar = ["header", DAY, csv_record("dates", {"date": "2024-03-02"})]
    (landing / "tuesday" / "dim_date_with_weather.csv").write_text(
        "\n".join(extended_calendar)
    )
    update_warehouse(warehouse, str(landing), RUN_TIME)
    assert _read_revenue(warehouse) == [(20, 10), (0, 0)]

    _write_landing_files(tmp_path / "straggler" / "monday", dim_date_with_weather=[DAY])
    update_warehouse(warehouse, str(tmp_path / "straggler"), RUN_TIME)
    assert _read_revenue(warehouse) == [(20, 10), (0, 0)]
    with pytest.raises(CalendarKeyError):
        rebuild_warehouse(spark, str(landing), target, RUN_TIME)


def test_routine_update_recovers_from_crash_and_is_idempotent(spark, tmp_path, target):
    files = {("monday", "transaction_lines.csv"): ["header", LINE]}
    extract = write_extract(
        tmp_path / "extract", files, transaction_lines=[{"line_total": 1}]
    )
    with pytest.raises(Stop), crash_on_call(Table, "_commit", call=5):
        warehouse_routine_update(spark, extract, target)
    for rows_before in (1, 2):
        report_df = warehouse_routine_update(spark, extract, target)
        line_counts_df = report_df.where("object_name = 'transaction_lines'")
        assert collect_rows(line_counts_df, "rows_before", "row_count") == [
            (rows_before, 2)
        ]


def test_cli_builds_updates_and_queries_warehouse(spark, landing, target, tmp_path):
    def run_cli(command, *args):
        output_path = str(tmp_path / "results" / command)
        cli.main([command, *map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    assert (
        run_cli("rebuild", landing, target, "--run-time", "2024-03-02T06:00").count()
        == 35
    )
    _write_landing_files(landing / "tuesday", transaction_lines=[LINE])
    assert run_cli("update", landing, target).count() == 5
    assert collect_rows(run_cli("rejects", target), "folder", "record_text") == [
        ("monday", "broken")
    ]
    superseded_df = run_cli("superseded", target).where("path NOT LIKE '%.json'")
    table_names = {
        name.partition(".")[2] for (name,) in collect_rows(superseded_df, "table_name")
    }
    assert table_names == {*SILVER_TABLES, "dates"}
    warehouse = Warehouse(spark, target)
    warehouse.reset()
    query = f"SELECT tot_rev FROM {warehouse.namespace('gold')}.total_revenue_profit"
    assert collect_rows(run_cli("sql", target, query)) == [(20,)]
    assert collect_rows(run_cli("run", "total_profit_trend", target), "tot_prf") == [
        (10,)
    ]


def test_follow_command_updates_live_reports_from_new_files(spark, landing, target):
    warehouse = rebuild_warehouse(spark, str(landing), target, RUN_TIME)
    cli.main(["follow", str(landing), target])
    _write_landing_files(landing / "tuesday", transaction_lines=[LINE, "broken"])
    cli.main(["follow", str(landing), target])
    revenue_df = warehouse.read("gold", "live_branch_revenue")
    assert collect_rows(revenue_df, "line_count", "tot_rev", "tot_prf") == [(2, 20, 10)]
    assert collect_rows(
        warehouse.read("gold", "live_hourly_takings"), "sale_count"
    ) == [(1,)]


def test_every_job_is_listed(capsys):
    cli.main(["list"])
    listed_jobs = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert discover_all_jobs().keys() <= listed_jobs


def test_cli_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "key_check", "anywhere", "--target", "elsewhere"])
    assert "no use for --target" in capsys.readouterr().err
