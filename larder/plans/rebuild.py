"""End-to-end pipelines from landed CSV files to published reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.bronze import load
from larder.concurrency import parallel_map
from larder.functions.phone import register_format_phone
from larder.gold import publish
from larder.silver.build import SILVER_TABLES, BronzeReader, update_silver
from larder.sources.schemas import SOURCES
from larder.storage.scratch import snapshot_queries
from larder.storage.warehouse import Warehouse


def rebuild_warehouse(
    spark: SparkSession, landing_dir: str, target: str | None, run_time: datetime
) -> Warehouse:
    """Rebuild all three layers under ``target`` from the files in ``landing_dir``.

    No state from previous runs is reused, so the job is safe to rerun after a failure. All
    landed calendar exports are loaded, so their dates must not overlap.
    """
    warehouse = Warehouse(spark, target)
    warehouse.reset()
    load.reset_tables(warehouse)
    load.load_files(warehouse, landing_dir)
    refresh_silver_and_gold(warehouse, run_time)
    return warehouse


def update_warehouse(
    warehouse: Warehouse, landing_dir: str, run_time: datetime
) -> None:
    """Load new files, then update silver and gold. Reports remain readable throughout.

    The calendar is replaced, not appended to, using the export whose directory sorts last. That
    export is reread on every run in case it was overwritten. An invalid calendar fails the job
    before any table changes.
    """
    if latest_export := load.find_latest_export(warehouse, landing_dir, "dates"):
        staged_calendar = load.stage_load(warehouse, "dates", [latest_export])
        publish.validate_calendar(staged_calendar.rows())
        staged_calendar.replace_all()
    load.register_table(warehouse, "dates")
    load.load_files(warehouse, landing_dir, SOURCES.keys() - {"dates"})
    refresh_silver_and_gold(warehouse, run_time)


def refresh_silver_and_gold(warehouse: Warehouse, run_time: datetime) -> None:
    """Update silver from the stored bronze tables and publish the reports.

    The calendar is validated before silver is modified, because published views read from silver.
    """
    publish.validate_calendar(warehouse.read("bronze", "dates"))
    update_silver(warehouse, run_time)
    publish.publish_reports(warehouse, run_time)


def bootstrap_warehouse(
    spark: SparkSession,
    read_bronze: BronzeReader,
    target: str | None,
    run_time: datetime,
) -> Warehouse:
    """Seed and publish a warehouse from existing typed tables instead of landed files.

    Existing data in ``target`` is preserved, so a rerun after a failure only runs incomplete steps.
    """
    warehouse = open_warehouse(spark, target)
    missing = [source for source in SOURCES if not warehouse.has("bronze", source)]
    parallel_map(
        spark,
        lambda source: load.seed_table(warehouse, source, read_bronze(source)),
        missing,
    )
    if not all(warehouse.has("silver", name) for name in SILVER_TABLES):
        refresh_silver_and_gold(warehouse, run_time)
    return warehouse


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Register an existing warehouse in a session that has no persistent catalog."""
    warehouse = Warehouse(spark, target)
    for table in warehouse.stored_tables():
        table.publish()
    register_format_phone(spark, warehouse.namespace("silver"))
    has_inputs = all(warehouse.has("silver", name) for name in publish.SILVER_INPUTS)
    if has_inputs and not all(warehouse.has("gold", name) for name in publish.REPORTS):
        publish.validate_calendar(warehouse.read("silver", "dim_date"))
        publish.publish_reports(warehouse)
    return warehouse


def summarize_warehouse(warehouse: Warehouse, amounts: bool = True) -> DataFrame:
    """Return the current row count of every table and report, plus each report's control total.

    The result is computed eagerly, so dropping ``amount`` afterwards saves no work. With
    ``amounts=False`` the same views are counted, but Spark prunes the monetary calculations.
    """
    report_queries = [
        f"SELECT 'gold' AS layer, * FROM ({query})"
        for query in publish.build_control_queries(warehouse)
    ]
    table_queries = [
        " UNION ALL ".join(
            f"""SELECT '{layer}' AS layer, '{name}' AS name, count(*) AS n, double(NULL) AS amount
                FROM {warehouse.namespace(layer)}.{name}"""
            for name in names
        )
        for layer, names in (("bronze", SOURCES), ("silver", SILVER_TABLES))
    ]
    count_cols = "layer, object_name, row_count"
    queries = (
        f"SELECT {'*' if amounts else count_cols} FROM ({query}) AS objects ({count_cols}, amount)"
        for query in (*table_queries, *report_queries)
    )
    return snapshot_queries(warehouse.spark, queries)
