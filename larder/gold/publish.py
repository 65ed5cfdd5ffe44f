"""Publish the reports as views over the stored silver tables, and read them."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larder.concurrency import parallel_map
from larder.gold import expiry, revenue, stock, waste
from larder.gold.report import Report
from larder.operators.keys import find_invalid_keys
from larder.storage import catalog
from larder.storage.scratch import snapshot_queries
from larder.storage.warehouse import Warehouse

#: The published reports by name, in dependency order.
REPORTS = {
    report.name: report
    for report in (
        revenue.BRANCH_REVENUE_PROFIT,
        revenue.TOTAL_REVENUE_PROFIT,
        waste.WASTE_COST_METRICS,
        waste.WASTE_DAILY,
        waste.WASTE_BY_INGREDIENT,
        waste.WASTE_BY_CATEGORY,
        waste.WASTE_BY_BRANCH,
        expiry.EXPIRY_COST_METRICS,
        stock.STOCK_LEVEL_METRICS,
    )
}
#: The silver tables that the reports read.
SILVER_INPUTS = {
    name for report in REPORTS.values() for name in report.inputs
} - REPORTS.keys()
#: Each detail report grouped with its downstream summaries. Groups are independent of each other.
_REPORT_GROUPS = [
    [detail, *(report for report in REPORTS.values() if detail.name in report.inputs)]
    for detail in REPORTS.values()
    if SILVER_INPUTS.issuperset(detail.inputs)
]


class CalendarKeyError(ValueError):
    """Raised when the calendar contains a null or duplicate date."""


def validate_calendar(calendar_df: DataFrame) -> None:
    """Raise ``CalendarKeyError`` if any calendar date is null or duplicated."""
    invalid_key = find_invalid_keys(calendar_df, "date").first()
    if invalid_key:
        raise CalendarKeyError(
            f"the calendar has {invalid_key.row_count} row(s) dated {invalid_key.key_value or 'null'}"
        )


def publish_reports(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Create or replace the nine sorted report views. The calendar must already be validated."""
    relations = {
        **{name: f"{warehouse.namespace('silver')}.{name}" for name in SILVER_INPUTS},
        **{
            name: _build_unsorted_query(warehouse, report)
            for name, report in REPORTS.items()
        },
    }

    def publish_group(group: list[Report]) -> None:
        for report in group:
            view = f"{warehouse.namespace('gold')}.{report.name}"
            query = report.view_sql(relations, run_time)
            catalog.register_view(warehouse.spark, view, report.comment, query)

    parallel_map(warehouse.spark, publish_group, _REPORT_GROUPS)


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published report in its defined sort order."""
    return warehouse.read("gold", name)


def get_first_row_dates(warehouse: Warehouse) -> DataFrame:
    """Return the date in the first row read from each non-empty sorted report."""
    first_row_dfs = (
        read_report(warehouse, name).limit(1).select(lit(name), report.order[0])
        for name, report in REPORTS.items()
        if report.order
    )
    return reduce(DataFrame.union, first_row_dfs).toDF("report", "first_date")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and the sum of the amount column for each published report."""
    return snapshot_queries(warehouse.spark, build_control_queries(warehouse))


def build_control_queries(warehouse: Warehouse) -> list[str]:
    """Build the SQL for ``compute_control_totals``, one query per report group to share scans."""

    def build_totals_query(report: Report) -> str:
        return f"""
            SELECT '{report.name}' AS report, count(*) AS row_count,
                   coalesce(sum({report.amount}), 0) AS amount
            FROM {_build_unsorted_query(warehouse, report)}"""

    return [
        " UNION ALL ".join(map(build_totals_query, group)) for group in _REPORT_GROUPS
    ]


def _build_unsorted_query(warehouse: Warehouse, report: Report) -> str:
    """Build SQL that reads a published view without the cost of its sort.

    Spark keeps a sort below a sum of doubles but eliminates one below a join. Joining the small
    calendar leaves the result unchanged, since every row matches exactly one of its dates.
    """
    view = f"{warehouse.namespace('gold')}.{report.name}"
    if not report.order:
        return view
    dates_query = (
        f"SELECT DISTINCT date AS day FROM {warehouse.namespace('silver')}.dim_date"
    )
    return f"(SELECT shown.* FROM {view} AS shown JOIN ({dates_query}) ON day = {report.order[0]})"
