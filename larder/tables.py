"""Access bronze, silver and gold tables by name from a warehouse or an extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.concurrency import parallel_map
from larder.gold.publish import REPORTS
from larder.gold.report import Report
from larder.silver.build import build_silver_table
from larder.silver.facts import aggregate_sale_totals
from larder.sources.extract import EXTRACT_TIME, Extract
from larder.storage.filesystem import FileSystem
from larder.storage.table import Table


class Tables:
    """Reader for the tables in ``folder``, which is a warehouse root or an extract directory.

    Silver tables that are not stored there are derived from bronze as of ``run_time``, which
    defaults to the current time for a warehouse and to ``EXTRACT_TIME`` for an extract.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_time: datetime | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        is_warehouse = FileSystem(spark, self.folder).exists(f"{folder}/bronze")
        self.run_time = run_time or (datetime.now() if is_warehouse else EXTRACT_TIME)
        self.today = self.run_time.date()

    def bronze(self, source: str) -> DataFrame:
        """Return the typed, uncleaned rows of a source."""
        table = self._table("bronze", source)
        if table.version():
            return table.read()
        return Extract(self.spark, self.folder).bronze(source)

    def silver(self, name: str) -> DataFrame:
        """Return a cleaned dimension or fact table."""
        table = self._table("silver", name)
        return (
            table.read()
            if table.version()
            else build_silver_table(name, self.bronze, self.run_time)
        )

    def gold(self, report: Report, as_view: bool = False) -> DataFrame:
        """Compute a report and return its rows, unsorted.

        With ``as_view``, also register the report and its upstream reports as temporary views.
        """
        inputs = parallel_map(
            self.spark, lambda name: self._input(name, as_view), report.inputs
        )
        report_df = report.over(self.run_time, **dict(zip(report.inputs, inputs)))
        if as_view:
            report_df.createOrReplaceTempView(report.name)
        return report_df

    def sales(self) -> tuple[DataFrame, DataFrame]:
        """Return the bronze sale headers and lines."""
        return self.bronze("transactions"), self.bronze("transaction_lines")

    def purchases(self) -> tuple[DataFrame, DataFrame]:
        """Return the bronze purchase orders and lines."""
        return self.bronze("purchase_orders"), self.bronze("purchase_order_lines")

    def _input(self, name: str, as_view: bool) -> DataFrame:
        if name in REPORTS:
            return self.gold(REPORTS[name], as_view)
        if (
            name == "fact_sales_transactions"
            and not self._table("silver", name).version()
        ):
            # Reports only sum this fact table, so there is no need to build it at line-item grain.
            return aggregate_sale_totals(*self.sales())
        return self.silver(name)

    def _table(self, layer: str, name: str) -> Table:
        return Table(self.spark, name, f"{self.folder}/{layer}/{name}")
