"""Daily branch revenue from sale headers and lines that arrive separately and late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from larder.functions.dates import week_start
from larder.functions.measures import zero_if_null, sum_or_zero
from larder.gold.revenue import BRANCH_REVENUE_PROFIT
from larder.plans.incremental import IncrementalReport
from larder.sources.delivery import FILE_KEY_COLUMNS, get_accepted_records
from larder.sources.schemas import TRANSACTION_LINES, TRANSACTIONS
from larder.storage.filesystem import read_paths, unique_name
from larder.storage.table import Table

_HISTORY_BATCH = "history"


def union_headers_and_lines(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Union headers and lines, batch or streaming. Only header rows have a store and a date."""
    headers = transactions.selectExpr(
        "transaction_id", "store_id", "to_date(transaction_datetime) AS date"
    ).dropna()
    amounts = lines.dropna(subset="transaction_id").select(
        "transaction_id", "line_total"
    )
    return headers.unionByName(amounts, allowMissingColumns=True).withColumn(
        "parts", lit(1)
    )


class BranchRevenue(IncrementalReport):
    """Revenue, profit and line count for each day and store with at least one sale line.

    Input batches come from ``union_headers_and_lines``. For each sale, the log stores one total for
    its lines and one header count per store and day, so duplicates scale the measures without
    causing join fan-out.
    """

    entry_id = "transaction_id"
    keys = ("date", "store_id")
    sums = ("line_count", "tot_rev")

    def __init__(
        self, table: Table, dim_date: DataFrame, dim_stores: DataFrame
    ) -> None:
        super().__init__(table)
        self.dim_date = dim_date
        self.dim_stores = dim_stores

    def partition_by(self) -> Column:
        return week_start("date")

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy("transaction_id", "store_id", "date").agg(
            sum_or_zero("line_total").alias("line_total"), F.sum("parts").alias("parts")
        )

    def figures(self, entries: DataFrame) -> DataFrame:
        headers = entries.where("store_id IS NOT NULL").selectExpr(
            "transaction_id", *self.keys, "parts AS copies"
        )
        lines = entries.where("store_id IS NULL").select(
            "transaction_id", "parts", "line_total"
        )
        return headers.join(lines, "transaction_id").selectExpr(
            *self.keys, "copies * parts AS line_count", "copies * line_total AS tot_rev"
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        profit = zero_if_null(col("tot_rev") * col("fixed_profit_rate"))
        return (
            totals.join(self.dim_date, "date", "left_semi")
            .join(self.dim_stores, "store_id")
            .select(*self.keys, *self.sums, profit.alias("tot_prf"))
        )


class BranchRevenueRefresh(BranchRevenue):
    """The full branch report, with a row for every day and store, refreshed by deliveries.

    The first batch is the initial historical load. ``added_lines`` counts only sale lines from
    later deliveries, so it shows which figures have been restated.
    """

    def start_from(self, transactions: DataFrame, lines: DataFrame) -> None:
        """Initialize the report from historical sales, unless it is already initialized."""
        self.add(_HISTORY_BATCH, union_headers_and_lines(transactions, lines))

    def take_in(self, delivery: DataFrame) -> None:
        """Ingest the sales in a delivery, skipping files that have already been processed.

        The file manifest is stored under the batch id, so it takes effect only when the batch
        commits.
        """
        sources = (TRANSACTIONS, TRANSACTION_LINES)
        batch_id = unique_name()
        file_names = [name for source in sources for name in source.file_names]
        delivered_files = (
            delivery.where(col("file_name").isin(file_names))
            .select(*FILE_KEY_COLUMNS)
            .distinct()
        )
        processed_files = self._files_of(*self.table.log().keys() - {_HISTORY_BATCH})
        delivered_files.join(
            processed_files, FILE_KEY_COLUMNS, "left_anti"
        ).write.parquet(self._file_list(batch_id))
        new_files = self._files_of(batch_id)
        if not new_files.isEmpty():
            records = delivery.join(new_files, FILE_KEY_COLUMNS, "left_semi")
            self.add(
                batch_id,
                union_headers_and_lines(
                    *(get_accepted_records(records, source) for source in sources)
                ),
            )

    def first_report(self, totals: DataFrame) -> DataFrame:
        report = BRANCH_REVENUE_PROFIT.over(
            dim_date=self.dim_date,
            dim_stores=self.dim_stores,
            fact_sales_transactions=totals.selectExpr(
                "store_id", "date AS transaction_datetime", "tot_rev AS line_total"
            ),
        )
        return report.selectExpr(*self.keys, "0L AS line_count", "tot_rev", "tot_prf")

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.keys, "tot_rev", "tot_prf", "line_count AS added_lines"
        )

    def _file_list(self, batch_id: str) -> str:
        return f"{self.table.root}/taken/{batch_id}"

    def _files_of(self, *batch_ids: str) -> DataFrame:
        manifest_paths = map(self._file_list, batch_ids)
        return read_paths(self.spark, manifest_paths, "folder string, file_name string")
