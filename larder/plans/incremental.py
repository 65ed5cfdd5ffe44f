"""Incrementally maintain a stored aggregate report, allowing for late and out-of-order rows.

Each batch is pre-aggregated and stored in an entry log alongside the report. For the ids in the
batch, the previous contributions are retracted from the report and the updated ones are added.
Only affected partitions are rewritten. They are committed atomically with the batch id, so
retrying a batch after a failure is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.plans.entry_log import EntryLog
from larder.storage.filesystem import read_paths
from larder.storage.scratch import cached
from larder.storage.table import Table, collect_partition_values


class IncrementalReport(ABC):
    """A report that is stored in ``table`` and updated one batch at a time."""

    #: The join key that matches new rows to previously logged entries.
    entry_id: str
    #: The report's grouping keys and additive measure columns.
    keys: tuple[str, ...]
    sums: tuple[str, ...]

    def __init__(self, table: Table) -> None:
        self.spark = table.spark
        self.table = table
        self.log = EntryLog(table, self.entry_id)

    @abstractmethod
    def partition_by(self) -> Column:
        """Return the partition expression, derived from the report's keys."""

    @abstractmethod
    def condense(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate input rows into log entries with the same columns."""

    @abstractmethod
    def figures(self, entries: DataFrame) -> DataFrame:
        """Compute the entries' contributions to the report, as rows of ``keys`` and ``sums``."""

    @abstractmethod
    def finish(self, totals: DataFrame) -> DataFrame:
        """Build the report rows from the per-key totals."""

    def first_report(self, totals: DataFrame) -> DataFrame:
        """Build the initial report from the totals of the first batch."""
        return self.finish(totals)

    def read(self) -> DataFrame:
        """Read the current report."""
        return self.table.read()

    def add(self, batch_id: str, df: DataFrame) -> None:
        """Merge ``df`` into the report, unless ``batch_id`` has already been committed."""
        commit_log = self.table.log()
        if batch_id in commit_log:
            self.table.publish()
            return
        entries = self.condense(df)
        batch_dir = self.table.new_folder()
        entries.write.parquet(batch_dir)
        new_entries = read_paths(self.spark, [batch_dir], entries.schema)
        if not commit_log:
            report = self.first_report(self._total(self.figures(new_entries)))
            self.table.replace(report, self.partition_by(), {batch_id: batch_dir})
            return
        candidates = self.log.candidates(new_entries)
        with (
            cached(
                candidates.join(new_entries, self.entry_id, "left_semi")
            ) as prior_entries,
            cached(self._change(prior_entries, new_entries)) as delta,
        ):
            partition_expr = self.partition_by()
            partitions = collect_partition_values(delta, partition_expr)
            totals = self._total(
                self.table.read(partitions).select(delta.columns).union(delta)
            )
            new_log = {**commit_log, batch_id: batch_dir}
            self.table.replace_partitions(
                partitions, self.finish(totals), partition_expr, new_log
            )

    def _change(self, prior_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
        """Return the non-zero per-key deltas from adding ``new_entries`` to ``prior_entries``."""
        before = self.figures(self.condense(prior_entries))
        after = self.figures(self.condense(prior_entries.unionByName(new_entries)))
        retractions = before.withColumns({name: -col(name) for name in self.sums})
        has_changed = reduce(or_, (col(name) != 0 for name in self.sums))
        return self._total(after.unionByName(retractions)).where(has_changed)

    def _total(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.sums)
        )
