"""Reports defined once in SQL and usable as either a persistent view or a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from larder.functions.dates import timestamp_ntz_literal
from larder.session import get_shuffle_partitions


@dataclass(frozen=True)
class Report:
    """A named query whose ``{placeholders}`` are tables, other reports, ``run_time`` or ``tasks``.

    The query itself is unsorted, so downstream reports avoid the cost of a sort. ``tasks`` is the
    leading partition count of a repartition hint. A persistent view leaves it empty, so the
    partition count comes from the reader's session rather than the publisher's.
    """

    name: str
    comment: str
    query: str
    #: The monetary column summed for the report's control total.
    amount: str
    #: The sort columns. The first must be a date from the calendar.
    order: tuple[str, ...] = ()
    descending: bool = False

    @property
    def inputs(self) -> list[str]:
        """The silver tables and reports that the query reads."""
        fields = {field for _, field, _, _ in Formatter().parse(self.query)}
        return sorted(fields - {None, "run_time", "tasks"})

    def view_sql(self, relations: Mapping[str, str], run_time: datetime | None) -> str:
        """Build the sorted query over ``relations``. Without ``run_time``, it uses query time."""
        direction = "DESC NULLS FIRST" if self.descending else "ASC NULLS LAST"
        order_by = ", ".join(f"{column} {direction}" for column in self.order)
        query = self._filled_in(relations, run_time, tasks="")
        return f"{query}\nORDER BY {order_by}" if order_by else query

    def over(self, run_time: datetime | None = None, **inputs: DataFrame) -> DataFrame:
        """Return the unsorted report, given one DataFrame for each of its ``inputs``."""
        spark = next(iter(inputs.values())).sparkSession
        placeholders = {name: f"{{{name}}}" for name in inputs}
        query = self._filled_in(
            placeholders, run_time, tasks=f"{get_shuffle_partitions(spark)},"
        )
        return spark.sql(query, **inputs)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the report's sort columns, if any."""
        direction = desc_nulls_first if self.descending else asc_nulls_last
        return df.orderBy(*map(direction, self.order)) if self.order else df

    def _filled_in(
        self, relations: Mapping[str, str], run_time: datetime | None, tasks: str
    ) -> str:
        run_time_sql = (
            timestamp_ntz_literal(run_time) if run_time else "localtimestamp()"
        )
        return self.query.format(**relations, run_time=run_time_sql, tasks=tasks)
