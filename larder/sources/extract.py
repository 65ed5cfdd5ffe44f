"""Read an extract: a directory of bronze Parquet tables and a delivery that is not yet loaded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.sources import delivery
from larder.sources.landing import create_file_stream_reader
from larder.sources.schemas import SOURCES
from larder.storage.filesystem import escape_glob
from larder.storage.scratch import new_scratch_path

#: Default run timestamp for jobs that read an extract.
EXTRACT_TIME = datetime(2024, 4, 5)
#: Sources that an extract contains only as delivery records.
DELIVERY_ONLY_SOURCES = ("recipes", "recipe_ingredients", "waste_tracking")


@dataclass(frozen=True)
class Extract:
    """The tables ``raw_<source>.parquet`` and ``landing_records.parquet`` in ``folder``.

    Each may be one file or a folder of files.
    """

    spark: SparkSession
    folder: str

    def bronze(self, source: str) -> DataFrame:
        """Read the typed, uncleaned rows of a source."""
        if source in DELIVERY_ONLY_SOURCES:
            return self.delivered(source)
        return self.spark.read.schema(SOURCES[source].ddl).parquet(
            self._path(f"raw_{source}")
        )

    def stream(self, source: str) -> DataFrame:
        """Read a bronze table as a stream that also picks up files added later."""
        # A glob pattern lets the streaming source accept a single file as well as a directory.
        pattern = self._path(f"{{raw_{source}}}")
        return (
            create_file_stream_reader(self.spark)
            .schema(SOURCES[source].ddl)
            .parquet(pattern)
        )

    def delivery(self) -> DataFrame:
        """Read all delivery records as raw text."""
        return self.spark.read.schema(delivery.DELIVERY_DDL).parquet(
            self._path("landing_records")
        )

    def delivered(self, source: str) -> DataFrame:
        """Return a source's valid, typed rows from the delivery."""
        return delivery.get_accepted_records(self.delivery(), SOURCES[source])

    def land(
        self,
        source: str | None = None,
        landing: str | None = None,
        verbatim: bool = False,
    ) -> str:
        """Unpack the delivery, or one source's files, into a landing area and return its path.

        ``landing`` defaults to a new scratch directory.
        """
        records = self.delivery()
        if source:
            records = delivery.get_source_records(records, SOURCES[source])
        landing = landing or new_scratch_path(self.spark, "landing")
        delivery.unpack_delivery(records, landing, verbatim)
        return landing

    def _path(self, table: str) -> str:
        return f"{escape_glob(str(self.folder))}/{table}.parquet"
