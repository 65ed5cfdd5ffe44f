"""Parse incoming CSV files into typed rows for downstream streaming queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.sources import csv
from larder.sources.landing import (
    create_file_stream_reader,
    read_volumes,
    stream_volumes,
)
from larder.sources.schemas import Source
from larder.storage.filesystem import FileSystem, escape_glob, unique_name
from larder.streaming.run import create_checkpointed_writer


@dataclass(frozen=True)
class Feed:
    """Valid source records, stored under ``root`` in one directory per source and micro-batch.

    Only the file listing is streamed. The files are parsed with the batch load's reader, so
    streaming and batch tables agree on every record and large files are split across tasks.
    """

    spark: SparkSession
    root: str
    sources: Sequence[Source]

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest files from ``landing_dir``. Without a trigger interval, block until done."""
        files_stream = stream_volumes(self.spark, landing_dir)
        query = (
            create_checkpointed_writer(files_stream, self.root, trigger_interval)
            .foreachBatch(self._take_in)
            .start()
        )
        if not trigger_interval:
            query.awaitTermination()
        return query

    def stream(self, source: Source) -> DataFrame:
        """Return a streaming DataFrame of a source's typed rows."""
        batch_glob = f"{escape_glob(self.root)}/{source.name}/batch-*"
        return (
            create_file_stream_reader(self.spark).schema(source.ddl).parquet(batch_glob)
        )

    def _take_in(self, files_df: DataFrame, batch_id: int) -> None:
        fs = FileSystem(self.spark, self.root)
        new_files = files_df.collect()
        for source in self.sources:
            volumes = [
                row.volume for row in new_files if row.file_name in source.file_names
            ]
            output_dir = f"{self.root}/{source.name}"
            # Skip batches already written: on restart, Spark replays the last one with the same ID.
            if volumes and not fs.exists(f"{output_dir}/batch-{batch_id}"):
                temp_dir = f"{output_dir}/_draft-{unique_name()}"
                csv.select_valid_rows(
                    read_volumes(self.spark, volumes, source), source
                ).write.parquet(temp_dir)
                fs.move(temp_dir, f"{output_dir}/batch-{batch_id}")
