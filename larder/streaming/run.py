"""Run streaming queries with checkpoints stored in the warehouse alongside their output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.plans.incremental import IncrementalReport

#: Maximum number of micro-batches before their small log files are compacted.
BATCHES_PER_COMPACTION = 16


def create_checkpointed_writer(
    stream_df: DataFrame, output_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint under ``output_dir``.

    The query runs every ``trigger_interval``, such as ``"1 minute"``. Without an interval, it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.queryName(output_dir).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_dir}/_progress")


def start_report_stream(
    report: IncrementalReport,
    stream_df: DataFrame,
    trigger_interval: str | None = None,
    batches_per_merge: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream_df`` to an incremental report."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # On restart, Spark replays the last batch with the same ID.
        label = f"batch-{batch_id}"
        report.add(label, batch_df)
        report.log.merge(keep=label, at=batches_per_merge)

    return (
        create_checkpointed_writer(stream_df, report.table.root, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
