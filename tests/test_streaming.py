"""Tests that streams converge to the batch result regardless of arrival order or failure point."""

import os
import random
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.settings import FILES_PER_BATCH
from larder.sources.extract import Extract
from larder.sources.schemas import INVENTORY_LEDGER
from larder.storage.table import Table
from larder.storage.warehouse import Warehouse
from larder.streaming import queries
from larder.streaming.corrections import HourlyTakings
from larder.streaming.ledger import LIVE_MOVEMENTS_TABLE, ingest_ledger
from larder.streaming.live import create_landing_feed
from larder.streaming.run import await_all, start_report_stream
from tests.support import (
    assert_matches_spec,
    csv_record,
    collect_rows,
    crash_on_call,
    write_extract,
)


class ArrivalSimulator:
    """Copy an extract, delivering the rows of selected tables out of order, one file at a time."""

    def __init__(self, extract, folder, sources, parts):
        self.folder = str(folder)
        self.waiting = [{} for _ in range(parts)]
        rng = random.Random(1)
        for file in sorted(Path(extract).iterdir()):
            table = pq.read_table(file)
            (folder / file.name).mkdir(parents=True)
            if file.stem.removeprefix("raw_") not in sources:
                pq.write_table(table, folder / file.name / "all.parquet")
                continue
            shuffled_indices = rng.sample(range(len(table)), len(table))
            for i, files in enumerate(self.waiting):
                files[folder / file.name / f"{i}.parquet"] = table.take(
                    shuffled_indices[i::parts]
                )

    def deliver_next(self):
        for path, table in self.waiting.pop().items():
            pq.write_table(table, path)


@pytest.mark.parametrize(
    ("job", "sources"),
    [
        (queries.stream_branch_revenue, ["transactions", "transaction_lines"]),
        (queries.stream_hourly_takings, ["transactions"]),
        (queries.stream_waste_cost, ["inventory_ledger"]),
        (queries.stream_stock_levels, ["inventory_batches"]),
    ],
)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, extracts, tmp_path, target, job, sources
):
    simulator = ArrivalSimulator(
        extracts["awkward"], tmp_path / "feed", sources, parts=3
    )
    simulator.deliver_next()
    job(spark, simulator.folder, target)
    for method_name in ("_commit", "_is_published"):
        simulator.deliver_next()
        with pytest.raises(StreamingQueryException, match="stopped at"), crash_on_call(
            Table, method_name
        ):
            job(spark, simulator.folder, target)
    assert_matches_spec(
        job(spark, simulator.folder, target), job.__name__, simulator.folder
    )


def test_log_compaction_preserves_results(
    spark, extracts, tmp_path, warehouse, configure
):
    configure({FILES_PER_BATCH.key: "1"})
    simulator = ArrivalSimulator(
        extracts["awkward"], tmp_path, ["transactions"], parts=4
    )
    while simulator.waiting:
        simulator.deliver_next()
    report = HourlyTakings(warehouse.table("gold", "takings"))
    headers_df = Extract(spark, simulator.folder).stream("transactions")
    start_report_stream(report, headers_df, batches_per_merge=2).awaitTermination()
    assert len(report.table.log()) == 3
    assert_matches_spec(report.read(), "stream_hourly_takings", simulator.folder)


def _make_ledger_file(*ids):
    movements = (
        {"ledger_id": ledger_id, "transaction_date": "2024-03-01"} for ledger_id in ids
    )
    return [
        "header",
        *(csv_record("inventory_ledger", movement) for movement in movements),
    ]


def test_ledger_files_are_ingested_exactly_once_across_runs(spark, tmp_path, target):
    files = {
        ("monday", "inventory_ledger_part1.csv"): _make_ledger_file("a", "a", None)
    }
    queries.stream_ledger_ingest(
        spark, write_extract(tmp_path / "first", files), target
    ).collect()
    files["tuesday", "inventory_ledger_part2.csv"] = _make_ledger_file("a", "b")
    stored_df = queries.stream_ledger_ingest(
        spark, write_extract(tmp_path / "second", files), target
    )
    assert sorted(collect_rows(stored_df, "ledger_id")) == [
        ("a",),
        ("a",),
        ("a",),
        ("b",),
    ]


def test_ledger_batch_replay_is_idempotent(spark, tmp_path, target):
    extract = write_extract(
        tmp_path, {("monday", "inventory_ledger_part1.csv"): _make_ledger_file("a")}
    )
    (file,) = queries.stream_ledger_ingest(spark, extract, target).inputFiles()
    # Simulate a crash that leaves an orphan file from a failed task and an uncommitted batch.
    output_path = Path(urlparse(file).path)
    shutil.copy(output_path, output_path.with_name("part-stray.parquet"))
    for stream_dir in (output_path.parents[1], Path(target, "feed")):
        (stream_dir / "_progress" / "commits" / "0").unlink()
        (stream_dir / "_progress" / "commits" / ".0.crc").unlink()
    assert queries.stream_ledger_ingest(spark, extract, target).count() == 1
    assert Warehouse(spark, target).read("silver", LIVE_MOVEMENTS_TABLE).count() == 1


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path, warehouse):
    def land_file(part, mtime):
        staging_path = tmp_path / "_draft"
        staging_path.write_text("\n".join(_make_ledger_file(part)))
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(tmp_path / f"inventory_ledger_{part}.csv")

    feed = create_landing_feed(warehouse)
    trigger_interval = "100 milliseconds"
    streams = [
        feed.start(str(tmp_path), trigger_interval),
        ingest_ledger(warehouse, feed.stream(INVENTORY_LEDGER), trigger_interval),
    ]
    try:
        for part, mtime in (("part1", 1_700_000_000), ("part2", 1_000_000_000)):
            land_file(part, mtime)
            for stream in streams:
                stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    stored_df = warehouse.read("silver", LIVE_MOVEMENTS_TABLE)
    assert sorted(collect_rows(stored_df, "ledger_id")) == [("part1",), ("part2",)]


def test_await_all_stops_all_streams_when_one_fails(spark):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    failing_df = rate_df.where("raise_error('no way') IS NULL")
    streams = [df.writeStream.format("noop").start() for df in (rate_df, failing_df)]
    with pytest.raises(StreamingQueryException, match="no way"):
        await_all(streams)
    assert not any(stream.isActive for stream in streams)
