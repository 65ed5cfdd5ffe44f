"""Build a warehouse from landed CSV files, and run reports and analyses on it."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.bronze.load import build_load_report, read_rejected_rows
from larder.jobs import PACKAGES, discover_all_jobs, discover_jobs
from larder.plans.rebuild import (
    summarize_warehouse,
    open_warehouse,
    rebuild_warehouse,
    update_warehouse,
)
from larder.session import build_session
from larder.storage.warehouse import Warehouse
from larder.streaming.live import start_live_streams
from larder.streaming.run import await_all


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result or write it to Parquet."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    if options.command == "run":
        job_params = inspect.signature(discover_all_jobs()[options.job]).parameters
        for name in _get_job_options(options).keys() - job_params:
            parser.error(f"{options.job} has no use for --{name.replace('_', '-')}")
    result_df = options.action(build_session(options.master), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _rebuild(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a full refresh of all three layers from the landed files."""
    run_time = options.run_time or datetime.now()
    return summarize_warehouse(
        rebuild_warehouse(spark, options.landing, options.target, run_time)
    )


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load newly landed files, then rebuild silver and gold."""
    warehouse = Warehouse(spark, options.target)
    update_warehouse(warehouse, options.landing, options.run_time or datetime.now())
    return build_load_report(warehouse)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream the landed files into an existing warehouse's live tables."""
    await_all(
        start_live_streams(
            Warehouse(spark, options.target), options.landing, options.every
        )
    )


def _show_rejects(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the records rejected during loading."""
    return read_rejected_rows(Warehouse(spark, options.target))


def _list_superseded(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the files and folders no longer referenced by any table."""
    tables = Warehouse(spark, options.target).stored_tables()
    paths = [
        (table.name, path) for table in tables for path in table.superseded_paths()
    ]
    return spark.createDataFrame(paths, "table_name string, path string")


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query an existing warehouse's tables, views and functions."""
    open_warehouse(spark, options.target)
    return spark.sql(options.query)


def _run_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one job on a warehouse or an extract."""
    return discover_all_jobs()[options.job](
        spark, options.folder, **_get_job_options(options)
    )


def _get_job_options(options: Namespace) -> dict[str, object]:
    job_options = {"target": options.target, "run_time": options.run_time}
    return {name: value for name, value in job_options.items() if value is not None}


def _list_jobs() -> None:
    for package in PACKAGES:
        print(package)
        for name, job in discover_jobs(package).items():
            print(f"  {name:32} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "landing": {"help": "the folder in which the CSV files land"},
        "target": {"help": "the warehouse's folder"},
        "query": {"help": "a Spark SQL query"},
        "job": {
            "help": "a name that the command list shows",
            "choices": discover_all_jobs(),
        },
        "folder": {"help": "a warehouse or an extract"},
        "--target": {
            "help": "the warehouse that a storing job writes to; by default a trial one"
        },
        "--run-time": {
            "help": "such as 2024-04-05T06:00",
            "type": datetime.fromisoformat,
        },
        "--every": {
            "help": "keep looking for files at this interval, such as '1 minute'"
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "help": "otherwise print this many rows",
            "type": int,
            "default": 50,
        },
        "--master": {"help": "the Spark master, if spark-submit does not give one"},
    }
    output_flags = ["--output", "--show"]
    parser = ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the jobs that run accepts.")
    for name, handler, arg_names in (
        ("rebuild", _rebuild, ["landing", "target", "--run-time", *output_flags]),
        ("update", _update, ["landing", "target", "--run-time", *output_flags]),
        ("follow", _stream, ["landing", "target", "--every"]),
        ("rejects", _show_rejects, ["target", *output_flags]),
        ("superseded", _list_superseded, ["target", *output_flags]),
        ("sql", _run_sql, ["target", "query", *output_flags]),
        ("run", _run_job, ["job", "folder", "--target", "--run-time", *output_flags]),
    ):
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        for arg in [*arg_names, "--master"]:
            subparser.add_argument(
                arg, metavar=arg.lstrip("-").upper(), **arg_specs[arg]
            )
    return parser
