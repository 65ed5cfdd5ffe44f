"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from larder.sources.extract import DELIVERY_ONLY_SOURCES
from larder.sources.schemas import SOURCES
from larder.specification import build_spec_query

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
DELIVERY_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "record_text": pa.string(),
    }
)


def records(columns, *rows):
    """Convert tuples to dicts keyed by the whitespace-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(source, rows):
    """Build an Arrow table from dicts using the source's schema. Omitted columns are null."""
    fields = SOURCES[source].fields
    assert all(row.keys() <= fields.keys() for row in rows)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype.spark_type] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def csv_record(source, row):
    """Format a dict as a CSV record for a source. Values must not require quoting."""
    values = (row.get(column) for column in SOURCES[source].columns)
    return ",".join("" if value is None else str(value) for value in values)


def make_bronze_df(spark, source, rows):
    """Build a bronze DataFrame from rows given as dicts."""
    return spark.createDataFrame(make_arrow_table(source, rows), SOURCES[source].ddl)


def write_extract(folder, files=None, **tables):
    """Write an extract from rows per source and landing records per ``(folder, file name)``."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES.keys() - DELIVERY_ONLY_SOURCES:
        table = make_arrow_table(source, tables.pop(source, []))
        pq.write_table(table, folder / f"raw_{source}.parquet")
    assert not tables
    landing_records = [
        {
            "folder": landing_dir,
            "file_name": name,
            "record_no": record_no,
            "record_text": text,
        }
        for (landing_dir, name), texts in (files or {}).items()
        for record_no, text in enumerate(texts, 1)
    ]
    records_with_ids = [
        {"record_id": i, **record} for i, record in enumerate(reversed(landing_records))
    ]
    pq.write_table(
        pa.Table.from_pylist(records_with_ids, DELIVERY_SCHEMA),
        folder / "landing_records.parquet",
    )
    return str(folder)


def connect_duckdb(folder):
    """Open a DuckDB connection with each table of an extract registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def run_spec_query(name, folder):
    """Run the spec query ``name`` on an extract in DuckDB and return its rows."""
    return connect_duckdb(folder).sql(build_spec_query(name)).fetchall()


def collect_rows(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as a list of tuples."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row):
    non_floats = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_floats, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(df, name, folder):
    """Assert that ``df`` matches the schema and rows of the spec query ``name`` on an extract."""
    expected = connect_duckdb(folder).sql(build_spec_query(name))
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), (df.dtypes, expected)
    assert_same_rows(collect_rows(df), expected.fetchall())


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written within the context, from any thread."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def assert_scalable(*plans):
    """Assert that no plan or DataFrame uses a cross join, nested loop join or row-wise Python UDF."""
    for plan in plans:
        plan = plan if isinstance(plan, str) else get_physical_plan(plan)
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan, plan


class Stop(Exception):
    """Raised by tests to simulate a crash."""


def crash_on_call(target, method, call=1):
    """Return a patch that makes the nth call (1-based) raise ``Stop`` instead of running."""
    original = getattr(target, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(f"stopped at {method}")
        return original(*args, **kwargs)

    return patch.object(target, method, wrapper)
