"""Test exactly-once ingestion of landing files into bronze tables, using synthetic records."""

import pytest

from larder.bronze import load
from larder.settings import FILES_PER_LOAD, LARGE_FILE_BYTES
from larder.sources.schemas import SOURCES
from larder.storage.table import Table
from tests.support import Stop, assert_same_rows, collect_rows, crash_on_call

SOURCE = "transaction_lines"


def _write_landing_file(landing_dir, folder, *transaction_ids):
    (landing_dir / folder).mkdir(parents=True)
    records = [
        "header",
        *(f"{txn_id},P,1,1,1,,," for txn_id in transaction_ids),
        "too,short",
    ]
    (landing_dir / folder / f"{SOURCE}.csv").write_text("\n".join(records))


def _load(warehouse, landing_dir, **options):
    return load.load_files(warehouse, str(landing_dir), [SOURCE], **options)


def _read_transaction_ids(warehouse):
    return "".join(
        sorted(row.transaction_id for row in warehouse.read("bronze", SOURCE).collect())
    )


def test_reset_creates_empty_tables_with_declared_schemas(warehouse):
    load.reset_tables(warehouse)
    for name, source in SOURCES.items():
        expected_dtypes = [
            (column, dtype.spark_type) for column, dtype in source.fields.items()
        ]
        assert warehouse.read("bronze", name).dtypes == expected_dtypes
    assert load.build_load_report(warehouse).isEmpty()


def test_loads_only_new_files_and_preserves_duplicate_records(warehouse, tmp_path):
    _write_landing_file(tmp_path, "monday", "a", "a")
    _write_landing_file(tmp_path, "tuesday", "a", "b")
    assert _load(warehouse, tmp_path, max_files=1) == 1
    assert _load(warehouse, tmp_path) == 1
    assert _load(warehouse, tmp_path) == 0
    _write_landing_file(tmp_path, "late/wednesday", "c")
    assert _load(warehouse, tmp_path) == 1
    assert _read_transaction_ids(warehouse) == "aaabc"


@pytest.mark.parametrize("step", ["add_partition", "_is_published"])
def test_loads_exactly_once_despite_crash_before_or_after_commit(
    warehouse, tmp_path, configure, step
):
    configure({FILES_PER_LOAD.key: "1"})
    for txn_id in "abc":
        _write_landing_file(tmp_path, txn_id, txn_id, txn_id)
    with pytest.raises(Stop), crash_on_call(Table, step, call=2):
        _load(warehouse, tmp_path)
    assert _read_transaction_ids(warehouse) in ("aa", "bb", "cc")
    _load(warehouse, tmp_path)
    assert _read_transaction_ids(warehouse) == "aabbcc"


@pytest.mark.parametrize("large_file_bytes", ["1", "1000000"])
def test_records_row_counts_and_rejected_rows_per_file(
    warehouse, tmp_path, configure, large_file_bytes
):
    configure({LARGE_FILE_BYTES.key: large_file_bytes})
    _write_landing_file(tmp_path, "day 1", "a", "b")
    (tmp_path / f"{SOURCE}.csv").write_text("only a header\n")
    (tmp_path / "notes.txt").write_text("not a source\n")
    _load(warehouse, tmp_path)
    file_info = (f"{SOURCE}.csv", SOURCE)
    assert_same_rows(
        collect_rows(load.build_load_report(warehouse)),
        [("day 1", *file_info, 3, 2, 1), ("", *file_info, 0, 0, 0)],
    )
    assert collect_rows(load.read_rejected_rows(warehouse)) == [
        ("day 1", *file_info, "field_count", None, "too,short")
    ]


def test_reset_clears_data_and_load_history(warehouse, tmp_path):
    _write_landing_file(tmp_path, "monday", "a")
    _load(warehouse, tmp_path)
    load.reset_tables(warehouse, [SOURCE])
    assert _read_transaction_ids(warehouse) == ""
    assert _load(warehouse, tmp_path) == 1
    assert _read_transaction_ids(warehouse) == "a"
