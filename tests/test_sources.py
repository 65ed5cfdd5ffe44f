"""Tests for CSV parsing and landing deliveries, using synthetic valid and malformed records."""

import random
from datetime import datetime
from itertools import batched

import pytest

from larder.settings import LARGE_FILE_BYTES
from larder.sources import csv, delivery, landing
from larder.sources.extract import Extract
from larder.sources.records import read_records
from larder.sources.schemas import TRANSACTION_LINES
from larder.streaming.feed import Feed
from tests.support import assert_same_rows, collect_rows, write_extract

HEADER = '"any\nnames",will,do'
NOON = datetime(2024, 3, 5, 12)
ACCEPTED_RECORDS = {
    'T1,P,2.5,1,2,"{""a"": 1}",a\\b,2024-03-05 12:00:00': (
        ("T1", "P", 3, 1.0, 2.0, '{"a": 1}', "a\\b", NOON)
    ),
    'T2,"",null,"null",,,"a,""b""\nc\\",': ("T2", *[None] * 5, 'a,"b"\nc\\', None),
    "#3, NULL ,,,,,NULL,": ("#3", " NULL ", *[None] * 4, "NULL", None),
    'T4,,,,,,12" roll,': ("T4", *[None] * 5, '12" roll', None),
    f'T5,,,,,,"{"long, " * 20_000}",': ("T5", *[None] * 5, "long, " * 20_000, None),
    'T10,12" roll,,,,,"a\nb",': ("T10", '12" roll', *[None] * 4, "a\nb", None),
    'T11,,1e0002,,,,"a\r\nb\rc",': ("T11", None, 100, *[None] * 3, "a\r\nb\rc", None),
    "T12,,,,,,a\uffffb\x00,": ("T12", *[None] * 5, "a\uffffb\x00", None),
    ",,,,,,,": (None,) * 8,
}
REJECTED_RECORDS = {
    'BAD,P,1,1,1,,"oops,': ("field_count", None),
    'BAD,P,1,1,1,,,"oops': ("field_count", None),
    "T6,P,1,1,1,,": ("field_count", None),
    "T7,P,1,1,1,,,,": ("field_count", None),
    "T8,P,NULL,$1,1,,,": ("bad_value", "quantity"),
    "T9,P,1,1,1,{bad,,2024-02-30 12:00:00": ("bad_value", "customization"),
}


def _make_extract(spark, base_dir, files):
    return Extract(spark, write_extract(base_dir / "extract", files))


def _read(spark, landing_dir):
    (file,) = landing.list_files(spark, str(landing_dir)).collect()
    return landing.read_volumes(spark, file.volumes, TRANSACTION_LINES)


@pytest.mark.parametrize(
    ("line_end", "per_volume"), [("\n", 100), ("\r\n", 100), ("\n", 7)]
)
@pytest.mark.parametrize("large_file_bytes", ["1", "1000000"])
def test_batch_and_streaming_reads_match_for_any_file_size(
    spark, tmp_path, configure, large_file_bytes, line_end, per_volume
):
    configure({LARGE_FILE_BYTES.key: large_file_bytes})
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, records in enumerate(
        batched([HEADER, *REJECTED_RECORDS, "", *ACCEPTED_RECORDS], per_volume)
    ):
        name = f"transaction_lines.csv{f'~{i}' if i else ''}"
        (landing_dir / name).write_bytes(line_end.join([*records, ""]).encode())
    parsed_df = _read(spark, landing_dir)
    valid_df = csv.select_valid_rows(parsed_df, TRANSACTION_LINES)
    assert_same_rows(collect_rows(valid_df), ACCEPTED_RECORDS.values())
    assert valid_df.count() == len(ACCEPTED_RECORDS)
    assert_same_rows(
        collect_rows(
            parsed_df.dropna(subset="reason"), "record_text", "reason", "column_name"
        ),
        [(text, *error) for text, error in REJECTED_RECORDS.items()],
    )
    feed = Feed(spark, str(tmp_path / "feed"), [TRANSACTION_LINES])
    feed.start(str(landing_dir))
    streamed_df = spark.read.parquet(f"{feed.root}/transaction_lines/batch-*")
    assert_same_rows(collect_rows(streamed_df), ACCEPTED_RECORDS.values())


def test_delivery_parsing_matches_file_parsing(spark, tmp_path):
    files = {
        ("day 1", "transaction_lines.csv"): [
            HEADER,
            *REJECTED_RECORDS,
            *ACCEPTED_RECORDS,
        ]
    }
    extract = _make_extract(spark, tmp_path, files)
    assert_same_rows(
        collect_rows(extract.delivered("transaction_lines")), ACCEPTED_RECORDS.values()
    )
    rejected_df = delivery.get_rejected_records(extract.delivery())
    assert_same_rows(
        collect_rows(rejected_df, "record_no", "reason", "column_name"),
        [
            (record_no, *error)
            for record_no, error in enumerate(REJECTED_RECORDS.values(), 2)
        ],
    )


def test_records_stay_intact_across_input_splits(
    spark, tmp_path, configure, as_if_large
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    rng = random.Random(1)
    fields = [
        "a",
        "",
        '"b,c"',
        '"d""e"',
        '"f\ng"',
        '"\n\n"',
        '"h\n""i"",\nj,k\n"',
        '",\n,"',
    ]
    expected = []
    for name in ("one.csv", "two.csv"):
        records = [f"{n},{','.join(rng.choices(fields, k=3))}" for n in range(200)]
        records[50:50] = ['a stray " quote', 'a lone 12" roll,x']
        (tmp_path / name).write_text("\n".join([HEADER, *records]))
        expected += [(name, record) for record in records]
    actual = collect_rows(read_records(spark, [str(tmp_path)], header=True, large=True))
    assert_same_rows(
        [(path.rpartition("/")[2], text) for path, text in actual], expected
    )


def test_small_and_large_file_readers_match_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '"', ",", ",", "\n", "\n", "\r", "a", '""']
    for i in range(5):
        fuzzed_text = "\ufeff" * (i % 2) + "".join(rng.choices(tokens, k=5000))
        (tmp_path / f"{i}.csv").write_bytes(fuzzed_text.encode())
    small_df, large_df = (
        read_records(spark, [str(tmp_path)], False, is_large)
        for is_large in (False, True)
    )
    assert_same_rows(collect_rows(small_df), collect_rows(large_df))


def test_long_file_is_split_into_volumes_without_data_loss(spark, tmp_path):
    records = [HEADER, *(f'T{i},,,,,,"é\n{i}",' for i in range(10))]
    extract = _make_extract(
        spark, tmp_path, {("day", "transaction_lines.csv"): records}
    )
    landing_dir = tmp_path / "landing"
    for _ in range(2):
        delivery.unpack_delivery(
            extract.delivery(), str(landing_dir), records_per_volume=4
        )
    content = "".join(f"{record}\n" for record in records).encode()
    volumes = sorted(landing_dir.glob("*/landed=day~transaction_lines.csv~*/part-*"))
    assert len(volumes) == 3
    assert b"".join(volume.read_bytes() for volume in volumes) == content
    (file,) = landing.list_files(spark, str(landing_dir)).collect()
    assert file[:3] == ("day", "transaction_lines.csv", len(content))
    loaded_df = _read(spark, landing_dir)
    assert_same_rows(
        collect_rows(loaded_df, "transaction_id"), [(f"T{i}",) for i in range(10)]
    )


def test_list_files_skips_file_missing_first_volume(spark, tmp_path):
    (tmp_path / "stores.csv~1").write_text("later records\n")
    assert landing.list_files(spark, str(tmp_path)).isEmpty()


def test_landing_prevents_path_traversal(spark, tmp_path):
    names = [
        ("..", ".."),
        ("../up", "a/b.csv"),
        ("_hidden", ".x"),
        ("a b+%41", "{x}*.csv~1"),
    ]
    extract = _make_extract(spark, tmp_path, dict.fromkeys(names, ["header"]))
    landing_dir = extract.land(landing=str(tmp_path / "inner" / "landing [1]"))
    assert [path.name for path in (tmp_path / "inner").iterdir()] == ["landing [1]"]
    assert_same_rows(
        collect_rows(landing.list_files(spark, landing_dir), "folder", "file_name"),
        names,
    )
