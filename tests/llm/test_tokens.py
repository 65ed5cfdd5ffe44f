"""Test token counts and token files against the reference ``tokenizers`` library."""

import os
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.documents import read_table
from larder.llm.queries import token_counts, token_output
from larder.llm.token_counts import count_tokens
from larder.llm.token_files import (
    SequenceWriter,
    TokenFile,
    read_token_files,
    write_token_files,
)
from larder.llm.tokenizer import DEFAULT_TOKENIZER, Encoder
from larder.llm.working import store
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, results
from tests.support import Stop, assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    *" \n\t\r'.,!<|sta1é日🙂 \u0085 　 ́\x1c\x00à²",
    *["  ", "'s", "'ll", "<|endoftext|>", "word"],
]
TOKENIZER_EDGE_CASES = [
    (1, "It's  a\n\ntest<|endoftext|>  <|endoftext|> 12,5   x "),
    (2, "x" * 5000),
]


def _path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


def _load_reference_encoder(name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(
        _path(request.param).read_text(encoding="utf-8")
    ), _load_reference_encoder(request.param)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_splitting_text_preserves_token_ids(encoders, texts):
    encoder, reference_encode = encoders
    with patch("larder.llm.tokenizer._REMEMBERED", 100):
        ids, offsets = encoder.encode(pa.array(["before", *texts]).slice(1))
    assert [x.tolist() for x in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("n_common", [3, 100_000])
def test_token_counts_match_reference_tokenizer(spark, n_common):
    rows = [*EDGE_CASE_ROWS, *TOKENIZER_EDGE_CASES]
    reference_encode = _load_reference_encoder()
    counts_df = count_tokens(make_corpus(spark, rows, ["n_tokens"]), n_common=n_common)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(results(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)


def test_long_pre_token_shared_by_all_documents_is_not_shuffled(spark):
    rows = [(n, f"{'=' * 200} word{'-' * (55 + n)}") for n in range(20)]
    reference_encode = _load_reference_encoder()
    with patch("larder.llm.token_counts.store", wraps=store) as store_spy:
        counts_df = count_tokens(make_corpus(spark, rows), n_common=2)
    expected = [(doc_id, len(reference_encode(text))) for doc_id, text in rows]
    assert_same_rows(collect_rows(counts_df, "doc_id", "n_tokens"), expected)
    shuffled_df = store_spy.call_args.args[0].dropna(subset="pre_token")
    assert (
        shuffled_df.count()
        == shuffled_df.select("pre_token").distinct().count()
        == len(rows)
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, configure, end_id):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*EDGE_CASE_ROWS, *TOKENIZER_EDGE_CASES]
    reference_encode = _load_reference_encoder()
    folder = tmp_path / "odd name %"
    write_token_files(make_corpus(spark, rows), str(folder), end_id, sequence_length=64)
    token_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in token_rows]
    doc_ids = [row.doc_id for row in token_rows]
    assert_same_rows(
        zip(doc_ids, ids),
        [(doc_id, [*reference_encode(text), end_id]) for doc_id, text in rows],
    )
    assert doc_ids == [*sorted(doc_ids[:-3]), None, None, None]
    assert [row.start for row in token_rows] == [0, *accumulate(map(len, ids[:-1]))]

    files = sorted(folder.glob("*.arrows"))
    unmasked = []
    assert len(files) > 1
    for file in files:
        allocated_before = pa.total_allocated_bytes()
        sequences = list(TokenFile(str(file)))
        assert pa.total_allocated_bytes() <= allocated_before
        assert all(len(tokens) == len(mask) == 64 for tokens, mask in sequences)
        assert all(mask.false_count == 0 for _, mask in sequences[:-1])
        unmasked += [x for tokens, mask in sequences for x in tokens[mask.to_pylist()]]
    assert unmasked == [token for document in ids for token in document]


def test_file_size_is_bounded_under_partition_skew(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rows = [*EDGE_CASE_ROWS, *[(7, "one row, many times")] * 600]
    reference_encode = _load_reference_encoder()
    folder = str(tmp_path / "tokens")
    write_token_files(
        make_corpus(spark, rows), folder, 2, sequence_length=16, file_tokens=500
    )
    token_rows = (
        read_token_files(spark, folder).orderBy("file", "file_offset").collect()
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ]
    assert_same_rows(
        actual, [(doc_id, [*reference_encode(text), 2]) for doc_id, text in rows]
    )
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]
    assert max(row.file_offset for row in token_rows) < 500
    assert len({row.file for row in token_rows if row.doc_id == 7}) > 5


def test_sequence_writer_is_atomic_and_idempotent(tmp_path):
    file = tmp_path / "tokens.arrows"
    with pytest.raises(Stop), SequenceWriter(str(file), 4, np.uint16) as writer:
        writer.append(np.arange(5))
        raise Stop
    assert not file.exists()
    for _ in range(2):
        with SequenceWriter(str(file), 4, np.uint16) as writer:
            writer.append(np.arange(5))
            writer.append(np.arange(5, 6))
        assert TokenFile(str(file)).ids(0, 8).tolist() == [0, 1, 2, 3, 4, 5, 0, 0]


def test_empty_input_yields_empty_output_and_existing_folder_is_rejected(
    spark, tmp_path
):
    empty_df = make_corpus(spark, [])
    folder = str(tmp_path / "tokens")
    write_token_files(empty_df, folder, 2)
    assert (
        read_token_files(spark, folder).isEmpty() and count_tokens(empty_df).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, folder, 2)


def test_token_reports_match_reference_on_sample_extract(spark, extracts):
    folder = extracts["small"]
    reference_encode = _load_reference_encoder()
    expected_output = []
    expected_counts = []
    start = 0
    for doc_id, text in sorted(
        collect_rows(read_table(spark, folder), "doc_id", "text")
    ):
        ids = reference_encode(text)
        expected_output.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        start += len(ids) + 1
    assert_same_rows(collect_rows(token_output(spark, folder)), expected_output)
    assert_same_rows(collect_rows(token_counts(spark, folder)), expected_counts)
