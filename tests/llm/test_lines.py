"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from larder.llm.lines import drop_duplicate_lines, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_corpus,
    lower,
    rank,
    results,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows, written_plans


def _expected_deduplicated_rows(rows, min_documents, keep_first):
    def normalize_lines(text):
        return [
            lower(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")
        ]

    docs_by_line = defaultdict(set)
    first_occurrence = {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        for pos, key in enumerate(normalize_lines(text)):
            docs_by_line[key].add((doc_id, text))
            first_occurrence.setdefault(key, (doc_id, text, pos))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            lines[pos]
            for pos, key in enumerate(normalize_lines(text))
            if not key
            or len(docs_by_line[key]) < min_documents
            or (keep_first and first_occurrence[key] == (doc_id, text, pos))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_duplicate_lines_from_skewed_corpus(spark, keep_first):
    rng = random.Random(1)
    lines = ["Home", " HOME\r", "\thome"] * 20 + ["", " ", "École", "école"] * 3
    lines += [f"line {number}" for number in range(150)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[7],
        (None, "home\nown"),
        (400, "\n".join(["home", "x"] * 20_000)),
    ]
    deduplicated_df = drop_duplicate_lines(
        make_corpus(spark, rows, ["n_lines"]), 10, keep_first=keep_first
    )
    actual = results(deduplicated_df, "doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, _expected_deduplicated_rows(rows, 10, keep_first))


def test_counts_distinct_documents_and_returns_only_bitmaps(spark):
    rows = [(1, "a\na\nb\nc\na"), (2, "A"), (3, "b"), (3, "b"), (4, "a\nd\nd\nd")]
    with written_plans() as plans:
        bitmaps_df = build_keep_bitmaps(make_corpus(spark, rows), min_documents=3)
    assert bitmaps_df.columns == ["id", "tag", "dropped_runs"]
    actual = dict(collect_rows(bitmaps_df, "id", "dropped_runs"))
    assert actual == {1: [(0, 2), (4, 5)], 2: [(0, 1)], 4: [(0, 1)]}
    plan = get_final_plan(bitmaps_df)
    assert "rangepartitioning(line_hash" in plan
    assert_no_python_udfs([*plans, plan])


def test_handles_empty_corpus(spark):
    assert drop_duplicate_lines(make_corpus(spark, [])).isEmpty()
