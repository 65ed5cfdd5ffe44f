"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from larder.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    rank,
    results,
    words,
)
from tests.support import assert_same_rows, collect_rows


def _expected_deduplicated_rows(rows, window):
    def sliding_windows(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(window))))

    first_seen_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for _, passage in sliding_windows(words(text)):
            first_seen_rank.setdefault(passage, rank(doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            pos
            for pos, passage in sliding_windows(tokens)
            if first_seen_rank[passage] < rank(doc_id)
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        yield doc_id, len(removed), [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]


def _generate_overlapping_texts(window):
    """Generate texts with shared fragments around the window size, plus many exact duplicates."""
    rng = random.Random(window)
    sources = [words(generate_text(seed, 5 * window)) for seed in range(12)]
    sources += [["la"] * 5 * window, ["tick", "tock"] * 3 * window]

    def sample_fragment():
        start = rng.randrange(3 * window)
        length = rng.choice([window // 3, window - 1, window, window + 1, 2 * window])
        return " ".join(rng.choice(sources)[start : start + length])

    texts = [
        rng.choice([" ", "\n", " own\t"]).join(sample_fragment() for _ in range(3))
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(100 + n, 9)} {generate_text('common', window + 5)}"
        for n in range(150)
    ]
    texts += [
        generate_text("copy", window),
        generate_text("short", window - 1),
        texts[0],
    ] * 70
    texts += [
        f"{generate_text('echo', window)} " * 3,
        generate_text("copy", window).upper(),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("window", "first_window"), [(50, 16), (7, 1), (6, 16)])
def test_removal_matches_brute_force_reference(spark, window, first_window):
    rows = [
        *_generate_overlapping_texts(window),
        *EDGE_CASE_ROWS,
        (None, generate_text("twice", 65)),
        (9006, generate_text("one", 55)),
    ]
    cleaned_df = remove_repeated_passages(
        make_corpus(spark, rows, ["n_removed"]), window, first_window
    )
    actual = results(cleaned_df, "doc_id", "n_removed", "text")
    assert_same_rows(
        [(doc_id, count, words(text)) for doc_id, count, text in actual],
        _expected_deduplicated_rows(rows, window),
    )


def test_preserves_remaining_whitespace_and_merges_removed_spans(spark):
    rows = [(1, "a b c"), (2, "c d e"), (3, "x\n\ny a  b c d e\nz\tw")]
    cleaned_df = remove_repeated_passages(make_corpus(spark, rows), window=3).where(
        "doc_id = 3"
    )
    assert collect_rows(cleaned_df, "text", "removed_runs") == [
        ("x\n\ny z\tw", [(2, 7)])
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 80)), (2, generate_text(2, 80))]]
)
def test_corpus_without_candidates_is_unchanged(spark, rows):
    assert_same_rows(
        results(remove_repeated_passages(make_corpus(spark, rows)), "doc_id", "text"),
        rows,
    )
