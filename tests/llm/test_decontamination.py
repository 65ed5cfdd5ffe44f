"""Test detection of verbatim and templated benchmark items in documents, using synthetic data."""

from unittest.mock import patch

import pytest

from larder.llm import decontamination
from larder.llm.decontamination import drop_contaminated, find_contamination
from larder.llm.documents import read_table
from larder.llm.queries import benchmark_decontamination
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text, results
from tests.support import assert_same_rows, collect_rows

QUESTION_TEMPLATE = (
    "{} rides {} {} to the lake, and {} rides {} {} further. "
    "How far do {} and {} ride together before {} turns back?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 4.5, "miles", "Tom", "Ann", "he"
)
TEMPLATE_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "twelve", "km", "Raj", "1,200", "km", "Zoë", "Raj", "she"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", 8, "km", "Raj", 9, "hours", "Kim", "Lee", "she"
)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (7, BENCHMARK_ITEM),
    (2, "Name the longest river of Peru."),
    (3, "yes or no"),
    (4, "1 1 2 3 5 8 13 21 34 55"),
    (None, generate_text("item", 40)),
    (5, None),
    (6, ""),
]
#: Maps each contaminated passage to its expected ``(item_id, match_kind)``.
CONTAMINATED_TEXTS = {
    BENCHMARK_ITEM: (1, "verbatim"),
    f"“{BENCHMARK_ITEM.lower()}”".replace(" ", "\n"): (1, "verbatim"),
    TEMPLATE_VARIANT: (1, "template"),
    "NAME THE LONGEST RIVER OF PERU!": (2, "verbatim"),
    "Name the longest river of Chad.": (2, "template"),
    "1, 1, 2, 3, 5, 8, 13, 21, 34, 55": (4, "verbatim"),
    generate_text("item", 13): (None, "verbatim"),
}
CLEAN_TEXTS = [
    INCONSISTENT_VARIANT,
    "yes or no",
    "7 7 6 5 4 3 2 1 0 9",
    generate_text("item", 12),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_corpus(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


def test_detects_contamination_without_false_positives(spark, benchmark):
    passages = [*CONTAMINATED_TEXTS, *CLEAN_TEXTS]
    rows = [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
        for n, passage in enumerate(passages)
    ]
    expected = [
        (n, x in CONTAMINATED_TEXTS, *CONTAMINATED_TEXTS.get(x, (None, None)))
        for n, x in enumerate(passages)
    ]
    # The item appears in most documents, at the end of a very long one, and in a null-id row.
    contaminated_rows = [(100 + n, BENCHMARK_ITEM) for n in range(200)] + [
        (100, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    contaminated_rows.append((99, f"{generate_text(99, 30_000)} {BENCHMARK_ITEM}"))
    # Token windows must not cross document boundaries.
    clean_rows = [
        *EDGE_CASE_ROWS,
        *[(50, "Name the longest"), (51, "river of Peru. Name the longest")] * 6,
    ]
    expected += [(n, True, 1, "verbatim") for n, _ in contaminated_rows]
    expected += [(n, False, None, None) for n, _ in clean_rows]
    docs = make_corpus(spark, [*rows, *contaminated_rows, *clean_rows], ["item_id"])
    result_df = find_contamination(docs, benchmark)
    assert_same_rows(
        results(result_df, "doc_id", "contaminated", "item_id", "match_kind"), expected
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        results(clean_df, "doc_id"),
        [(n,) for n, is_contaminated, *_ in expected if not is_contaminated],
    )


def test_common_phrase_counts_towards_match_without_generating_candidates(spark):
    phrase = "which of the following is the best answer to this question"
    items = [(n, f"{phrase} {generate_text(n, 30)}") for n in range(40)] + [
        (40, phrase)
    ]
    benchmark = make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = [
        (1, f"{phrase} {generate_text(7, 2)}"),
        (2, f"{phrase} {generate_text(7, 1)}"),
        (3, items[9][1]),
    ]
    rows += [(100 + n, f"{phrase} {generate_text(100 + n, 30)}") for n in range(50)]
    with patch.object(
        decontamination, "_matches", wraps=decontamination._matches
    ) as matches_spy:
        result_df = find_contamination(make_corpus(spark, rows), benchmark)
    # Every row matches the phrase-only item. Other items match on 13 tokens, but not on 12.
    expected = [(1, 2, 40, 11), (2, 1, 40, 11), (3, 2, 9, 41)]
    expected += [(doc_id, 1, 40, 11) for doc_id, _ in rows[3:]]
    assert_same_rows(
        results(result_df, "doc_id", "n_items", "item_id", "matched_tokens"), expected
    )
    pairs_df = (
        matches_spy(*matches_spy.call_args.args)
        .where("item_id < 40")
        .select("id", "item_id")
    )
    assert set(collect_rows(pairs_df)) == {(1, 7), (3, 9)}


def test_detects_template_variants_of_placeholder_heavy_items(spark):
    race_template = "{} ran {} km in {} minutes. " * 3 + "Who was fastest?"
    scores_template = "{} wrote down all the scores that {} got in the games of {}: {}"
    items = [
        (1, race_template.format("Tom", 3, 20, "Ann", 5, 30, "Raj", 8, 45)),
        (2, "Convert 5 miles to km."),
        (3, scores_template.format("Tom", "Ann", "May", "1 1 1 1 1 1 1 1 1 1")),
    ]
    passages = {
        race_template.format("Zoë", 4, 21, "Kim", 6, 33, "Lee", 9, 50): (1, 24),
        # This matches both sentences 1-2 and sentences 2-3 of the item.
        "Zoë ran 4 km in 21 minutes. Kim ran 6 km in 33 minutes.": (1, 21),
        "Convert 12 feet to meters.": (2, 5),
        scores_template.format("Zoë", "Kim", "June", "2 2 2 2 2 2 2 2 2 2"): (3, 24),
        # Inconsistent trailing numbers do not invalidate the match on the preceding sentence.
        scores_template.format("Zoë", "Kim", "June", "2 2 2 3 4 5 6 7 8 9"): (3, 17),
        race_template.format("Zoë", 4, 4, "Zoë", 4, 4, "Zoë", 4, 4): (None, None),
        "Zoë ran 4 km in 21 minutes. Kim rested.": (None, None),
        "Zoë Kim June" + " 2" * 30: (None, None),
    }
    rows = [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
        for n, passage in enumerate(passages)
    ]
    benchmark = make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    result_df = find_contamination(make_corpus(spark, rows), benchmark)
    expected = [(n, *match) for n, match in enumerate(passages.values())]
    assert_same_rows(
        results(result_df, "doc_id", "item_id", "matched_tokens"), expected
    )
    clean_df = drop_contaminated(make_corpus(spark, rows), benchmark)
    assert_same_rows(
        results(clean_df, "doc_id"),
        [(n,) for n, item_id, _ in expected if item_id is None],
    )


def test_number_sequence_matches_only_after_common_phrase(spark):
    def make_number_sequence(start, count):
        return " ".join(map(str, range(start, start + count)))

    items = [
        (n, f"what is the sum of {make_number_sequence(20 * n, 12)}") for n in range(20)
    ]
    benchmark = make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = [
        (1, f"what is the sum of {make_number_sequence(1000, 12)}"),
        (2, make_number_sequence(2000, 500)),
    ]
    with patch.object(
        decontamination, "_matches", wraps=decontamination._matches
    ) as matches_spy:
        result_df = find_contamination(make_corpus(spark, rows), benchmark)
    expected = [(1, 20, 17), (2, 0, None)]
    assert_same_rows(
        results(result_df, "doc_id", "n_items", "matched_tokens"), expected
    )
    assert set(collect_rows(matches_spy(*matches_spy.call_args.args), "id")) == {(1,)}


def test_handles_empty_corpus_and_empty_benchmark(spark, benchmark):
    assert find_contamination(make_corpus(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_report_matches_substring_search_on_sample(spark, extracts):
    data_dir = extracts["sample"]
    items = [
        text
        for (text,) in collect_rows(read_table(spark, data_dir, "benchmark"), "text")
    ]
    docs = collect_rows(read_table(spark, data_dir), "doc_id", "text")
    expected = [(doc_id, sum(item in text for item in items)) for doc_id, text in docs]
    assert any(n_items for _, n_items in expected)
    report_df = benchmark_decontamination(spark, data_dir)
    assert_same_rows(collect_rows(report_df, "doc_id", "n_items"), expected)
