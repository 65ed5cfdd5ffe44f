"""Test that raked weights and the resulting sample match the target marginal distributions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from larder.llm.mixing import (
    Margin,
    MixConfig,
    balanced_mix_config,
    plan_mix,
    sample_mix,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, results, words
from tests.support import assert_same_rows, collect_rows

TARGETS = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"0": 0.3, "1": 0.7},
}
MARGINS = [
    Margin("source", targets={**TARGETS["source"], "absent": 9}),
    Margin("lang", targets=TARGETS["lang"]),
    Margin("topic", targets=TARGETS["topic"]),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed towards one source, with language correlated with source."""
    rng, rows = random.Random(3), []
    for doc_id in range(30_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1])[0]
        lang = "en" if rng.random() < (0.7 if source == "web" else 0.6) else "de"
        rows.append((doc_id, "word " * rng.randint(5, 15), lang, source))
    return make_corpus(spark, rows, ["weight"]).withColumn(
        "topic", (col("doc_id") % 2).cast("string")
    )


def _compute_shares(rows, margin_column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[margin_column]] += row.n_tokens * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_probabilities_and_sample_match_target_margins(docs):
    rows = plan_mix(docs, MixConfig(MARGINS)).collect()
    for margin_column, targets in TARGETS.items():
        assert _compute_shares(rows, margin_column, "probability") == pytest.approx(
            targets, abs=1e-5
        )
        assert _compute_shares(rows, margin_column, "sampled") == pytest.approx(
            targets, abs=0.03
        )
    assert max(row.probability for row in rows) == pytest.approx(1)
    total_tokens = sum(row.n_tokens for row in rows)
    assert sum(row.n_tokens * row.weight for row in rows) == pytest.approx(total_tokens)
    sample_df = sample_mix(docs.repartition(5), MixConfig(MARGINS))
    assert sample_df.columns == docs.columns
    assert_same_rows(
        collect_rows(sample_df, "doc_id"),
        [(row.doc_id,) for row in rows if row.sampled],
    )


def test_join_based_raking_matches_in_memory_and_respects_token_budget(docs):
    config = MixConfig(MARGINS[1:], token_budget=5000)
    columns = ["doc_id", "n_tokens", "probability"]
    join_based_rows = collect_rows(plan_mix(docs, config, in_memory_cells=0), *columns)
    assert_same_rows(join_based_rows, collect_rows(plan_mix(docs, config), *columns))
    assert sum(
        n_tokens * probability for _, n_tokens, probability in join_based_rows
    ) == pytest.approx(5000)


def test_warns_on_conflicting_targets(spark):
    docs = make_corpus(spark, [(1, "a", "en", "web"), (2, "b", "de", "books")])
    margins = [Margin("source", targets={"web": 9, "books": 1}), MARGINS[1]]
    with pytest.warns(UserWarning, match="contradict"):
        mix_df = plan_mix(docs, MixConfig(margins))
    assert_same_rows(collect_rows(mix_df, "probability"), [(1.0,), (1.0,)])


def test_assigns_sampling_decision_to_every_edge_case_row(spark):
    mix_df = plan_mix(
        make_corpus(spark, EDGE_CASE_ROWS, ["topic"]), balanced_mix_config()
    )
    actual = results(mix_df, "doc_id", "n_tokens", "probability", "sampled")
    assert_same_rows(
        [row[:2] for row in actual],
        [(n, len(words(text))) for n, text in EDGE_CASE_ROWS],
    )
    assert all(
        (n_tokens > 0) == (probability > 0) >= sampled
        for _, n_tokens, probability, sampled in actual
    )
    assert len({row for row in actual if row[0] == 9005}) == 1


def test_handles_empty_corpus(spark):
    assert sample_mix(make_corpus(spark, []), balanced_mix_config()).isEmpty()
