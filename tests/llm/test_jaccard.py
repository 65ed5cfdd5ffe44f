"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from larder.llm.arrays import RaggedArray, sizes_to_offsets
from larder.llm.components import connected_components
from larder.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from larder.llm.partenum import PartEnum
from larder.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower,
    generate_text,
    results,
    words,
)
from tests.support import assert_same_rows, collect_rows


def _shingles(text, length):
    tokens = words(lower(text))
    n_shingles = max(len(tokens) - length + 1, bool(tokens))
    return {tuple(tokens[start : start + length]) for start in range(n_shingles)}


def _connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _expected_clusters(rows, length, threshold):
    shingle_sets = [(doc_id, _shingles(text, length)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(sets_with_id, 2)
    edges = [
        (m, n)
        for (m, a), (n, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    ]
    components = _connected_components(dict(sets_with_id), edges)
    return [
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def _generate_near_duplicates(seed):
    """Generate rows with cumulative edits, a large cluster, duplicates and a shared passage."""
    rng, texts = random.Random(seed), []
    for base_seed in range(25):
        variants = [
            words(generate_text(base_seed, rng.choice([3, 6, 25, 60, 150, 400])))
        ]
        for _ in range(7):
            mutated = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + len(mutated) // 40)):
                pos = rng.randrange(len(mutated))
                mutated[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"]
            variants.append(
                mutated[: rng.choice([None, None, max(1, len(mutated) * 9 // 10)])]
            )
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text('family', 80)} {generate_text(100 + n, rng.randint(1, 14))}"
        for n in range(150)
    ]
    texts += [
        f"{generate_text('passage', 50)} {generate_text(300 + n, 30)}"
        for n in range(30)
    ]
    texts += [
        generate_text("copy", 30),
        generate_text("copy", 30).upper(),
        "a b",
        "A\nb",
        "a b c",
        "É",
        "é",
    ] * 20
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1])
def test_sets_at_threshold_share_required_signature_count(threshold):
    scheme = PartEnum(threshold)
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 300), *rng.integers(300, 5000, 60)]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        n_unshared = int(union_size * (1 - scheme.threshold))
        for split in {0, n_unshared // 2}:
            pair = [
                np.sort(elements[split:]),
                np.sort(np.delete(elements, slice(split, n_unshared))),
            ]
            sets = RaggedArray(
                np.concatenate(pair), sizes_to_offsets([len(x) for x in pair])
            )
            entries = scheme.entries(sets.sizes)
            values, offsets = scheme.signatures(sets, entries)
            signatures = np.split(values, offsets[1:-1])
            assert any(
                len(np.intersect1d(signatures[a], signatures[b]))
                >= entries.n_needed[[a, b]].max()
                for a, b in combinations(range(len(signatures)), 2)
            )


@pytest.mark.parametrize(
    ("length", "threshold", "block"), [(4, 0.85, 6), (5, 0.8, 500)]
)
def test_clusters_match_brute_force_comparison(spark, length, threshold, block):
    rows = [
        *_generate_near_duplicates(length),
        *EDGE_CASE_ROWS,
        (9100, generate_text("other", 61)),
        (None, generate_text("copy", 30)),
    ]
    docs = make_corpus(spark, rows, ["component_id"])
    with (
        patch("larder.llm.neighbourhoods.BLOCK_TEXTS", block),
        patch("larder.llm.jaccard._RANGE_SIGNATURES", 3000),
    ):
        clustered_df = cluster_near_duplicates(
            docs, SimilarityConfig(length, threshold)
        )
    actual = results(clustered_df, "doc_id", "n_shingles", "component_id")
    assert_same_rows(actual, _expected_clusters(rows, length, threshold))


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = _generate_near_duplicates(6)
    first_id_by_set = {}
    shingle_sets = {doc_id: frozenset(_shingles(text, 5)) for doc_id, text in rows}
    expected = [
        (first_id_by_set[x], n, True)
        for n, x in shingle_sets.items()
        if first_id_by_set.setdefault(x, n) != n
    ]
    pairs = combinations(first_id_by_set.items(), 2)
    expected += [
        (m, n, False) for (a, m), (b, n) in pairs if 5 * len(a & b) >= 4 * len(a | b)
    ]
    with patch("larder.llm.neighbourhoods.BLOCK_TEXTS", 40):
        assert_same_rows(
            collect_rows(
                find_similar_pairs(make_corpus(spark, [*rows, *EDGE_CASE_ROWS]))
            ),
            expected,
        )


def test_keeps_one_row_per_cluster(spark):
    # Sharing 16 of 20 shingles meets the threshold exactly; 15 of 19 falls below it.
    rows = [
        (2, generate_text(1, 24)),
        (1, generate_text(1, 20)),
        (4, generate_text(2, 23)),
        (3, generate_text(2, 19)),
        *EDGE_CASE_ROWS,
    ]
    docs = make_corpus(spark, rows, ["component_id", "rank"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 3, 4, -5, *range(9001, 9007), None, None, None]
    assert_same_rows(
        results(deduplicated_df, "doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_handles_empty_corpus(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(4)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (7, 7),
        (999, 500),
    ]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(40)]
    edges_df = spark.createDataFrame(edges, "one long, other long")
    components_df = connected_components(edges_df, links_per_task)
    assert dict(collect_rows(components_df)) == _connected_components(
        {node for edge in edges for node in edge}, edges
    )
