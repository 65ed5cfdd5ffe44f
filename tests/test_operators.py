"""Compare DataFrame operators with brute-force implementations, with and without hot keys."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql.functions import col, desc, lit

from larder.operators.allocation import allocate
from larder.operators.cooccurrence import count_cooccurrences
from larder.operators.grid import cross_join_dates, cross_join_items
from larder.operators.joins import as_of_join, pre_aggregated_join, salted_join
from larder.operators.keys import find_key_violations
from larder.operators.latest import latest_per_key
from larder.operators.reachability import shortest_paths_from_roots
from larder.operators.running import add_running_aggregates
from larder.operators.skew import find_hot_key_hashes
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(params=["small", "as_if_large"])
def either_route(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


def test_hot_keys_require_high_row_count_and_share(spark):
    def make_skewed_df(num_rows):
        return spark.range(num_rows).selectExpr("IF(id % 3 = 0, -1, id) AS key")

    (expected,) = spark.sql("SELECT xxhash64(-1L)").first()
    assert find_hot_key_hashes(make_skewed_df(900_000), ["key"]) == [expected]
    assert find_hot_key_hashes(make_skewed_df(9_000), ["key"]) == []
    assert find_hot_key_hashes(make_skewed_df(0), ["key"]) == []
    assert (
        find_hot_key_hashes(
            spark.range(4_000_000).selectExpr("id % 20 AS key"), ["key"]
        )
        == []
    )


@pytest.mark.parametrize("order", [1, -1])
def test_latest_row_does_not_depend_on_input_order(spark, order):
    versions = [
        *[("newer", 1, "a"), ("newer", 2, "b")],
        *[("undated", 9, "a"), ("undated", None, "b")],
        *[("tied", 1, None), ("tied", 1, "a"), ("tied", 1, "B"), ("tied", 1, "B")],
    ]
    df = spark.createDataFrame(versions[::order], "id string, time int, name string")
    latest_df = latest_per_key(df, ["id"], "time", ["name"])
    assert_same_rows(
        collect_rows(latest_df),
        [("newer", 2, "b"), ("undated", None, "b"), ("tied", 1, "B")],
    )


def test_key_violations_distinguish_duplicates_from_conflicts(spark):
    rows = [(1, "a"), (2, None), (2, None), (3, "a"), (3, "A"), (3, "a"), (None, "a")]
    violations_df = find_key_violations(
        spark.createDataFrame(rows, "id int, name string"), "id"
    )
    assert_same_rows(
        collect_rows(violations_df), [("2", 2, 1), ("3", 3, 2), (None, 1, 1)]
    )


def test_running_aggregates_match_brute_force(spark, either_route):
    rng = random.Random(1)
    keys = ["hot"] * 8 + [None] * 5 + list("abcdefg")
    values = [None] * 12 + [1, -2, 5]
    rows = [(rng.choice(keys), time, rng.choice(values)) for time in range(400)]
    expected, totals, last_values = [], Counter(), {}
    for key, time, value in reversed(rows):
        expected.append((key, time, value, totals[key], last_values.get(key)))
        if value is not None:
            totals[key] += value
            last_values[key] = value
    result_df = add_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, time int, value int"
        ),
        ["key"],
        [desc("time")],
        sums={"total": col("value")},
        latest={"last": col("value")},
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_running_aggregates_count_each_duplicate_row_once(spark, as_if_large):
    duplicates_df = spark.range(300).selectExpr("'key' AS key", "0 AS time")
    result_df = add_running_aggregates(
        duplicates_df, ["key"], ["time"], sums={"before": lit(1)}
    )
    assert sorted(collect_rows(result_df, "before")) == [(n,) for n in range(300)]


def _make_skewed_headers_and_lines():
    """Build join inputs skewed on either or both sides, including unmatched and null keys."""
    counts = {"lines": (2, 70), "headers": (70, 2), "both": (65, 65), "lonely": (70, 0)}
    counts |= {"one": (1, 1), "empty": (1, 0), "orphan": (0, 2), None: (3, 3)}
    headers = [(key, n % 3) for key, (count, _) in counts.items() for n in range(count)]
    lines = [
        (key, n % 2 or None) for key, (_, count) in counts.items() for n in range(count)
    ]
    return headers, lines


def _expected_join_rows(headers, lines, how):
    return [
        (key, store, amount)
        for key, store in headers
        if key is not None
        for amount in [amount for line_key, amount in lines if line_key == key]
        or ([None] if how == "left" else [])
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, either_route, how):
    headers, lines = _make_skewed_headers_and_lines()
    result_df = salted_join(
        spark.createDataFrame(headers, "key string, store int"),
        spark.createDataFrame(lines, "key string, amount int"),
        "key",
        how,
    )
    assert_same_rows(collect_rows(result_df), _expected_join_rows(headers, lines, how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pre_aggregated_join_matches_plain_join_totals(spark, how):
    headers, lines = _make_skewed_headers_and_lines()
    amounts = defaultdict(list)
    for key, store, amount in _expected_join_rows(headers, lines, how):
        amounts[key, store].append(amount)
    result_df = pre_aggregated_join(
        spark.createDataFrame(headers, "key string, store int"),
        spark.createDataFrame(lines, "key string, amount int"),
        "key",
        ["amount"],
        how,
    )
    expected = [
        (*key, len(values), sum(filter(None, values)) or None)
        for key, values in amounts.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("max_versions", [2, 100])
def test_as_of_join_selects_version_effective_at_event_time(
    spark, either_route, max_versions
):
    rng = random.Random(2)
    versions = [
        ("a", valid_from, rng.choice([None, valid_from]))
        for valid_from in range(3, 40, 4)
    ]
    versions.append(("b", 20, 7))
    times = [None, *range(45)]
    events = [
        (rng.choice(["a", "a", "b", "c", None]), rng.choice(times)) for _ in range(200)
    ]

    def get_effective_version(key, time):
        candidates = [
            rest
            for version_key, *rest in versions
            if version_key == key and rest[0] <= (time or 0)
        ]
        return max(candidates, default=(None, None))

    result_df = as_of_join(
        spark.createDataFrame(events, "key string, time int"),
        spark.createDataFrame(versions, "key string, since int, price int"),
        "key",
        "time",
        "since",
        max_versions,
    )
    assert_same_rows(
        collect_rows(result_df),
        [(*event, *get_effective_version(*event)) for event in events],
    )


@pytest.mark.parametrize("item_count", [0, 1, 23])
def test_cross_joins_produce_each_combination_once(spark, item_count):
    days = [date(2024, 2, 29), date(2024, 3, 5)]
    calendar_df = spark.createDataFrame([(day,) for day in days * 2], "date date")
    store_items_df = cross_join_items(
        spark.range(3).toDF("store"), spark.range(item_count).toDF("item")
    )
    expected = product(range(3), range(item_count), days)
    assert_same_rows(
        collect_rows(cross_join_dates(store_items_df, calendar_df)), list(expected)
    )


@pytest.mark.parametrize("items_per_tile", [3, 100])
def test_cooccurrence_counts_match_brute_force(spark, items_per_tile):
    rng = random.Random(3)
    baskets = [None, *[0] * 20, *range(40)]
    items = [None, *"abcdefgHI😀～"]
    rows = [(rng.choice(baskets), rng.choice(items)) for _ in range(300)]
    items_by_basket = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            items_by_basket[basket].add(item)
    pair_counts = Counter(
        pair
        for itemset in items_by_basket.values()
        for pair in combinations_with_replacement(sorted(itemset), 2)
    )
    df = spark.createDataFrame(rows, "basket int, item string")
    result_df = count_cooccurrences(df, "basket", "item", items_per_tile)
    assert_same_rows(
        collect_rows(result_df), [(*pair, count) for pair, count in pair_counts.items()]
    )


def test_allocation_matches_unit_by_unit_assignment(spark, either_route):
    rng = random.Random(4)
    supply = [(rng.choice("aaabc"), rank, rng.randint(1, 6)) for rank in range(40)]
    demand = [(rng.choice("aabbd"), rank, rng.randint(1, 6)) for rank in range(40)]

    def expand_units(rows, target_key):
        return [
            rank
            for key, rank, amount in rows
            if key == target_key
            for _ in range(amount)
        ]

    expected = Counter(
        (key, *ranks)
        for key in "abcd"
        for ranks in zip(expand_units(supply, key), expand_units(demand, key))
    )
    schema = "key string, rank int, amount bigint"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (supply, demand))
    result_df = allocate(*input_dfs, ["key"], ["rank"], ["rank"])
    assert_same_rows(
        collect_rows(result_df, "key", "offer.rank", "need.rank", "amount"),
        [(*allocation_key, amount) for allocation_key, amount in expected.items()],
    )


def _shortest_paths(edges):
    for root in {source for source, _, _ in edges} - {target for _, target, _ in edges}:
        visited, heap = set(), [(0, root)]
        while heap:
            hops, node = heapq.heappop(heap)
            if node not in visited:
                visited.add(node)
                yield root, node, hops
                for source, target, weight in edges:
                    if source == node:
                        heapq.heappush(heap, (hops + weight, target))


def _generate_random_graph():
    rng = random.Random(5)
    return {(*rng.sample(range(40), 2), rng.randint(0, 1)) for _ in range(50)}


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(n, n + 1, 1) for n in range(200)], id="long chain"),
        pytest.param(
            [(1, 2, 1), (2, 3, 1), (3, 1, 1), (3, 4, 1), (8, 9, 1)], id="closed ring"
        ),
        pytest.param(
            [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 1, 1), (0, 3, 1)], id="shortcut"
        ),
        pytest.param(sorted(_generate_random_graph()), id="tangle"),
    ],
)
def test_reachability_finds_shortest_paths(spark, edges):
    edges_df = spark.createDataFrame(edges, "source string, target string, hops int")
    expected = [
        (str(root), str(node), hops) for root, node, hops in _shortest_paths(edges)
    ]
    assert_same_rows(collect_rows(shortest_paths_from_roots(edges_df)), expected)
