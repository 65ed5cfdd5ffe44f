"""Tests that approximate aggregates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from larder.analytics.queries import approx_distinct_sales, approx_sale_value_quantiles
from tests.support import collect_rows, run_spec_query


@pytest.fixture(params=["large", "awkward"])
def extract(request, extracts):
    return extracts[request.param]


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, extract):
    amounts_by_store = dict(run_spec_query("sorted_sale_values", extract))
    for store, count, *estimates in collect_rows(
        approx_sale_value_quantiles(spark, extract)
    ):
        values = amounts_by_store.pop(store)
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
    assert not amounts_by_store


def test_distinct_counts_are_within_five_percent(spark, extract):
    exact_counts = {
        row[:2]: row[2:] for row in run_spec_query("exact_distinct_sales", extract)
    }
    for product, week, line_count, estimate in collect_rows(
        approx_distinct_sales(spark, extract)
    ):
        expected_lines, expected_sales = exact_counts.pop((product, week))
        assert line_count == expected_lines
        assert estimate == pytest.approx(expected_sales, rel=0.05, abs=2)
    assert not exact_counts
