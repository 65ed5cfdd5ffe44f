"""Test reports against their reference SQL queries, where one exists."""

import pytest

from larder.llm import queries
from tests.support import assert_matches_spec, assert_scalable, written_plans


@pytest.mark.parametrize(
    "name", ["line_dedup", "ngram_jaccard_join", "substring_dedup"]
)
def test_report_matches_sql_spec(spark, extracts, name):
    with written_plans() as plans:
        result_df = getattr(queries, name)(spark, extracts["sample"])
    assert_matches_spec(result_df, name, extracts["sample"])
    assert_scalable(result_df, *plans)
