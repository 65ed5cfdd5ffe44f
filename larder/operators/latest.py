"""Deduplicate by key deterministically, regardless of input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark optimizes the filter into a window group limit before the shuffle, so each task emits at
    most ``n`` rows per key, however many rows the key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``time_col``, treating a null time as the latest.

    Ties are broken by ``tie_break_cols`` in ascending order, nulls last.
    """
    order = [desc_nulls_first(time_col), *map(asc_nulls_last, tie_break_cols)]
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")
