"""Sums that support retracting values of any magnitude without leaving residual error."""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from larder.functions.measures import zero_if_null

#: Values below this magnitude are summed as decimals, which fit ten billion without overflow.
_LARGE_VALUE_THRESHOLD = 1e13
#: Large values are divided by this power of two so that their sum cannot overflow.
_LARGE_VALUE_SCALE = 2.0**64


@dataclass(frozen=True)
class ReversibleSum:
    """A sum called ``name``, stored as five additive component columns that support retraction.

    Subtracting from a sum of doubles leaves rounding errors, and retracting an infinity gives NaN.
    To avoid this, ordinary values are summed as decimals, large values are summed and counted
    separately, and infinities are only counted. NaN counts as both +inf and -inf, and null as 0.
    """

    name: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The component column names."""
        suffixes = ("exact", "huge", "n_huge", "n_above", "n_below")
        return tuple(f"{self.name}_{suffix}" for suffix in suffixes)

    def parts(self, column: str) -> list[Column]:
        """Split the value in ``column`` into its additive components."""
        amount = zero_if_null(column)
        is_large = (F.abs(amount) >= _LARGE_VALUE_THRESHOLD) & (F.abs(amount) < inf)
        components = (
            when(F.abs(amount) < _LARGE_VALUE_THRESHOLD, amount)
            .otherwise(0)
            .cast("decimal(38, 15)"),
            when(is_large, amount / _LARGE_VALUE_SCALE).otherwise(0),
            is_large.cast("long"),
            ((amount == inf) | isnan(amount)).cast("long"),
            ((amount == -inf) | isnan(amount)).cast("long"),
        )
        return [
            component.alias(name) for component, name in zip(components, self.columns)
        ]

    def settled(self) -> dict[str, Column]:
        """Return the total and its large-value component, which is zeroed once fully retracted."""
        decimal_sum, large_sum, n_large, n_pos_inf, n_neg_inf = map(col, self.columns)
        large_sum = when(n_large > 0, large_sum).otherwise(0)
        pos_inf, neg_inf = (
            when(count > 0, inf).otherwise(0) for count in (n_pos_inf, n_neg_inf)
        )
        total = (
            decimal_sum.cast("double")
            + large_sum * _LARGE_VALUE_SCALE
            + pos_inf
            - neg_inf
        )
        return {self.name: total, f"{self.name}_huge": large_sum}
