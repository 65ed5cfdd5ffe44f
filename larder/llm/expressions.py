"""Spark column expressions for processing the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    zip_with,
)

#: The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Otherwise, an expression referenced in a higher-order function is re-evaluated for each element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def extract_words(text: Column) -> Column:
    """Extract the whitespace-separated words of ``text`` as an array."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def merge_adjacent_ranges(starts: Column, stops: Column) -> Column:
    """Merge adjacent ``[start, stop)`` ranges and sort them. Input ranges must not overlap."""
    return arrays_zip(
        sort_array(array_except(starts, stops)).alias("start"),
        sort_array(array_except(stops, starts)).alias("stop"),
    )


def sum_range_lengths(ranges: Column) -> Column:
    """Return the total number of positions covered by ``ranges``."""
    return aggregate(
        ranges, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def exclude_ranges(items: Column, ranges: Column) -> Column:
    """Remove the elements of ``items`` whose positions fall in any of the sorted ``ranges``."""

    def slice_gaps(items: Column) -> Column:
        starts = concat(array(lit(0)), ranges.stop)
        stops = concat(ranges.start, array(size(items)))
        return zip_with(
            starts, stops, lambda start, stop: F.slice(items, start + 1, stop - start)
        )

    return flatten(let(items, slice_gaps))
