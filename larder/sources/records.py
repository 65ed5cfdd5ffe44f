"""Split CSV files into records, using the same boundary rules for files of any size.

A record ends at the first line feed outside a quoted field, and a carriage return just before that
line feed is dropped. A field is quoted if it begins with a quote. It may contain line breaks only
if its closing quote is followed by a comma or the end of the record. Otherwise the record is
malformed and ends with its first line, so an unclosed quote invalidates only one record. Blank
lines are skipped.

Files that fit in one task are split with a single regex. Larger files are read as lines in
parallel, and multiline records are reassembled using the same subpatterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
)

from larder.functions.measures import zero_if_null
from larder.operators.running import add_running_aggregates
from larder.storage.scratch import materialize

#: Matches the content between a field's enclosing quotes.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE_PATTERN = r'"(?=,|\r?\n|\r?\z)'
_FIELD_PATTERN = rf'(?:(?!")|"(?:[^"\n]++|"")*+"|"{QUOTED_TEXT_PATTERN}{_CLOSING_QUOTE_PATTERN})[^,\n]*+'
_RECORD_PATTERN = (
    rf"(?:\A﻿)?+((?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}|[^\n]*+)(?:\n|\z)"
)

# Quote state transitions for a line that starts a record or starts inside a quoted field.
_ENDS_IN_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
_OPENS_QUOTE_PATTERN = rf"\A{_ENDS_IN_QUOTE_PATTERN}"
_CONTINUES_QUOTE_PATTERN = rf'\A{QUOTED_TEXT_PATTERN}(?:\z|",{_ENDS_IN_QUOTE_PATTERN})'
_CLOSES_QUOTE_PATTERN = rf"\A{QUOTED_TEXT_PATTERN}{_CLOSING_QUOTE_PATTERN}"
_LINE_KEY_COLUMNS = ["file_path", "line_no"]


def read_records(
    spark: SparkSession, paths: list[str], header: bool, large: bool
) -> DataFrame:
    """Read one ``(file_path, record_text)`` row per record; skip headers if ``header`` is set."""
    records = (
        _merge_multiline_records(_read_numbered_lines(spark, paths))
        if large
        else _split_files_into_records(spark, paths)
    )
    return records.where(
        f"line_no >= {int(header)} AND text NOT IN ('', '\\r')"
    ).selectExpr(
        "file_path",
        "IF(endswith(text, '\\r'), left(text, length(text) - 1), text) AS record_text",
    )


def _split_files_into_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    records = posexplode(regexp_extract_all("value", lit(_RECORD_PATTERN))).alias(
        "line_no", "text"
    )
    return spark.read.text(paths, wholetext=True).select("_metadata.file_path", records)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    line_to_record = materialize(_find_multiline_record_lines(lines))
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    multiline_records = (
        lines.join(line_to_record, _LINE_KEY_COLUMNS)
        .groupBy("file_path", col("first_line").alias("line_no"))
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    return lines.join(line_to_record, _LINE_KEY_COLUMNS, "left_anti").unionByName(
        multiline_records
    )


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line's ``text`` with its zero-based ``line_no`` within the file."""
    # Materialize the positions because Spark may split the files differently for each query.
    lines = materialize(
        spark.read.text(paths, lineSep="\n").select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("text"),
        )
    )
    block_stats = lines.groupBy("file_path", "block").agg(
        F.min("position").alias("first_position"), count("*").alias("lines")
    )
    block_offsets = add_running_aggregates(
        block_stats, ["file_path"], ["block"], sums={"lines_before": col("lines")}
    )
    return lines.join(materialize(block_offsets), ["file_path", "block"]).selectExpr(
        "file_path", "lines_before + position - first_position AS line_no", "text"
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's ``first_line``.

    Only line numbers and three flags are sorted, and only for lines with an unescaped quote in
    files where at least one line leaves a quoted field open.
    """
    text, opens_quote, ends_record, closes_quote = map(
        col, ("text", "opens", "ends", "closes")
    )
    flagged_df = lines.select(
        *_LINE_KEY_COLUMNS,
        text.rlike(_OPENS_QUOTE_PATTERN).alias("opens"),
        (~text.rlike(_CONTINUES_QUOTE_PATTERN)).alias("ends"),
        (
            ~text.rlike(_CONTINUES_QUOTE_PATTERN) & text.rlike(_CLOSES_QUOTE_PATTERN)
        ).alias("closes"),
    )
    flagged_df = materialize(flagged_df.where(opens_quote | ends_record))
    candidate_files = flagged_df.where(opens_quote).select("file_path").distinct()

    def accumulate(df: DataFrame, **aggregates: dict) -> DataFrame:
        return add_running_aggregates(
            materialize(df), ["file_path"], ["line_no"], **aggregates
        )

    # Most lines determine the quote state on their own. Lines that could either open or close a
    # quote toggle it, so use the parity of the toggle count since the last unambiguous line.
    is_toggle = opens_quote & closes_quote
    toggle_counts = accumulate(
        flagged_df.join(candidate_files, "file_path"),
        sums={"turns": is_toggle.cast("int")},
    )
    quote_states = accumulate(
        toggle_counts,
        latest={"plain": when(~is_toggle, col("turns") + opens_quote.cast("int"))},
    )
    in_quotes = (col("turns") + zero_if_null("plain")) % 2 == 1
    starts_record = opens_quote & (~in_quotes | ends_record)
    boundaries_df = accumulate(
        quote_states, latest={"first_line": when(starts_record, col("line_no"))}
    )
    return boundaries_df.where(in_quotes & closes_quote).select(
        "file_path",
        "first_line",
        explode(sequence("first_line", "line_no")).alias("line_no"),
    )
