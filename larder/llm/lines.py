"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

Only line hashes are sorted. They are range-partitioned and ordered by document and position within
each hash, so a line's first occurrence is read first. The keep/drop decisions are joined back to
each document as a run-length encoded bitmap. Everything runs in Spark SQL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    dense_rank,
    length,
    lit,
    posexplode,
    rank,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from larder.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    text_or_empty,
)
from larder.llm.expressions import (
    WHITESPACE,
    merge_adjacent_ranges,
    exclude_ranges,
    sum_range_lengths,
)
from larder.llm.working import KeyCounts, n_rows, store

#: Two 64-bit hashes of the normalised line, since one would collide in a corpus of a trillion lines.
_LINE_KEY = ["line_hash", "line_check"]
_POSITION_KEY = [*DOC_KEY, "position"]


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Build a keep bitmap for each document with lines to drop, keyed by ``DOC_KEY``.

    Texts are split on line feeds, and lines are normalised by trimming whitespace and lowercasing
    A-Z. A normalised line with at least ``min_length`` characters that appears in at least
    ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first occurrence
    in the document with the smallest id is kept.

    The bitmap has one bit per line and is stored as runs of zeros: ``dropped_runs`` lists the
    zero-based ``[start, stop)`` ranges of lines to drop.
    """
    lines = store(_hash_lines(docs, min_length))
    should_drop = col("n_documents") >= min_documents
    if keep_first:
        should_drop &= ~col("is_first")
    runs = merge_adjacent_ranges(
        collect_set("position"), collect_set(col("position") + 1)
    )
    return (
        _count_line_occurrences(lines)
        .where(should_drop)
        .groupBy(*DOC_KEY)
        .agg(runs.alias("dropped_runs"))
    )


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines that ``build_keep_bitmaps`` marks as dropped from ``text``.

    Adds ``dropped_runs``, ``n_lines`` (before dropping) and ``n_dropped``. A null or empty text
    counts as one empty line and becomes an empty string, as does a text with all its lines dropped.
    Duplicate rows count as one document, and rows with a null id are counted normally.
    Texts are not truncated, empty input gives empty output, and same-named columns are overwritten.
    """
    with_bitmaps = join_results(
        docs, build_keep_bitmaps(docs, min_documents, min_length, keep_first)
    )
    lines = split(text_or_empty(), "\n")
    runs = coalesce("dropped_runs", array())
    cleaned_text = array_join(exclude_ranges(lines, runs), "\n")
    return with_bitmaps.withColumns(
        {
            "text": when(size(runs) > 0, cleaned_text).otherwise(text_or_empty()),
            "dropped_runs": runs,
            "n_lines": size(lines).cast("long"),
            "n_dropped": sum_range_lengths(runs),
        }
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    exploded = posexplode(split("text", "\n")).alias("position", "line")
    lines = select_key_and_text(docs).select(*DOC_KEY, exploded)
    trimmed = btrim("line", lit(WHITESPACE))
    return (
        lines.where(length(trimmed) >= min_length)
        .withColumn("line", translate(trimmed, ascii_uppercase, ascii_lowercase))
        .select(
            xxhash64("line").alias("line_hash"),
            xxhash64(lit(1), "line").alias("line_check"),
            *_POSITION_KEY,
        )
    )


def _count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Return each line's position, its document frequency and a first-occurrence flag.

    Hot keys are salted into slices that span several range partitions. No slice holds every
    occurrence, so their statistics come from a separate aggregation with one row per hot key.
    """
    repeated = lines.groupBy(*_LINE_KEY).agg(n_rows()).where(col("n_rows") > 1)
    counts = KeyCounts(repeated, _LINE_KEY)
    position_key = struct(*_POSITION_KEY)
    hot_key_stats = (
        lines.join(broadcast(counts.hot()), _LINE_KEY, "left_semi")
        .groupBy(*_LINE_KEY)
        .agg(
            count_distinct(*DOC_KEY).alias("hot_documents"),
            F.min(position_key).alias("hot_first"),
        )
    )
    line_window = Window.partitionBy(*_LINE_KEY, "slice")
    ranked = (
        counts.sliced(lines, DOC_KEY)
        .repartitionByRange(*_LINE_KEY, "slice")
        .sortWithinPartitions(*_LINE_KEY, "slice", *_POSITION_KEY)
        .withColumn("occurrence", rank().over(line_window.orderBy(*_POSITION_KEY)))
        .withColumn("document", dense_rank().over(line_window.orderBy(*DOC_KEY)))
        .withColumn("documents", F.max("document").over(line_window))
    )
    return ranked.join(broadcast(hot_key_stats), _LINE_KEY, "left").select(
        *_POSITION_KEY,
        coalesce("hot_documents", "documents").alias("n_documents"),
        coalesce(col("hot_first") == position_key, col("occurrence") == 1).alias(
            "is_first"
        ),
    )
