"""Substring deduplication: remove long passages that already occur in an earlier document.

A window of words can only be a duplicate if every shorter window within it is too. The search
therefore starts with short windows and doubles the length of only the duplicated ones, until it
reaches the target length or runs out of candidates. Each level reads only the documents that
still have candidates.

Below the target length, each longer window needs just one lookup: its *anchor* (minimizer), the
short window with the smallest hash, which is the same wherever the longer window occurs. Adjacent
windows usually share an anchor, so only about one in nine is shuffled and no duplicate is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from larder.llm.arrays import (
    sizes_to_offsets,
    combine,
    hash_words,
    concat_ranges,
    reduce_sliding_windows,
)
from larder.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    prefilter_by_keys,
    text_or_empty,
)
from larder.llm.expressions import (
    WORD_PATTERN,
    merge_adjacent_ranges,
    exclude_ranges,
    sum_range_lengths,
)
from larder.llm.tasks import Columns, map_text_blocks
from larder.llm.working import KeyCounts, n_rows, store, store_with_metrics

#: Two 64-bit hashes. The second is computed only at the last level, where collisions matter.
_WINDOW_KEY = ["window_hash", "window_check"]
_ANCHOR_DDL = (
    "window_hash long, window_check long, id long, tag long, start int, stop int"
)
_WORD_WITH_WHITESPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, initial_window: int = 16
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, so the first document keeps the passage, and
    repetition within a single document is left alone. Words are removed with their trailing
    whitespace. Adds ``removed_runs``, the zero-based ``[start, stop)`` ranges of removed words, and
    ``n_removed``. Null text becomes an empty string. Rows with the same id are not deduplicated
    against each other, and null ids sort last. ``initial_window`` is the length at which doubling
    starts; it only affects performance.
    Long texts are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    if min(window, initial_window) < 1:
        raise ValueError("a window needs at least one word")
    texts = select_key_and_text(docs)
    exact_duplicates = _find_exact_duplicates(texts)
    repeated_starts = _find_repeated_window_starts(
        texts, exact_duplicates, window, min(initial_window, window)
    )
    passages = repeated_starts.select(
        *DOC_KEY, _covered_word_ranges(col("runs"), window).alias("removed_runs")
    )
    # Exact duplicates have no word count yet, so an empty array is a sentinel for the whole text.
    removals = passages.unionByName(
        exact_duplicates.withColumn("removed_runs", array())
    )
    annotated_docs = join_results(docs, removals, few=True)
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    full_range = array(struct(lit(0).alias("start"), n_words.alias("stop")))
    runs = col("removed_runs")
    full_text_runs = when(
        array_size(runs) == 0, F.filter(full_range, lambda run: run.stop >= window)
    )
    words = regexp_extract_all(text_or_empty(), lit(_WORD_WITH_WHITESPACE_PATTERN), 0)
    cleaned_text = when(size(runs) > 0, concat_ws("", exclude_ranges(words, runs)))
    return annotated_docs.withColumn(
        "removed_runs", coalesce(full_text_runs, runs, array())
    ).withColumns(
        {
            "text": cleaned_text.otherwise(text_or_empty()),
            "n_removed": sum_range_lengths(runs),
        }
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Find documents that exactly duplicate one with a smaller id and so can skip the search."""
    digest_key = ["tag", "text_check"]
    digests = store(
        texts.select(*DOC_KEY, xxhash64(lit(1), "text").alias("text_check"))
    )
    digest_stats = digests.groupBy(*digest_key).agg(
        F.min("id").alias("first_id"), n_rows()
    )
    duplicates = KeyCounts(digest_stats.where(col("n_rows") > 1), digest_key).join(
        digests
    )
    return store(duplicates.where("first_id < id").select(*DOC_KEY).distinct())


def _find_repeated_window_starts(
    texts: DataFrame, exact_duplicates: DataFrame, window: int, length: int
) -> DataFrame:
    """Return each document's ``runs`` of start positions of windows shared with a smaller id."""
    candidates = texts
    while length < window:
        next_length = min(2 * length, window)
        shared_anchors = _find_shared_anchors(candidates, length, next_length)
        candidate_runs = _merge_anchor_ranges(shared_anchors).join(
            exact_duplicates, DOC_KEY, "left_anti"
        )
        candidate_runs, (n_candidates,) = store_with_metrics(candidate_runs, n_rows())
        if not n_candidates:
            return candidate_runs
        texts = prefilter_by_keys(candidates.select(*DOC_KEY, "text"), candidate_runs)
        candidates = store(texts.join(candidate_runs.hint("merge"), DOC_KEY))
        length = next_length
    duplicate_windows = _find_shared_anchors(candidates, window, window).where(
        "first_id < id"
    )
    return store(
        _merge_anchor_ranges(duplicate_windows).join(
            exact_duplicates, DOC_KEY, "left_anti"
        )
    )


def _find_shared_anchors(
    candidates: DataFrame, anchor_size: int, window_size: int
) -> DataFrame:
    """Return anchors found in two or more distinct texts, with the smallest id containing each."""
    anchors = store(
        map_text_blocks(
            candidates,
            lambda block: _extract_anchors(block, anchor_size, window_size),
            _ANCHOR_DDL,
        )
    )
    is_shared = (F.min("tag") < F.max("tag")).alias("shared")
    anchor_stats = anchors.groupBy(*_WINDOW_KEY).agg(
        F.min("id").alias("first_id"), n_rows(), is_shared
    )
    return KeyCounts(anchor_stats.where("shared").drop("shared"), _WINDOW_KEY).join(
        anchors
    )


def _extract_anchors(
    block: pa.RecordBatch, anchor_size: int, window_size: int
) -> Columns:
    """Return one row per ``[start, stop)`` range of consecutive windows that share an anchor.

    A window of ``window_size`` words is included only if all its sub-windows of ``anchor_size``
    words start within the document's ``runs``. At the first level that column does not exist yet,
    so every window is a candidate.
    """
    word_hashes = hash_words(block["text"])
    if "runs" in block.schema.names:
        row_indices = np.repeat(
            np.arange(len(block)), pc.list_value_length(block["runs"])
        )
        starts, stops = (
            field.to_numpy() for field in block["runs"].flatten().flatten()
        )
    else:
        row_indices, starts, stops = (
            np.arange(len(block)),
            0,
            word_hashes.sizes - anchor_size + 1,
        )
    counts = np.maximum(stops - starts - (window_size - anchor_size), 0)
    row_indices, positions = np.repeat(row_indices, counts), concat_ranges(
        starts, counts
    )
    offsets = word_hashes.starts[row_indices] + positions
    hashes = reduce_sliding_windows(
        reduce_sliding_windows(word_hashes.values, anchor_size),
        window_size - anchor_size + 1,
        np.minimum,
    )[offsets]
    check_hashes = np.zeros_like(hashes)
    if anchor_size == window_size:
        check_hashes = reduce_sliding_windows(
            combine(word_hashes.values, np.uint64(1)), anchor_size
        )[offsets]
    is_run_start = hashes != np.roll(hashes, 1)
    is_run_start[sizes_to_offsets(counts)[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    return {
        "window_hash": hashes[run_starts].view(np.int64),
        "window_check": check_hashes[run_starts].view(np.int64),
        **{name: block[name].take(row_indices[run_starts]) for name in DOC_KEY},
        "start": positions[run_starts],
        "stop": positions[run_starts] + np.diff(run_starts, append=len(hashes)),
    }


def _merge_anchor_ranges(anchors: DataFrame) -> DataFrame:
    # A document's anchors are spread across partitions, so map-side aggregation would gain little.
    repartitioned = anchors.select(*DOC_KEY, "start", "stop").repartition(*DOC_KEY)
    runs = merge_adjacent_ranges(collect_set("start"), collect_set("stop"))
    return repartitioned.groupBy(*DOC_KEY).agg(runs.alias("runs"))


def _covered_word_ranges(runs: Column, window: int) -> Column:
    """Convert ``runs`` of window starts to word ranges, merging adjacent or overlapping ones."""
    end_offset = window - 1

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left.stop + end_offset < right.start, lit(True))

    first_runs = F.filter(runs, lambda run, i: has_gap(get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: has_gap(run, get(runs, i + 1)))
    return zip_with(
        first_runs,
        last_runs,
        lambda first, last: struct(
            first.start.alias("start"), (last.stop + end_offset).alias("stop")
        ),
    )
