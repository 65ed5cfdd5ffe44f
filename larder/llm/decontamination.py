"""Detect benchmark contamination, including copies with different numbers, names and units.

Documents and benchmark items are canonicalised to templates, and their token windows are joined
by hash. Matches at the same relative offset form an *alignment*. An alignment is valid if its slot
values map one-to-one between the item and the document, which distinguishes a re-parameterised
question from unrelated text with the same phrasing. It must also contain some fixed words, not
necessarily adjacent, since slots alone match any list of numbers or names.

Verbatim word windows are joined as well. They detect copies with altered case, where names cannot
be recognised, and copies of items that consist only of slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    reduce_sliding_windows,
)
from larder.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    text_or_empty,
    without,
)
from larder.llm.tasks import Columns, map_text_blocks
from larder.llm.templates import CanonicalTokens, canonicalise
from larder.llm.working import KeyCounts, n_rows, store, store_with_metrics

#: A window that occurs more often than this in the benchmark is part of a common phrase.
COMMON_PHRASE_THRESHOLD = 16
_ITEM_COLUMNS = ("item_tag", "item_id", "item_tokens", "item_fixed")
_WINDOW_DDL = "window_hash long, verbatim boolean, position long, slots array<long>"
#: Bloom filter bits per benchmark window, and the filter's minimum and maximum size (1 to 64 MB).
_BITS_PER_WINDOW = 64
_LEAST_BITS = 2**23
_MOST_BITS = 2**29


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item. Lengths are in tokens.

    ``window`` is the window size. Shorter items are matched whole, and items shorter than
    ``shortest_item`` are skipped because they would match by chance. Consistent alignments must
    cover ``enough_tokens`` tokens or the fraction ``enough_share`` of the item. An alignment is
    consistent if at least the fraction ``min_consistency`` of its slot value pairs is one-to-one.
    It also needs half a window of fixed words, or all the item's fixed words if there are fewer.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.5
    min_consistency: float = 0.8

    def is_enough(self, n_tokens: Column) -> Column:
        """Check whether ``n_tokens`` out of ``item_tokens`` meets either match threshold."""
        coverage = n_tokens / col("item_tokens")
        return (n_tokens >= self.enough_tokens) | (coverage >= self.enough_share)

    def is_consistent(self, slot_pairs: Column) -> Column:
        """Check whether the distinct (item, document) slot value pairs meet ``min_consistency``."""
        distinct_counts = (
            size(array_distinct(slot_pairs[side])) for side in ("item_slots", "slots")
        )
        return least(*distinct_counts) >= self.min_consistency * size(slot_pairs)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate ``docs`` with their matches in ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``contaminated`` and ``n_items``, plus ``item_id``, ``matched_tokens``, ``coverage`` and
    ``match_kind`` (verbatim or template) for the item with the highest coverage, or nulls for a
    clean document. Ties are broken by longest match, then smallest id. Items with identical text
    are deduplicated to the smallest id. Null or empty text on either side never matches. Rows with
    a null id are checked normally. With an empty benchmark all documents are clean. Long texts are
    not truncated, empty input stays empty, and added columns overwrite those of the same name.
    """
    sort_key = struct(-col("coverage"), -col("matched_tokens"), "item_id", "match_kind")
    best_match = min_by(
        struct("item_id", "matched_tokens", "coverage", "match_kind"), sort_key
    )
    matches_by_doc = _find_contaminated_pairs(docs, benchmark, matching).groupBy(
        *DOC_KEY
    )
    summary = matches_by_doc.agg(count("*").alias("n_items"), best_match.alias("best"))
    annotated = join_results(docs, summary.select(*DOC_KEY, "n_items", "best.*"))
    n_items = coalesce("n_items", lit(0))
    return annotated.withColumns({"n_items": n_items, "contaminated": n_items > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    return without(
        docs,
        store(
            _find_contaminated_pairs(docs, benchmark, matching)
            .select(*DOC_KEY)
            .distinct()
        ),
    )


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    item_windows = store(_extract_item_windows(benchmark, matching))
    candidate_windows = store(
        _extract_candidate_windows(select_key_and_text(docs), item_windows)
    )
    alignments = _find_alignments(
        _matches(candidate_windows, item_windows, matching), matching
    )

    matched_tokens = col("matched_tokens")
    verbatim_positions = when(col("verbatim"), col("covered"))
    totals = alignments.groupBy(*DOC_KEY, *_ITEM_COLUMNS).agg(
        size(_array_union_agg(col("covered"))).cast("long").alias("matched_tokens"),
        size(_array_union_agg(verbatim_positions)).alias("verbatim_tokens"),
    )
    coverage = matched_tokens / col("item_tokens")
    match_kind = when(col("verbatim_tokens") == matched_tokens, "verbatim").otherwise(
        "template"
    )
    contaminated_pairs = totals.where(matching.is_enough(matched_tokens))
    return contaminated_pairs.withColumns(
        {"coverage": coverage, "match_kind": match_kind}
    )


def _find_alignments(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the valid alignments, with their matched item positions in ``covered``.

    If a full alignment is inconsistent, its windows with at least half fixed words are evaluated
    without the rest, so an adjacent, unrelated list of numbers cannot mask a copied sentence.
    """
    item_pos = col("item_position")
    positions = sequence(item_pos, item_pos + size("slots") - 1)
    fixed_positions = F.filter(positions, lambda _, i: get("item_slots", i) == 0)
    slot_pairs = F.filter(
        arrays_zip("item_slots", "slots"), lambda pair: pair.slots != 0
    )
    is_mostly_fixed = 2 * size(fixed_positions) >= size("slots")
    alignments = matches.groupBy(
        *DOC_KEY, *_ITEM_COLUMNS, "verbatim", col("position") - item_pos
    ).agg(
        size(_array_union_agg(fixed_positions)).alias("n_fixed"),
        _array_union_agg(positions).alias("places"),
        _array_union_agg(slot_pairs).alias("pairs"),
        _array_union_agg(when(is_mostly_fixed, positions)).alias("wordy_places"),
        _array_union_agg(when(is_mostly_fixed, slot_pairs)).alias("wordy_pairs"),
    )
    has_enough_fixed = col("n_fixed") >= least("item_fixed", lit(matching.window / 2))
    is_fully_valid = col("verbatim") | (
        has_enough_fixed & matching.is_consistent(col("pairs"))
    )
    fallback_positions = when(
        matching.is_consistent(col("wordy_pairs")), col("wordy_places")
    )
    covered = when(is_fully_valid, col("places")).otherwise(fallback_positions)
    return alignments.withColumn("covered", covered).where(size("covered") > 0)


def _matches(found: DataFrame, items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return all matching windows for document-item pairs that share more than a common phrase.

    A phrase such as "which of the following is the best answer" would cross join all items and
    documents containing it, so it is only looked up for candidate pairs found by other windows.
    A slot-only template window (``is_bare``) would match anywhere in a table of numbers, so it is
    only looked up where it aligns with a window that contains a fixed word.
    """
    is_common = col("is_stock")
    is_slot_only = col("is_bare")
    flagged = _flag_common_phrases(items, matching)
    items, (n_common, n_slot_only) = store_with_metrics(
        flagged, count_if(is_common), count_if(is_slot_only)
    )
    matches = seed_matches = _skew_join(
        found, items.where(~is_common & ~is_slot_only), "window_hash"
    )
    if n_common:
        candidate_pairs = store(seed_matches.select(*DOC_KEY, "item_tag").distinct())
        probe_windows = _skew_join(candidate_pairs, items.where(is_common), "item_tag")
        matches = matches.unionByName(
            probe_windows.join(found, [*DOC_KEY, "window_hash"])
        )
    if n_slot_only:
        item_pos = col("item_position")
        anchors = seed_matches.where("has_bare and not verbatim")
        starts = anchors.select(
            *DOC_KEY, "item_tag", (col("position") - item_pos).alias("start")
        )
        probe_windows = _skew_join(
            store(starts.distinct()), items.where(is_slot_only), "item_tag"
        )
        aligned = probe_windows.withColumn("position", col("start") + item_pos).drop(
            "start"
        )
        matches = matches.unionByName(
            aligned.join(found, [*DOC_KEY, "window_hash", "position"])
        )
    return matches


def _flag_common_phrases(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Add ``is_stock`` to flag the common phrase starting at an item's most frequent window.

    The flagged span is too short to match on its own, so every match also has an unflagged window.
    Items with slot-only windows are never flagged, since the two together could form a match.
    """
    common_hashes = (
        items.groupBy("window_hash")
        .agg(n_rows())
        .where(col("n_rows") > COMMON_PHRASE_THRESHOLD)
    )
    item_pos = col("item_position")
    start = col("phrase_start")
    most_frequent_pos = min_by(item_pos, struct(-col("n_rows"), item_pos)).alias(
        "phrase_start"
    )
    common_windows = KeyCounts(common_hashes, ["window_hash"]).join(
        items.where(~col("has_bare"))
    )
    phrases = common_windows.groupBy("item_tag").agg(most_frequent_pos)
    in_phrase = (item_pos >= start) & ~matching.is_enough(
        item_pos + size("item_slots") - start
    )
    joined = items.join(phrases, "item_tag", "left")
    return joined.withColumn("is_stock", coalesce(in_phrase, lit(False))).drop(
        "phrase_start"
    )


def _skew_join(df: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to ``items`` on a ``key`` that may be skewed in ``df``."""
    key_counts = KeyCounts(df.groupBy(key).agg(n_rows()), [key])
    return key_counts.join(df, items.join(key_counts.table, key))


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate arrays into their distinct union, whose size is bounded by the item's length."""
    return array_distinct(flatten(collect_set(arrays)))


def _extract_item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Extract all windows of each distinct item, with the item's token and fixed-word counts."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        tokens = canonicalise(batch["text"])
        sizes = np.diff(tokens.bounds)
        slot_cumsum = sizes_to_offsets(tokens.slots > 0)
        lengths = np.where(
            sizes >= matching.shortest_item, np.minimum(sizes, matching.window), 0
        )
        window_groups = []
        has_slot_only = np.zeros(len(sizes), bool)
        for length in np.unique(lengths[lengths > 0]):
            starts = concat_ranges(
                tokens.bounds[:-1], np.where(lengths == length, sizes - length + 1, 0)
            )
            slot_only_starts = starts[
                slot_cumsum[starts + length] - slot_cumsum[starts] == length
            ]
            has_slot_only[
                np.searchsorted(tokens.bounds, slot_only_starts, "right") - 1
            ] = True
            for verbatim, hashes in _iter_window_hashes(tokens, length):
                window_groups.append((starts, hashes[starts], length, verbatim))
        n_fixed = sizes - np.diff(slot_cumsum[tokens.bounds])
        for name, values in (
            ("item_tokens", sizes),
            ("item_fixed", n_fixed),
            ("has_bare", has_slot_only),
        ):
            batch = batch.append_column(name, pa.array(values))
        return _build_window_rows(batch, tokens, window_groups)

    distinct_items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    schema = ", ".join(
        [*(f"{name} long" for name in _ITEM_COLUMNS), "has_bare boolean", _WINDOW_DDL]
    )
    windows = map_text_blocks(
        distinct_items.withColumn("item_tag", xxhash64("text")), extract_windows, schema
    )
    renames = {"position": "item_position", "slots": "item_slots"}
    is_slot_only = ~col("verbatim") & ~array_contains("slots", 0)
    return (
        windows.withColumn("is_bare", is_slot_only)
        .withColumnsRenamed(renames)
        .drop("verbatim")
    )


def _extract_candidate_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Extract the document windows that pass a Bloom filter built from the item windows.

    The filter's size is capped, so a very large benchmark only sends more false positives to the join.
    """
    n_windows, lengths = items.agg(count("*"), collect_set(size("item_slots"))).first()
    n_bits = min(
        max(1 << (n_windows * _BITS_PER_WINDOW).bit_length(), _LEAST_BITS), _MOST_BITS
    )
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, n_bits)
    )

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        bit_index = hashes & (n_bits - 1)
        return (bloom.value[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        tokens = canonicalise(batch["text"])
        window_groups = []
        for length in lengths:
            for verbatim, hashes in _iter_window_hashes(tokens, length):
                starts = np.flatnonzero(is_bit_set(hashes))
                text_ends = tokens.bounds[
                    np.searchsorted(tokens.bounds, starts, "right")
                ]
                candidate_starts = starts[
                    is_bit_set(hashes[starts] >> 32) & (starts + length <= text_ends)
                ]
                window_groups.append(
                    (candidate_starts, hashes[candidate_starts], length, verbatim)
                )
        return _build_window_rows(batch, tokens, window_groups)

    return map_text_blocks(texts, extract_windows, f"id long, tag long, {_WINDOW_DDL}")


def _build_bloom_filter(windows: DataFrame, n_bits: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, setting one bit for each half of every window hash."""
    hash_halves = array("window_hash", shiftright("window_hash", 32))
    hashes = windows.select(explode(hash_halves).alias("half"))
    word_index = shiftright(col("half").bitwiseAND(n_bits - 1), 6).alias("word")
    nonzero_words = (
        hashes.groupBy(word_index)
        .agg(bit_or(expr("shiftleft(1L, int(half & 63))")))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _iter_window_hashes(
    tokens: CanonicalTokens, length: int
) -> Iterator[tuple[bool, np.ndarray]]:
    """Yield the verbatim window hashes, then the template hashes, inverted to keep them distinct."""
    yield True, reduce_sliding_windows(tokens.words, length).view(np.int64)
    yield False, ~reduce_sliding_windows(tokens.template, length).view(np.int64)


def _build_window_rows(
    batch: pa.RecordBatch, tokens: CanonicalTokens, window_groups: list[tuple]
) -> Columns:
    """Build one row per window from ``(starts, hashes, length, verbatim)`` groups."""
    stacked_groups = (np.stack(np.broadcast_arrays(*group)) for group in window_groups)
    starts, hashes, lengths, verbatim = np.hstack(
        [np.zeros((4, 0), np.int64), *stacked_groups]
    )
    row_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
    return {
        **{
            name: batch[name].take(row_indices)
            for name in batch.schema.names
            if name != "text"
        },
        "window_hash": hashes,
        "verbatim": verbatim.astype(bool),
        "position": starts - tokens.bounds[row_indices],
        "slots": RaggedArray(
            tokens.slots[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
        ).to_arrow(),
    }
