"""Word shingling and exact Jaccard similarity checks on shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    hash_words,
    concat_ranges,
    reduce_sliding_windows,
)
from larder.llm.partenum import PartEnum


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for matching two texts as near duplicates.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text
    forms a single shingle. Null, empty or whitespace-only text has no shingles and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    @cached_property
    def scheme(self) -> PartEnum:
        """The PartEnum signature scheme for this threshold."""
        return PartEnum(self.threshold)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        word_hashes = hash_words(pc.ascii_lower(texts))
        # Zero-pad each text so that a short one still forms a full shingle.
        padded_offsets = sizes_to_offsets(word_hashes.sizes + self.shingle_words - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_hashes.sizes)] = (
            word_hashes.values
        )
        counts = np.maximum(
            word_hashes.sizes - self.shingle_words + 1, word_hashes.sizes > 0
        )
        hashes = reduce_sliding_windows(padded, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        shingles = RaggedArray(hashes, sizes_to_offsets(counts))
        for start, stop in pairwise(shingles.bounds.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[shingles.starts[counts > 0]] = True
        return shingles.where(is_first_occurrence)

    def links(
        self, sets: RaggedArray, all_pairs: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar sets: all of them if ``all_pairs``, else a spanning forest.

        Sets must be non-empty. Each visited set is compared only with unvisited ones, so in the
        spanning forest, near duplicates matched by the same set are never compared with each other.
        """
        numerator, denominator = self.scheme.threshold.as_integer_ratio()
        unique_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets, sizes = RaggedArray(shingle_ids, sets.bounds), sets.sizes
        in_current = np.zeros(len(unique_shingles), bool)
        unvisited, stack, candidates = np.arange(len(sizes)), [], None
        while len(unvisited):
            if not stack:
                stack, unvisited, candidates = [unvisited[0]], unvisited[1:], None
                continue
            current, candidates = stack.pop(), candidates or sets.take(unvisited)
            current_shingles = shingle_ids[
                sets.bounds[current] : sets.bounds[current + 1]
            ]
            in_current[current_shingles] = True
            overlaps = np.add.reduceat(
                in_current[candidates.values], candidates.starts, dtype=np.int64
            )
            in_current[current_shingles] = False
            is_similar = (
                overlaps * (denominator + numerator)
                >= (sizes[current] + sizes[unvisited]) * numerator
            )
            yield from ((current, other) for other in unvisited[is_similar])
            if is_similar.any() and not all_pairs:
                stack.extend(unvisited[is_similar])
                unvisited, candidates = unvisited[~is_similar], None
