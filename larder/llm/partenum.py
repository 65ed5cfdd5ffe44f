"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have similar sizes, and within a size *band* their Hamming distance is at most ``k``.
The element domain is partitioned into more than ``k / 2`` *parts*, so in some part two similar
sets differ by at most one element. Each part is partitioned again into three *cells*, and every
subset of two cells yields a signature: a hash of the set's elements in those cells. The subset
that excludes the differing cell gives both sets the same signature.

The scheme uses a few more parts than strictly required. This guarantees that similar sets share a
known minimum number of signatures, which lets the join skip each set's most frequent ones.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from larder.llm.arrays import RaggedArray, sizes_to_offsets, combine, concat_ranges

_NUM_CELLS = 3
_SUBSETS = [list(subset) for subset in combinations(range(_NUM_CELLS), _NUM_CELLS - 1)]
#: Extra parts to add: a fraction of the required minimum, plus a fixed count.
_SPARE_SHARE, _SPARE_PARTS = 0.25, 3
_MAX_SET_SIZE = 2**31


class BandEntries(NamedTuple):
    """One entry per set and size band in which it may match a similar set: its own or the next."""

    owner: np.ndarray
    band: np.ndarray
    n_parts: np.ndarray
    #: Any similar set in the band shares at least this many of the entry's signatures.
    n_needed: np.ndarray

    @property
    def n_signatures(self) -> np.ndarray:
        """The number of signatures for each entry."""
        return self.n_parts * len(_SUBSETS)


class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``threshold``."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(100_000)
        # Each band spans two factors of 1 / threshold, so only half of the sets need a second band.
        growth_factor = max(self.threshold**-2, Fraction(5, 4))
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(int((upper_bounds[-1] + 1) * growth_factor), _MAX_SET_SIZE)
            )
        self._tops = np.array(upper_bounds)

    def entries(self, sizes: np.ndarray) -> BandEntries:
        """Return band entries for the given set sizes. An empty set gets one with no signatures."""
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        primary_band = np.searchsorted(self._tops, sizes)
        n_bands = 1 + (max_match_size > self._tops[primary_band])
        set_index = np.repeat(np.arange(len(sizes)), n_bands)
        band = concat_ranges(primary_band, n_bands)
        upper_bound = self._tops[band]
        min_parts = self._distance(2 * upper_bound) // 2 + 1
        n_parts = (
            min_parts + (min_parts * _SPARE_SHARE).astype(int) + _SPARE_PARTS
        ) * (upper_bound > 0)
        distance = self._distance(
            sizes[set_index] + np.minimum(upper_bound, max_match_size[set_index])
        )
        # One difference in a part changes all but one of its signatures; a second can change the last.
        min_shared = np.maximum(
            _NUM_CELLS * n_parts - (_NUM_CELLS - 1) * distance, 2 * n_parts - distance
        )
        return BandEntries(set_index, band, n_parts, np.maximum(min_shared, 1))

    def signatures(self, sets: RaggedArray, entries: BandEntries) -> RaggedArray:
        """Compute each entry's signatures from sets of sorted hashes.

        A signature's lowest bit matches its band's, which distinguishes a set's two entries.
        """
        entry_sets = sets.take(entries.owner)
        entry_index = entry_sets.owners()
        cell_offsets = sizes_to_offsets(entries.n_parts * _NUM_CELLS)
        leading_bits = (entry_sets.values >> np.uint64(34)).astype(np.int64)
        cell_index = cell_offsets[entry_index] + (
            leading_bits * np.diff(cell_offsets)[entry_index] >> 30
        )
        # Cells are hash ranges, so a sorted set's elements are already ordered by cell.
        cell_contents = RaggedArray(
            entry_sets.values,
            sizes_to_offsets(np.bincount(cell_index, minlength=cell_offsets[-1])),
        )
        cell_hashes = _hash_sets(cell_contents).reshape(-1, _NUM_CELLS)
        subset_hashes = np.stack(
            [cell_hashes[:, subset].sum(axis=1) for subset in _SUBSETS], axis=1
        ).ravel()
        band = np.repeat(entries.band, entries.n_signatures).astype(np.uint64)
        position_key = band << np.uint64(40) | concat_ranges(
            0, entries.n_signatures
        ).astype(np.uint64)
        one = np.uint64(1)
        return RaggedArray(
            combine(subset_hashes, position_key) << one | band & one,
            sizes_to_offsets(entries.n_signatures),
        )

    def _distance(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of this combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)


def _hash_sets(sets: RaggedArray) -> np.ndarray:
    """Compute a hash of each set that is additive over disjoint sets."""
    prefix_sums = np.insert(np.cumsum(combine(sets.values, np.uint64(1))), 0, 0)
    return np.diff(prefix_sums[sets.bounds])
