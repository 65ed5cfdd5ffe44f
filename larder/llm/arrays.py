"""Vectorised word splitting and sliding-window hashing for batches of text, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Lists stored as flat values and offsets: list ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray | pa.Array
    bounds: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each list."""
        return self.bounds[:-1]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.starts)), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each list by a boolean mask."""
        return RaggedArray(
            self.values.take(np.flatnonzero(mask)), sizes_to_offsets(mask)[self.bounds]
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values.take(concat_ranges(self.bounds[indices], sizes)),
            sizes_to_offsets(sizes),
        )

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return a view of the lists in the index range ``[start, stop)``."""
        offsets = self.bounds[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value ``n`` with the values of list ``n`` in ``lookup``."""
        values, offsets = lookup.take(self.values)
        return RaggedArray(values, offsets[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned hashes as Spark's signed longs."""
        return pa.ListArray.from_arrays(self.bounds, self.values.view(np.int64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ragged(arrays: Iterable[RaggedArray]) -> RaggedArray:
    """Concatenate ragged arrays in order."""
    values, sizes = zip(*((array.values, array.sizes) for array in arrays))
    return RaggedArray(np.concatenate(values), sizes_to_offsets(np.concatenate(sizes)))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    run_starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], run_starts, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = RaggedArray(
        word_lists.flatten(),
        sizes_to_offsets(pc.list_value_length(word_lists).to_numpy()),
    )
    return words.where(pc.binary_length(words.values).to_numpy() > 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split each text into words and hash each word."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    return RaggedArray(
        hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], words.bounds
    )


def combine(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each pair of 64-bit values into an order-sensitive hash."""
    mixed = first * _GOLDEN_GAMMA + second
    for multiplier in _SPLITMIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each window ``values[n:n + window_size]``, doubling the covered span at each step.

    By default this hashes each window. The two spans merged in a step may overlap. Results are
    undefined for windows that extend past the end of the array.
    """
    values = np.concatenate([values, np.zeros(window_size - 1, values.dtype)])
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values
