"""Encode text with a ``tokenizers`` file, caching pre-token ids to avoid repeated encoding."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, islice
from pathlib import Path
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from larder.llm.arrays import RaggedArray, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Per-process cache limits: the number of pre-tokens, and the length of each in characters.
_REMEMBERED, _REMEMBERED_LENGTH = 1_000_000, 32
_ENCODE_BATCH_SIZE = 4096


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that loads its encoder within a task.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by ``TOKENIZER_DIR``.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = spark.sparkContext.broadcast(
        tokenizer_file.read_text(encoding="utf-8")
    )
    return lambda: _load_encoder(definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Produces the same ids as ``tokenizers``, with no added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        config = json.loads(definition)
        self._borders = (
            _ByteLevelBoundaries(config) if _ByteLevelBoundaries.suit(config) else None
        )
        self._known: dict[str, bytes] = {}

    def pre_tokens(self, texts: pa.Array) -> RaggedArray:
        """Split each text into segments that the tokenizer encodes independently.

        Text is split only where the adjacent characters guarantee a boundary. A segment is usually
        one pre-token and occasionally several. For unsupported tokenizers it is the whole text.
        """
        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        content = content[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._borders:
            self._borders.mark(content.to_pybytes(), is_boundary)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), content
        )
        return RaggedArray(segments, np.searchsorted(boundaries, offsets))

    def count_pieces(self, pre_tokens: pa.Array) -> list[int]:
        """Return the token count of each string."""
        return list(
            map(len, self._encodings(pre_tokens.to_numpy(zero_copy_only=False)))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        segments = self.pre_tokens(texts)
        dict_encoded = segments.values.dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids = RaggedArray(
            np.frombuffer(b"".join(packed), np.uint32), sizes_to_offsets(sizes)
        )
        return RaggedArray(dict_encoded.indices.to_numpy(), segments.bounds).expand(ids)

    def _packed_ids(self, pre_tokens: np.ndarray) -> list[bytes]:
        """Return each distinct pre-token's ids as 32-bit integers, encoding only cache misses."""
        packed = list(map(self._known.get, pre_tokens))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, encoding in zip(cache_misses, self._encodings(pre_tokens[cache_misses])):
            packed[i] = array("I", encoding.ids).tobytes()
            if len(pre_tokens[i]) <= _REMEMBERED_LENGTH:
                self._known[pre_tokens[i]] = packed[i]
        if len(self._known) > _REMEMBERED:
            # Evict the newest entries, since frequent pre-tokens tend to be cached first.
            self._known = dict(islice(self._known.items(), _REMEMBERED // 2))
        return packed

    def _encodings(self, strings: Iterable[str]) -> Iterator[Encoding]:
        for batch in batched(strings, _ENCODE_BATCH_SIZE):
            yield from self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )


class _ByteLevelBoundaries:
    """Finds positions where the standard byte-level regex always starts a new pre-token.

    These are whitespace after a non-whitespace character, and punctuation after a letter or digit.
    """

    @staticmethod
    def suit(config: dict) -> bool:
        """Return whether the tokenizer applies the standard byte-level regex to unmodified input."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        context_flags = ("lstrip", "rstrip", "single_word")
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[flag]
                for token in config["added_tokens"]
                for flag in context_flags
            )
        )

    def __init__(self, config: dict) -> None:
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._is_blank = np.isin(np.arange(256), list(whitespace.encode()))
        self._may_begin = self._is_blank | np.isin(
            np.arange(256), list(punctuation.encode())
        )
        self._may_end_space = self._endings(
            filter(str.isspace, map(chr, range(0x10000)))
        )
        self._ends_word = self._endings(filter(str.isalnum, map(chr, range(0x800))))

    def mark(self, content: bytes, is_boundary: np.ndarray) -> None:
        """Set ``is_boundary`` at each boundary in UTF-8 ``content``, except inside added tokens."""
        data = np.frombuffer(content, np.uint8)
        candidates = np.flatnonzero(self._may_begin[data])
        prev_bytes = data.take(candidates - 2, mode="clip"), data.take(
            candidates - 1, mode="clip"
        )
        is_space = self._is_blank[data[candidates]]
        is_boundary[candidates] = np.where(
            is_space, ~self._may_end_space[prev_bytes], self._ends_word[prev_bytes]
        )
        for token in self._added:
            position = -1
            while (position := content.find(token, position + 1)) >= 0:
                is_boundary[position + 1 : position + len(token)] = False

    @staticmethod
    def _endings(characters: Iterable[str]) -> np.ndarray:
        """Build a lookup table of possible final byte pairs for text ending in any of ``characters``."""
        table = np.zeros((256, 256), bool)
        for encoded in map(str.encode, characters):
            table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
        return table
