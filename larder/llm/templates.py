"""Normalize text to a template by replacing numbers, names and units with typed placeholders.

"Tom walks 3 miles" and "Priya walks twelve km" both become "<name> walks <number> <unit>". Case
and punctuation are dropped. Token types do not depend on context, so a passage has the same
template wherever it appears.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import RaggedArray, hash_strings, split_words
from larder.llm.stop_words import STOP_WORDS

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half twice""".split()
)
UNITS = """% percent $ € £ ¥ dollar dollars euro euros cent cents yen ° degree degrees
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet ft yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups pint pints
    sec second seconds min minute minutes hour hours day days week weeks month months year years
    """.split()
#: Pronouns change along with names, but not one-to-one, so they are not treated as slots.
PRONOUNS = "he she him her his hers himself herself".split()
#: Common sentence openers that should not be treated as names when capitalized.
SENTENCE_STARTERS = """after all before each every find he her his how i if she so suppose then there these
    those we what when where who why you""".split()

_NON_NAME_WORDS = sorted(set(SENTENCE_STARTERS).union(*STOP_WORDS.values()))
# Captures tokens that need no surrounding whitespace, and also matches all word separators.
_TOKEN_BOUNDARY_PATTERN = (
    r"(\pN+(?:[.,]\pN+)*|[%$€£¥°\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM]"
)
_NUMBER, _UNIT, _NAME, _PRONOUN = (np.uint64(code) for code in (1, 2, 3, 4))


class CanonicalTokens(NamedTuple):
    """The tokens of a block of texts, stored as flat arrays."""

    bounds: np.ndarray
    #: Hash of each lowercased token.
    words: np.ndarray
    #: Same as ``words``, but with typed tokens replaced by their type code.
    template: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        """The word hash of each number, unit and name token, and 0 for all other tokens."""
        return np.where(self.template <= _NAME, self.words, 0)


def canonicalise(texts: pa.Array) -> CanonicalTokens:
    """Split texts into typed tokens, classifying each distinct word only once per block."""
    raw_words = split_words(texts)
    encoded = pc.ascii_trim(raw_words.values, ".,;:!?").dictionary_encode()
    tokens = split_words(
        pc.replace_substring_regex(encoded.dictionary, _TOKEN_BOUNDARY_PATTERN, r" \1 ")
    )
    lowercased = pc.utf8_lower(tokens.values)
    first_chars = pc.utf8_slice_codeunits(tokens.values, 0, 1)

    def is_in(vocabulary: list[str]) -> pa.Array:
        return pc.is_in(lowercased, value_set=pa.array(vocabulary, lowercased.type))

    type_masks = {
        _NUMBER: pc.or_(pc.utf8_is_numeric(first_chars), is_in(NUMBER_WORDS)),
        _UNIT: is_in(UNITS),
        _NAME: pc.and_not(pc.utf8_is_upper(first_chars), is_in(_NON_NAME_WORDS)),
        _PRONOUN: is_in(PRONOUNS),
    }
    word_hashes = hash_strings(lowercased)
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()]
    template = np.select(conditions, list(type_masks), word_hashes)
    tokens_by_word = RaggedArray(np.arange(len(word_hashes)), tokens.bounds)
    token_indices, bounds = RaggedArray(
        encoded.indices.to_numpy(), raw_words.bounds
    ).expand(tokens_by_word)
    return CanonicalTokens(bounds, word_hashes[token_indices], template[token_indices])
