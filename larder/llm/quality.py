"""Rule-based quality filtering, with the thresholds compiled into a single Spark expression.

The expression computes text statistics, evaluates every rule and flags the rows to keep. It runs
in the scan stage, with no shuffle and no UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from larder.llm.documents import text_or_empty
from larder.llm.expressions import WORD_PATTERN, let, extract_words
from larder.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]"
#: Size of the word n-grams used to detect repetition within a text.
REPEAT_WINDOW = 8
#: Lines with fewer characters than this count as short.
SHORT_LINE_LENGTH = 20
_BULLET_PATTERN = r"^\s*[-*•·▪‣]"
_ELLIPSES = ("...", "…")

#: Ratios available to rules, each mapped to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "short_line_ratio": ("n_short_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A rule that fails if ``measure`` (a count or ratio) is below ``least`` or above ``most``.

    Ratios are unreliable for very short texts, so the rule only applies to texts with at least
    ``from_words`` words. A null measure never fails a rule.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def broken_by(self, counts: Column) -> Column:
        """Return a boolean column that is true where ``counts`` violates this rule."""
        if self.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        out_of_range = (value < lit(self.least)) | (value > lit(self.most))
        return (counts.n_words >= self.from_words) & coalesce(out_of_range, lit(False))


#: Rules that apply to any kind of text.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeats_itself", "repeat_ratio", most=0.3),
)
#: Default rules for prose.
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=2.5, most=12),
    QualityRule("many_symbols", "symbol_ratio", most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.04, from_words=35),
    QualityRule("stutters", "stutter_ratio", most=0.3),
    QualityRule("duplicate_lines", "dup_line_ratio", most=0.5),
    QualityRule("short_lines", "short_line_ratio", most=0.8, from_words=50),
    QualityRule("bullet_lines", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Mapping[str, Set[str]] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct column with the fields ``counts``, ``failed_rules`` and ``kept``.

    Rows are evaluated independently, regardless of id or duplicates. Null or empty text has zero
    counts and fails as too short. Stop words from all configured languages are counted, so a wrong
    or null ``lang`` is harmless; the count is null if ``lang`` has no stop word list.
    Long texts are not truncated, empty input gives empty output, and an existing ``quality``
    column is overwritten.
    """
    return docs.withColumn("quality", _evaluate_rules(docs, rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Mapping[str, Set[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    return docs.where(_evaluate_rules(docs, rules, stop_words).kept)


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, Set[str]]
) -> Column:
    language = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    has_stop_list = coalesce(language.isin(*stop_words), lit(True))
    all_stop_words = set().union(*stop_words.values())
    stop_word_forms = sorted(
        all_stop_words | {word.capitalize() for word in all_stop_words}
    )
    text = text_or_empty()

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed.words, parsed.lines
        metrics = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": when(
                has_stop_list,
                _count_where(words, lambda word: word.isin(stop_word_forms)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": _count_where(
                words, lambda word, i: word == get(words, i - 1)
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_short_lines": _count_where(
                lines, lambda line: F.length(line) < SHORT_LINE_LENGTH
            ),
            "n_bullet_lines": _count_where(
                lines, lambda line: line.rlike(_BULLET_PATTERN)
            ),
            "n_ellipsis_lines": _count_where(lines, _ends_with_ellipsis),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    def apply_rules(counts: Column) -> Column:
        violations = [when(rule.broken_by(counts), rule.name) for rule in rules]
        failed_rules = F.filter(
            array(*violations).cast("array<string>"), lambda name: name.isNotNull()
        )
        passed = size(failed_rules) == 0
        return struct(
            counts.alias("counts"),
            failed_rules.alias("failed_rules"),
            passed.alias("kept"),
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = struct(extract_words(text).alias("words"), non_blank_lines.alias("lines"))
    return let(let(parsed, compute_counts), apply_rules)


def _count_where(items: Column, predicate: Callable[..., Column]) -> Column:
    return size(F.filter(items, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    return exists(lit(list(_ELLIPSES)), lambda ellipsis: line.endswith(ellipsis))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(1), size(word_hashes) - (REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram.window == prev_ngram.window) | (
                ngram.window == next_ngram.window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_duplicate_words(ngram_hashes: Column) -> Column:
        def with_position(ngram_hash: Column, i: Column) -> Column:
            return struct(ngram_hash.alias("window"), i.alias("start"))

        starts = let(
            sort_array(transform(ngram_hashes, with_position)), find_duplicate_starts
        )
        # Most texts have no duplicate n-grams and can skip the sort.
        has_duplicates = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    word_hashes = transform(words, lambda word: xxhash64(word))
    return when(
        size(words) > REPEAT_WINDOW,
        let(let(word_hashes, hash_ngrams), count_duplicate_words),
    ).otherwise(0)
