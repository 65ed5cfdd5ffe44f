"""Detect license notices using an ordered table of signature rules.

A rule's regex runs only on texts that contain all its keywords, so most texts need just one pass
over their words. A match nested in another is suppressed, such as "general public license" in
"lesser general public license". Other overlaps are resolved in favour of the higher priority.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from importlib.resources import files
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from larder.llm.documents import text_or_empty
from larder.llm.tasks import distribute_package

_DETECTION_DDL = (
    "rule string, label string, priority int, start long, stop long, suppressed boolean"
)
_SCAN_RESULT_DDL = f"struct<n_words long, detections array<struct<{_DETECTION_DDL}>>>"
#: Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else 0x20
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class LicenseRule:
    """A license detection rule. See ``license_rules.txt`` for the syntax."""

    label: str
    priority: int
    pattern: str

    @cached_property
    def keywords(self) -> frozenset[bytes]:
        """Words required in every match: the pattern's literal words outside any parentheses."""

        def mask_group(group: re.Match) -> str:
            alternatives = group[1].split("|")
            has_edge_space = (
                all(x[edge:][:1] == " " for x in alternatives) for edge in (0, -1)
            )
            return " " if any(has_edge_space) else "#"

        masked, n_replaced = self.pattern, True
        while n_replaced:
            masked, n_replaced = re.subn(
                r"\(([^()]*)\)(?:[?*+]|\{[\d,]+\})?", mask_group, masked
            )
        if "|" in masked or re.search(r" [?*{]", masked):
            return frozenset()
        return frozenset(word.encode() for word in masked.split() if word.isalnum())

    @cached_property
    def regex(self) -> re.Pattern[bytes]:
        """The compiled whole-word pattern. The text must be padded with a space at both ends."""
        return re.compile(f" (?:{self.pattern})(?= )".encode())


@cache
def standard_signatures() -> tuple[LicenseRule, ...]:
    """Load the built-in rules in file order."""
    rules_file = files(__package__).joinpath("license_rules.txt")
    lines = rules_file.read_text(encoding="utf-8").splitlines()
    rows = (
        line.split(maxsplit=2) for line in lines if line and not line.startswith("#")
    )
    return tuple(
        LicenseRule(label, int(priority), pattern) for label, priority, pattern in rows
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan for license notices, adding ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection holds its rule's pattern, label and priority, a zero-based word range
    ``[start, stop)`` and a ``suppressed`` flag. ``licenses`` lists the sorted labels of unsuppressed
    detections, and ``score`` is their highest priority divided by 100. A text with no detections
    (e.g. null or empty) gets empty lists and a score of 0. Rows are scanned independently of ids.
    Texts are not truncated, empty input gives empty output, and same-named columns are overwritten.
    """
    rules = tuple(standard_signatures() if signatures is None else signatures)
    keywords = frozenset().union(*(rule.keywords for rule in rules))
    result_type = to_arrow_type(DataType.fromDDL(_SCAN_RESULT_DDL))

    def scan(texts: pa.Array) -> pa.Array:
        results = []
        for text in texts:
            words = (
                text.as_buffer().to_pybytes().translate(_NORMALISATION_TABLE).split()
            )
            matched_keywords = keywords.intersection(words)
            candidate_rules = [
                rule for rule in rules if rule.keywords <= matched_keywords
            ]
            detections = (
                _mark_suppressed(list(_matches(words, candidate_rules)))
                if candidate_rules
                else []
            )
            results.append({"n_words": len(words), "detections": detections})
        return pa.array(results, result_type)

    distribute_package(docs.sparkSession)
    scan_udf = arrow_udf(scan, _SCAN_RESULT_DDL)
    scanned = docs.withColumn("detections", scan_udf(text_or_empty()))
    scan_result = col("detections")
    unsuppressed = F.filter(
        scan_result.detections, lambda detection: ~detection.suppressed
    )
    return scanned.withColumns(
        {
            "n_words": scan_result.n_words,
            "detections": scan_result.detections,
            "licenses": distinct_labels(unsuppressed),
            "score": coalesce(array_max(unsuppressed.priority) / 100, lit(0.0)),
        }
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return sort_array(array_distinct(detections.label))


def _matches(words: list[bytes], rules: list[LicenseRule]) -> Iterator[dict]:
    text = b" %b " % b" ".join(words)
    for rule in rules:
        word_offset = byte_offset = 0
        for match in rule.regex.finditer(text):
            word_offset += text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield {
                "rule": rule.pattern,
                "label": rule.label,
                "priority": rule.priority,
                "start": word_offset,
                "stop": word_offset + match[0].count(b" "),
            }


def _mark_suppressed(detections: list[dict]) -> list[dict]:
    """Flag nested matches and lower-priority overlaps. Stable sorts give ties to the earlier rule."""
    detections.sort(
        key=lambda detection: (
            detection["start"],
            -detection["stop"],
            -detection["priority"],
        )
    )
    max_stop = 0
    for detection in detections:
        detection["suppressed"] = detection["stop"] <= max_stop
        max_stop = max(max_stop, detection["stop"])
    covered_positions: set[int] = set()
    for detection in sorted(detections, key=lambda detection: -detection["priority"]):
        span = range(detection["start"], detection["stop"])
        detection["suppressed"] |= not covered_positions.isdisjoint(span)
        if not detection["suppressed"]:
            covered_positions.update(span)
    return detections
