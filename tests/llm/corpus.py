"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import collect_rows

#: Passthrough columns whose names collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "tag",
    "row",
    "slice",
    "n_rows",
    "carried_0",
    "start",
    "path",
    "cell",
    "a.b c",
]
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_STOP_WORDS = "the of and to in".split()


def generate_text(seed, n_words):
    """Generate random words with periodic stop words. Different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if i % 5 == 2
            else "".join(rng.choices(ascii_lowercase, k=6))
        )
        for i in range(n_words)
    )


#: ``(doc_id, text)`` rows covering null, empty, whitespace-only, non-ASCII and very long texts, a
#: duplicate row, an id with two different texts, and null ids.
EDGE_CASE_ROWS = [
    (-5, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "Één woord\x00 日本語 🙂\x1c\n\nÉÉN"),
    (9004, generate_text("long", 30_000)),
    (9005, generate_text("twice", 70)),
    (9005, generate_text("twice", 70)),
    (9006, generate_text("one", 60)),
    (9006, generate_text("other", 60)),
    (None, generate_text("nameless", 60)),
    (None, generate_text("unnamed", 60)),
    (None, None),
]


def make_corpus(spark, rows, extra_columns=()):
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    Adds ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value.
    """
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    literal_columns = (
        lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )
    return spark.createDataFrame(table).repartition(3).select("*", *literal_columns)


def results(df, *columns):
    """Collect ``columns`` as tuples, asserting that ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = collect_rows(df, *columns, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    assert all(list(row[len(columns) :]) == CONFLICTING_COLUMNS for row in rows)
    return [row[: len(columns)] for row in rows]


def words(text):
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").translate(_LOWER)


def rank(doc_id):
    """Return a sort key that orders document ids with nulls last."""
    return float("inf") if doc_id is None else doc_id


def assert_no_python_udfs(plans):
    """Assert that none of the query plans runs Python on the executors."""
    assert plans and not any(re.search("Python|Pandas|InArrow", plan) for plan in plans)
