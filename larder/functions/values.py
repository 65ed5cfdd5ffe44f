"""Strict conversions from strings to typed values.

Spark's casts are lenient: they trim whitespace and accept ``2024`` as a date or ``1d`` as a
number. Each conversion here validates the format first and returns null for invalid input.
They are SQL templates because a load applies about 150 of them, and Spark parses one string much
faster than it builds the same expression tree through individual calls from Python.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ValueType:
    """A Spark type and the SQL template that parses it from the ``$text`` placeholder."""

    spark_type: str
    template: str

    def read(self, input_expr: str) -> str:
        """Return SQL that parses the SQL expression ``input_expr``, yielding null if invalid."""
        return self.template.replace("$text", input_expr)


def _if_matches_sql(pattern: str, value_sql: str) -> str:
    return rf"IF($text RLIKE r'\A{pattern}\z', {value_sql}, NULL)"


_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d++)?"

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

TEXT = ValueType("string", "$text")
DOUBLE = ValueType(
    "double", _if_matches_sql(_DECIMAL_PATTERN, "try_cast($text AS double)")
)
DATE = ValueType("date", _if_matches_sql(_DATE_PATTERN, "try_cast($text AS date)"))
TIMESTAMP = ValueType(
    "timestamp_ntz",
    _if_matches_sql(
        f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}", "try_cast($text AS timestamp_ntz)"
    ),
)
BOOLEAN = ValueType(
    "boolean",
    "CASE WHEN lower($text) IN ('true', 'yes', '1') THEN true"
    " WHEN lower($text) IN ('false', 'no', '0') THEN false END",
)
# Spark's JSON parsers ignore anything after the first value. A string that parses both as an
# object member and as an array element is a single value with no trailing content.
JSON = ValueType(
    "string",
    f"""IF(from_json('{{"value":' || $text || ',"end":1}}', 'end int', {STRICT_JSON_OPTIONS}).end = 1"""
    " AND json_array_length('[' || $text || ',0]') = 2, $text, NULL)",
)


def _integer_type(spark_type: str, precision: int) -> ValueType:
    rounded = f"try_cast(try_cast($text AS decimal({precision}, 0)) AS {spark_type})"
    # Check the magnitude first: rounding 1e-99999999 as a decimal would stall a task for minutes.
    magnitude = "abs(try_cast($text AS double))"
    value_sql = (
        f"CASE WHEN {magnitude} < 0.1 THEN 0 WHEN {magnitude} < 1e20 THEN {rounded} END"
    )
    return ValueType(spark_type, _if_matches_sql(_DECIMAL_PATTERN, value_sql))


BIGINT = _integer_type("bigint", 19)


def bounded_int(max_digits: int) -> ValueType:
    """Return an integer type of at most ``max_digits`` digits that rounds half away from zero."""
    return _integer_type("int", max_digits)


def bounded_text(max_length: int) -> ValueType:
    """Return a string type of at most ``max_length`` characters."""
    return ValueType("string", f"IF(length($text) <= {max_length}, $text, NULL)")
