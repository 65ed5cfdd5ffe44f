"""Parse CSV records by position and validate them against a source's schema.

The output has the source's typed columns plus three error columns, ``reason``, ``column_name``
and ``record_text``, which are null for valid records. ``reason`` is either ``field_count``, which
also covers unclosed quotes, or ``bad_value``. For ``bad_value``, ``column_name`` is the leftmost
column that failed to parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from larder.functions.values import TEXT
from larder.sources.records import QUOTED_TEXT_PATTERN
from larder.sources.schemas import Source
from larder.storage.catalog import quote

#: Case-sensitive field values treated as null, in addition to the empty string.
NULL_TOKENS = ("null",)

_MALFORMED_COLUMN = "_malformed"
# Matches a field and its leading comma. An unclosed quote consumes the rest of the record.
_FIELD_PATTERN = rf',((?:"{QUOTED_TEXT_PATTERN}"?+)?+[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'\A"{QUOTED_TEXT_PATTERN}\z'


def parse_records(
    records: DataFrame, source: Source, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse and validate the complete CSV records in ``record_text``, preserving other columns."""
    passthrough_columns = [
        column for column in records.columns if column != "record_text"
    ]
    raw_exprs = {
        name: _nullify_tokens_sql(name, null_tokens) for name in source.columns
    }
    aliases = {name: f"_value_{name}" for name in source.columns}
    typed_exprs = [
        f"{dtype.read(raw_exprs[name])} AS {aliases[name]}"
        for name, dtype in source.fields.items()
    ]
    # Use a generator so the split runs once instead of being duplicated into each filter.
    return (
        records.selectExpr("*", f"inline({_split_record_sql(source)})")
        .selectExpr("*", *typed_exprs)
        .selectExpr(
            "*", f"{_fault(source, _MALFORMED_COLUMN, raw_exprs, aliases)} AS _fault"
        )
        .selectExpr(
            *(f"{alias} AS {name}" for name, alias in aliases.items()),
            *passthrough_columns,
            "_fault.*",
            "IF(_fault IS NULL, NULL, record_text) AS record_text",
        )
    )


def select_valid_rows(parsed_df: DataFrame, source: Source) -> DataFrame:
    """Return the typed source columns of the records that passed validation."""
    return parsed_df.where("reason IS NULL").selectExpr(*source.columns)


def build_validation_column(
    source: Source, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Build a single expression for the ``(reason, column_name)`` error of ``record_text``.

    This allows records from multiple sources to be validated in one scan.
    """
    raw_exprs = {
        name: _nullify_tokens_sql(f"record.{name}", null_tokens)
        for name in source.columns
    }
    typed_exprs = {
        name: dtype.read(raw_exprs[name]) for name, dtype in source.fields.items()
    }
    error_sql = _fault(source, f"record.{_MALFORMED_COLUMN}", raw_exprs, typed_exprs)
    return expr(f"transform({_split_record_sql(source)}, record -> {error_sql})[0]")


def _split_record_sql(source: Source) -> str:
    """Build SQL to split ``record_text`` into a one-struct array of fields and a malformed flag.

    Spark's built-in CSV parser is avoided as it alters line breaks and some characters in values.
    """
    unquote_template = """IF(field LIKE '"%"',
        replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    struct_fields = (
        f"'{name}', {unquote_template.replace('field', f'get(fields, {index})')}"
        for index, name in enumerate(source.columns)
    )
    has_unclosed_quote = f"element_at(fields, -1) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}'"
    is_malformed = f"size(fields) != {len(source.columns)} OR {has_unclosed_quote}"
    return f"""transform(array(regexp_extract_all(',' || record_text, r'{_FIELD_PATTERN}')),
        fields -> named_struct({", ".join(struct_fields)}, '{_MALFORMED_COLUMN}', {is_malformed}))"""


def _nullify_tokens_sql(field: str, null_tokens: Sequence[str]) -> str:
    """Build SQL that replaces empty strings and null tokens in a field with null."""
    return (
        f"IF({field} IN ({', '.join(map(quote, ['', *null_tokens]))}), NULL, {field})"
    )


def _fault(
    source: Source,
    is_malformed: str,
    raw_exprs: dict[str, str],
    typed_exprs: dict[str, str],
) -> str:
    """Build SQL for the ``(reason, column_name)`` error from raw and typed field expressions."""

    def build_error_struct(reason: str, column: str) -> str:
        return f"named_struct('reason', '{reason}', 'column_name', CAST({column} AS string))"

    bad_value_cases = (
        f"WHEN {typed_exprs[name]} IS NULL AND {raw_exprs[name]} IS NOT NULL"
        f" THEN {build_error_struct('bad_value', quote(name))}"
        for name, dtype in source.fields.items()
        if dtype != TEXT
    )
    field_count_case = (
        f"WHEN {is_malformed} THEN {build_error_struct('field_count', 'NULL')}"
    )
    return f"CASE {field_count_case} {' '.join(bad_value_cases)} END"
