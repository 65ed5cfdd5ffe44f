"""Extract typed fields and top-level keys from JSON string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    expr,
    from_json,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    when,
)

from larder.functions.values import STRICT_JSON_OPTIONS, ValueType


def unpack_json(
    df: DataFrame, json_col: str, **fields: tuple[str, ValueType]
) -> DataFrame:
    """Parse ``json_col`` once per row and replace it with one column per ``name=(path, type)``.

    Paths are case-sensitive and use dot notation for nested objects. Each leaf is read as a string
    and then cast, so quoted numbers and booleans are accepted, and an invalid field does not affect
    the others.
    """
    schema = _build_string_struct_ddl(path.split(".") for path, _ in fields.values())
    parsed = expr(f"from_json({json_col}, '{schema}', {STRICT_JSON_OPTIONS})")
    columns = {
        name: expr(dtype.read(f"_parsed.{path}"))
        for name, (path, dtype) in fields.items()
    }
    return (
        df.withColumn("_parsed", parsed).withColumns(columns).drop("_parsed", json_col)
    )


def _build_string_struct_ddl(paths: Iterable[list[str]]) -> str:
    subpaths: dict[str, list[list[str]]] = {}
    for key, *rest in paths:
        subpaths.setdefault(key, []).extend([rest] if rest else [])
    fields = (
        f"{key}:{_build_string_struct_ddl(rest) if rest else 'string'}"
        for key, rest in subpaths.items()
    )
    return f"struct<{','.join(fields)}>"


def json_members(json_col: Column) -> Column:
    """Return the top-level ``(json_key, value_type)`` pairs of a JSON object.

    Duplicate keys are listed once, with the type of their last value.
    """
    # Prefix every JSON string with "s" to distinguish "true" from true once parsed as strings.
    tagged_json = regexp_replace(json_col, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    members = from_json(tagged_json, "map<string,string>")
    keys = reverse(map_keys(members))
    values = reverse(map_values(members))

    def describe_members(parsed: Column) -> Column:
        def describe_member(key: Column) -> Column:
            value = parsed["values"][array_position(parsed["keys"], key) - 1]
            return struct(
                substr(key, lit(2)).alias("json_key"),
                _infer_json_type(value).alias("value_type"),
            )

        return transform(array_distinct(parsed["keys"]), describe_member)

    # Wrap keys and values in a single-element array so they are evaluated once, not once per key.
    return transform(
        array(struct(keys.alias("keys"), values.alias("values"))), describe_members
    )[0]


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = substring(tagged_value, 1, 1)
    return (
        when(tagged_value.isNull(), "json_null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
