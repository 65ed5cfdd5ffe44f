"""Normalize Australian phone numbers in DataFrames and SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Match +61, or a bare 61 or trunk prefix 0 if the number has at least ten characters,
# then capture the area code and two groups of up to four characters.
_PHONE_PATTERN = r"^(?:\+61|(?=.{10})(?:61|0))(.?)(.{0,4})(.{0,4}).*"


def _format_phone_sql(phone_expr: str) -> str:
    cleaned = f"regexp_replace({phone_expr}, '[^0-9+]', '')"
    formatted = f"regexp_replace({cleaned}, r'{_PHONE_PATTERN}', '+61 $1 $2 $3')"
    return f"IF({cleaned} RLIKE r'{_PHONE_PATTERN}', {formatted}, 'invalid')"


def format_phone(column: str) -> Column:
    """Format ``column`` as ``+61 A BBBB CCCC``, or ``invalid`` if not an Australian number."""
    return expr(_format_phone_sql(f"`{column}`"))


def register_format_phone(spark: SparkSession, namespace: str) -> str:
    """Create or replace the formatter as a SQL function in ``namespace``; return its full name."""
    qualified_name = f"{namespace}.format_phone_number"
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {qualified_name}(phone string) RETURNS string "
        "COMMENT 'An Australian phone number as +61 A BBBB CCCC, or invalid' "
        f"RETURN {_format_phone_sql('phone')}"
    )
    return qualified_name
