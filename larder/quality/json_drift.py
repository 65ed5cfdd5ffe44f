"""Detect schema drift in JSON columns. A misspelled key or changed type reads as null in silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, expr, inline, lit, when

from larder.functions.documents import json_members
from larder.functions.values import JSON
from larder.silver.build import BronzeReader
from larder.storage.scratch import materialize

#: The JSON columns that silver parses, by source.
JSON_COLUMNS = {
    "stores": "store_config",
    "products": "product_details",
    "dates": "weather",
    "transactions": "payment_info",
    "transaction_lines": "customization",
}


def profile_json_keys(read_bronze: BronzeReader) -> DataFrame:
    """Count each column's JSON objects by top-level key and value type.

    Documents are heavily duplicated, so they are grouped first to parse each distinct one once.
    """
    documents = (
        read_bronze(source).selectExpr(
            f"'{column}' AS column_name", f"{column} AS document"
        )
        for source, column in JSON_COLUMNS.items()
    )
    # Append a null sentinel member to count the objects themselves, including empty ones.
    members = array_append(json_members(col("document")), lit(None))
    counts = materialize(
        reduce(DataFrame.union, documents)
        .where(col("document").rlike(r"\A\s*\{"))
        .groupBy("column_name", "document")
        .agg(count("*").alias("copies"))
        .select("*", inline(when(expr(JSON.read("document")).isNotNull(), members)))
        .groupBy("column_name", "json_key", "value_type")
        .agg(F.sum("copies").alias("row_count"))
    )
    totals = counts.where("json_key IS NULL").selectExpr(
        "column_name", "row_count AS objects"
    )
    return (
        counts.where("json_key IS NOT NULL")
        .join(totals, "column_name")
        .selectExpr(*counts.columns, "row_count / objects AS share")
    )
