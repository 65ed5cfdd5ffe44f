"""Primary and foreign key checks on bronze tables, and bronze-to-silver row reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from larder.concurrency import parallel_map
from larder.functions.measures import sum_or_zero, sum_where
from larder.operators.keys import find_key_violations
from larder.silver.build import BronzeReader
from larder.sources.schemas import SOURCES

#: Sources that can hold several versions per id, which silver deduplicates to one.
VERSIONED_TABLES = (
    "stores",
    "suppliers",
    "ingredients",
    "products",
    "inventory_batches",
)
#: Sources whose primary key (the first column) is referenced by a foreign key of the same name.
PARENT_TABLES = (*VERSIONED_TABLES, "transactions", "purchase_orders")
#: Sources whose first column is expected to be a primary key.
KEYED_TABLES = (*PARENT_TABLES, "inventory_ledger", "purchase_order_lines", "dates")
#: Sources with foreign keys to other sources.
CHILD_TABLES = (
    "ingredients",
    "inventory_batches",
    "inventory_ledger",
    "transactions",
    "transaction_lines",
    "purchase_orders",
    "purchase_order_lines",
)


def find_primary_key_violations(
    spark: SparkSession, read_bronze: BronzeReader
) -> DataFrame:
    """Return the duplicate and null primary keys of every keyed table."""

    def check_table(source: str) -> DataFrame:
        violations = find_key_violations(read_bronze(source), SOURCES[source].key)
        return violations.select(lit(f"raw_{source}").alias("table_name"), "*")

    return reduce(DataFrame.union, parallel_map(spark, check_table, KEYED_TABLES))


def count_orphans(read_bronze: BronzeReader) -> DataFrame:
    """Count the null, orphaned and inactive references in each foreign key column."""
    return reduce(
        DataFrame.union,
        (_check_foreign_keys(read_bronze, parent) for parent in PARENT_TABLES),
    )


def _check_foreign_keys(read_bronze: BronzeReader, parent: str) -> DataFrame:
    """Check all references to ``parent``, using a union and one group-by to avoid joins."""
    key = SOURCES[parent].key
    children = [
        child
        for child in CHILD_TABLES
        if child != parent and key in SOURCES[child].fields
    ]
    ids = read_bronze(parent).selectExpr(
        f"{key} AS id", f"{_is_active_sql(parent)} AS is_active"
    )
    for child in children:
        references = read_bronze(child).selectExpr(f"{key} AS id", f"true AS {child}")
        ids = ids.unionByName(references, allowMissingColumns=True)
    counts_by_id = ids.groupBy("id").agg(
        bool_or("is_active").alias("is_active"),
        *(count(child).alias(child) for child in children),
    )
    reference_counts = array(
        *(_build_reference_counts(child, key) for child in children)
    )
    return counts_by_id.agg(reference_counts.alias("links")).select(inline("links"))


def _build_reference_counts(child: str, key: str) -> Column:
    """Aggregate the per-id reference counts in column ``child`` into one report row struct."""
    is_orphan = col("id").isNotNull() & col("is_active").isNull()
    return struct(
        lit(f"raw_{child}").alias("table_name"),
        lit(key).alias("column_name"),
        sum_or_zero(child).alias("row_count"),
        sum_where(col("id").isNull(), child).alias("null_rows"),
        sum_where(is_orphan, child).alias("unknown_rows"),
        count_if(is_orphan & (col(child) > 0)).alias("unknown_ids"),
        sum_where(~col("is_active"), child).alias("inactive_rows"),
    )


def _is_active_sql(source: str) -> str:
    return "(is_active IS TRUE)" if "is_active" in SOURCES[source].fields else "true"


def reconcile_row_counts(read_bronze: BronzeReader) -> DataFrame:
    """Count the rows silver keeps and drops, by reason, for the versioned tables and the ledger."""

    def count_by_outcome(source: str) -> DataFrame:
        key = SOURCES[source].key
        active_sql = _is_active_sql(source)
        if source in VERSIONED_TABLES:
            undated_sql = "0L"
            kept_sql = f"count(DISTINCT IF({active_sql}, {key}, NULL))"
        else:
            undated_sql = f"count_if({key} IS NOT NULL AND transaction_date IS NULL)"
            kept_sql = f"count({key}, transaction_date)"
        return read_bronze(source).selectExpr(
            f"'raw_{source}' AS table_name",
            "count(*) AS rows_in",
            f"count_if({key} IS NULL) AS null_id",
            f"count_if({key} IS NOT NULL AND NOT {active_sql}) AS inactive",
            f"{undated_sql} AS undated",
            f"{kept_sql} AS kept",
        )

    return reduce(
        DataFrame.union, map(count_by_outcome, (*VERSIONED_TABLES, "inventory_ledger"))
    ).selectExpr(
        "* EXCEPT (kept)",
        "rows_in - null_id - inactive - undated - kept AS superseded",
        "kept",
    )
