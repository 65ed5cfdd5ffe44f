"""Catalog DDL helpers. Tables are always external, so these statements never delete data files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

#: Partition column appended to a partitioned table's data columns in the catalog.
PARTITION = "part"
#: Sentinel partition value for the single location of an unpartitioned table.
UNPARTITIONED = ""


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(
    spark: SparkSession, name: str, comment: str, location: str
) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} COMMENT {quote(comment)} LOCATION {quote(location)}"
    )


def clear_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop all views and tables in a namespace from the catalog."""
    # Both listings include temporary views, and report one as a table if another thread has just
    # dropped it. Temporary views do not resolve under a qualified name, so they are skipped.
    for view in spark.sql(f"SHOW VIEWS IN {namespace}").collect():
        if not view.isTemporary:
            spark.sql(f"DROP VIEW IF EXISTS {namespace}.`{view.viewName}`")
    for table in spark.sql(f"SHOW TABLES IN {namespace}").collect():
        _unregister_table(spark, f"{namespace}.`{table.tableName}`")


def register_view(spark: SparkSession, name: str, comment: str, query: str) -> None:
    """Create or replace a view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {quote(comment)} AS {query}")


def get_table_comment(spark: SparkSession, name: str) -> str | None:
    """Return a table's comment, or None if the table is not in the catalog."""
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def register_table(
    spark: SparkSession,
    name: str,
    comment: str,
    schema_ddl: str,
    root: str,
    locations: Mapping[str, str],
) -> None:
    """Register ``name`` as an external Parquet table backed by exactly ``locations``."""
    _unregister_table(spark, name)
    create_sql = f"CREATE TABLE {name} ({schema_ddl}) USING parquet"
    if UNPARTITIONED in locations:
        spark.sql(
            f"{create_sql} COMMENT {quote(comment)} LOCATION {quote(locations[UNPARTITIONED])}"
        )
    else:
        spark.sql(
            f"{create_sql} PARTITIONED BY ({PARTITION} string) LOCATION {quote(root)}"
        )
        update_table_locations(spark, name, comment, {}, locations)


def update_table_locations(
    spark: SparkSession,
    name: str,
    comment: str,
    old_paths: Mapping[str, str],
    new_paths: Mapping[str, str],
) -> None:
    """Update table or partition locations in place, keeping the table readable."""

    def partition_spec(value: str) -> str:
        return (
            ""
            if value == UNPARTITIONED
            else f"PARTITION ({PARTITION} = {quote(value)})"
        )

    added = [
        f"{partition_spec(value)} LOCATION {quote(new_paths[value])}"
        for value in new_paths.keys() - old_paths
    ]
    dropped = [partition_spec(value) for value in old_paths.keys() - new_paths]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
    for value in old_paths.keys() & new_paths.keys():
        if old_paths[value] != new_paths[value]:
            spark.sql(
                f"ALTER TABLE {name} {partition_spec(value)} SET LOCATION {quote(new_paths[value])}"
            )
    if dropped:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(dropped)}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = {quote(comment)})")


def _unregister_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not a table of the warehouse; dropping it would lose data"
        )
    spark.sql(f"DROP TABLE {name}")
