"""A warehouse: three catalog namespaces and the folder that holds their tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from larder.settings import WAREHOUSE_NAME
from larder.storage import catalog
from larder.storage.filesystem import FileSystem, escape_glob, unique_name
from larder.storage.scratch import new_scratch_path
from larder.storage.table import Table

#: Maps each layer to its namespace comment.
LAYERS = {
    "bronze": "Typed rows as they were delivered",
    "silver": "Cleaned dimensions and facts",
    "gold": "Reports on revenue, waste, expiry and stock",
}


class Warehouse:
    """Tables stored under ``target`` and registered as ``<name>_<layer>.<table>``.

    If ``target`` is omitted, an empty warehouse is created in the shared scratch directory with
    unique namespaces, so trial runs never affect production tables.
    """

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        name = WAREHOUSE_NAME.of(spark)
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"{name!r} is not usable as the start of a namespace's name"
            )
        if target is None:
            target = new_scratch_path(spark, "warehouse")
            name = f"{name}_{unique_name()}"
        self.spark = spark
        self.target = FileSystem(spark, target).absolute(target)
        self.name = name
        for layer, comment in LAYERS.items():
            catalog.create_namespace(
                spark, self.namespace(layer), comment, self.folder(layer)
            )

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer."""
        return f"{self.name}_{layer}"

    def folder(self, *segments: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.target, *segments])

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in ``layer``. The table need not exist yet."""
        return Table(
            self.spark, f"{self.namespace(layer)}.{name}", self.folder(layer, name)
        )

    def stored_tables(self) -> list[Table]:
        """List all tables stored under the warehouse root."""
        version_dirs = FileSystem(self.spark, self.target).matches(
            f"{escape_glob(self.target)}/*/*/_versions"
        )
        return [self.table(*path.split("/")[-3:-1]) for path in version_dirs]

    def has(self, layer: str, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view from the catalog, dropping the partition column if present."""
        return self.spark.table(f"{self.namespace(layer)}.{name}").drop(
            catalog.PARTITION
        )

    def reset(self) -> None:
        """Drop each layer's tables and views, starting with gold. Data files are not deleted."""
        for layer in reversed(LAYERS):
            catalog.clear_namespace(self.spark, self.namespace(layer))
