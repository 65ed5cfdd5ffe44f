"""Connected components over an edge list of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from larder.llm.tasks import distribute_package
from larder.llm.working import KeyCounts, n_rows, store_with_metrics

#: Maximum number of edges processed in a single task (16 MB).
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node with a neighbour.

    ``edges`` has two id columns. While it is too large for one task, each iteration uses joins to
    replace both endpoints of every edge with their smallest neighbours. This preserves components,
    never adds edges and roughly halves path lengths, converging to a star around each minimum id.
    """
    edges, (n_edges,) = store_with_metrics(
        _normalize_edges(edges, *map(col, edges.columns)), n_rows()
    )
    while n_edges > max_edges_per_task:
        endpoints = edges.select(explode(array("high", "low")).alias("id"), "low")
        nodes = KeyCounts(
            endpoints.groupBy("id").agg(F.min("low").alias("least"), n_rows()), ["id"]
        )
        if nodes.table.where(
            (col("least") < col("id")) & (col("n_rows") > 1)
        ).isEmpty():
            return nodes.table.select("id", col("least").alias("component"))
        for endpoint in ("high", "low"):
            joined = nodes.join(edges.withColumn("id", col(endpoint)))
            edges = joined.withColumnRenamed("least", f"{endpoint}_least").drop(
                "id", "n_rows"
            )
        # Keep each node on the edge to its own smallest neighbour so that it stays connected.
        high = when(col("low") == col("high_least"), col("high"))
        rewired_edges = _normalize_edges(
            edges, high.otherwise(col("high_least")), col("low_least")
        )
        edges, (n_edges,) = store_with_metrics(rewired_edges.distinct(), n_rows())
    distribute_package(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(
        _find_components_in_memory, "id long, component long"
    )


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.where(src != dst).select(*endpoints)


def _find_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    ids, endpoint_indices = np.unique(edges.ravel(), return_inverse=True)
    parent = np.arange(len(ids))
    while not np.array_equal(*(roots := parent[endpoint_indices.reshape(2, -1)])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield pa.record_batch({"id": ids, "component": ids[parent]})
