"""Find all nodes reachable from the roots of a directed graph, at any depth.

Most nodes in a supply graph have a single parent. Pointer jumping links each of them to its anchor,
the nearest root or junction (a node with multiple parents), in O(log depth) iterations. The
shortest-path search then runs only on the roots and junctions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from larder.functions.measures import zero_if_null
from larder.storage.scratch import materialize, materialize_and_count


def shortest_paths_from_roots(edges: DataFrame) -> DataFrame:
    """Return ``(root, node, hops)`` for each root and reachable node, including the root itself.

    ``edges`` must have distinct ``(source, target, hops)`` rows with non-negative ``hops``. A root
    is a node with no incoming edges. The output ``hops`` is the minimum total over all paths.
    """
    edges = materialize(edges)
    roots = (
        edges.select(col("source").alias("node"))
        .distinct()
        .join(edges.select(col("target").alias("node")).distinct(), "node", "left_anti")
        .selectExpr("node AS root", "node", "0L AS hops")
    )
    chains = _compress_chains(edges)
    anchor_paths = roots.union(
        _find_shortest_paths(roots, _get_junction_edges(edges, chains))
    )
    chain_paths = (
        anchor_paths.toDF("root", "anchor", "to_anchor")
        .join(chains.where("anchored"), "anchor")
        .selectExpr("root", "node", "to_anchor + hops AS hops")
    )
    return anchor_paths.union(chain_paths)


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Map each single-parent node to its nearest root or junction ancestor.

    Nodes whose parent chain ends in a cycle have no such ancestor and are never ``anchored``.
    """
    pointers = (
        edges.groupBy(col("target").alias("node"))
        .agg(
            count("*").alias("parents"), F.min(struct("source", "hops")).alias("parent")
        )
        .where("parents = 1")
        .selectExpr("node", "parent.source AS anchor", "bigint(parent.hops) AS hops")
        .withColumn("anchored", lit(False))
    )
    pointers, num_unanchored = materialize_and_count(pointers, ~col("anchored"))
    while num_unanchored:
        next_pointers = pointers.toDF(
            "anchor", "next_anchor", "next_hops", "next_anchored"
        )
        updated_pointers = pointers.where("NOT anchored").join(
            next_pointers, "anchor", "left"
        )
        updated_pointers = updated_pointers.selectExpr(
            "node",
            "coalesce(next_anchor, anchor) AS anchor",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_anchored, true) AS anchored",
        )
        prev_num_unanchored = num_unanchored
        pointers, num_unanchored = materialize_and_count(
            pointers.where("anchored").union(updated_pointers), ~col("anchored")
        )
        if num_unanchored == prev_num_unanchored:
            break
    return pointers


def _get_junction_edges(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the edges into multi-parent nodes, with each source replaced by its anchor."""
    anchors = chains.where("anchored").selectExpr(
        "node AS source", "anchor", "hops AS to_source"
    )
    return (
        edges.join(chains.selectExpr("node AS target"), "target", "left_anti")
        .join(anchors, "source", "left")
        .groupBy(coalesce("anchor", "source").alias("node"), "target")
        .agg(F.min(zero_if_null("to_source") + col("hops")).alias("step"))
    )


def _find_shortest_paths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum hops from each root to each reachable junction.

    Each iteration materializes only the improved paths, which form the next frontier.
    """
    edges, num_pending = materialize_and_count(edges, lit(True))
    paths, frontier = roots.limit(0), roots
    while num_pending:
        candidate_paths = (
            frontier.join(edges, "node")
            .groupBy("root", col("target").alias("node"))
            .agg(F.min(col("hops") + col("step")).alias("hops"))
        )
        known_paths = paths.toDF("known_root", "known_node", "known_hops")
        is_not_shorter = expr(
            "root = known_root AND node = known_node AND hops >= known_hops"
        )
        improved_paths = candidate_paths.join(known_paths, is_not_shorter, "left_anti")
        frontier, num_pending = materialize_and_count(improved_paths, lit(True))
        paths = paths.union(frontier)
    return paths.groupBy("root", "node").agg(F.min("hops").alias("hops"))
