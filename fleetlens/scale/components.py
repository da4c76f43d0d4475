"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from fleetlens.scale.hot_keys import HotKeys, hot_keys_from_sizes
from fleetlens.scale.joins import sharded_join
from fleetlens.scale.scratch import stage, stage_with_metrics
from fleetlens.scale.side_table import SideTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (a, b) with its component's minimum node as `root`.

    Each iteration sets a node's parent to its minimum neighbor, shortcuts to its grandparent, and
    reassigns its other edges to its parent (following Liu and Tarjan, SOSA 2019). Edges never
    multiply, and path lengths halve in every iteration. Edges of high-degree nodes are
    pre-aggregated and sharded in the joins.
    """
    while True:
        edges = stage(
            edges.selectExpr("greatest(a, b) high", "if(a = b, NULL, least(a, b)) low")
        )
        nodes, metrics = stage_with_metrics(
            _assign_parents(edges), n_open=count_if("is_open"), n_edges=F.max("n_edges")
        )
        if not metrics["n_open"]:
            return nodes.selectExpr("node", "parent AS root")
        hot_nodes = hot_keys_from_sizes(
            SideTable(nodes, is_small=False, facts=metrics), ["node"], "n_edges"
        )
        edges = _compress_paths(edges, nodes, hot_nodes)


def _assign_parents(edges: DataFrame) -> DataFrame:
    """Assign each node a `parent`; a root is its own parent.

    `is_open` flags unconverged nodes, which remain until the component is a star.
    """
    endpoints = edges.selectExpr(
        "stack(2, high, low, false, low, NULL, true) AS (node, lower, is_low)"
    )
    return (
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            expr("coalesce(min(lower), node) AS parent"),
            expr(
                "count(lower) > 0 AND (min(lower) < max(lower) OR any(is_low)) AS is_open"
            ),
            count("*").alias("n_edges"),
        )
    )


def _compress_paths(
    edges: DataFrame, nodes: DataFrame, hot_nodes: HotKeys | None
) -> DataFrame:
    parent_lookup = nodes.filter("parent < node").select("node", "parent")
    edges_with_parent = sharded_join(
        edges.toDF("node", "low").dropna(), parent_lookup, ["node"], hot_nodes, "low"
    )
    reassigned_edges = edges_with_parent.filter("low != parent").select("parent", "low")
    directed_edges = nodes.select("node", "parent").union(
        reassigned_edges.distinct() if hot_nodes else reassigned_edges
    )
    resolved_edges = sharded_join(
        directed_edges.toDF("a", "node"),
        parent_lookup,
        ["node"],
        hot_nodes,
        "a",
        "left",
    )
    return resolved_edges.selectExpr("a", "coalesce(parent, node) AS b")
