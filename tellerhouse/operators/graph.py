"""Connected components and shortest distances on graphs represented as DataFrames."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import lookup_join, find_unmatched_rows
from tellerhouse.storage.scratch import materialize

HOPS_PER_CHECKPOINT = 4


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``. Nodes that share a ``value`` are connected.

    Nodes with the same value are linked to their minimum node rather than pairwise. Large-star and
    small-star steps then alternate until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which takes about log2(longest chain) iterations.
    ``memberships`` is read twice, so it should be materialized. Isolated nodes are omitted.
    """
    min_nodes = memberships.groupBy("value").agg(F.expr("min(node) AS low"))
    initial_edges = (
        lookup_join(memberships, min_nodes, "value")
        .filter("node != low")
        .selectExpr("node AS high", "low")
    )
    edges = materialize(initial_edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges.selectExpr("high", "low"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``nearest`` source and its distance in ``hops`` for each node reachable from a source.

    Nodes that share a value are one hop apart. Ties are broken by the smallest source node.
    ``sources`` has one row per source ``node``. Both inputs should be materialized.

    Breadth-first search runs on the bipartite node-value graph, so a value's cost is linear in its number
    of nodes. It advances several hops per checkpoint, then prunes the links of fully expanded nodes.
    """
    # A zero-cost self-loop carries each node's best result forward without referencing the plan twice.
    self_loops = memberships.selectExpr("node", "NULL AS value", "0 AS step").distinct()
    weighted_links = memberships.selectExpr("node", "value", "1 AS step").union(
        self_loops
    )
    links = weighted_links.selectExpr(
        "node", "struct(value, IF(step = 0, node, NULL) AS owner) AS value", "step"
    )
    frontier = sources.selectExpr("node", "struct(0 AS hops, node AS nearest) AS best")
    results = [frontier]
    for depth in count(HOPS_PER_CHECKPOINT, HOPS_PER_CHECKPOINT):
        links = materialize(links, "links")
        reached = materialize(
            reduce(_expand_one_hop, [links] * HOPS_PER_CHECKPOINT, frontier), "reached"
        )
        results.append(reached.filter(f"best.hops > {depth - HOPS_PER_CHECKPOINT}"))
        frontier = reached.filter(f"best.hops = {depth}")
        if frontier.isEmpty():
            return reduce(DataFrame.union, results).select("node", "best.*")
        links = find_unmatched_rows(
            links, reached.filter(f"best.hops < {depth}"), "node"
        )


def _expand_one_hop(reached: DataFrame, links: DataFrame) -> DataFrame:
    best_by_value = (
        lookup_join(links, reached, "node")
        .groupBy("value")
        .agg(F.expr("min(best) AS best"))
    )
    best_after_hop = F.expr(
        "min(struct(best.hops + step AS hops, best.nearest)) AS best"
    )
    return (
        lookup_join(links, best_by_value, "value").groupBy("node").agg(best_after_hop)
    )


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.expr(f"high AS {node_alias}")).agg(
        F.expr("min(low) AS lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, itself included."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(hangs) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
