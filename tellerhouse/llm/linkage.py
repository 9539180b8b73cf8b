"""Compute link counts and connected components from candidate groups without materializing the pairs.

Exact duplicates are first collapsed into a single *node*. A group that is too large for one task is partitioned
into blocks, and each pair of blocks, a *tile*, is compared independently. A tile emits one row per linked node,
regardless of how many links it finds.

Tiling alone would be quadratic on a large cluster of near duplicates. By the triangle inequality, however, all
nodes within half the distance threshold of a cluster's centre link to each other. Links within such a *clique*
are counted without pairwise comparison, so the tiles only need to find its links to other nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import label_components
from tellerhouse.llm.batches import map_groups
from tellerhouse.operators.graph import connected_components
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize

# Approximate sample size for estimating a large group's centre. Affects performance only, never the result.
CENTRE_SAMPLE = 16
# Fetch up to this many candidates with a broadcast join on their ids; use a shuffle join for more.
MAX_IDS_TO_BROADCAST = 4_000_000

_NODE = "struct<id: bigint, digest: binary>"
_NODE_ORDER = ("node.id", "serial")


class Similarity(Protocol):
    """Defines links using a distance metric. Rows of a batch are selected by index arrays."""

    def links(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the adjacency matrix of left and right rows. Each pair is counted in only one of its groups."""

    def near_centre(self, block: pa.RecordBatch, sample: np.ndarray) -> np.ndarray:
        """Flag rows within half the distance threshold of a centre computed from the sample alone."""


def collapse_exact_duplicates(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Return one row per non-null ``digest``, with its ``node``, row count (``copies``) and ``shared_cols``.

    ``df`` must have ``id``, ``digest`` and a unique ``serial``. Duplicates must agree on ``shared_cols``.
    Nodes sort by their minimum id. The output ``serial`` is a more compact key for the same node.
    """
    aggregates = [
        F.min("id").alias("id"),
        F.min("serial").alias("serial"),
        F.count("*").alias("copies"),
    ]
    aggregates += [F.first(name).alias(name) for name in shared_cols]
    grouped = df.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregates)
    return grouped.select(
        F.struct("id", "digest").alias("node"), "serial", "copies", *shared_cols
    )


def with_contents(
    nodes: DataFrame, source: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each node to its contents from ``source``.

    Re-reading these few rows is cheaper than carrying all contents through the pipeline.
    ``transform`` maps rows of ``source`` to ``id``, ``digest`` and the columns to add.
    """
    nodes = materialize(nodes, "candidates")
    ids = nodes.select("node.id")
    matched = source.join(
        F.broadcast(ids) if nodes.count() <= MAX_IDS_TO_BROADCAST else ids,
        "id",
        "left_semi",
    )
    contents = (
        transform(matched)
        .withColumn("node", F.struct("id", "digest"))
        .drop("id", "digest")
    )
    return contents.dropDuplicates(["node"]).join(nodes, "node")


def find_links(
    members: DataFrame, nodes: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Find all links within each group. Each task holds about two blocks of ``block_weight`` at a time.

    ``members`` has ``group``, ``serial`` and ``weight``; ``nodes`` has the columns returned by
    :func:`collapse_exact_duplicates`. Both should be materialized and may have extra columns for ``similarity``.
    Each output row has a ``node``, a count of rows it ``links`` to, and a ``root`` shared with some of the
    nodes connected to it.
    """
    members = members.withColumn("weight", F.least("weight", F.lit(block_weight)))
    cliques = materialize(
        _find_cliques(members, nodes, similarity, block_weight), "cliques"
    )
    with_cliques = members.join(cliques.select("serial", "clique"), "serial", "left")
    paired = _assign_blocks(with_cliques, block_weight).join(nodes, "serial")
    paired = paired.selectExpr("*", "explode(sequence(0, partners - 1)) AS other")
    tiles = paired.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    schema = f"node {_NODE}, links bigint, root {_NODE}"
    tile_links = map_groups(
        tiles,
        ["group", "low", "high"],
        partial(_compare_tile, similarity),
        schema,
        _NODE_ORDER,
    )

    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    clique_links = lookup_join(cliques, totals, "clique").selectExpr(
        "node", "total - copies AS links", "root"
    )
    return materialize(tile_links.union(clique_links), "links")


def with_components(
    df: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the source rows of ``nodes``, using the output of :func:`find_links`."""
    totals = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(link_counts.selectExpr("node", "root AS value"))
    per_digest = (
        nodes.join(totals, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "node.digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node).id AS least",
        )
        .filter("links > 0")
    )
    joined = lookup_join(df, per_digest, "digest", "left")
    return joined.selectExpr(
        *df.columns,
        "coalesce(links, 0) AS n_links",
        "coalesce(least, id) AS component_id",
    )


def _find_cliques(
    members: DataFrame, nodes: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Find nodes near the centre of a multi-block group. A node's ``clique`` is the highest-weight such group."""
    group_sizes = members.groupBy("group").agg(
        F.sum("weight").alias("load"), F.count("*").alias("count")
    )
    large_groups = materialize(
        group_sizes.filter(F.col("load") > block_weight), "crowds"
    )
    if large_groups.isEmpty():
        return nodes.selectExpr("serial", "node", "copies", "0L AS clique").limit(0)

    def filter_near_centre(block: pa.RecordBatch) -> pa.RecordBatch:
        sample = np.flatnonzero(block["sampled"].to_numpy(zero_copy_only=False))
        central_rows = (
            block.filter(similarity.near_centre(block, sample))
            if len(sample)
            else block[:0]
        )
        return central_rows.select(["serial", "node", "copies", "load", "group"])

    # Replicate the sample to every block so that they all compute the same centre.
    stride = f"ceil(count / {CENTRE_SAMPLE})"
    sampled = f"pmod(hash(serial), {stride}) = 0 AS sampled"
    n_blocks = f"least(ceil(load / {block_weight}), {stride})"
    block = f"explode(IF(sampled, sequence(0, {n_blocks} - 1), array(pmod(xxhash64(serial), {n_blocks})))) AS block"
    candidates = lookup_join(members, large_groups, "group").selectExpr(
        "group", "serial", "load", "count", sampled
    )
    schema = f"serial bigint, node {_NODE}, copies bigint, load bigint, group bigint"
    with_blocks = candidates.join(nodes, "serial").selectExpr("*", block)
    central_nodes = map_groups(
        with_blocks, ["group", "block"], filter_near_centre, schema, _NODE_ORDER
    )
    return central_nodes.groupBy("serial", "node", "copies").agg(
        F.expr("max(struct(load, group)).group AS clique")
    )


def _assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member a ``block``, which forms a tile with each of the group's first ``partners`` blocks.

    A group's highest-weight clique (its core) gets dedicated blocks. These are compared with the remaining
    (open) blocks, but not with each other.
    """
    largest_clique = F.expr(
        "max(IF(clique IS NULL, NULL, struct(load, clique))) AS core"
    )
    clique_weights = members.groupBy("group", "clique").agg(
        F.sum("weight").alias("load")
    )
    layouts = clique_weights.groupBy("group").agg(
        largest_clique, F.sum("load").alias("load")
    )
    layouts = layouts.selectExpr(
        "group",
        "core.clique AS core",
        f"ceil(coalesce(core.load, 0) / {block_weight}) AS core_blocks",
        f"ceil((load - coalesce(core.load, 0)) / {block_weight}) AS open_blocks",
    )
    return lookup_join(members, layouts.filter("open_blocks > 0"), "group").selectExpr(
        *members.columns,
        "IF(clique = core, open_blocks + pmod(hash(serial), core_blocks), pmod(hash(serial), open_blocks)) AS block",
        "open_blocks + IF(clique = core, 0, core_blocks) AS partners",
    )


def _compare_tile(similarity: Similarity, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Count links per node between a tile's two blocks (or within its only block), excluding intra-clique links."""
    block, low, high, copies = (
        tile[name].to_numpy() for name in ("block", "low", "high", "copies")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    adjacency = (
        similarity.links(tile, left, right)
        if len(left) and len(right)
        else np.zeros((0, 0), bool)
    )
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if low[0] == high[0] else adjacency
    )
    clique = tile["clique"].fill_null(-1).to_numpy()
    outside_clique = (clique[left[rows]] < 0) | (
        clique[left[rows]] != clique[right[columns]]
    )
    src = left[rows[outside_clique]]
    dst = right[columns[outside_clique]]

    counts = np.zeros(len(tile), np.int64)
    np.add.at(counts, src, copies[dst])
    np.add.at(counts, dst, copies[src])
    linked = np.flatnonzero(counts)
    nodes = tile["node"]
    roots = label_components(len(tile), src, dst)
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "links": counts[linked],
            "root": nodes.take(roots[linked]),
        }
    )
