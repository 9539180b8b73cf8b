"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each branch splits its vectors with its own random hyperplane, and vectors close to the plane are routed
to both children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms",
2004). The planes pass through the origin and are derived from the branch ID. As a result, no tree is stored,
any task can route any vector, and the probability of separating two vectors depends only on their angle. A
median split would instead divide a large cluster of near-duplicates at every level.

Each vector is routed to many leaves, so only a compact *sketch* is shuffled. The Hamming distance between sketches is
proportional to the angle (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Full vectors
are fetched, and their cosine similarity verified, only when a leaf contains similar sketches.

Branch IDs use binary heap numbering: the children of ``b`` are ``2b`` and ``2b + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import (
    label_components,
    lengths_to_offsets,
    pack,
    mix_hash64,
    unpack,
)
from tellerhouse.llm.batches import derive, map_groups
from tellerhouse.llm.linkage import (
    collapse_exact_duplicates,
    find_links,
    with_components,
    with_contents,
)
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize, materialize_result

MIN_COSINE = 0.95
LEAF_SIZE = 512
RECALL = 0.95
MIN_TREES = 8
# Spill margin on each side of a plane, as a fraction of the distance between two vectors at the similarity threshold.
SPILL_FRACTION = 0.25
# A branch that is still oversized at the planned depth is split EXTRA_LEVELS further, up to EXTRA_ROUNDS times.
EXTRA_LEVELS, EXTRA_ROUNDS = 4, 2
SKETCH_BITS = 128
# Fraction of the false-negative budget (1 - recall) allocated to the sketches. The rest goes to the trees.
SKETCH_MISS_RATE = 0.0001

_PLANE_BITS = 10
_ROUNDING_TOLERANCE = 1e-9
# Tree t has the root ID _FIRST_ROOT + t, which keeps branch IDs unique across trees.
_FIRST_ROOT = 1 << 12


@dataclass(frozen=True)
class Forest:
    """A forest of random-projection spill trees.

    ``depth`` is the number of levels needed to split uniformly distributed vectors into leaves, and ``margin``
    is half the width of the spill region. ``reach`` is the maximum Hamming distance between similar sketches.
    """

    trees: int
    depth: int
    margin: float
    reach: int
    seed: int

    @classmethod
    def planned(
        cls,
        vectors: int,
        threshold: float,
        leaf_size: int,
        recall: float,
        seed: int = 0,
    ) -> Forest:
        """Size a forest to find a pair at the threshold with probability ``recall``, even in the deepest leaves."""
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * threshold)
        margin = SPILL_FRACTION * distance
        child_fraction = normal.cdf(margin)
        depth = math.ceil(math.log(max(2 * vectors / leaf_size, 1), 1 / child_fraction))
        # A plane separates a pair if it lies between their projections and is more than one margin from each.
        expected_excess = distance * (
            normal.pdf(2 * SPILL_FRACTION)
            - 2 * SPILL_FRACTION * normal.cdf(-2 * SPILL_FRACTION)
        )
        collision_prob = (1 - 2 * normal.pdf(0) * expected_excess) ** (
            depth + EXTRA_LEVELS * EXTRA_ROUNDS
        )
        num_trees = max(
            MIN_TREES,
            math.ceil(
                math.log((1 - SKETCH_MISS_RATE) * (1 - recall))
                / math.log1p(-collision_prob)
            ),
        )
        if num_trees > _FIRST_ROOT:
            raise ValueError(
                f"a recall of {recall} at a cosine of {threshold} would take {num_trees} trees"
            )
        return cls(
            num_trees,
            depth,
            margin,
            _max_hamming_distance(threshold, SKETCH_MISS_RATE * (1 - recall)),
            seed,
        )

    def describe(self, vectors: pa.Array) -> dict:
        """Compute each vector's digest, sketch and tree paths, which are sufficient for candidate generation."""
        return _compute_digests(vectors) | self.sketch(vectors) | self.route(vectors)

    def sketch(self, vectors: pa.Array) -> dict:
        """Compute each vector's SimHash ``sketch``, using random hyperplanes independent of those in the trees."""
        signs = np.zeros((len(vectors), SKETCH_BITS), bool)
        for rows, unit_vectors in _unit_vectors(vectors):
            planes = np.random.default_rng([self.seed, 1]).standard_normal(
                (unit_vectors.shape[1], SKETCH_BITS)
            )
            signs[rows] = unit_vectors @ planes > 0
        return {
            "sketch": pack(
                np.packbits(signs), np.arange(len(vectors) + 1) * SKETCH_BITS // 8
            )
        }

    def route(self, vectors: pa.Array) -> dict:
        """Compute each vector's ``paths``: the IDs of the deepest-level branches it reaches across all trees."""
        row_chunks = [np.zeros(0, np.int64)]
        branch_chunks = [np.zeros(0, np.int64)]
        for rows, unit_vectors in _unit_vectors(vectors):
            planes = np.random.default_rng(self.seed).standard_normal(
                (unit_vectors.shape[1], 1 << _PLANE_BITS)
            )
            projections = unit_vectors @ planes
            vector_indices = np.repeat(np.arange(len(rows)), self.trees)
            branches = np.tile(
                np.arange(self.trees, dtype=np.uint64) + _FIRST_ROOT, len(rows)
            )
            for _ in range(self.depth + EXTRA_LEVELS * EXTRA_ROUNDS):
                projection = projections[
                    vector_indices,
                    mix_hash64(mix_hash64(branches)) >> (64 - _PLANE_BITS),
                ]
                left_mask = projection < self.margin
                right_mask = projection >= -self.margin
                vector_indices = np.concatenate(
                    [vector_indices[left_mask], vector_indices[right_mask]]
                )
                branches = np.concatenate(
                    [2 * branches[left_mask], 2 * branches[right_mask] + 1]
                )
            row_chunks.append(rows[vector_indices])
            branch_chunks.append(branches.view(np.int64))
        rows = np.concatenate(row_chunks)
        branches = np.concatenate(branch_chunks)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return {
            "paths": pa.ListArray.from_arrays(
                offsets, branches[np.argsort(rows, kind="stable")]
            )
        }

    def cells(self, leaf: pa.RecordBatch) -> pa.RecordBatch:
        """Split a leaf into cells (connected components of similar sketches), dropping singletons.

        A cell's ``group`` is a hash of its members, so a cell found by multiple trees is verified only once.
        """
        distances = np.zeros((len(leaf), len(leaf)), np.uint16)
        for word in (
            unpack(leaf["sketch"], np.uint64)[0].reshape(len(leaf), -1).T.copy()
        ):
            distances += np.bitwise_count(word[:, None] ^ word)
        roots = label_components(
            len(leaf), *np.divmod(np.flatnonzero(distances <= self.reach), len(leaf))
        )
        serials = leaf["serial"].to_numpy()
        sizes = np.bincount(roots)
        group_ids = np.zeros(len(leaf), np.int64)
        for root in np.flatnonzero(sizes > 1):
            group_ids[root] = xxhash.xxh3_64_intdigest(serials[roots == root]) >> 1
        is_candidate = sizes[roots] > 1
        return pa.record_batch(
            {"group": group_ids[roots[is_candidate]], "serial": serials[is_candidate]}
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = MIN_COSINE,
    leaf_size: int = LEAF_SIZE,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors share a leaf and have a cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the smallest ID in its connected component) and ``kept`` (whether the two IDs are equal).
    Similarity is verified in double precision, so there are no false positives. A pair at the threshold is found
    with probability at least ``recall``, closer pairs with higher probability, and exact duplicates always.
    Clusters that no hyperplane splits are compared exactly, in blocks of ``leaf_size``.

    Null, empty and zero vectors are never linked, nor are vectors containing null, NaN or infinity. Vectors of
    different dimensions never link to each other. Repeated rows are treated as ordinary duplicates. Rows with a
    null ID are dropped, other columns are ignored, and an empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and leaf_size > 0):
        raise ValueError(
            "the threshold and the recall must lie between 0 and 1, and the leaf size be positive"
        )
    input_df = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS id", "embedding AS vector"
    ).filter("id IS NOT NULL")
    forest = Forest.planned(input_df.count(), threshold, leaf_size, recall, seed)
    routed_df = derive(
        input_df,
        F.col("vector"),
        "digest binary, sketch binary, paths array<bigint>",
        forest.describe,
    )
    signatures = materialize(
        routed_df.drop("vector").withColumn("serial", F.monotonically_increasing_id()),
        "paths",
    )
    nodes = collapse_exact_duplicates(signatures)

    members = materialize_result(
        signatures.sparkSession,
        lambda: _build_candidate_groups(signatures, forest, leaf_size),
        "groups",
    )
    groups = members.groupBy("serial").agg(F.collect_list("group").alias("groups"))
    add_digest = partial(
        derive, source=F.col("vector"), columns="digest binary", kernel=_compute_digests
    )
    candidates = materialize(
        with_contents(nodes.join(groups, "serial"), input_df, add_digest), "vectors"
    )
    link_results = find_links(
        members, candidates, _CosineSimilarity(threshold), leaf_size
    )

    result = with_components(signatures.select("id", "digest"), nodes, link_results)
    return result.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _scaled_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and max-abs scaled matrix of the valid vectors of each length.

    Scaling each vector avoids overflow and underflow when squaring components, and rounds identically on every machine.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = (
            vectors.take(rows)
            .flatten()
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
            .reshape(-1, length)
        )
        max_abs = np.abs(values).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        yield rows[is_valid], values[is_valid] / max_abs[is_valid, None]


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, scaled in _scaled_vectors(vectors):
        yield rows, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_digests(vectors: pa.Array) -> dict:
    digests: list[bytes | None] = [None] * len(vectors)
    for rows, scaled in _scaled_vectors(vectors):
        for row, vector in zip(rows.tolist(), scaled):
            digests[row] = xxhash.xxh3_128_digest(vector)
    return {"digest": digests}


def _max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
    flip_prob = math.acos(threshold) / math.pi
    counts = range(SKETCH_BITS + 1)
    pmf = [
        math.comb(SKETCH_BITS, count)
        * flip_prob**count
        * (1 - flip_prob) ** (SKETCH_BITS - count)
        for count in counts
    ]
    return next(count for count in counts if sum(pmf[count + 1 :]) <= miss_rate)


def _build_candidate_groups(
    signatures: DataFrame, forest: Forest, leaf_size: int
) -> DataFrame:
    """Return the members of each ``group`` that needs cosine verification: a leaf cell or an entire oversized leaf."""
    nodes = materialize(
        collapse_exact_duplicates(signatures, "sketch", "paths").select(
            "serial", "sketch", "paths"
        ),
        "nodes",
    )
    small_leaves, oversized_leaves = _assign_leaves(nodes, leaf_size)
    cells = map_groups(
        small_leaves,
        ["branch"],
        forest.cells,
        "group bigint, serial bigint",
        order=["serial"],
    )
    return (
        cells.union(oversized_leaves.select("branch", "serial"))
        .distinct()
        .withColumn("weight", F.lit(1))
    )


def _assign_leaves(nodes: DataFrame, leaf_size: int) -> tuple[DataFrame, DataFrame]:
    """Assign nodes to the first ``branch`` on each path that has at most ``leaf_size`` members.

    Returns these assignments and, separately, the deepest branch of each path where none is small enough.
    Only members of oversized branches continue to the next round, and most branches are not oversized.
    """
    pending, assigned = nodes, []
    for remaining_levels in range(EXTRA_LEVELS * EXTRA_ROUNDS, -1, -EXTRA_LEVELS):
        ancestor_expr = f"path -> shiftright(path, {remaining_levels})"
        memberships = pending.withColumn(
            "branch",
            F.expr(f"explode(array_distinct(transform(paths, {ancestor_expr})))"),
        )
        oversized = materialize(
            memberships.groupBy("branch").count().filter(F.col("count") > leaf_size),
            "full-branches",
        )
        assigned.append(
            lookup_join(memberships.drop("paths"), oversized, "branch", "left_anti")
        )
        branch_paths = F.expr(f"filter(paths, {ancestor_expr} = branch)")
        pending = lookup_join(
            memberships.withColumn("paths", branch_paths),
            oversized,
            "branch",
            "left_semi",
        )
    return reduce(DataFrame.union, assigned), pending


@dataclass(frozen=True)
class _CosineSimilarity:
    threshold: float

    def links(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Verify cosine similarity within a group, counting each pair only in the lowest-numbered group it shares."""
        is_linked = np.zeros((len(left), len(right)), bool)
        right_by_dim = {
            unit_vectors.shape[1]: (rows, unit_vectors)
            for rows, unit_vectors in _unit_vectors(tile["vector"].take(right))
        }
        for rows, left_vectors in _unit_vectors(tile["vector"].take(left)):
            if left_vectors.shape[1] in right_by_dim:
                columns, right_vectors = right_by_dim[left_vectors.shape[1]]
                is_linked[np.ix_(rows, columns)] = (
                    left_vectors @ right_vectors.T >= self.threshold
                )
        is_linked &= left[:, None] != right

        rows, columns = np.flatnonzero(is_linked.any(axis=1)), np.flatnonzero(
            is_linked.any(axis=0)
        )
        group_lists = tile["groups"].take(np.concatenate([left[rows], right[columns]]))
        group_ids, group_indices = np.unique(
            group_lists.flatten().to_numpy(), return_inverse=True
        )
        membership = np.zeros((len(group_lists), len(group_ids)), np.float32)
        membership[group_lists.value_parent_indices().to_numpy(), group_indices] = 1
        earlier_membership = membership[:, group_ids < tile["group"][0].as_py()]
        is_linked[np.ix_(rows, columns)] &= (
            earlier_membership[: len(rows)] @ earlier_membership[len(rows) :].T == 0
        )
        return is_linked

    def near_centre(self, block: pa.RecordBatch, sample: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors within half the threshold angle of the centre.

        The centre is the component-wise median of the sampled vectors with the same dimension as the first one.
        """
        rows, unit_vectors = next(
            dim_group
            for dim_group in _unit_vectors(block["vector"])
            if sample[0] in dim_group[0]
        )
        centre = np.median(unit_vectors[np.isin(rows, sample)], axis=0)
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + _ROUNDING_TOLERANCE
        is_near = np.zeros(len(block), bool)
        is_near[rows] = unit_vectors @ centre > half_angle_cosine * np.linalg.norm(
            centre
        )
        return is_near
