"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering and prefix trees.

When all sets use the same global order, the first few shingles shared by two similar sets must fall within a short
prefix of each (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008; Wang, Li and Feng,
"Can We Beat the Prefix Filtering?", 2012). Only prefixes are therefore shuffled for the full corpus. Sets that could
match on a shingle join a *candidate group* keyed by their minimum serial, where a prefix tree of the full sets
verifies the matches. Each shingle belongs to one group, and a link is counted only in the group that owns the pair's
first shared shingle.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack,
    ranges,
    row_sums,
    unpack,
)
from tellerhouse.llm.batches import derive, temp_column_name, sanitize_text
from tellerhouse.llm.linkage import (
    collapse_exact_duplicates,
    find_links,
    with_components,
    with_contents,
)
from tellerhouse.llm.prefix_tree import (
    BitSets,
    PrefixTree,
    build_bit_matrix,
    is_similar,
)
from tellerhouse.llm.shingles import ShingleOrder
from tellerhouse.operators.joins import NumberSet, lookup_join
from tellerhouse.storage.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_SHINGLES = 1 << 18

# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 256
_LEAST_EXTENSION, _SHINGLES_PER_EXTENSION = 3, 32


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = MIN_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of other rows it links to). Words are split on ASCII
    whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A candidate group larger than
    ``block_shingles`` is split across tasks and is never truncated.

    A text with fewer than ``width`` words produces one shingle. A null or blank text has no shingles and no
    links. Long texts are processed in full, and the threshold is inclusive. Duplicate rows are treated like
    any other exact duplicate, and rows that share only an id are evaluated independently. Rows with a null
    id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitize_text("text").alias("text")
    ).dropna()
    order = ShingleOrder.counted(texts, width)
    prefix_filter = _PrefixFilter(order, ratio)

    signatures = derive(
        texts,
        F.col("text"),
        "size bigint, digest binary, prefix array<bigint>",
        prefix_filter.of,
    )
    rows = materialize(
        signatures.drop("text").withColumn("serial", F.monotonically_increasing_id()),
        "prefixes",
    )
    nodes = collapse_exact_duplicates(rows)

    postings = materialize(
        prefix_filter.meetings(collapse_exact_duplicates(rows, "size", "prefix")),
        "meetings",
    )
    members = materialize(_build_candidate_groups(postings), "neighbourhoods")
    shingle_sets = materialize(
        _with_shingle_sets(nodes.join(members, "serial", "left_semi"), texts, order),
        "sets",
    )
    link_counts = find_links(
        members, shingle_sets, _JaccardSimilarity(ratio), block_shingles
    )

    result = with_components(rows.select("id", "digest", "size"), nodes, link_counts)
    return result.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_join` component, with all its columns.

    If several rows share a retained id, the one whose text sorts last is kept. Rows with a null id are dropped.
    Only the texts of those duplicate ids are shuffled; other rows are filtered within their partitions.
    """
    doc_id = F.col("doc_id")
    rank_col = temp_column_name("place")
    joined = materialize_result(
        docs.sparkSession, lambda: jaccard_join(docs, width, threshold), "components"
    )
    id_stats = joined.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS leads"), F.count("*").alias("rows")
    )
    duplicates = materialize(id_stats.filter("NOT leads OR rows > 1"), "doubtful")
    unique_docs = NumberSet(duplicates.select(doc_id)).outside(
        docs.filter(doc_id.isNotNull()), doc_id
    )
    repeated_ids = NumberSet(duplicates.filter("leads").select(doc_id))
    if not repeated_ids.size:
        return unique_docs
    text_rank = F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY text DESC)")
    ranked = repeated_ids.inside(docs, doc_id).withColumn(rank_col, text_rank)
    return unique_docs.union(ranked.filter(F.col(rank_col) == 1).drop(rank_col))


def _compute_digests(keys: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """Return a 128-bit hash of each set, or None for an empty set."""
    return [
        xxhash.xxh3_128_digest(keys[start:stop]) if stop > start else None
        for start, stop in pairwise(offsets)
    ]


@dataclass(frozen=True)
class _PrefixFilter:
    """Prunes join candidates using extended prefixes.

    The prefix length is the maximum number of shingles a similar set can be missing, plus one, plus an
    *extension*. Two similar sets must share one prefix shingle, plus one more for each shingle of the shorter
    extension. Coincidental matches, which grow quadratically with corpus size, rarely reach that count.
    """

    order: ShingleOrder
    threshold: Fraction

    def of(self, texts: pa.Array) -> dict:
        keys, offsets = self.order.sets(texts)
        sizes = np.diff(offsets)
        max_distance = 1 - self.threshold
        extensions = _LEAST_EXTENSION + sizes // _SHINGLES_PER_EXTENSION
        lengths = np.minimum(
            sizes * max_distance.numerator // max_distance.denominator + 1 + extensions,
            sizes,
        )
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), keys[ranges(offsets[:-1], lengths)]
        )
        return {
            "size": sizes,
            "digest": _compute_digests(keys, offsets),
            "prefix": prefixes,
        }

    def meetings(self, nodes: DataFrame) -> DataFrame:
        """Return one row per set and shingle that could be the first it shares with a similar set.

        Applies a positional filter: the later a shared shingle occurs, the smaller the possible overlap, which
        bounds the size of the other set. High-frequency shingles always pass, to avoid shuffling all the sets
        that contain one into a single partition.
        """
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator

        def extension_sql(size: str) -> str:
            return f"({_LEAST_EXTENSION} + {size} DIV {_SHINGLES_PER_EXTENSION})"

        max_size = f"least(size - position + {extension_sql('size')}, size) * {numerator + denominator} DIV {numerator} - size"
        is_frequent = f"shingle > {self.order.last_uncrowded}"
        window = f"PARTITION BY shingle, IF({is_frequent}, serial, 0) ORDER BY size"
        matches_smaller = f"max({max_size}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= size"
        matches_larger = f"lead(size) OVER ({window}) <= {max_size}"
        min_size = f"(size - size * {denominator - numerator} DIV {denominator})"
        return (
            nodes.selectExpr(
                "serial", "size", "posexplode(prefix) AS (position, shingle)"
            )
            .selectExpr(
                "*", f"{is_frequent} OR {matches_smaller} OR {matches_larger} AS fits"
            )
            .filter("fits")
            .groupBy("serial", "size")
            .agg(
                F.expr("count(*) AS met"),
                F.expr(
                    f"collect_list(shingle) FILTER (WHERE position <= size - {min_size}) AS first"
                ),
            )
            .filter(f"met >= least(1 + {extension_sql(min_size)}, {min_size})")
            .selectExpr("serial", "size", "explode(first) AS shingle")
        )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return one row per ``group`` and member. ``owned`` lists the shingles that assigned the member to the group."""
    shingle_groups = postings.groupBy("shingle").agg(
        F.min("serial").alias("group"), F.count("*").alias("holders")
    )
    assigned = lookup_join(postings, shingle_groups.filter("holders > 1"), "shingle")
    weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
    return assigned.groupBy("group", "serial", weight).agg(
        F.collect_list("shingle").alias("owned")
    )


def _with_shingle_sets(
    nodes: DataFrame, texts: DataFrame, order: ShingleOrder
) -> DataFrame:
    """Add a ``shingles`` column containing each node's full shingle set."""

    def compute_shingle_sets(values: pa.Array) -> dict:
        keys, offsets = order.sets(values)
        return {
            "digest": _compute_digests(keys, offsets),
            "shingles": pack(keys, offsets),
        }

    def add_shingle_columns(df: DataFrame) -> DataFrame:
        return derive(
            df, F.col("text"), "digest binary, shingles binary", compute_shingle_sets
        ).drop("text")

    return with_contents(nodes, texts, add_shingle_columns)


@dataclass(frozen=True)
class _JaccardSimilarity:
    threshold: Fraction

    def links(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Build the link matrix by indexing the left sets in a prefix tree and probing it with the right sets."""
        keys, offsets = unpack(tile["shingles"], np.int64)
        shingles, inverse, doc_freqs = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs > 1
        shared = shingles[is_shared]
        key_mask = is_shared[inverse]
        bits = build_bit_matrix(
            owners(offsets)[key_mask],
            lengths_to_offsets(is_shared)[inverse[key_mask]],
            len(tile),
            len(shared),
        )
        sets = BitSets(bits, np.diff(offsets))

        adjacency = np.zeros((len(left), len(right)), bool)
        owned = np.flatnonzero(np.isin(shared, tile["owned"].flatten().to_numpy()))
        if len(owned):
            owned_bits = build_bit_matrix(
                np.zeros_like(owned), owned, 1, owned[-1] + 1
            )[0]
            prefixes = bits[:, : len(owned_bits)]
            for indexed, probes in PrefixTree(sets.take(left)).search(
                sets.take(right), self.threshold
            ):
                adjacency[indexed, probes] = _is_first_bit_allowed(
                    prefixes[right[probes]] & prefixes[left[indexed]], owned_bits
                )
        return adjacency

    def near_centre(self, block: pa.RecordBatch, sample: np.ndarray) -> np.ndarray:
        """Flag rows near the centre, defined as the set of shingles present in more than half of the sample."""
        shingles, doc_freqs = np.unique(
            unpack(block["shingles"].take(sample), np.int64)[0], return_counts=True
        )
        centre = shingles[2 * doc_freqs > len(sample)]
        keys, offsets = unpack(block["shingles"], np.int64)
        overlap = row_sums(np.isin(keys, centre), offsets)
        return is_similar(
            overlap, np.diff(offsets) + len(centre), (1 + self.threshold) / 2
        )


def _is_first_bit_allowed(bits: np.ndarray, allowed_mask: np.ndarray) -> np.ndarray:
    """Return whether the first set bit of each row is also set in ``allowed_mask``."""
    word_idx = (bits != 0).argmax(axis=1)
    words = bits[np.arange(len(bits)), word_idx]
    return words & -words & allowed_mask[word_idx] != 0
