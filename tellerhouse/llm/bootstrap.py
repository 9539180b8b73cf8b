"""Pattern-based bootstrapping of identifiers from a seed set (Agichtein and Gravano, 2000).

A *pattern* is the last one to three tokens before a mention, such as ``password =`` or ``reach me at``. Patterns
and *instances*, the distinct values mentioned, form a bipartite graph. Each round scores the patterns against
the known instances, then uses the high-confidence patterns to label their remaining instances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import lengths_to_offsets
from tellerhouse.llm.batches import iter_slices
from tellerhouse.llm.words import TokenizedTexts, split_words, window_hashes
from tellerhouse.operators.joins import lookup_join, find_unmatched_rows
from tellerhouse.storage.scratch import materialize

PATTERN_TOKENS = 3
# These characters are always split into separate tokens.
PATTERN_PUNCTUATION = '=:"'

# Candidate patterns are flagged in a hash filter of 2 ** _FILTER_BITS bytes. False positives only cost time.
_FILTER_BITS = 22


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring and accepting patterns.

    A pattern's confidence for a kind is the weight of its instances of that kind, divided by one plus the total
    weight of everything that follows it. Instances of other kinds and ordinary words have full weight, while unknown
    instances have ``unknown_weight``. A pattern also needs at least ``min_support`` distinct known instances.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    unknown_weight: float = 0.25

    def discover(
        self, mentions: DataFrame, seeds: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return ``instance``, ``kind`` and ``score`` for each instance matched by a high-confidence pattern.

        ``mentions`` must be materialized and have ``instance`` and ``patterns`` columns; ``seeds`` must have
        ``instance`` and ``kind``. Ties are broken by choosing the kind that sorts last alphabetically.
        """
        graph = self._graph(mentions, texts)
        scored_seeds = seeds.selectExpr("instance", "kind", "1.0D AS score")
        known = _select_best_kinds(scored_seeds)
        discovered = known.limit(0)
        for _ in range(self.rounds):
            candidates = lookup_join(
                graph.select("pattern", "instance"),
                self._confident_patterns(graph, known),
                "pattern",
            )
            discovered = materialize(_select_best_kinds(candidates), "instances")
            if find_unmatched_rows(discovered, known, "instance").isEmpty():
                break
            known = _select_best_kinds(scored_seeds.unionByName(discovered))
        return discovered

    def _graph(self, mentions: DataFrame, texts: DataFrame) -> DataFrame:
        """Build the pattern-instance edges, pruning patterns that cannot reach the minimum support or confidence."""
        pattern_mentions = mentions.selectExpr(
            "explode(patterns) AS pattern", "instance"
        )
        edges = materialize(
            pattern_mentions.groupBy("pattern", "instance").count(), "edges"
        )
        totals = edges.groupBy("pattern").agg(
            F.count("*").alias("instances"), F.sum("count").alias("mentions")
        )
        frequent_patterns = totals.filter(F.col("instances") >= self.min_support)
        pattern_counts = frequent_patterns.join(
            _count_pattern_occurrences(frequent_patterns, texts), "pattern"
        )
        pattern_stats = pattern_counts.selectExpr(
            "pattern", "instances", "least(mentions / occurrences, 1) AS specificity"
        )
        candidate_patterns = pattern_stats.filter(
            F.col("specificity") >= self.min_confidence
        )
        return materialize(
            lookup_join(edges.drop("count"), candidate_patterns, "pattern"), "edges"
        )

    def _confident_patterns(self, graph: DataFrame, known: DataFrame) -> DataFrame:
        by_kind = lookup_join(graph, known, "instance").groupBy(
            "pattern", "instances", "specificity", "kind"
        )
        kind_stats = by_kind.agg(
            F.sum("score").alias("weight"), F.count("*").alias("support")
        )
        known_count = F.expr("sum(support) OVER (PARTITION BY pattern)")
        total_weight = known_count + self.unknown_weight * (
            F.col("instances") - known_count
        )
        scored_patterns = kind_stats.withColumn(
            "score", F.col("specificity") * F.col("weight") / (1 + total_weight)
        )
        is_confident = (F.col("score") >= self.min_confidence) & (
            F.col("support") >= self.min_support
        )
        return scored_patterns.filter(is_confident).select("pattern", "kind", "score")


def hash_suffix_patterns(contexts: pa.Array) -> pa.Array:
    """Hash the trailing n-grams of each context, from one token up to ``PATTERN_TOKENS``."""
    tokens = _tokenize(contexts)
    hashes = tokens.hashes()
    widths = np.minimum(tokens.counts, PATTERN_TOKENS)
    offsets = lengths_to_offsets(widths)
    patterns = np.empty(offsets[-1], np.uint64)
    for width in range(1, PATTERN_TOKENS + 1):
        rows = np.flatnonzero(widths >= width)
        patterns[offsets[rows] + width - 1] = window_hashes(hashes, width)[
            tokens.offsets[rows + 1] - width
        ]
    return pa.ListArray.from_arrays(offsets, patterns.view(np.int64))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    for char in PATTERN_PUNCTUATION:
        texts = pc.replace_substring(texts, char, f" {char} ")
    return split_words(pc.ascii_lower(texts))


def _select_best_kinds(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("instance")
        .agg(F.expr("max(struct(score, kind)) AS best"))
        .select("instance", "best.*")
    )


def _count_pattern_occurrences(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Count each pattern's occurrences across all texts. The result may include hash filter false positives."""
    buckets = patterns.selectExpr(
        f"shiftrightunsigned(pattern, {64 - _FILTER_BITS}) AS cell"
    )
    masks = buckets.groupBy(F.expr("cell DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(cell % 64))) AS bits")
    )
    bitmap = np.zeros(1 << _FILTER_BITS - 6, "<i8")
    mask_table = masks.toArrow()
    bitmap[mask_table["word"].to_numpy()] = mask_table["bits"].to_numpy()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_filter = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
        for tokens in (
            _tokenize(chunk)
            for batch in batches
            for chunk in iter_slices(batch["text"])
        ):
            hashes = tokens.hashes()
            for width in range(1, PATTERN_TOKENS + 1):
                ngram_hashes = window_hashes(hashes, width)[tokens.window_starts(width)]
                matches = ngram_hashes[
                    hash_filter[(ngram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
                ]
                unique_hashes, counts = np.unique(
                    matches.view(np.int64), return_counts=True
                )
                yield pa.record_batch({"pattern": unique_hashes, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_ngrams, "pattern bigint, count bigint"
    )
    return partial_counts.groupBy("pattern").agg(F.sum("count").alias("occurrences"))
