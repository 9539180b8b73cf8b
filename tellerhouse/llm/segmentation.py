"""Segmentation of concatenated names such as ``cheappills`` into their most probable words under a unigram model.

The model stays in a DataFrame and is joined to each name's substrings, so its size has no limit.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import lookup_join

# Maximum DNS label length. Longer runs of letters are split into multiple names.
MAX_NAME_LETTERS = 63
MAX_WORD_LETTERS = 24
# Negative log probability of an out-of-vocabulary word: a base cost plus a per-letter cost.
UNKNOWN_WORD_COST, UNKNOWN_LETTER_COST = 12.0, 2.3


def extract_alpha_tokens(text: Column) -> Column:
    """Extract the runs of letters in a text as lowercase tokens."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}"), 0
    )


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return ``name`` and ``words`` for distinct non-empty names. ``unigrams`` has one ``probability`` per ``word``."""
    max_end_expr = f"least(start + {MAX_WORD_LETTERS}, length(name))"
    starts = names.selectExpr("name", "explode(sequence(0, length(name) - 1)) AS start")
    spans = starts.selectExpr(
        "*", f"explode(sequence(start + 1, {max_end_expr})) AS end"
    )
    scored = lookup_join(
        spans.selectExpr("*", "substring(name, start + 1, end - start) AS word"),
        unigrams,
        "word",
        "left",
    )
    lattice_expr = "collect_list(IF(probability > 0, struct(start, end, -ln(probability) AS cost), NULL)) AS lattice"

    def segment_batch(values: pa.Array, lattices: pa.Array) -> pa.Array:
        costs = (
            {(edge["start"], edge["end"]): edge["cost"] for edge in lattice.as_py()}
            for lattice in lattices
        )
        return pa.array(
            map(best_split, values.to_pylist(), costs), pa.list_(pa.string())
        )

    words = F.arrow_udf(segment_batch, "array<string>")("name", "lattice")
    return (
        scored.groupBy("name")
        .agg(F.expr(lattice_expr))
        .select("name", words.alias("words"))
    )


def best_split(name: str, costs: dict[tuple[int, int], float]) -> list[str]:
    """Return the Viterbi segmentation of a name, given the costs of its known words. Ties favour the longer last word."""
    best = [(0.0, 0)] + [(math.inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(end):
            cost = costs.get(
                (start, end), UNKNOWN_WORD_COST + UNKNOWN_LETTER_COST * (end - start)
            )
            best[end] = min(best[end], (best[start][0] + cost, start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
