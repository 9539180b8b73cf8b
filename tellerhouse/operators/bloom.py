"""A distributed Bloom filter, stored as a table so that no single machine has to build or hold all of it.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007), so the filter is built by aggregation and probed with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import lookup_join

BLOOM_FILTER_SCHEMA = "words bigint, word bigint, bits bigint"

# These settings give a false positive rate of about 1 in 700.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6


def build_bloom_filter(keys: DataFrame, column: str, expected_keys: int) -> DataFrame:
    """Build a Bloom filter over a column, with one row per non-zero word and the total word count in ``words``."""
    num_words = expected_keys // KEYS_PER_WORD + 1
    return (
        keys.groupBy(F.expr(f"{_word_index_sql(column, num_words)} AS word"))
        .agg(F.expr(f"bit_or({_bit_mask_sql(column)}) AS bits"))
        .selectExpr(f"{num_words}L AS words", "word", "bits")
    )


def apply_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Keep rows whose value may be in the stored filter. False positives are possible; false negatives are not."""
    first_row = bloom_filter.first()
    if first_row is None:
        return df.filter("false")
    probes = df.filter(f"{column} IS NOT NULL").selectExpr(
        "*",
        f"{_word_index_sql(column, first_row.words)} AS word",
        f"{_bit_mask_sql(column)} AS mask",
    )
    return lookup_join(
        probes, bloom_filter, "word", "left_semi", where="(bits & mask) = mask"
    ).drop("word", "mask")


def _word_index_sql(column: str, num_words: int) -> str:
    return f"pmod(xxhash64({column}), {num_words}L)"


def _bit_mask_sql(column: str) -> str:
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(xxhash64({column}, 1), {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    ]
    return f"({' | '.join(bit_exprs)})"
