"""Joins optimized for skewed keys and large historical tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.storage.scratch import materialize

ID_DIGITS_PER_BLOCK = 4
MAX_BLOCKS_TO_BROADCAST = 2_000_000
MAX_NUMBERS_TO_BROADCAST = 2_000_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``df`` to ``table`` on shared key columns in a way that lets Spark split skewed keys in ``df``.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution splits a
    skewed partition across tasks, but only when both sides come directly from a shuffle and the
    next operator does not rely on their partitioning. A table that was just grouped by the join key
    would prevent that. Adding the hash of the keys to the condition forces dedicated shuffles.
    The hash comes first because card and account numbers share prefixes, which makes them slow to sort.

    ``where`` is an additional join condition. Null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(table.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or their hashes differ"
        )
    right_keys = [f"_partner_{key}" for key in keys]
    conditions = [f"hash({', '.join(keys)}) = hash({', '.join(right_keys)})"]
    conditions += [
        *(f"{key} = {right_key}" for key, right_key in zip(keys, right_keys)),
        f"({where})",
    ]
    renamed = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(renamed, F.expr(" AND ".join(conditions)), how).drop(*right_keys)


def find_unmatched_rows(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` to ``reference`` on ``key``. Unlike ``NOT IN``, nulls in ``reference`` exclude no rows."""
    return df.join(reference.select(key), key, "left_anti")


class NumberSet:
    """A materialized column of ids or hashes, used to filter other tables by membership.

    The filtered tables are not shuffled unless the set is too large to broadcast.
    """

    def __init__(self, numbers: DataFrame) -> None:
        members = materialize(numbers.toDF("_member"), "numbers")
        self.size = members.count()
        self._numbers = (
            F.broadcast(members) if self.size <= MAX_NUMBERS_TO_BROADCAST else members
        )

    def inside(self, df: DataFrame, number: Column) -> DataFrame:
        """Return the rows whose ``number`` is in the set."""
        return df.join(self._numbers, number == self._numbers["_member"], "left_semi")

    def outside(self, df: DataFrame, number: Column) -> DataFrame:
        """Return the rows whose ``number`` is null or not in the set."""
        return df.join(self._numbers, number == self._numbers["_member"], "left_anti")


def prune_by_id_blocks(
    existing: DataFrame,
    new: DataFrame,
    key: str,
    max_blocks: int = MAX_BLOCKS_TO_BROADCAST,
) -> DataFrame:
    """Prune ``existing``, without shuffling it, to the rows whose string ``key`` could match a row in ``new``.

    Ids are usually sequential, so a batch covers few blocks (id prefixes). The batch's id range lets
    the scan skip old files, and its blocks filter the remaining rows. Matching rows are never dropped;
    non-sequential ids only make pruning less effective.
    """
    block_sql = f"left({key}, length({key}) - {ID_DIGITS_PER_BLOCK})"
    bounds = F.expr(f"min({key}) AS low"), F.expr(f"max({key}) AS high")
    blocks = materialize(
        new.groupBy(F.expr(f"{block_sql} AS block")).agg(*bounds), "id-blocks"
    )
    num_blocks, min_key, max_key = blocks.selectExpr(
        "count(*)", "min(low)", "max(high)"
    ).first()
    in_range = existing.filter(F.col(key).between(min_key, max_key))
    if num_blocks > max_blocks:
        return in_range
    return in_range.join(
        F.broadcast(blocks.select("block")), F.expr(f"{block_sql} = block"), "left_semi"
    )
