"""Best-fit bin packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. Best-fit decreasing
can therefore run on counts (Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021), so
planning time depends on the sequence length rather than the corpus size. Each piece is then assigned to a slot
by its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import lengths_to_offsets, owners, pack
from tellerhouse.llm.batches import slice_bounds, sanitize_text
from tellerhouse.llm.bpe import Encoder
from tellerhouse.llm.tokens import WordCache
from tellerhouse.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# Use many small shards so that hash partitioning distributes rows evenly.
_SHARDS_PER_PARTITION = 64


class Slots(NamedTuple):
    """A slot range for ``pieces`` equal-length pieces, with ``per_sequence`` in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Every piece after a document's first has exactly ``capacity`` tokens. A null or empty text yields one piece
    containing ``eos_token_id``. Rows are split independently, even with null or duplicate ids. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    cache = WordCache(Encoder(tokenizer_file).encode_words)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = cache.encode(batch["text"])
        n_full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        first_piece_idx = lengths_to_offsets(n_full_pieces + 1)
        doc_idx = owners(first_piece_idx)
        piece_idx = np.arange(len(doc_idx)) - first_piece_idx[doc_idx]
        token_offsets = lengths_to_offsets(
            np.where(piece_idx == 0, remainders[doc_idx] + 1, capacity)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": token_offsets[:-1] - token_offsets[first_piece_idx[doc_idx]],
                "length": np.diff(token_offsets),
                "ids": pack(np.insert(ids, offsets[1:], eos_token_id), token_offsets),
            }
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[row_slice])
            for batch in batches
            for row_slice in slice_bounds(batch["text"])
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        split_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing packing plan for ``histogram[length]`` pieces of each length.

    A *bin group* is a range of sequences with equal remaining capacity. Each length splits off at most two
    groups, and a sequence holds fewer than sqrt(2 * capacity) distinct lengths. This bounds the plan at about
    260,000 rows for 2,048 tokens regardless of the counts; a few thousand rows is typical.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    bin_groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_pending := histogram[length] - n_assigned:
            free_space, first_seq, n_sequences = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_sequence = min(free_space // length, n_pending)
            n_used = min(n_sequences, n_pending // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    first_seq,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(bin_groups, (free_space - per_sequence * length, first_seq, n_used))
            if n_used < n_sequences:
                insort(
                    bin_groups, (free_space, first_seq + n_used, n_sequences - n_used)
                )
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``; other columns are preserved unless overwritten.
    Equal-length pieces are ranked by a hash of their id, and duplicate rows each get their own slot. Rows
    with a null length are dropped, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.drop("sequence_id", "offset").filter("length IS NOT NULL"), "pieces"
    )
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(Slots._fields))
        .T
    )
    slots = spark.createDataFrame(
        pa.table(dict(zip(Slots._fields, columns)))
    ).withColumnRenamed("length", "planned")

    join_condition = F.expr(
        "length = planned AND rank >= first_rank AND rank < first_rank + pieces"
    )
    assigned_pieces = _rank_within_length(materialized, histogram).join(
        F.broadcast(slots), join_condition
    )
    return assigned_pieces.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    concat_ids_expr = "aggregate(pieces.ids, CAST('' AS binary), (head, ids) -> concat(head, ids)) AS ids"
    sequences = assigned_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Most may be full, so shard lengths by frequency to avoid skew."""
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = sum(histogram.values()) // (_SHARDS_PER_PARTITION * n_partitions) + 1
    map_entries = [
        f"{length}, {count // shard_size + 1}"
        for length, count in histogram.items()
        if count > shard_size
    ]
    n_shards_expr = (
        f"coalesce(try_element_at(map({', '.join(map_entries)}), int(length)), 1)"
        if map_entries
        else "1"
    )
    sharded = pieces.selectExpr(
        "struct(*) AS row",
        "length",
        f"pmod(xxhash64(doc_id, piece), {n_shards_expr}) AS shard",
    )
    shard_offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY shard) - count AS before"
    )
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .selectExpr("length", "shard", shard_offset_expr)
    )
    local_rank_expr = "row_number() OVER (PARTITION BY length, shard ORDER BY row.doc_id, row.piece) - 1 AS inside"
    ranked = sharded.selectExpr("*", local_rank_expr).join(
        shard_offsets, ["length", "shard"]
    )
    return ranked.selectExpr("row", "length", "before + inside AS rank")
