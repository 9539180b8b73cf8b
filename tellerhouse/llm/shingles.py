"""Shingle (word n-gram) sets of texts, encoded as 64-bit keys that sort by ascending corpus frequency."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tellerhouse.llm.arrays import lengths_to_offsets, pack, ranges, unpack
from tellerhouse.llm.batches import iter_slices
from tellerhouse.llm.words import split_words, window_hashes

# Shingles are counted in 2 ** CELL_BITS cells (hash buckets) by their top hash bits: 8 MB regardless of corpus size.
CELL_BITS = 20
# A cell is hot when its count exceeds twice the mean by more than this margin.
HOT_CELL_MARGIN = 1000

_SEGMENTS = 64
_CELL_SHIFT = 64 - CELL_BITS


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle after ASCII lowercasing, and the per-text offsets.

    A text with fewer words yields one shingle containing all of them, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return window_hashes(padded, width)[
        ranges(padded_offsets[:-1], counts)
    ], lengths_to_offsets(counts)


@dataclass(frozen=True)
class ShingleOrder:
    """A global ordering of a corpus's shingles. A key is a hash with its cell bits replaced by the cell's frequency rank.

    A cell's count is an upper bound for each shingle in it, so every very frequent shingle has a key above
    ``last_uncrowded``. Any ordering gives the same join results; this one makes the join fast.
    """

    width: int
    cell_ranks: np.ndarray
    last_uncrowded: int

    @classmethod
    def counted(cls, texts: DataFrame, width: int) -> ShingleOrder:
        """Build the ordering from the shingle counts of the ``text`` column, which must be non-null."""
        counts = _count_cells(texts, width)
        min_rank = -len(counts) // 2
        ranks = np.empty(len(counts), np.int32)
        ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts)) + min_rank
        n_cold_cells = int((counts <= 2 * counts.mean() + HOT_CELL_MARGIN).sum())
        return cls(width, ranks, ((min_rank + n_cold_cells) << _CELL_SHIFT) - 1)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys of each text in ascending order, and the per-text offsets."""
        hashes, offsets = hash_shingles(texts, self.width)
        keys = self.cell_ranks[_cell_indices(hashes)].astype(np.int64) << _CELL_SHIFT
        keys |= hashes.view(np.int64) & ((1 << _CELL_SHIFT) - 1)
        for start, stop in pairwise(offsets.tolist()):
            keys[start:stop].sort()
        is_first = np.ones(len(keys) + 1, bool)
        is_first[1:-1] = keys[1:] != keys[:-1]
        is_first[offsets] = True
        return keys[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _cell_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_CELL_SHIFT)).view(np.int64)


def _count_cells(texts: DataFrame, width: int) -> np.ndarray:
    """Count shingles per cell by building a partial histogram in each task and merging them by segment."""
    cells_per_segment = (1 << CELL_BITS) // _SEGMENTS
    schema = "segment bigint, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                np.add.at(
                    histogram,
                    _cell_indices(hash_shingles(chunk, width)[0]),
                    np.uint32(1),
                )
        if histogram.any():
            bounds = np.arange(_SEGMENTS + 1)
            yield pa.record_batch(
                {
                    "segment": bounds[:-1],
                    "counts": pack(histogram, bounds * cells_per_segment),
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            histograms = unpack(batch["counts"], np.uint32)[0].reshape(
                -1, cells_per_segment
            )
            for segment, histogram in zip(batch["segment"].to_pylist(), histograms):
                totals[segment] = totals.get(segment, 0) + histogram.astype(np.int64)
        for segment, total in totals.items():
            yield pa.record_batch({"segment": [segment], "counts": [total.tobytes()]})

    counts = np.zeros((_SEGMENTS, cells_per_segment), np.int64)
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    for segment, total in (
        partial_counts.repartition("segment").mapInArrow(merge_counts, schema).collect()
    ):
        counts[segment] = np.frombuffer(total, np.int64)
    return counts.reshape(-1)
