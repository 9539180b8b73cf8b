"""Tests that histogram-based sequence packing matches best-fit decreasing and places each token exactly once."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellerhouse.llm import queries
from tellerhouse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    place_pieces,
    plan_slots,
)
from tellerhouse.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, make_df


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def expected_chunks(path, texts, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def validate_sequence_lengths(placements):
    """Assert that (sequence_id, offset, length) rows have no gaps or overlaps, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.first_offset + slot_index * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 20)
        for sequence_index, slot_index in (
            divmod(rank, run.per_sequence) for rank in range(run.pieces)
        )
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert validate_sequence_lengths(placements) == best_fit(lengths, 20)


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert sum(run.pieces for run in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_packing_preserves_all_tokens_of_edge_case_and_long_texts(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        *(" a" * count for count in (62, 63, 64, 127, 128)),
    ]
    packed_df = place_pieces(
        split_into_pieces(with_clashing_columns(documents(spark, texts)), path, 64), 64
    )
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        expected_chunks(path, enumerate(texts), 64)
    )
    sequence_lengths = validate_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == best_fit([row.length for row in rows], 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_handles_ties_duplicate_rows_nulls_and_extra_columns(spark):
    rows = (
        [(doc_id, 0, 3) for doc_id in range(500)]
        + [(7, 0, 3)] * 50
        + [(None, None, 1), (9, 0, None)]
    )
    pieces_df = make_df(spark, "doc_id bigint, piece int, length int", rows)
    packed_df = place_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "'mine' AS row", "-1 AS offset"), 10
    )
    assert validate_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    ) == best_fit([3] * 550 + [1], 10)
    assert to_multiset(packed_df.select("rank", "row")) == {("mine", "mine"): 551}


def test_empty_input_returns_no_rows(spark, path):
    assert place_pieces(split_into_pieces(documents(spark, []), path)).collect() == []


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_slots({9: 1}, 8)


def test_query_packs_sample_near_optimally(spark, small_sample, path):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_sample, "documents")
    ]
    rows = queries.packed_pieces(spark, small_sample).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_chunks(path, texts, 2048)
    ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    sequence_lengths = validate_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
