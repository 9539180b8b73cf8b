"""Tests that speculative BPE produces the same token IDs and decoded text as the tokenizers library."""

import hashlib
import json
import random
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellerhouse.llm import bpe, queries
from tellerhouse.llm.arrays import lengths_to_offsets
from tellerhouse.llm.merges import MergeTable
from tellerhouse.llm.tokens import WordCache, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, make_df

TOKENIZERS = [queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]


@cache
def loaded(name):
    return Tokenizer.from_file(tokenizer_path(name)), bpe.Encoder(tokenizer_path(name))


def reference_tokenize(name, text):
    tokenizer, _ = loaded(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        np.array(ids, "<u4").tobytes(),
        len(ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_and_long_texts_match_reference(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 4000).replace(" ", "").replace(".", ""),
        "ab" * 20_000,
    ]
    docs = with_clashing_columns(documents(spark, texts))
    path = tokenizer_path(name)
    for result_df in (
        bpe.round_trip(docs, path),
        bpe.decode(bpe.encode(docs, path), path),
    ):
        rows = collect_sorted(result_df)
        assert [(row.ids, row.n_tokens, row.decoded) for row in rows] == [
            reference_tokenize(name, text) for text in texts
        ]
        assert {row["odd.name"] for row in rows} == {"mine"}


TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u0301",
        ".",
        ",",
        "'s",
        "a",
        "É",
        "the",
        "7",
        "<|endoftext|>",
    ]
)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join), max_size=8
    )
)
def test_arbitrary_text_matches_reference(name, texts):
    ids, offsets = WordCache(loaded(name)[1].encode_words).encode(
        pa.array(texts, pa.string())
    )
    assert [ids[start:stop].tobytes() for start, stop in pairwise(offsets)] == [
        reference_tokenize(name, t)[0] for t in texts
    ]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_word_caching_and_eviction_do_not_change_output(max_bytes):
    word_cache = WordCache(loaded(TOKENIZERS[0])[1].encode_words, max_bytes)
    for text in (generate_text(1, 200), generate_text(2, 200), generate_text(1, 200)):
        assert (
            word_cache.encode(pa.array([text]))[0].tobytes()
            == reference_tokenize(TOKENIZERS[0], text)[0]
        )


def test_verification_rejects_exactly_the_incorrect_proposals():
    tokenizer, encoder = loaded(queries.WORD_TOKENIZER)
    words = sorted(set(generate_text(3, 3000).lower().replace(".", "").split()))
    tokens, offsets = encoder.merges.propose(*encoder.symbols(words))
    proposals = [tokens[start:stop].tolist() for start, stop in pairwise(offsets)]
    mismatches = [
        i for i, word in enumerate(words) if proposals[i] != tokenizer.encode(word).ids
    ]
    assert encoder.merges.refuted(tokens, offsets).tolist() == mismatches
    assert 0 < len(mismatches) < len(words)


@pytest.mark.parametrize("seed", range(30))
def test_random_merge_table_matches_naive_bpe(seed):
    """Random merge tables include tokens that are produced twice, never, or before their constituent tokens."""
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = {}
    while len(merges) < 9:
        left, right = rng.choices(vocab, k=2)
        vocab += [left + right] * (left + right not in vocab)
        merges[vocab.index(left), vocab.index(right)] = vocab.index(left + right)
    merge_order = rng.sample(list(merges), len(merges)) if seed % 2 else list(merges)

    def naive_encode(word):
        while candidates := [
            (merge_order.index(pair), pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            word = (*word[:pos], merges[merge_order[rank]], *word[pos + 2 :])
        return list(word)

    words = [word for length in range(1, 9) for word in product((0, 1), repeat=length)]
    words.append(tuple(rng.choices((0, 1), k=150)))
    table = MergeTable([(*pair, merges[pair]) for pair in merge_order], len(vocab))
    tokens, offsets = table.encode(
        np.concatenate(words).astype(np.int32),
        lengths_to_offsets([len(word) for word in words]),
    )
    assert [tokens[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(naive_encode, words)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_decode_handles_null_unknown_and_incomplete_ids(spark, name):
    ids = [127, 4_000_000_000, 300, 49407, 50256]
    df = make_df(
        spark,
        "doc_id int, ids binary",
        [(0, None), (1, np.array(ids, "<u4").tobytes())],
    )
    decoded = [
        row.decoded for row in collect_sorted(bpe.decode(df, tokenizer_path(name)))
    ]
    assert decoded == ["", loaded(name)[0].decode(ids, skip_special_tokens=False)]


def test_handles_duplicate_rows_null_doc_ids_and_empty_input(spark):
    docs = make_df(spark, "doc_id int, text string", [(1, "a"), (1, "a"), (None, "a")])
    path = tokenizer_path(TOKENIZERS[0])
    assert to_multiset(bpe.encode(docs, path).select("doc_id", "n_tokens")) == {
        (1, 1): 2,
        (None, 1): 1,
    }
    assert bpe.round_trip(documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(loaded(TOKENIZERS[0])[0].to_str())
    config["added_tokens"][0]["single_word"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="single_word"):
        bpe.Encoder(f"{tmp_path}/tokenizer.json")


def test_round_trip_query_matches_reference(spark, small_sample):
    def build_expected_row(row):
        ids, count, decoded = reference_tokenize(queries.WORD_TOKENIZER, row["text"])
        return (
            row["doc_id"],
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    rows = read_table_rows(small_sample, "documents")
    assert to_multiset(queries.token_round_trip(spark, small_sample)) == to_multiset(
        map(build_expected_row, rows)
    )
