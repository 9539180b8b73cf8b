"""Tests that the prefix-tree Jaccard join matches a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerhouse.llm import queries
from tellerhouse.llm.definitions import JACCARD_COMPONENTS_SQL
from tellerhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from tellerhouse.llm.prefix_tree import BitSets, PrefixTree, build_bit_matrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    components,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, executed_plan, make_df
from tests.support.frames import settings as spark_settings


def shingles(text, width):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]
    links = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), *assignment)
        for doc_id, assignment in enumerate(components(len(texts), links))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of near-duplicates above and below the thresholds, an edit chain, shared passages and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE  Two",
        "É",
        "é",
        generate_text(0, 20_000),
        apply_random_edits(generate_text(0, 20_000), 150, rng),
    ]
    for seed in range(1, 12):
        original = generate_text(seed, rng.choice([12, 40, 90, 300]))
        texts += [
            apply_random_edits(original, rng.randint(0, 4), rng)
            for _ in range(rng.choice([2, 5, 30]))
        ]
    texts.append(generate_text("chain", 150))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{generate_text('passage', 60)} {generate_text(-n_suffix_words, n_suffix_words)}"
        for n_suffix_words in range(1, 40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, block",
    [(4, 85, 1 << 18), (5, 80, 1500), (1, 50, 1 << 18), (3, 100, 600)],
)
def test_join_matches_brute_force(spark, corpus, width, percent, block):
    joined_df = jaccard_join(
        with_clashing_columns(documents(spark, corpus)), width, percent / 100, block
    )
    assert [tuple(row) for row in collect_sorted(joined_df)] == brute_force_clusters(
        corpus, width, percent
    )


def test_splitting_large_cluster_preserves_all_links(spark):
    near_duplicates = [f"{generate_text(7, 60)} signed{i}" for i in range(1200)]
    joined_df = jaccard_join(
        documents(
            spark,
            [*near_duplicates, *[generate_text(8, 60)] * 600, generate_text(9, 60)],
        ),
        block_shingles=100_000,
    )
    assert to_multiset(joined_df.select("component_id", "n_links")) == {
        (0, 1199): 1200,
        (1200, 599): 600,
        (1800, 0): 1,
    }


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(5, 200), rng.choice([0, 1, 1, 2, 3, 5]), rng)
        for _ in range(250)
    ]
    joined_df = jaccard_join(documents(spark, texts), block_shingles=10_000)
    assert [tuple(row) for row in collect_sorted(joined_df)] == brute_force_clusters(
        texts, 5, 80
    )


@pytest.mark.parametrize("percent", [85, 60])
def test_prefix_filters_keep_borderline_pairs(spark, percent):
    """Cover the worst case: unique words are the rarest and fill the prefix, so shared words sort as late as possible."""
    texts = []
    for n_shared in range(1, 150):
        n_unique = n_shared * 100 // percent - n_shared
        for pair_id, split in enumerate((0, n_unique // 2)):
            words = [f"{n_shared}/{pair_id}/{i}" for i in range(n_shared + n_unique)]
            texts += [
                " ".join(words[: n_shared + split]),
                " ".join(words[:n_shared] + words[n_shared + split :]),
            ]
    joined_df = jaccard_join(documents(spark, texts), 1, percent / 100)
    assert to_multiset(joined_df.select("n_links")) == {(1,): len(texts)}


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    joined_df = jaccard_join(
        documents(
            spark,
            [
                make_text("a", 23),
                make_text("a", 20),
                make_text("b", 23),
                make_text("b", 19),
            ],
        ),
        4,
        0.85,
    )
    assert [
        (row.n_shingles, row.component_id) for row in collect_sorted(joined_df)
    ] == [(20, 0), (17, 0), (20, 2), (16, 3)]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (2, text_b),
        (3, text_b),
        (None, text_a),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    joined_df = jaccard_join(docs_df).select("doc_id", "component_id", "n_links")
    assert to_multiset(joined_df) == to_multiset(
        [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 2, 1), (3, 2, 1)]
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        [(1, text_a), (2, text_b)]
    )


def test_deduplication_preserves_columns_and_null_or_empty_texts(spark):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [None, None, "", generate_text(1, 80), generate_text(1, 80) + " more"],
        )
    )
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(docs_df)[:4]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_sample}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(JACCARD_COMPONENTS_SQL).fetchall()
    assert to_multiset(queries.jaccard_components(spark, small_sample)) == to_multiset(
        expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.sampled_from([0, 1, 63, 64, 65, 130, 200, 201]), min_size=1),
        min_size=1,
        max_size=12,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_search_matches_brute_force(sets, threshold):
    rows, elements = np.array(
        [(row, element) for row, members in enumerate(sets) for element in members]
    ).T
    bitsets = BitSets(
        build_bit_matrix(rows, elements, len(sets), 202),
        np.array([len(members) for members in sets]),
    )
    actual = {
        (row, probe)
        for row, probes in PrefixTree(bitsets).search(bitsets, threshold)
        for probe in probes
    }
    pairs = [
        (row, probe, a, b) for row, a in enumerate(sets) for probe, b in enumerate(sets)
    ]
    assert actual == {
        (row, probe)
        for row, probe, a, b in pairs
        if Fraction(len(a & b), len(a | b)) >= threshold
    }


def test_deduplication_avoids_shuffling_text_when_ids_are_unique(spark):
    docs_df = documents(
        spark, [generate_text(1, 80), generate_text(1, 80), generate_text(2, 80)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hashpartitioning" not in executed_plan(deduplicated_df)
    assert collect_sorted(deduplicated_df) == collect_sorted(docs_df)[::2]
