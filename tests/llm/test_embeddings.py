"""Tests that the forest index has no false positives and high recall compared with brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tellerhouse.llm import linkage, queries
from tellerhouse.llm.embeddings import Forest, find_near_duplicate_vectors
from tests.llm.support import (
    collect_sorted,
    components,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, make_df, settings


def table(spark, vectors):
    return make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors)
    ).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    return components(
        len(vectors),
        zip(
            *np.nonzero(
                np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95, 1)
            )
        ),
    )


@pytest.mark.parametrize("shared_direction", [0, 0.8])
def test_high_recall_and_no_false_positives_near_threshold(spark, shared_direction):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((1200, 64)) + shared_direction)
    neighbours = make_vectors_at_cosine(
        originals[:800], 0.9501, rng
    ), make_vectors_at_cosine(originals[800:], 0.9499, rng)
    vectors = np.concatenate([originals, *neighbours]) * rng.uniform(0.1, 10, (2400, 1))
    actual = collect_sorted(
        find_near_duplicate_vectors(table(spark, vectors.tolist()), leaf_size=64),
        "vec_id",
    )
    expected_link_counts = [n_links for _, n_links in brute_force_clusters(vectors)]
    assert all(
        row.n_links <= n_links
        for row, n_links in zip(actual, expected_link_counts, strict=True)
    )
    assert sum(row.n_links for row in actual) >= 0.95 * sum(expected_link_counts) > 0


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = l2_normalize(rng.standard_normal((1, 32)))
    core = make_vectors_at_cosine(centre.repeat(300, axis=0), 0.999, rng)
    border = make_vectors_at_cosine(centre.repeat(9, axis=0), 0.985, rng)
    chain = [l2_normalize(rng.standard_normal((1, 32)))]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(chain[-1], 0.965, rng))
    duplicates = rng.standard_normal((2, 32)).repeat(100, axis=0)
    vectors = rng.permutation(
        np.concatenate(
            [core, core[:20], border, *chain, duplicates, rng.normal(size=(50, 32))]
        )
    )
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(table(spark, vectors.tolist())), leaf_size=100
    )
    actual = collect_sorted(result_df, "vec_id")
    assert [(row.component_id, row.n_links) for row in actual] == brute_force_clusters(
        vectors
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_invalid_vectors_and_mismatched_dimensions_are_not_linked(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    vectors = [
        [1.0, 2.0],
        [1e-300, 2e-300],
        [1e300, 2.1e300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        *invalid,
        *invalid,
    ]
    actual = collect_sorted(
        find_near_duplicate_vectors(table(spark, vectors)), "vec_id"
    )
    assert [(row.n_links, row.component_id) for row in actual] == [(2, 0)] * 3 + [
        (0, vec_id) for vec_id in range(3, 17)
    ]


def test_links_duplicate_rows_and_drops_null_ids(spark):
    df = make_df(
        spark,
        "vec_id int, embedding array<float>",
        [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.0])],
    )
    assert to_multiset(find_near_duplicate_vectors(df)) == {(5, 1, 5, True): 2}


@pytest.mark.parametrize("vectors", [[], [None]])
def test_preserves_row_count_without_valid_vectors(spark, vectors):
    assert find_near_duplicate_vectors(table(spark, vectors)).count() == len(vectors)


def test_forest_sized_for_a_billion_vectors_maintains_recall():
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((1000, 64)))
    forest = Forest.planned(10**9, 0.95, 512, 0.95)
    sides = (originals, make_vectors_at_cosine(originals, 0.95, rng))
    paths = [
        forest.route(pa.array(side.tolist()))["paths"].to_pylist() for side in sides
    ]
    assert (
        np.mean([not set(left).isdisjoint(right) for left, right in zip(*paths)]) > 0.93
    )


def test_leaf_emits_only_likely_pairs_with_stable_group_ids():
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.standard_normal((400, 256)))
    vectors = pa.array(
        np.concatenate(
            [originals, make_vectors_at_cosine(originals[:100], 0.95, rng)]
        ).tolist()
    )
    forest = Forest.planned(10**9, 0.95, 512, 0.95)
    leaf = pa.record_batch(forest.sketch(vectors) | {"serial": np.arange(500)})

    def get_candidate_groups(batch):
        return (
            forest.cells(batch)
            .to_pandas()
            .groupby("group")["serial"]
            .agg(tuple)
            .to_dict()
        )

    assert sorted(get_candidate_groups(leaf).values()) == [
        (serial, 400 + serial) for serial in range(100)
    ]
    assert get_candidate_groups(leaf[50:]) == {
        group: pair
        for group, pair in get_candidate_groups(leaf).items()
        if pair[0] >= 50
    }


def test_falls_back_to_shuffle_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(linkage, "MAX_IDS_TO_BROADCAST", 0)
    rows = [
        (1, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [1.0, 0.1]),
        (3, [1.0, 0.1]),
        (4, [-1.0, 0.0]),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_multiset(
            find_near_duplicate_vectors(
                make_df(spark, "vec_id bigint, embedding array<double>", rows)
            )
        )
    assert actual == to_multiset(
        [
            (1, 2, 1, True),
            (1, 0, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
            (4, 0, 4, True),
        ]
    )


def test_query_matches_brute_force(spark, small_sample):
    rows = sorted(
        read_table_rows(small_sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = collect_sorted(queries.embedding_components(spark, small_sample), "vec_id")
    vectors = np.array([row["embedding"] for row in rows])
    assert [(row.component_id, row.n_links) for row in actual] == brute_force_clusters(
        vectors
    )
