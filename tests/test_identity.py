"""Tests for graph search and fuzzy name matching against brute-force results. Names are synthetic."""

from itertools import combinations, product
from random import Random

import pytest

from tellerhouse.identity.duplicates import duplicate_clients, find_duplicate_groups
from tellerhouse.operators.graph import connected_components, find_nearest_sources
from tests.support.frames import at, to_multiset, make_df

MEMBERSHIPS_SCHEMA = "node string, value string"
PEOPLE_SCHEMA = "client_id string, last_name string, passport_num string, first_name string, date_of_birth timestamp_ntz"


def make_chain_memberships(nodes):
    return [
        (node, f"link {i + offset}")
        for i, node in enumerate(nodes)
        for offset in (0, 1)
    ]


def distances_from(source, memberships):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        values = {value for node, value in memberships if node in frontier}
        frontier, hops = {
            node for node, value in memberships if value in values
        } - distances.keys(), hops + 1
    return distances


def test_connected_components_on_long_chain_and_large_clique(spark):
    chain = [f"n{i:03}" for i in range(300)]
    clique = [f"x{i:04}" for i in range(2000)]
    Random(3).shuffle(chain)
    memberships = (
        make_chain_memberships(chain)
        + [(node, "placeholder") for node in clique]
        + [("alone", "own")]
    )
    expected = [(node, "n000") for node in chain] + [(node, "x0000") for node in clique]
    assert to_multiset(
        connected_components(make_df(spark, MEMBERSHIPS_SCHEMA, memberships))
    ) == to_multiset(expected)


def test_nearest_sources_match_per_source_bfs(spark):
    rng = Random(8)
    random_memberships = {
        (f"n{rng.randrange(60):02}", f"v{rng.randrange(45)}") for _ in range(110)
    }
    memberships = [
        *random_memberships,
        *make_chain_memberships(["z", "y", "x", "😀", "\uffff"]),
    ]
    sources = ["n01", "n02", "n03", "n04", "z", "\uffff", "unlinked"]
    expected = {}
    for source in sources:
        for node, hops in distances_from(source, memberships).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    sources_df = make_df(spark, "node string", zip(sources))
    result_df = find_nearest_sources(
        make_df(spark, MEMBERSHIPS_SCHEMA, memberships), sources_df
    )
    assert to_multiset(result_df) == to_multiset(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_nearest_sources_on_long_chain_connected_to_large_clique(spark):
    chain = [f"n{i:02}" for i in range(21)]
    clique = [f"x{i:05}" for i in range(12_000)]
    memberships = make_chain_memberships(chain) + [
        (node, "placeholder") for node in (chain[-1], *clique)
    ]
    result_df = find_nearest_sources(
        make_df(spark, MEMBERSHIPS_SCHEMA, memberships),
        make_df(spark, "node string", [("n00",)]),
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (node, hops, "n00")
            for hops, node in [*enumerate(chain), *product([21], clique)]
        ]
    )


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    return 1 + min(
        edit_distance(left[1:], right),
        edit_distance(left, right[1:]),
        edit_distance(left[1:], right[1:]),
    )


@pytest.mark.parametrize("block_size", [500, 2])
def test_finds_each_pair_within_one_edit_exactly_once(spark, block_size):
    names = [
        "".join(letters)
        for length in range(4)
        for letters in product("aж😀", repeat=length)
    ] + ["aж"] * 8
    people = [
        (f"{i:02}", name, str(i % 3) if i % 4 else None) for i, name in enumerate(names)
    ]
    expected = [
        (
            left_id,
            right_id,
            distance,
            left_passport is not None and left_passport == right_passport,
        )
        for (left_id, left_name, left_passport), (
            right_id,
            right_name,
            right_passport,
        ) in combinations(people, 2)
        if (distance := edit_distance(left_name, right_name)) <= 1
    ]
    rows = [
        (key, f" {name.upper()}", passport, "Ян", at("1900-01-01"))
        for key, name, passport in people
    ]
    rows += [
        ("other day", "aж", None, "Ян", at("1980-01-01")),
        ("no name", None, None, "Ян", at("1900-01-01")),
    ]
    assert to_multiset(
        duplicate_clients(make_df(spark, PEOPLE_SCHEMA, rows), block_size)
    ) == to_multiset(expected)


def test_duplicate_groups_are_transitive_closure_of_single_edit_matches(spark):
    # A transposition counts as two edits, even though deleting one letter from each name makes them equal.
    groups = {
        "a": ["lee", "LEA ", "le", "l", " "],
        "b": ["moss", "mos😀", "amos😀"],
        "c": ["brian"],
        "d": ["brain"],
    }
    groups |= {"e": ["doe"] * 3000, "f": [None], "g": [None]}
    members = [
        (f"{group}{i:04}", name)
        for group, names in groups.items()
        for i, name in enumerate(names)
    ]
    result_df = find_duplicate_groups(
        make_df(
            spark,
            PEOPLE_SCHEMA,
            [(*member, None, "Ян", at("1900-01-01")) for member in members],
        )
    )
    assert to_multiset(result_df) == to_multiset(
        (key, f"{key[0]}0000", len(groups[key[0]])) for key, _ in members
    )
