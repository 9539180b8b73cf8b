"""Entity resolution: find client records that likely refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.text import folded
from tellerhouse.operators.graph import connected_components
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize

# Clients with the same name and birth date are salted into blocks of about this size for pairing.
NAMES_PER_BLOCK = 500

_BLOCKING_COLUMNS = ["date_of_birth", "first_name"]
_NAME_KEY_COLUMNS = [*_BLOCKING_COLUMNS, "last_name"]
# Every single-character deletion of the last name, followed by the unmodified name.
_DELETION_VARIANTS_SQL = (
    "transform(sequence(1, length(last_name) + 1), at -> overlay(last_name, '', at, 1))"
)


def duplicate_clients(
    clients: DataFrame, block_size: int = NAMES_PER_BLOCK
) -> DataFrame:
    """Find client pairs with the same birth date and first name, and last names within edit distance 1.

    Distinct names are matched before joining back to clients, and only candidate names are compared. When
    many clients share a placeholder birth date, the cost therefore scales with the pairs that actually match.
    """
    records = materialize(
        _select_match_columns(clients).dropna(subset=_NAME_KEY_COLUMNS), "people"
    )
    names = records.groupBy(*_NAME_KEY_COLUMNS).agg(F.expr("count(*) AS bearers"))
    name_pairs = _find_similar_name_pairs(names).selectExpr(
        "*", f"explode(sequence(0, bearers_b div {block_size})) AS block"
    )

    def select_join_side(suffix: str) -> DataFrame:
        return records.selectExpr(
            *_BLOCKING_COLUMNS,
            f"last_name AS name_{suffix}",
            f"struct(client_id, passport_num) AS {suffix}",
        )

    salted = lookup_join(
        select_join_side("b"),
        names.selectExpr(*_BLOCKING_COLUMNS, "last_name AS name_b", "bearers"),
        [*_BLOCKING_COLUMNS, "name_b"],
    )
    salted = salted.selectExpr(
        "*", f"pmod(xxhash64(b.client_id), bearers div {block_size} + 1) AS block"
    )
    return (
        lookup_join(select_join_side("a"), name_pairs, [*_BLOCKING_COLUMNS, "name_a"])
        .join(salted, [*_BLOCKING_COLUMNS, "name_b", "block"])
        .filter("name_a != name_b OR a.client_id < b.client_id")
        .selectExpr(
            "least(a.client_id, b.client_id) AS client_a",
            "greatest(a.client_id, b.client_id) AS client_b",
            "int(name_a != name_b) AS name_distance",
            "coalesce(a.passport_num = b.passport_num, false) AS same_passport",
        )
    )


def find_duplicate_groups(clients: DataFrame) -> DataFrame:
    """Label each client with the minimum client ID and size of its connected component of duplicates.

    No client pairs are generated. Clients with the same name key collapse into one node, and nodes are linked by
    shared match keys: the deletion variant and position for a substitution, or the shorter name for an insertion.
    """
    records = materialize(_select_match_columns(clients).drop("passport_num"), "people")
    grouped_by_name = records.dropna(subset=_NAME_KEY_COLUMNS).groupBy(
        *_NAME_KEY_COLUMNS
    )
    names = materialize(
        grouped_by_name.agg(
            F.expr("min(client_id) AS node"), F.expr("count(*) AS bearers")
        ),
        "names",
    )

    variants = names.selectExpr(
        *_BLOCKING_COLUMNS,
        "node",
        f"posexplode({_DELETION_VARIANTS_SQL}) AS (gap, last_name)",
        "last_name AS whole",
    )
    substitutions = variants.filter("last_name != whole")
    insertions = lookup_join(
        variants, names.select(*_NAME_KEY_COLUMNS), _NAME_KEY_COLUMNS, "left_semi"
    ).withColumn("gap", F.lit(-1))
    match_keys = substitutions.union(insertions).select(
        "node", F.struct(*_NAME_KEY_COLUMNS, "gap").alias("value")
    )
    components = connected_components(materialize(match_keys, "meetings"))

    name_groups = names.join(components, "node", "left").selectExpr(
        *_NAME_KEY_COLUMNS, "bearers", "coalesce(component, node) AS group_id"
    )
    group_sizes = (
        name_groups.groupBy("group_id")
        .agg(F.expr("sum(bearers) AS group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(
        records,
        lookup_join(name_groups, group_sizes, "group_id"),
        _NAME_KEY_COLUMNS,
        "left",
    ).selectExpr(
        "client_id",
        "coalesce(group_id, client_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _select_match_columns(clients: DataFrame) -> DataFrame:
    normalized_names = [
        folded(name).alias(name) for name in ("first_name", "last_name")
    ]
    return clients.select(
        "client_id", "passport_num", "date_of_birth", *normalized_names
    )


def _find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return distinct last name pairs at edit distance 1, plus a self-pair for each name shared by several clients.

    Two names can be at edit distance 1 only if deleting at most one character from each makes them equal.
    """
    variants = names.selectExpr(
        "*", f"explode(array_distinct({_DELETION_VARIANTS_SQL})) AS variant"
    )
    pair_cols = [*_BLOCKING_COLUMNS, "name_a", "name_b", "bearers_b"]
    fuzzy_pairs = (
        variants.selectExpr(*_BLOCKING_COLUMNS, "variant", "last_name AS name_a")
        .join(
            variants.withColumnsRenamed(
                {"last_name": "name_b", "bearers": "bearers_b"}
            ),
            [*_BLOCKING_COLUMNS, "variant"],
        )
        .filter("name_a < name_b AND levenshtein(name_a, name_b) = 1")
        .select(*pair_cols)
        .distinct()
    )
    return fuzzy_pairs.union(
        names.filter("bearers > 1").selectExpr(
            *_BLOCKING_COLUMNS, "last_name", "last_name", "bearers"
        )
    )
