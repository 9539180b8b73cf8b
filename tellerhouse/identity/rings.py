"""Identity resolution for clients that share, or have ever shared, a passport or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.graph import connected_components, find_nearest_sources
from tellerhouse.operators.joins import lookup_join
from tellerhouse.session import run_concurrently
from tellerhouse.storage.scratch import materialize


def find_identity_rings(clients: DataFrame) -> DataFrame:
    """Return the ring ID and ring size of each client in the history. The ID is the ring's smallest client ID."""
    components = connected_components(_find_shared_identifiers(clients)).selectExpr(
        "node AS client_id", "component AS ring_id"
    )
    rings = lookup_join(
        components,
        components.groupBy("ring_id").agg(F.expr("count(*) AS ring_size")),
        "ring_id",
    )
    current_clients = clients.filter("closed_run_ts IS NULL").select("client_id")
    return current_clients.join(rings, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(ring_id, client_id) AS ring_id",
        "coalesce(ring_size, 1) AS ring_size",
    )


def compute_blacklist_distance(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute each client's hop count to the nearest client who has ever held a blacklisted passport."""
    blacklisted_clients = lookup_join(
        clients, blacklist.select("passport_num"), "passport_num", "left_semi"
    )
    memberships, source_nodes = run_concurrently(
        clients.sparkSession,
        lambda: _find_shared_identifiers(clients),
        lambda: materialize(
            blacklisted_clients.selectExpr("client_id AS node").distinct(), "listed"
        ),
    )
    return find_nearest_sources(memberships, source_nodes).selectExpr(
        "node AS client_id", "hops", "nearest AS nearest_listed"
    )


def _find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return client-identifier pairs for the few passports and phone numbers shared by multiple clients."""
    identifier_expr = (
        "explode(array('passport ' || passport_num, 'phone ' || phone)) AS value"
    )
    client_identifiers = (
        clients.selectExpr("client_id AS node", identifier_expr)
        .filter("value IS NOT NULL")
        .distinct()
    )
    shared_identifiers = client_identifiers.groupBy("value").count().filter("count > 1")
    return materialize(
        lookup_join(client_identifiers, shared_identifiers, "value", "left_semi"),
        "holdings",
    )
