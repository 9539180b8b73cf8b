"""Blacklist checks beyond the report's exact match: near matching and Bloom filter prefiltering."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerhouse.functions.text import digits_only
from tellerhouse.operators.bloom import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    apply_bloom_filter,
)
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.warehouse import Table, Warehouse

BLACKLIST_DIGEST = Table("blacklist_digest", BLOOM_FILTER_SCHEMA)


def find_near_matches(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Join clients with no exact blacklist match to every entry that has the same passport digits."""
    passports = clients.select(
        "client_id", "passport_num", digits_only("passport_num").alias("digits")
    )
    unmatched = lookup_join(
        passports, blacklist.select("passport_num"), "passport_num", "left_anti"
    )
    entries = blacklist.withColumn("digits", digits_only("passport_num")).selectExpr(
        "digits", "passport_num AS listed_passport", "entry_dt"
    )
    return lookup_join(unmatched, entries, "digits").drop("digits")


def store_digest(blacklist: DataFrame, warehouse: Warehouse) -> None:
    """Write a Bloom filter of the blacklist. It uses about three bytes per passport and holds no passport numbers."""
    warehouse.store(
        BLACKLIST_DIGEST,
        build_bloom_filter(blacklist, "passport_num", blacklist.count()),
    )


def prefilter(clients: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Select candidate clients for an exact check using the stored Bloom filter. There are no false negatives."""
    return apply_bloom_filter(
        clients.select("client_id", "passport_num"),
        "passport_num",
        warehouse.read(BLACKLIST_DIGEST),
    )
