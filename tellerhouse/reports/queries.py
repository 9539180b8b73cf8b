"""Report queries over the landed inputs in ``folder``.

For queries that read only facts and dimensions, ``folder`` may also be a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.plans.tables import Tables
from tellerhouse.reports import quality, sketches, turnover
from tellerhouse.schemas import CARDS
from tellerhouse.sources.landed import read_landed
from tellerhouse.storage.warehouse import Warehouse


def feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's delivered, rejected, repeated, loaded, late and future transactions."""
    return quality.feed_quality(read_landed(spark, folder, "transaction_feed"))


def conflicting_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction IDs that were delivered with conflicting values."""
    return quality.find_conflicting_transactions(
        read_landed(spark, folder, "transaction_feed")
    )


def compact_card_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the legacy and current keys for each card number."""
    return quality.compare_card_keys(read_landed(spark, folder, CARDS.source))


def amount_rounding_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drift in daily totals caused by rounding amounts to whole units."""
    return quality.compute_rounding_drift(Tables(spark, folder).transactions())


def turnover_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return turnover by day, city and terminal type, with subtotals."""
    return turnover.turnover_rollup(Tables(spark, folder).located_transactions())


def account_daily_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily inflow, outflow and running net per account."""
    tables = Tables(spark, folder)
    return turnover.build_account_statements(
        tables.transactions(), tables.reusable(tables.history(CARDS))
    )


def approx_terminal_cards(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the stored per-run summaries and use them to estimate distinct cards per terminal."""
    tables = Tables(spark, folder)
    warehouse = warehouse or Warehouse.temporary(spark)
    sketches.store_terminal_summaries(
        tables.transactions(), tables.delivered_transactions(), warehouse
    )
    return sketches.estimate_terminal_cards(warehouse.read(sketches.TERMINAL_SUMMARIES))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per day and operation type."""
    return sketches.estimate_amount_quantiles(Tables(spark, folder).transactions())


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """The cards and terminals with at least a thousandth of all transactions."""
    return sketches.find_heavy_hitters(Tables(spark, folder).transactions())
