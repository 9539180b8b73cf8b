"""Model queries. Trained models are saved to ``warehouse``, which defaults to a temporary one in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.models import anomalies, cash_forecast, fraud_score, segments
from tellerhouse.operators.facts import build_transaction_fact
from tellerhouse.plans.tables import Tables
from tellerhouse.schemas import TERMINALS
from tellerhouse.session import run_concurrently
from tellerhouse.sources.landed import read_landed, runs_of
from tellerhouse.storage.warehouse import Warehouse


def fraud_score_model(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the latest run's transactions with a model trained on review labels for earlier runs."""
    tables = Tables(spark, folder)
    reviews = read_landed(spark, folder, "review_labels")
    transactions = tables.reusable(tables.transactions())
    return fraud_score.score_newest_run(
        transactions, reviews, warehouse or Warehouse.temporary(spark)
    )


def card_segments(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each card to one of five behavioural segments."""
    return segments.segment_cards(
        Tables(spark, folder).transactions(), warehouse or Warehouse.temporary(spark)
    )


def transaction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank transactions within each run by deviation from their card's usual amounts, times and cities."""
    return anomalies.rank_anomalies(
        anomalies.score_transactions(Tables(spark, folder).located_transactions())
    )


def atm_cash_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each ATM's cash demand and required stock for the 24 hours after the last run."""
    tables = Tables(spark, folder)
    runs, terminals = run_concurrently(
        spark, tables.transaction_runs, lambda: tables.history(TERMINALS)
    )
    return cash_forecast.forecast_cash(tables.transactions(), terminals, runs)


def atm_journal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast cash demand from the ATM journal, which has enough history to show each ATM's weekly seasonality."""
    journal = read_landed(spark, folder, "atm_feed")
    runs, terminals = run_concurrently(
        spark,
        lambda: runs_of(journal),
        lambda: Tables(spark, folder).history(TERMINALS),
    )
    return cash_forecast.forecast_cash(build_transaction_fact(journal), terminals, runs)
