"""Tests for model quality on held-out data and behaviour on degenerate input."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tellerhouse.functions.times import OPEN_END
from tellerhouse.models import queries
from tellerhouse.models.anomalies import (
    _round_score_sql,
    score_transactions,
    rank_anomalies,
)
from tellerhouse.models.cash_forecast import cash_days, forecast_cash
from tellerhouse.models.fraud_score import MODEL_QUALITY, score_newest_run
from tellerhouse.models.segments import SEGMENT_MODEL, segment_cards
from tellerhouse.operators.facts import build_transaction_fact
from tellerhouse.plans.tables import Tables
from tellerhouse.schemas import FACT_TRANSACTIONS, TERMINALS
from tellerhouse.sources.landed import read_landed, runs_of
from tests.support.frames import (
    at,
    to_multiset,
    run_sql_definition,
    executed_plan,
    make_df,
    landed,
    sql,
)

RUN_TS = at("2024-01-31 15:33")


def withdrawal(trans_id, trans_date, amount, card_num="card", terminal="T"):
    return (
        str(trans_id),
        trans_date,
        Decimal(amount),
        card_num,
        "WITHDRAWAL",
        "SUCCESS",
        terminal,
        RUN_TS,
    )


def test_fraud_scores_meet_auc_threshold_on_held_out_run(spark, sample, warehouse):
    scores = {
        row.trans_id: row.score
        for row in queries.fraud_score_model(spark, sample, warehouse).collect()
    }
    assert scores.keys() == {
        row[0]
        for row in run_sql_definition(sample, "fact_transactions")
        if row[-1] == RUN_TS
    }
    assert all(0 <= score <= 1 for score in scores.values())

    labels_sql = "SELECT transaction_id, is_fraud FROM review_labels WHERE is_fraud NOT NULL ORDER BY reviewed_ts, 2"
    labels = dict(sql(sample, labels_sql).fetchall())
    genuine, frauds = (
        [score for key, score in scores.items() if labels.get(key) == label]
        for label in (0, 1)
    )
    auc = np.mean(np.greater.outer(frauds, genuine))
    assert auc >= 0.85
    metrics = warehouse.read(MODEL_QUALITY).first()
    assert (metrics.frauds, metrics.genuine, metrics.auc) == (
        len(frauds),
        len(genuine),
        pytest.approx(auc, abs=0.002),
    )


def test_latest_run_labels_do_not_leak_into_scores(
    spark, awkward, awkward_warehouse, warehouse
):
    fact_df = awkward_warehouse.read(FACT_TRANSACTIONS)
    labels_df = read_landed(spark, awkward, "review_labels")
    scores_df = score_newest_run(fact_df, labels_df, warehouse)
    fraud_labels_df = scores_df.selectExpr(
        "trans_id", "1", "TIMESTAMP_NTZ '2025-01-01'"
    )
    rescored_df = score_newest_run(fact_df, labels_df.union(fraud_labels_df), warehouse)
    assert dict(rescored_df.drop("card_num").collect()) == pytest.approx(
        dict(scores_df.drop("card_num").collect()), abs=1e-9
    )


def test_single_class_training_labels_give_neutral_scores(spark, warehouse):
    rows = [
        (*withdrawal(1, RUN_TS, 5)[:-1], RUN_TS - timedelta(days=1)),
        withdrawal(2, RUN_TS, 0, terminal=None),
    ]
    labels_df = landed(spark, "review_labels", [("1", 1, RUN_TS), ("2", 0, RUN_TS)])
    scores_df = score_newest_run(
        make_df(spark, FACT_TRANSACTIONS.schema, rows), labels_df, warehouse
    )
    assert to_multiset(scores_df) == to_multiset([("2", "card", 0.5)])


@pytest.mark.parametrize("data", ["small_sample", "sample"])
def test_segments_have_low_inertia_and_stable_assignments(
    spark, request, data, warehouse
):
    folder = request.getfixturevalue(data)
    by_card = defaultdict(list)
    for _, _, amount, card, oper_type, *_ in run_sql_definition(
        folder, "fact_transactions"
    ):
        by_card[card].append(
            (float(abs(amount)), oper_type == "WITHDRAWAL", oper_type == "DEPOSIT")
        )
    cards = queries.card_segments(spark, folder, warehouse).collect()
    assert {card: count for card, count, _ in cards} == {
        card: len(rows) for card, rows in by_card.items()
    }

    means = np.array([np.mean(by_card[card.card_num], axis=0) for card in cards])
    features = np.column_stack(
        [
            np.log([card.transactions for card in cards]),
            np.log1p(means[:, 0]),
            means[:, 1:],
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([card.segment for card in cards])
    assert (
        set(segments)
        == {row.segment for row in warehouse.read(SEGMENT_MODEL).collect()}
        == set(range(5))
    )
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert np.sum((features - centroids[segments]) ** 2) <= 0.45 * np.sum(features**2)
    assert (
        np.mean(
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
            == segments
        )
        >= 0.95
    )


@pytest.mark.parametrize("cards", [0, 1, 7])
def test_cards_with_identical_features_share_one_segment(spark, warehouse, cards):
    fact_df = make_df(
        spark,
        FACT_TRANSACTIONS.schema,
        [withdrawal(card, RUN_TS, "0.1", str(card)) for card in range(cards)],
    )
    assert to_multiset(segment_cards(fact_df, warehouse)) == to_multiset(
        (str(card), 1, 0) for card in range(cards)
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = Random(4)

    def make_row(trans_id, card, hour=13, factor=1, city=None):
        amount = rng.randint(80, 120) * 3 ** (card % 4) * factor
        return withdrawal(
            trans_id,
            RUN_TS.replace(hour=hour),
            amount,
            str(card),
            city or f"city {card % 3}",
        )

    rows = [make_row(f"{card}-{i}", card) for card in range(12) for i in range(60)]
    rows += [
        make_row("amount", 0, factor=30),
        make_row("time", 1, hour=3),
        make_row("place", 2, city="CITY 0"),
    ]
    rows += [withdrawal("first use", RUN_TS.replace(hour=13), 500, "new card", None)]
    transactions_df = make_df(spark, FACT_TRANSACTIONS.schema, rows).withColumnRenamed(
        "terminal", "terminal_city"
    )
    scored_df = score_transactions(transactions_df)
    assert scored_df.where("score >= 0").count() == len(rows)
    top_anomalies = rank_anomalies(scored_df).where("place <= 3").collect()
    assert {(row.trans_id, row.reason) for row in top_anomalies} == {
        (name, name) for name in ("amount", "time", "place")
    }
    assert sorted(row.place for row in top_anomalies) == [1, 2, 3]


def test_anomaly_ranking_finds_confirmed_fraud_without_labels(spark, sample):
    fraud_ids = {
        key
        for (key,) in sql(
            sample, "SELECT transaction_id FROM review_labels WHERE is_fraud = 1"
        ).fetchall()
    }
    top_anomalies_df = queries.transaction_anomalies(spark, sample).where(
        "place <= 100"
    )
    is_fraud = [row.trans_id in fraud_ids for row in top_anomalies_df.collect()]
    base_rate = np.mean(
        [row[0] in fraud_ids for row in run_sql_definition(sample, "fact_transactions")]
    )
    assert np.mean(is_fraud) > 10 * base_rate


def test_cash_forecast_beats_naive_baseline_on_held_out_day(spark, sample):
    tables = Tables(spark, sample)
    inputs = tables.reusable(tables.transactions()), tables.reusable(
        tables.history(TERMINALS)
    )
    runs = tables.transaction_runs()
    paid = {
        (day.terminal, day.age): day.paid for day in cash_days(*inputs, runs).collect()
    }
    train_df = inputs[0].where(f"run_ts < TIMESTAMP_NTZ '{runs[-1]}'")
    forecasts = [
        row
        for row in forecast_cash(train_df, inputs[1], runs[:-1]).collect()
        if (row.terminal, 0) in paid
    ]
    actual, previous_day = (
        np.array([paid[row.terminal, age] for row in forecasts]) for age in (0, 1)
    )
    forecast, stock = np.array(
        [(row.forecast_amt, row.stock_amt) for row in forecasts], dtype=float
    ).T
    assert len(forecasts) > 50
    assert np.abs(forecast - actual).sum() < np.abs(previous_day - actual).sum()
    assert np.mean(actual <= stock) >= 0.9


def test_cash_forecast_learns_weekly_seasonality_and_skips_days_without_runs(spark):
    ages = [age for age in range(28) if age != 3]
    rows = [
        withdrawal(f"{age}-{i}", RUN_TS - timedelta(days=age, hours=1), 100)
        for age in ages
        for i in range(30 if age % 7 == 6 else 10)
    ]
    terminal_types = {"T": " atm", "P": "POS"}
    versions = [
        (key, terminal_type, "Юг", None, RUN_TS, OPEN_END, "N", RUN_TS, None)
        for key, terminal_type in terminal_types.items()
    ]
    runs = sorted(RUN_TS - timedelta(days=age) for age in ages)
    fact_df = make_df(spark, FACT_TRANSACTIONS.schema, rows)
    terminals_df = make_df(spark, TERMINALS.table.schema, versions)
    (forecast,) = forecast_cash(fact_df, terminals_df, runs).collect()
    assert (forecast.terminal, forecast.days_observed, forecast.forecast_from) == (
        "T",
        27,
        RUN_TS,
    )
    assert float(forecast.forecast_amt) == pytest.approx(3000, rel=0.1)


def test_weekday_weight_increases_with_history_length(spark):
    terminals_df = make_df(
        spark,
        TERMINALS.table.schema,
        [("T", "ATM", "Юг", None, RUN_TS, OPEN_END, "N", RUN_TS, None)],
    )
    rows = [
        withdrawal(f"{age}-{i}", RUN_TS - timedelta(days=age, hours=1), 100)
        for age in range(21)
        for i in range(6 if age % 7 == 6 else 2)
    ]
    fact_df = make_df(spark, FACT_TRANSACTIONS.schema, rows)
    histories = [
        [RUN_TS - timedelta(days=age) for age in range(days)] for days in (6, 7, 14, 21)
    ]
    pred_6d, pred_7d, pred_14d, pred_21d = (
        forecast_cash(fact_df, terminals_df, runs).first().forecast_withdrawals
        for runs in histories
    )
    assert 2 == pred_6d < pred_7d < pred_14d < pred_21d < 6


def test_journal_forecast_beats_mean_baseline_on_held_out_week(spark, sample):
    tables = Tables(spark, sample)
    journal_df = read_landed(spark, sample, "atm_feed")
    fact_df = tables.reusable(build_transaction_fact(journal_df))
    terminals_df = tables.reusable(tables.history(TERMINALS))
    runs = runs_of(journal_df)
    actuals = (
        cash_days(fact_df, terminals_df, runs)
        .toPandas()
        .set_index(["age", "terminal"])[["withdrawals", "paid"]]
    )
    model_sse = baseline_sse = 0
    for age in range(7):
        train_df = fact_df.where(f"run_ts < TIMESTAMP_NTZ '{runs[-1 - age]}'")
        forecast = (
            forecast_cash(train_df, terminals_df, runs[: -1 - age])
            .toPandas()
            .set_index("terminal")
        )
        forecast = (
            forecast[["forecast_withdrawals", "forecast_amt"]]
            .astype(float)
            .set_axis(actuals.columns, axis=1)
        )
        baseline = (
            actuals.query("age > @age").groupby("terminal").mean().loc[forecast.index]
        )
        model_sse += ((forecast - actuals.loc[age]) ** 2).sum()
        baseline_sse += ((baseline - actuals.loc[age]) ** 2).sum()
    assert (model_sse < baseline_sse).all()


def test_every_transaction_is_ranked_within_its_run(spark, awkward, many_small_tasks):
    rows = queries.transaction_anomalies(spark, awkward).collect()
    assert sorted(row.trans_id for row in rows) == sorted(
        row[0] for row in run_sql_definition(awkward, "fact_transactions")
    )
    for run in {row.run_ts for row in rows}:
        sorted_rows = sorted(
            (-row.score, row.trans_id, row.place) for row in rows if row.run_ts == run
        )
        assert [rank for *_, rank in sorted_rows] == list(
            range(1, len(sorted_rows) + 1)
        )


@pytest.mark.parametrize(
    "query", [queries.atm_cash_forecast, queries.atm_journal_forecast]
)
def test_forecasts_handle_edge_case_rows(spark, awkward, query):
    forecasts = query(spark, awkward).collect()
    assert forecasts
    assert all(0 <= row.forecast_amt <= row.stock_amt for row in forecasts)


def test_card_profiles_are_built_from_single_transaction_scan(spark, awkward_warehouse):
    plan = executed_plan(
        score_transactions(Tables(spark, awkward_warehouse.root).located_transactions())
    )
    assert (
        sum("FileScan" in line and "card_num" in line for line in plan.splitlines())
        == 2
    )


def test_score_rounding_matches_spark_round(spark):
    scores_df = spark.range(100_000).selectExpr(
        "explode(array(id / 20000, ln(id + 1))) AS surprise"
    )
    assert scores_df.where(
        f"{_round_score_sql('surprise')} != round(surprise, 4)"
    ).isEmpty()
