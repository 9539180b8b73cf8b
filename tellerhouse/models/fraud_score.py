"""A fraud scoring model trained on analysts' review labels."""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import timestamp_sql
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

FRAUD_SCORES = Table("fraud_scores", "trans_id string, card_num string, score double")
MODEL_QUALITY = Table(
    "fraud_model_quality",
    "held_out_run timestamp_ntz, model_path string, frauds bigint, genuine bigint, auc double",
)

# A *visit* groups a card's transactions at one terminal on one day.
FEATURES = {
    "amount": "log_amt",
    "amount_squared": "pow(log_amt, 2)",
    "amount_against_card": "log_amt - card_log_amt",
    "whole_amount": "int(amt = floor(amt))",
    "night": "int(hour(trans_date) < 7)",
    "time_of_day_cos": "cos(radians(15 * hour(trans_date)))",
    "time_of_day_sin": "sin(radians(15 * hour(trans_date)))",
    "withdrawal": "int(oper_type <=> 'WITHDRAWAL')",
    "transfer": "int(oper_type <=> 'TRANSFER')",
    "purchase": "int(oper_type <=> 'PURCHASE')",
    "declined": "int(declined)",
    "card_activity": "ln(card_transactions)",
    "visit_attempts": "ln(visit_attempts)",
    "visit_declines": "visit_declines / visit_attempts",
    "visit_in_a_hurry": "int(visit_attempts > 1 AND visit_seconds <= 1800)",
}
# Number of score bins used to compute the area under the ROC curve.
SCORE_STEPS = 10_000


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each transaction's latest non-null ``is_fraud`` as ``label``, breaking ties in favour of fraud."""
    grouped = reviews.filter("is_fraud IS NOT NULL").groupBy(
        F.expr("transaction_id AS trans_id")
    )
    return grouped.agg(
        F.expr("max(struct(reviewed_ts, is_fraud)).is_fraud AS label")
    ).filter("label IN (0, 1)")


def with_features(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add a ``features`` array to the fact rows in ``df``, using aggregates of all transactions but no labels.

    ``transactions`` is read twice, so it should be materialized.
    """
    base_exprs = (
        "ln(1 + abs(double(amt))) AS log_amt",
        "oper_result <=> 'REJECT' AS declined",
        "struct(card_num, terminal, date(trans_date) AS day) AS visit",
    )
    base_df = transactions.selectExpr("*", *base_exprs)
    card_stats = base_df.groupBy("card_num").agg(
        F.expr("count(*) AS card_transactions"), F.expr("avg(log_amt) AS card_log_amt")
    )
    visit_stats = base_df.groupBy("visit").agg(
        F.expr("count(*) AS visit_attempts"),
        F.expr("count_if(declined) AS visit_declines"),
        F.expr("bigint(max(trans_date) - min(trans_date)) AS visit_seconds"),
    )
    features_sql = ", ".join(f"double({sql})" for sql in FEATURES.values())
    enriched = lookup_join(
        lookup_join(df.selectExpr("*", *base_exprs), visit_stats, "visit"),
        card_stats,
        "card_num",
    )
    return enriched.selectExpr(*df.columns, f"array({features_sql}) AS features")


def score_newest_run(
    transactions: DataFrame, reviews: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on labels from earlier runs, save the model, and use it to score the latest run.

    The latest run's labels are held out for evaluation only; see :data:`MODEL_QUALITY`.
    """
    latest_run = transactions.selectExpr("max(run_ts)").first()[0] or datetime.min
    is_held_out = f"run_ts = {timestamp_sql(latest_run)}"
    labels = get_latest_labels(reviews)
    selected = transactions.join(labels, "trans_id", "left").filter(
        f"label IS NOT NULL OR {is_held_out}"
    )
    features = with_features(selected, transactions)
    model_input = features.selectExpr(
        "trans_id", "card_num", f"{is_held_out} AS held_out", "label", "features"
    )
    dataset = materialize(model_input, "features")

    model_path = train(
        dataset.filter("NOT held_out"),
        f"{warehouse.root}/models/fraud_score-{uuid4().hex}",
    )
    load = warehouse.begin()
    load.replace(
        FRAUD_SCORES, score(dataset.filter("held_out").drop("label"), model_path)
    )
    labelled_scores = load.read(FRAUD_SCORES).join(labels, "trans_id")
    metrics = roc_summary(labelled_scores).withColumns(
        {
            "held_out_run": F.expr(timestamp_sql(latest_run)),
            "model_path": F.lit(model_path).cast("string"),
        }
    )
    log.info(
        "Fraud model on the held-out run: %s",
        load.append(MODEL_QUALITY, metrics).read().first(),
    )
    load.commit()
    return load.read(FRAUD_SCORES)


def train(train_df: DataFrame, path: str) -> str | None:
    """Fit a logistic regression, save it and return its ``path``. Return None if either class is missing."""
    if train_df.select("label").distinct().count() < 2:
        return None
    LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        _vectorize_features(train_df)
    ).save(path)
    return path


def score(df: DataFrame, model_path: str | None) -> DataFrame:
    """Add ``score``, the fraud probability predicted by the saved model, or 0.5 if there is no model."""
    if model_path is None:
        return df.selectExpr("*", "0.5D AS score")
    predictions = LogisticRegressionModel.load(model_path).transform(
        _vectorize_features(df)
    )
    return predictions.withColumn("score", vector_to_array(F.col("probability"))[1])


def roc_summary(labelled_scores: DataFrame) -> DataFrame:
    """Return one row with the ``frauds`` and ``genuine`` counts and ``auc``, which is null if either count is 0."""
    bins = labelled_scores.groupBy(F.expr(f"floor(score * {SCORE_STEPS}) AS step")).agg(
        F.expr("count_if(label = 1) AS frauds"),
        F.expr("count_if(label = 0) AS genuine"),
    )
    # Each fraud outranks all genuine rows in lower bins; ties within a bin count as half.
    concordant_pairs = """
        aggregate(
            array_sort(collect_list(struct(step, frauds, genuine))),
            (0D AS pairs, 0L AS below),
            (sum, s) -> (sum.pairs + s.frauds * (sum.below + s.genuine / 2) AS pairs, sum.below + s.genuine AS below)
        ).pairs
    """
    totals = bins.selectExpr(
        "sum(frauds) AS frauds",
        "sum(genuine) AS genuine",
        f"{concordant_pairs} AS pairs",
    ).fillna(0)
    return totals.selectExpr(
        "frauds", "genuine", "try_divide(pairs, double(frauds) * genuine) AS auc"
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))
