"""Behavioural segmentation of cards into peer groups for monitoring."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.session import run_concurrently
from tellerhouse.storage.scratch import materialize
from tellerhouse.storage.warehouse import Table, Warehouse

SEGMENT_MODEL = Table(
    "card_segment_model",
    "segment int, features array<string>, mean array<double>, scale array<double>, centre array<double>",
)

FEATURES = {
    "log_transactions": "ln(count(*))",
    "log_mean_amount": "ln(1 + double(sum(abs(amt))) / count(*))",
    "withdrawal_share": "count_if(oper_type = 'WITHDRAWAL') / count(*)",
    "deposit_share": "count_if(oper_type = 'DEPOSIT') / count(*)",
}
NUM_SEGMENTS = 5
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def build_card_features(transactions: DataFrame) -> DataFrame:
    """Return each card's ``transactions`` count and unscaled ``features`` array."""
    features = F.expr(f"array({', '.join(FEATURES.values())}) AS features")
    return transactions.groupBy("card_num").agg(
        F.expr("count(*) AS transactions"), features
    )


def segment_cards(
    transactions: DataFrame, warehouse: Warehouse, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Fit the segments, save their scaling parameters and centroids, and assign each card to the nearest one."""
    card_features = materialize(build_card_features(transactions), "cards")
    model = warehouse.store(SEGMENT_MODEL, fit_segments(card_features, num_segments))
    return assign_segments(card_features, model).selectExpr(
        "card_num", "transactions", "segment"
    )


def fit_segments(
    card_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Fit k-means on standardized features. Return one row per segment with its centroid and scaling parameters."""
    spark = card_features.sparkSession
    columns = [f"features[{i}]" for i in range(len(FEATURES))]
    # Detect constant features with min = max, since their computed standard deviation may be slightly above 0.
    scale_exprs = [
        f"IF(min({column}) = max({column}), 0, 1 / stddev_pop({column}))"
        for column in columns
    ]
    mean_exprs = [f"avg({column})" for column in columns]
    summary = card_features.selectExpr(
        "count(*)",
        f"array({', '.join(mean_exprs)})",
        f"array({', '.join(scale_exprs)})",
    )
    count, mean, scale = summary.first()
    if count == 0:
        return spark.createDataFrame([], SEGMENT_MODEL.schema)

    vectors = card_features.select(
        array_to_vector(
            F.expr(f"array({', '.join(_scaled_feature_exprs(mean, scale))})")
        ).alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(vectors)

    models = run_concurrently(
        spark, *[partial(fit_kmeans, seed) for seed in range(NUM_INITIALIZATIONS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    rows = [
        (segment, list(FEATURES), mean, scale, centroid)
        for segment, centroid in enumerate(centroids)
    ]
    return spark.createDataFrame(rows, SEGMENT_MODEL.schema).coalesce(1)


def assign_segments(card_features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid in a saved model. Also works for cards not seen in training."""

    def squared_distance_sql(
        mean: list[float], scale: list[float], centroid: list[float]
    ) -> str:
        return " + ".join(
            f"pow({expr} - {coord!r}D, 2)"
            for expr, coord in zip(_scaled_feature_exprs(mean, scale), centroid)
        )

    candidates = [
        f"({squared_distance_sql(row.mean, row.scale, row.centre)} AS distance, {row.segment} AS segment)"
        for row in model.collect()
    ]
    nearest_sql = (
        f"array_min(array({', '.join(candidates)})).segment"
        if candidates
        else "CAST(NULL AS int)"
    )
    return card_features.selectExpr("*", f"{nearest_sql} AS segment")


def _scaled_feature_exprs(mean: list[float], scale: list[float]) -> list[str]:
    return [
        f"(features[{i}] - {offset!r}D) * {factor!r}D"
        for i, (offset, factor) in enumerate(zip(mean, scale))
    ]
