"""Common point of purchase (CPP) analysis: find terminals where cards may have been skimmed."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize

MIN_DEFRAUDED_CARDS = 3
SIGNIFICANCE = 0.001


def common_purchase_points(
    transactions: DataFrame,
    labels: DataFrame,
    significance: float = SIGNIFICANCE,
    min_cards: int = MIN_DEFRAUDED_CARDS,
) -> DataFrame:
    """Find terminals whose cards have a subsequent fraud rate significantly above the baseline.

    ``cards`` counts the cards used at the terminal with no prior fraud. ``defrauded_cards`` counts those
    later defrauded and must be at least ``min_cards``. ``expected_cards`` uses the baseline rate across all
    such card-terminal pairs. ``z_score`` is the square root of the likelihood-ratio statistic, which stays
    reliable for small counts. ``significance`` is the approximate false positive rate.
    ``transactions`` should be materialized.
    """
    frauds = transactions.join(labels.filter("label = 1"), "trans_id", "left_semi")
    first_frauds = frauds.groupBy("card_num").agg(
        F.expr("min(trans_date) AS first_fraud")
    )
    visits = transactions.filter("terminal IS NOT NULL").groupBy("card_num", "terminal")
    card_counts = (
        lookup_join(
            visits.agg(F.expr("min(trans_date) AS first_visit")),
            first_frauds,
            "card_num",
            "left",
        )
        .filter("first_fraud IS NULL OR first_visit < first_fraud")
        .groupBy("terminal")
        .agg(
            F.expr("count(*) AS cards"), F.expr("count(first_fraud) AS defrauded_cards")
        )
    )
    terminal_stats = materialize(card_counts, "terminals")
    baseline_rate = (
        terminal_stats.selectExpr("sum(defrauded_cards) / sum(cards)").first()[0] or 0.0
    )

    def build_llr_term(observed: str, expected: str) -> str:
        return f"coalesce(({observed}) * ln(try_divide({observed}, {expected})), 0)"

    llr_expr = f"{build_llr_term('defrauded_cards', 'expected_cards')} + {build_llr_term('cards - defrauded_cards', 'cards - expected_cards')}"
    return (
        terminal_stats.selectExpr("*", f"cards * {baseline_rate!r}D AS expected_cards")
        .filter(f"defrauded_cards >= {min_cards} AND defrauded_cards > expected_cards")
        .selectExpr("*", f"sqrt(greatest(2 * ({llr_expr}), 0)) AS z_score")
        .filter(F.col("z_score") >= NormalDist().inv_cdf(1 - significance))
    )
