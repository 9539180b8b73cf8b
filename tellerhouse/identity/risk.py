"""Risk propagation from flagged cards through the card-terminal graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize

DAMPING = 0.85
# Each iteration covers two random-walk steps: terminals to cards, then cards to terminals.
PAGERANK_ITERATIONS = 5


def compute_terminal_risk(
    transactions: DataFrame,
    flagged_cards: DataFrame,
    iterations: int = PAGERANK_ITERATIONS,
) -> DataFrame:
    """Compute each terminal's distinct card count and personalised PageRank, seeded with the flagged cards.

    The graph is bipartite, so terminal scores depend only on the previous step's card scores and
    vice versa. Each step therefore needs to update only one side. Scores are linear in the restart
    weight, so each flagged card gets a weight of 1 and normalisation is deferred to the end.
    """
    card_terminals = (
        transactions.filter("terminal IS NOT NULL")
        .select("card_num", "terminal")
        .distinct()
    )
    seeds = flagged_cards.selectExpr("card_num", "1D AS restart")
    edges = materialize(
        lookup_join(card_terminals, seeds, "card_num", "left").fillna(0, "restart"),
        "visits",
    )
    seed_count = edges.filter("restart > 0").select("card_num").distinct().count()
    restart_expr = f"(1 - {DAMPING}D) * max(restart)"
    propagation_expr = f"{DAMPING}D * sum(share)"

    def aggregate_scores(
        edges_df: DataFrame, node_col: str, score_expr: str
    ) -> DataFrame:
        return edges_df.groupBy(node_col).agg(
            F.expr("count(*) AS degree"), F.expr(f"{score_expr} AS score")
        )

    def propagate_scores(scores: DataFrame, node_col: str) -> DataFrame:
        return lookup_join(
            edges, scores.selectExpr(node_col, "score / degree AS share"), node_col
        )

    # Terminal scores start at 0, so the first card scores consist of the restart term only.
    card_scores = aggregate_scores(edges, "card_num", restart_expr)
    for _ in range(iterations - 1):
        terminal_scores = aggregate_scores(
            propagate_scores(card_scores, "card_num"), "terminal", propagation_expr
        )
        card_scores = aggregate_scores(
            propagate_scores(terminal_scores, "terminal"),
            "card_num",
            f"{restart_expr} + {propagation_expr}",
        )
    terminal_scores = aggregate_scores(
        propagate_scores(card_scores, "card_num"), "terminal", propagation_expr
    )
    return terminal_scores.selectExpr(
        "terminal", "degree AS cards", f"score / {max(seed_count, 1)} AS risk"
    )
