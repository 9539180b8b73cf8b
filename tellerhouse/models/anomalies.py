"""Unsupervised detection of transactions that deviate from their card's baseline.

Transactions are grouped by *context*: card, day, day part and city. Each transaction is compared
with its card's other contexts, so that a burst is excluded from its own baseline, on three features:
amount, time of day and city. Baselines of cards with little history are smoothed towards a global
prior. Each comparison yields a surprisal in nats, and the anomaly score is the sum of the three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.text import folded
from tellerhouse.operators.joins import lookup_join
from tellerhouse.operators.sequences import with_row_number
from tellerhouse.storage.scratch import materialize

# Weight of the global prior in a card's baseline, as a pseudo-count of transactions.
PRIOR_TRANSACTIONS = 3
DAY_PARTS = 4
# Variance floor: amounts within about 25% of each other count as similar, however regular the card is.
MIN_LOG_VARIANCE = 0.05
# Log amounts are modelled with a Student's t-distribution, whose heavy tails allow for occasional large amounts.
DEGREES_OF_FREEDOM = 4

_CONTEXT_COLUMNS = ["card_num", "day", "day_part", "city"]
_OUTPUT_COLUMNS = [
    "run_ts",
    "trans_id",
    "card_num",
    "trans_date",
    "amt",
    "terminal_city",
]


def score_transactions(located_transactions: DataFrame) -> DataFrame:
    """Return each transaction with ``usual_amt``, three surprisals, their sum ``score`` and the main ``reason``."""
    features = located_transactions.withColumn(
        "city", folded("terminal_city")
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "coalesce(city, '') AS city",
        "ln(1 + abs(double(amt))) AS log_amt",
        "date(trans_date) AS day",
        f"int(hour(trans_date) div {24 // DAY_PARTS}) AS day_part",
    )
    events = materialize(features, "events")
    excess_sql = f"pow(greatest(log_amt - usual, 0), 2) / spread / {DEGREES_OF_FREEDOM}"
    surprisals = lookup_join(
        events, _compute_card_baselines(events), _CONTEXT_COLUMNS
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "usual_amt",
        f"{_round_score_sql(f'({DEGREES_OF_FREEDOM} + 1) / 2 * log1p({excess_sql})')} AS amount_surprise",
        "time_surprise",
        "place_surprise",
    )
    reasons_sql = ", ".join(
        f"({name}_surprise AS size, '{name}' AS name)"
        for name in ("amount", "time", "place")
    )
    return surprisals.selectExpr(
        "*",
        f"{_round_score_sql('amount_surprise + time_surprise + place_surprise')} AS score",
        f"greatest({reasons_sql}).name AS reason",
    )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Add ``place``, each transaction's rank within its run by descending score, breaking ties by id."""
    ranked = with_row_number(
        scored, "run_ts", [F.desc("score"), F.asc("trans_id")], "place"
    )
    return ranked.selectExpr("run_ts", "place", "* EXCEPT (run_ts, place)")


def _round_score_sql(score_sql: str) -> str:
    """Build SQL that rounds a score to 4 decimal places.

    Spark's ``round`` converts doubles through strings, so it is used only for values near a rounding midpoint.
    """
    scaled = f"({score_sql}) * 10000"
    return f"IF(abs({scaled} - rint({scaled})) < 0.499, abs(rint({scaled})) / 10000, round({score_sql}, 4))"


def _compute_card_baselines(events: DataFrame) -> DataFrame:
    """Compute each context's expected amount and its time and city surprisals from the card's other contexts.

    Card totals are summed from per-context aggregates, so the rows per card are bounded by the number
    of day parts and cities, regardless of transaction volume.
    """
    measures = {"seen": "1", "log_sum": "log_amt", "log_squares": "pow(log_amt, 2)"}
    day_part_counts_sql = ", ".join(
        f"count_if(day_part = {part})" for part in range(DAY_PARTS)
    )
    global_aggs = [
        F.expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in measures.items()
    ]
    global_aggs.append(F.expr(f"array({day_part_counts_sql}) AS by_day_part"))

    global_stats = events.agg(*global_aggs).first()
    total_count = max(global_stats.seen, 1)
    mean = global_stats.log_sum / total_count
    variance = global_stats.log_squares / total_count - mean**2
    day_part_share = f"array({', '.join(f'{count / total_count!r}D' for count in global_stats.by_day_part)})[day_part]"

    city_shares = materialize(
        events.groupBy("city").agg(F.expr(f"count(*) / {total_count} AS city_share")),
        "cities",
    )
    contexts = events.groupBy(*_CONTEXT_COLUMNS).agg(
        *[F.expr(f"sum({sql}) AS own_{name}") for name, sql in measures.items()]
    )
    card_window = "PARTITION BY xxhash64(card_num), card_num"
    day_part_cases = " ".join(
        f"WHEN {part} THEN sum(IF(day_part = {part}, own_seen, 0)) OVER ({card_window})"
        for part in range(DAY_PARTS)
    )
    leave_one_out_stats = contexts.repartition("card_num").selectExpr(
        *_CONTEXT_COLUMNS,
        *[
            f"sum(own_{name}) OVER ({card_window}) - own_{name} AS {name}"
            for name in measures
        ],
        f"CASE day_part {day_part_cases} END - own_seen AS seen_at_time",
        f"sum(own_seen) OVER ({card_window}, city) - own_seen AS seen_in_city",
    )

    def smoothed_mean_sql(card_total: str, prior_mean: str) -> str:
        return f"({card_total} + {PRIOR_TRANSACTIONS} * {prior_mean}) / (seen + {PRIOR_TRANSACTIONS})"

    squared_deviations = "log_squares - coalesce(try_divide(pow(log_sum, 2), seen), 0)"
    baselines = lookup_join(leave_one_out_stats, city_shares, "city").selectExpr(
        *_CONTEXT_COLUMNS,
        "city_share",
        f"{smoothed_mean_sql('log_sum', f'{mean!r}D')} AS usual",
        f"greatest({smoothed_mean_sql(squared_deviations, f'{variance!r}D')}, {MIN_LOG_VARIANCE}D) AS spread",
        f"{smoothed_mean_sql('seen_at_time', day_part_share)} AS time_chance",
        f"{smoothed_mean_sql('seen_in_city', 'city_share')} AS city_chance",
    )
    # A day part is anomalous if its probability for the card is below uniform; a city, if below its global share.
    time_surprisal_sql = _round_score_sql(
        f"greatest(-ln(time_chance * {DAY_PARTS}), 0)"
    )
    place_surprisal_sql = _round_score_sql(
        "IF(city = '', 0, greatest(ln(city_share / city_chance), 0))"
    )
    return baselines.selectExpr(
        *_CONTEXT_COLUMNS,
        "usual",
        "spread",
        "try_cast(expm1(usual) AS decimal(18,2)) AS usual_amt",
        f"{time_surprisal_sql} AS time_surprise",
        f"{place_surprisal_sql} AS place_surprise",
    )
