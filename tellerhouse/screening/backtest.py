"""Backtest the screening rules against analyst review labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import timestamp_ntz_lit
from tellerhouse.operators.joins import lookup_join
from tellerhouse.screening.patterns import amount_guessing, city_hops
from tellerhouse.screening.rules import REPORT_RULES

_PATTERNS = {"city_hop": city_hops, "amount_guessing": amount_guessing}
RULE_NAMES = (*(rule.name for rule in REPORT_RULES), *_PATTERNS)
ANY_RULE = "any_rule"


def flag_transactions(
    located: DataFrame, flagged_cards: DataFrame, now: datetime
) -> DataFrame:
    """Return each transaction's run and ID, with an independent flag per rule and an ``any_rule`` flag.

    ``located`` is read several times, so it should be materialized.
    """
    card_flags = flagged_cards.select(
        "card_num",
        *[
            rule.applies(timestamp_ntz_lit(now)).alias(rule.name)
            for rule in REPORT_RULES
        ],
    )
    flags = lookup_join(
        located.select("run_ts", "trans_id", "card_num"), card_flags, "card_num", "left"
    )
    for name, detect in _PATTERNS.items():
        flags = flags.join(
            detect(located).selectExpr("trans_id", f"true AS {name}"),
            "trans_id",
            "left",
        )
    filled_flags = flags.fillna(False, list(RULE_NAMES))
    return filled_flags.selectExpr(
        "run_ts", "trans_id", *RULE_NAMES, f"{' OR '.join(RULE_NAMES)} AS {ANY_RULE}"
    )


def backtest(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute alert counts, precision (``hit_rate``) and recall per run and rule.

    ``confirmed``, ``cleared`` and ``missed`` are true positives, false positives and false negatives.
    Unlabeled transactions count as neither fraudulent nor legitimate. All rules are aggregated in
    one pass to avoid exploding each transaction into one row per rule.
    """
    count_exprs = [
        f"struct('{name}' AS rule, count_if({name}) AS flagged, count_if({name} AND label = 1) AS confirmed, "
        f"count_if({name} AND label = 0) AS cleared, count_if(NOT {name} AND label = 1) AS missed)"
        for name in (*RULE_NAMES, ANY_RULE)
    ]
    per_run = (
        flags.join(labels, "trans_id", "left")
        .groupBy("run_ts")
        .agg(F.expr(f"array({', '.join(count_exprs)}) rules"))
    )
    return per_run.selectExpr("run_ts", "inline(rules)").selectExpr(
        "*",
        "try_divide(confirmed, confirmed + cleared) AS hit_rate",
        "try_divide(confirmed, confirmed + missed) AS recall",
    )
