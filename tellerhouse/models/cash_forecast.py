"""Forecast each ATM's cash demand until the next run.

A *cash day* is the 24 hours up to a run. Calendar days are unsuitable because the feed covers the
first and last only partially. Daily demand is modelled as withdrawal count times mean amount. The
count is based on the ATM's recent history and weekly seasonality. Each estimate is smoothed towards
a fleet-wide prior, whose influence falls as data accumulates; the fleet's seasonality is likewise
smoothed towards none. The same model therefore works for five days or five years of history.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.amounts import TOTAL_TYPE
from tellerhouse.functions.text import folded
from tellerhouse.functions.times import timestamp_sql
from tellerhouse.operators.intervals import as_of_timestamps
from tellerhouse.operators.joins import lookup_join
from tellerhouse.screening.places import terminal_periods
from tellerhouse.storage.scratch import materialize

# Exponential decay factor: each day's weight relative to the following day.
DAILY_DECAY = 0.9
# Weights of the fleet averages in an ATM's estimates, as pseudo-counts of days and withdrawals.
PRIOR_DAYS = 1
PRIOR_WITHDRAWALS = 50
# Weight, in weeks, of the prior that the fleet has no weekly seasonality.
PRIOR_WEEKS = 0.25
# Weight, in withdrawals on the forecast weekday, of the prior that an ATM follows the fleet's seasonality.
PRIOR_SEASONALITY = 15
# Safety stock in standard deviations; gives a service level of about 95%.
SAFETY_FACTOR = 1.645


def cash_days(
    transactions: DataFrame, terminals: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Aggregate withdrawals by cash day, with one row per run and ATM active at that run.

    ``age`` is the number of days before the last run. Days without a run are missing data, not zero
    demand, and have no row.
    """
    last_run = timestamp_sql(max(runs, default=datetime.min))
    atm_periods = terminal_periods(terminals).filter(folded("terminal_type") == "atm")
    atm_snapshots = as_of_timestamps(atm_periods, runs).selectExpr(
        "terminal",
        "terminal_city",
        "as_of_ts",
        f"bigint(round(bigint({last_run} - as_of_ts) / 86400)) AS age",
    )
    active_atms = atm_snapshots.groupBy("terminal", "age").agg(
        F.expr("max_by(terminal_city, as_of_ts) AS terminal_city")
    )
    daily_withdrawals = (
        transactions.filter(
            f"oper_type = 'WITHDRAWAL' AND oper_result = 'SUCCESS' AND amt > 0 AND trans_date <= {last_run}"
        )
        .groupBy(
            "terminal", F.expr(f"bigint({last_run} - trans_date) div 86400 AS age")
        )
        .agg(
            F.expr("count(*) AS withdrawals"),
            F.expr("double(sum(amt)) AS paid"),
            F.expr("sum(pow(amt, 2)) AS squares"),
        )
    )
    return lookup_join(
        active_atms, daily_withdrawals, ["terminal", "age"], "left"
    ).fillna(0)


def forecast_cash(
    transactions: DataFrame, terminals: DataFrame, runs: list[datetime]
) -> DataFrame:
    """Forecast the next cash day's demand and required stock for each ATM active at the last of ``runs``."""
    daily_totals = materialize(cash_days(transactions, terminals, runs), "cash-days")
    weight = f"pow({DAILY_DECAY}, age)"
    weighted_sums = [
        f"sum({weight} * {name}) AS {name}"
        for name in ("withdrawals", "paid", "squares")
    ]
    weighted_sums.append(f"sum({weight}) AS days")
    weekday_filter = "FILTER (WHERE age % 7 = 6)"
    fleet_stats = daily_totals.selectExpr(
        *weighted_sums,
        f"count(DISTINCT age) {weekday_filter} AS weeks",
        f"coalesce(try_divide(avg(withdrawals) {weekday_filter}, avg(withdrawals)), 1) AS rhythm",
    ).first()
    fleet_seasonality = (fleet_stats.weeks * fleet_stats.rhythm + PRIOR_WEEKS) / (
        fleet_stats.weeks + PRIOR_WEEKS
    )
    observed = f"coalesce(sum(withdrawals) {weekday_filter}, 0)"
    baseline = f"avg(withdrawals) * count(*) {weekday_filter}"
    seasonality = f"({observed} + {PRIOR_SEASONALITY * fleet_seasonality!r}D) / ({baseline} + {PRIOR_SEASONALITY}) AS rhythm"

    def smoothed_mean_sql(numerator: str, denominator: str, prior_weight: int) -> str:
        fleet_average = (
            fleet_stats[numerator] / fleet_stats[denominator]
            if fleet_stats[denominator]
            else 0.0
        )
        return f"({numerator} + {prior_weight * fleet_average!r}D) / ({denominator} + {prior_weight})"

    forecast_start = max(runs, default=datetime.min)
    current_city = "max(IF(age = 0, terminal_city, NULL)) AS terminal_city"
    return (
        daily_totals.groupBy("terminal")
        .agg(
            *map(
                F.expr,
                [
                    *weighted_sums,
                    seasonality,
                    current_city,
                    "count(*) AS days_observed",
                    "min(age) AS last_seen",
                ],
            )
        )
        .filter("last_seen = 0")
        .selectExpr(
            "*",
            f"rhythm * {smoothed_mean_sql('withdrawals', 'days', PRIOR_DAYS)} AS expected",
            f"{smoothed_mean_sql('paid', 'withdrawals', PRIOR_WITHDRAWALS)} AS size",
            f"{smoothed_mean_sql('squares', 'withdrawals', PRIOR_WITHDRAWALS)} AS size_squared",
        )
        .selectExpr(
            "terminal",
            "terminal_city",
            f"{timestamp_sql(forecast_start)} AS forecast_from",
            f"{timestamp_sql(forecast_start + timedelta(days=1))} AS forecast_to",
            "days_observed",
            "round(expected, 3) AS forecast_withdrawals",
            f"CAST(expected * size AS {TOTAL_TYPE}) AS forecast_amt",
            f"CAST(expected * size + {SAFETY_FACTOR} * sqrt(expected * size_squared) AS {TOTAL_TYPE}) AS stock_amt",
        )
    )
