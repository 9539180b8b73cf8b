"""Landed inputs: feeds and extracts stored as Parquet, with the ingestion run's timestamp on each row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.functions.times import timestamp_sql
from tellerhouse.schemas import LANDED_SCHEMAS, SOURCE_SCHEMAS

DAILY_INPUTS = ("transaction_feed", "terminal_feed", "blacklist_feed", *SOURCE_SCHEMAS)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_inputs(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given landed inputs into DataFrames keyed by name."""
    return {name: read_landed(spark, folder, name) for name in names}


def runs_of(*inputs: DataFrame) -> list[datetime]:
    """Collect the distinct run timestamps across all inputs, oldest first. Expect about one per day."""
    run_ts_df = reduce(DataFrame.union, [df.select("run_ts") for df in inputs])
    return sorted(row.run_ts for row in run_ts_df.distinct().collect())


def filter_by_runs(df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return the rows ingested by the given runs."""
    return df.filter(
        f"run_ts IN ({', '.join(map(timestamp_sql, runs))})" if runs else "false"
    )


def landed_by(
    inputs: Mapping[str, DataFrame], last_run: datetime
) -> dict[str, DataFrame]:
    """Filter each input to the rows ingested up to and including ``last_run``."""
    return {
        name: df.filter(f"run_ts <= {timestamp_sql(last_run)}")
        for name, df in inputs.items()
    }


def get_latest_extract(extracts_df: DataFrame) -> DataFrame:
    """Return the latest run's rows, which are the current snapshot of the source table."""
    return filter_by_runs(extracts_df, runs_of(extracts_df)[-1:])
