"""Watermarks for incremental loads: the timestamp up to which each table has been loaded."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.functions.times import (
    EMPTY_WATERMARK,
    INITIAL_WATERMARK,
    end_of_second,
    timestamp_ntz_lit,
    timestamp_sql,
)
from tellerhouse.schemas import Dimension, WatermarkKey


def read_watermarks(control_table: DataFrame) -> defaultdict[WatermarkKey, datetime]:
    """Collect the control table, which has about one row per loaded table. Missing watermarks default to 1800-01-01.

    Watermarks are used as literals, because only literal filters are pushed down to Parquet or database scans.
    """
    watermarks = defaultdict(lambda: INITIAL_WATERMARK)
    for row in sorted(
        control_table.filter("max_update_dt IS NOT NULL").collect(),
        key=lambda row: row.max_update_dt,
    ):
        watermarks[WatermarkKey(row.schema_name, row.table_name)] = row.max_update_dt
    return watermarks


def filter_changed_since(extract: DataFrame, watermark: datetime) -> DataFrame:
    """Return the source rows whose change time, truncated to seconds, is strictly after the watermark.

    The predicate uses the raw columns so that it is pushed down to the source.
    """
    return extract.filter(_changed_after_sql(watermark))


def extract_changes_and_keys(
    source: DataFrame, dimension: Dimension, watermark: datetime
) -> DataFrame:
    """Build a much smaller extract that loads the same as the full ``source`` at this watermark or a later one.

    One scan reads changed and invalid rows in full, using pushed-down predicates. A second reads only the
    keys, for delete detection. These rows have null attributes and the watermark as their change time.
    """
    key = dimension.key_field.source_name
    is_suspect_key = f"{key} IS NULL OR {key} = '' OR startswith({key}, ' ')"
    full_rows = source.filter(
        f"{_changed_after_sql(watermark)} OR (update_dt IS NULL AND create_dt IS NULL) OR {is_suspect_key}"
    )
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in source.drop(key, "run_ts").schema
    }
    return full_rows.union(
        source.filter(f"NOT ({is_suspect_key})").withColumns(
            null_columns | {"create_dt": timestamp_ntz_lit(watermark)}
        )
    )


def compute_watermark(df: DataFrame, time_column: str, key: WatermarkKey) -> DataFrame:
    """Build a candidate watermark row from the maximum of ``time_column``, which is null if ``df`` is empty."""
    return df.selectExpr(*_key_columns(key), f"max({time_column}) AS max_update_dt")


def build_watermark_row(
    spark: SparkSession, watermark: datetime, key: WatermarkKey
) -> DataFrame:
    """Build a candidate watermark row from a known timestamp."""
    return spark.sql(
        f"SELECT {', '.join(_key_columns(key))}, {timestamp_sql(watermark)} AS max_update_dt"
    )


def advance_watermarks(
    control_table: DataFrame, candidates: Iterable[DataFrame]
) -> DataFrame:
    """Return the control table with ``candidates`` upserted, one row per key. Watermarks never move backwards."""
    max_watermark = F.expr(
        f"coalesce(max(max_update_dt), {timestamp_sql(EMPTY_WATERMARK)}) AS max_update_dt"
    )
    return (
        reduce(DataFrame.unionByName, candidates, control_table)
        .groupBy(*WatermarkKey._fields)
        .agg(max_watermark)
    )


def _changed_after_sql(watermark: datetime) -> str:
    cutoff = timestamp_sql(end_of_second(watermark))
    return f"update_dt > {cutoff} OR (update_dt IS NULL AND create_dt > {cutoff})"


def _key_columns(key: WatermarkKey) -> list[str]:
    return [f"'{value}' AS {column}" for column, value in key._asdict().items()]
