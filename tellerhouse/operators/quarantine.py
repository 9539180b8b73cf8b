"""A common schema for rejected rows, so that all inputs can share one quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def build_quarantine_records(
    df: DataFrame, source: str, key: str, reason: Column
) -> DataFrame:
    """Return a quarantine record for each row with a non-null ``reason``, with the full row as JSON in ``record``."""
    return df.filter(reason.isNotNull()).select(
        F.lit(source).alias("source"),
        "run_ts",
        F.expr(f"{key} AS raw_key"),
        reason.alias("reason"),
        F.to_json(F.expr("struct(*)"), _LOSSLESS_JSON).alias("record"),
    )
