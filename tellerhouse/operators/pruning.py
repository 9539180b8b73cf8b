"""File pruning: skip files that contain none of the requested rows.

Spark does not push ``timestamp_ntz`` predicates down to Parquet, so filtering a landing table to one
run scans every retained run. A load has to count its input once anyway, so that pass records which
files contain the run, and later passes read only those files.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def source_file(df: DataFrame) -> Column:
    """Return each row's source file name, or null if ``df`` is not a direct file scan."""
    return (
        df.metadataColumn("_metadata")["file_name"]
        if _is_file_scan(df)
        else F.lit(None).cast("string")
    )


def filter_by_files(df: DataFrame, file_names: Collection[str | None]) -> DataFrame:
    """Prune a file scan to rows whose :func:`source_file` is in ``file_names``. Other sources are returned unchanged."""
    return (
        df.filter(source_file(df).isin(sorted(file_names))) if _is_file_scan(df) else df
    )


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a file scan followed only by projections and filters.

    After other operators, such as ``distinct``, a row has no single source file.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and plan.metadataOutput().nonEmpty()
