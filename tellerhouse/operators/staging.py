"""Clean raw source extracts and stage the rows that each run must apply."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.text import truncate_string, strip_card_spaces
from tellerhouse.functions.times import (
    MISSING_DATE,
    INITIAL_WATERMARK,
    end_of_second,
    timestamp_ntz_lit,
    timestamps_sql,
    to_seconds,
)
from tellerhouse.operators.pruning import source_file
from tellerhouse.operators.quarantine import build_quarantine_records
from tellerhouse.operators.sequences import holds_hot_key, key_bucket_sql
from tellerhouse.schemas import Dimension, TextField, TimestampField


@dataclass(frozen=True)
class ExtractProfile:
    """Statistics about a series of extracts, collected before loading them.

    ``marks`` maps each run to apply, oldest first, to the watermark in effect before it.
    ``newest_change`` is the latest change time among valid rows, and the candidate for the next watermark.
    ``files`` holds the names of the extracts' source files; see :mod:`tellerhouse.operators.pruning`.
    """

    delivered_runs: list[datetime]
    marks: dict[datetime, datetime]
    newest_change: datetime | None
    has_hot_key: bool
    keyed_rows: int = 0
    files: frozenset[str | None] = frozenset()

    @property
    def runs(self) -> list[datetime]:
        return list(self.marks)


def clean_field(field: TextField | TimestampField) -> Column:
    """Normalize a source column to its warehouse format."""
    if isinstance(field, TimestampField):
        timestamp = to_seconds(field.name)
        return (
            F.coalesce(timestamp, timestamp_ntz_lit(MISSING_DATE))
            if field.defaulted
            else timestamp
        )
    source_column = field.source_name
    return truncate_string(
        strip_card_spaces(source_column) if field.strip_spaces else source_column,
        field.width,
    )


def change_time(dimension: Dimension) -> Column:
    """Return a row's change time: ``update_dt`` falling back to ``create_dt``, or ``run_ts`` for undated sources."""
    timestamp = F.expr(_raw_change_time(dimension))
    return to_seconds(timestamp) if dimension.dated else timestamp


def conform(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Conform raw rows to the dimension's staging schema without dropping any."""
    key = clean_field(dimension.key_field).alias(dimension.key)
    return extracts.select(
        "run_ts",
        change_time(dimension).alias("change_ts"),
        key,
        *_content_columns(dimension),
    )


def extract_rejects(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Return quarantine records for rows that cannot be loaded because they have no key or no change time."""
    reason = F.when(clean_field(dimension.key_field).isNull(), "no_key")
    if dimension.dated:
        reason = reason.when(
            F.expr("create_dt IS NULL AND update_dt IS NULL"), "no_change_time"
        )
    return build_quarantine_records(
        extracts, dimension.source, dimension.key_field.source_name, reason
    )


def profile_extracts(
    extracts: DataFrame, dimension: Dimension, watermark: datetime = INITIAL_WATERMARK
) -> ExtractProfile:
    """Collect the runs, their watermarks and source files, and detect hot keys, in one scan of a few columns.

    ``watermark`` is the one in effect before the first run. The scan returns one row per (run, file) and per key bucket.
    """
    summary = (
        extracts.withColumns(
            {"key": clean_field(dimension.key_field), "file": source_file(extracts)}
        )
        .withColumns(
            {
                "bucket": F.expr(key_bucket_sql("key")),
                "changed": F.expr(_raw_change_time(dimension)),
            }
        )
        .groupingSets([["run_ts", "file"], ["bucket"]], "run_ts", "file", "bucket")
        .agg(
            F.expr("count(key) AS size"),
            F.expr("max(IF(key IS NULL, NULL, changed)) AS newest"),
        )
        .collect()
    )
    file_stats = [row for row in summary if row.bucket is None]
    change_times_by_run = {row.run_ts: [] for row in file_stats}
    for row in file_stats:
        if row.newest is not None:
            change_times_by_run[row.run_ts].append(row.newest.replace(microsecond=0))
    run_stats = sorted(
        (run, max(change_times, default=None))
        for run, change_times in change_times_by_run.items()
    )
    watermarks = {}
    for run, max_change_ts in run_stats:
        # Treat an undated snapshot with no valid rows as a failed delivery, not as a deletion of every key.
        if dimension.dated or max_change_ts is not None:
            watermarks[run] = watermark
            watermark = max(watermark, max_change_ts or watermark)
    return ExtractProfile(
        delivered_runs=[run for run, _ in run_stats],
        marks=watermarks,
        newest_change=max(
            (ts for _, ts in run_stats if ts and ts > INITIAL_WATERMARK), default=None
        ),
        has_hot_key=holds_hot_key(
            extracts.sparkSession,
            [row.size for row in summary if row.bucket is not None],
        ),
        keyed_rows=sum(row.size for row in file_stats),
        files=frozenset(row.file for row in file_stats),
    )


def build_key_observations(
    extracts: DataFrame, dimension: Dimension, profile: ExtractProfile
) -> DataFrame:
    """Deduplicate raw extracts by key, run and change time, returning rows in the staging schema.

    A row that changed after its run's watermark is *staged*: it is cleaned, and ties are broken by
    taking the maximum ``content``. Any other row only shows that its key is still present, and is
    reduced to its key and run before the shuffle.
    """
    observations = build_row_observations(extracts, dimension, profile)
    if not profile.has_hot_key:
        # The downstream merge partitions its windows by key, so it can reuse this shuffle.
        observations = observations.repartition(dimension.key)
    deduplicated_df = observations.groupBy(dimension.key, "run_ts", "change_ts").agg(
        F.expr("max(content) AS content")
    )
    return deduplicated_df.selectExpr("run_ts", "change_ts", dimension.key, "content.*")


def build_row_observations(
    extracts: DataFrame, dimension: Dimension, profile: ExtractProfile
) -> DataFrame:
    """Return the key and run of each row with a non-null key, plus ``change_ts`` and cleaned ``content`` if staged."""
    cutoffs_sql = timestamps_sql(map(end_of_second, profile.marks.values()))
    run_cutoff_sql = f"try_element_at(map_from_arrays({timestamps_sql(profile.runs)}, {cutoffs_sql}), run_ts)"
    is_after_watermark = F.expr(f"{_raw_change_time(dimension)} > {run_cutoff_sql}")
    is_staged = is_after_watermark if dimension.dated else F.lit(True)
    return extracts.select(
        clean_field(dimension.key_field).alias(dimension.key),
        "run_ts",
        F.when(is_staged, change_time(dimension)).alias("change_ts"),
        F.when(is_staged, F.struct(*_content_columns(dimension))).alias("content"),
    ).filter(f"{dimension.key} IS NOT NULL")


def stage(
    extracts: DataFrame, dimension: Dimension, profile: ExtractProfile
) -> DataFrame:
    """Return each run's new and changed rows, deduplicated by run, key and change time.

    Late-arriving changes dated at or before the watermark are not captured.
    """
    return build_key_observations(extracts, dimension, profile).filter(
        "change_ts IS NOT NULL"
    )


def _raw_change_time(dimension: Dimension) -> str:
    return "coalesce(update_dt, create_dt)" if dimension.dated else "run_ts"


def _content_columns(dimension: Dimension) -> list[Column]:
    columns = {field.name: clean_field(field) for field in dimension.fields}
    for name in ("create_dt", "update_dt"):
        columns[name] = (
            clean_field(TimestampField(name, defaulted=True))
            if dimension.dated
            else F.col("run_ts")
        )
    return [column.alias(name) for name, column in columns.items()]
