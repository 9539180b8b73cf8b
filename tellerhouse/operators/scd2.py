"""SCD Type 2 history: merge any number of full extracts in one pass.

The result is equivalent to applying the runs sequentially:

* A new key's first version starts at its ``update_dt``.
* A later row starts a version at its change time, if that is after the start of the latest version
  and that version is a tombstone or differs in a tracked attribute.
* After a run's rows are applied, a key missing from the extract gets a tombstone at the run's
  timestamp, if its latest version is active and started before the run.
* A version ends one second before the next starts. Both bounds are inclusive.

Watermarks never decrease, so a key's staged rows sort the same way by run and by change time. The
merge processes this per-key timeline in four steps: compare each row with the previous one, find the
runs that delete the key, keep the rows that start a version, and add end timestamps and tombstones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import (
    OPEN_END,
    timestamp_ntz_lit,
    second_before,
    timestamp_text,
    timestamps_sql,
)
from tellerhouse.operators.joins import NumberSet
from tellerhouse.operators.sequences import KeyOrder
from tellerhouse.operators.staging import (
    ExtractProfile,
    clean_field,
    build_row_observations,
    profile_extracts,
    build_key_observations,
)
from tellerhouse.schemas import Dimension

# Below this size, a full merge is faster than prefiltering to the changed keys.
MIN_ROWS_TO_SIFT = 50_000
# The prefilter uses a bitmask stored in a long, with one bit per run.
_MAX_RUNS_TO_PREFILTER = 62

# Replays a key's runs in order and returns those that delete it. ``since`` is the start of the latest
# version. A ``tick`` is a timestamp's position relative to the runs; see ``_timeline_position_sql``.
_DELETION_RUNS_SQL = """
    aggregate(
        array_sort(concat(arrivals, absences)),
        named_struct('live', false, 'since', -1, 'runs', CAST(array() AS array<timestamp_ntz>)),
        (state, event) -> CASE
            WHEN event.tick <= state.since THEN state
            WHEN event.absent AND state.live
                THEN named_struct('live', false, 'since', event.tick, 'runs', array_append(state.runs, event.run_ts))
            WHEN NOT event.absent AND (event.differs OR NOT state.live)
                THEN named_struct('live', true, 'since', event.tick, 'runs', state.runs)
            ELSE state
        END,
        state -> state.runs
    )
"""


def build_history(extracts: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the SCD2 history from raw extracts, with no existing versions."""
    return scd2_apply(None, extracts, dimension, profile_extracts(extracts, dimension))


def scd2_apply(
    open_versions: DataFrame | None,
    extracts: DataFrame,
    dimension: Dimension,
    profile: ExtractProfile,
) -> DataFrame:
    """Merge raw extracts into the open versions from earlier runs.

    Returns those versions, closed if superseded, and all new versions. Previously closed versions
    are immutable and are not needed. Without a hot key, the merge takes a single shuffle by key.

    Most keys in a large source are neither updated nor deleted. They keep their single version and bypass the merge.
    """
    key = dimension.key
    common_columns = [dimension.key, *dimension.attributes, "run_ts"]
    timestamp_exprs = "effective_from AS change_ts", "effective_from AS update_dt"
    stored = (
        None
        if open_versions is None
        else open_versions.selectExpr(*common_columns, *timestamp_exprs, "deleted_flg")
    )
    if (
        not dimension.dated
        or profile.keyed_rows < MIN_ROWS_TO_SIFT
        or len(profile.runs) > _MAX_RUNS_TO_PREFILTER
    ):
        return _merged(stored, extracts, dimension, profile)

    observations = build_row_observations(extracts, dimension, profile).selectExpr(
        "*", "content.*", "'N' AS deleted_flg"
    )
    changed_key_hashes = NumberSet(
        _find_changed_keys(stored, observations, key, profile.runs).select(
            F.xxhash64(key)
        )
    )
    merged = _merged(
        None if stored is None else changed_key_hashes.inside(stored, F.xxhash64(key)),
        changed_key_hashes.inside(
            extracts, F.xxhash64(clean_field(dimension.key_field))
        ),
        dimension,
        profile,
    )
    unchanged = changed_key_hashes.outside(
        observations.where("change_ts IS NOT NULL") if stored is None else stored,
        F.xxhash64(key),
    )
    open_version_columns = {
        "effective_from": F.col("update_dt"),
        "effective_to": timestamp_ntz_lit(OPEN_END),
        "closed_run_ts": F.lit(None),
    }
    return merged.union(
        unchanged.withColumns(open_version_columns).select(*dimension.table.columns)
    )


def differs_sql(columns: Sequence[str], other: str) -> str:
    """Build a null-safe SQL predicate that is true if any column differs from the same field of the struct ``other``."""
    return (
        f"NOT ({' AND '.join(f'{column} <=> {other}.{column}' for column in columns)})"
    )


def version_end(next_start: Column | str) -> Column:
    """Return ``effective_to``: one second before ``next_start``, or ``OPEN_END`` if there is no next version."""
    return F.coalesce(second_before(next_start), timestamp_ntz_lit(OPEN_END))


def format_for_export(history: DataFrame) -> DataFrame:
    """Drop the audit columns and format ``effective_to`` as a string, since pandas cannot represent year 9999."""
    return history.drop("run_ts", "closed_run_ts").withColumn(
        "effective_to", timestamp_text("effective_to")
    )


def _find_changed_keys(
    stored: DataFrame | None, seen: DataFrame, key: str, runs: Sequence[datetime]
) -> DataFrame:
    """Return keys that have a staged row after their initial version, or are active but missing from a later extract.

    If ``stored`` is given, new keys are included too, which avoids another scan of the extracts.
    """
    observations = seen.selectExpr(
        key, "run_ts", "change_ts", "deleted_flg", f"{stored is not None} AS is_news"
    )
    if stored is not None:
        observations = observations.union(
            stored.selectExpr(key, "run_ts", "change_ts", "deleted_flg", "false")
        )
    run_bit = f"shiftleft(1L, int(array_position({timestamps_sql(runs)}, run_ts)))"
    remaining_runs_mask = f"{2 ** (len(runs) + 1) - 1}L & -{run_bit}"
    key_stats = observations.groupBy(key).agg(
        F.expr(
            "count(change_ts) > 1 OR any(is_news AND change_ts IS NOT NULL) AS changes"
        ),
        F.expr(
            f"bit_or(IF(change_ts IS NOT NULL AND deleted_flg = 'N', {remaining_runs_mask}, 0L)) AS due"
        ),
        F.expr(f"bit_or({run_bit}) AS found"),
    )
    return key_stats.where("changes OR (due & found) != due").select(key)


def _merged(
    stored: DataFrame | None,
    extracts: DataFrame,
    dimension: Dimension,
    profile: ExtractProfile,
) -> DataFrame:
    key_order = KeyOrder(
        dimension.key, ("run_ts", "change_ts"), split=profile.has_hot_key
    )
    common_columns = [dimension.key, *dimension.attributes, "run_ts"]
    observations = build_key_observations(extracts, dimension, profile).selectExpr(
        *common_columns, "change_ts", "update_dt", "'N' AS deleted_flg"
    )
    candidates = _build_candidate_versions(
        observations if stored is None else observations.union(stored),
        dimension,
        key_order,
    )
    versions = _filter_version_starts(
        _with_deletions(candidates, profile.runs, key_order)
    )
    return _close_versions_and_add_tombstones(versions, dimension, key_order)


def _build_candidate_versions(
    observations: DataFrame, dimension: Dimension, key_order: KeyOrder
) -> DataFrame:
    """Return each key's initial version and later changes, flagging rows that differ from the previous row.

    The initial version (``opening``) is the stored open version, or else the first staged row. ``seen_in``
    records the runs whose extracts contained the key, so presence-only rows can be dropped.
    """
    aggregates = {
        "seen_in": "collect_set(run_ts)",
        "opening": "min(IF(change_ts IS NULL, NULL, struct(run_ts, change_ts, update_dt)))",
    }
    is_initial_version = "run_ts = opening.run_ts AND change_ts = opening.change_ts"
    changes = (
        key_order.with_totals(observations, aggregates)
        .where(f"{is_initial_version} OR change_ts > opening.update_dt")
        .selectExpr(
            "*", f"IF({is_initial_version}, update_dt, change_ts) AS effective_from"
        )
    )
    compare_columns = [*dimension.tracked, "deleted_flg"]
    changes = key_order.with_neighbours(
        changes, ["run_ts", "effective_from", *compare_columns], {"previous": -1}
    )
    return changes.selectExpr(
        "*", f"{differs_sql(compare_columns, 'previous')} AS differs"
    )


def _with_deletions(
    candidates: DataFrame, runs: Sequence[datetime], key_order: KeyOrder
) -> DataFrame:
    """Add a ``deletions`` column listing the runs that create a tombstone for the key.

    This step is sequential: whether a run deletes a key depends on which earlier rows were applied,
    which in turn depends on earlier deletions. Timestamps are only compared with run timestamps,
    so any number of rows for a key reduces to a few distinct arrival events per run.
    """
    runs_sql = timestamps_sql(runs)
    absent_runs = (
        f"filter(array_except({runs_sql}, seen_in), run -> run > opening.run_ts)"
    )
    absence_event = f"struct(absence AS run_ts, {_timeline_position_sql('absence', runs_sql)} AS tick, false AS differs, true AS absent)"
    arrival_event = f"struct(run_ts, {_timeline_position_sql('effective_from', runs_sql)} AS tick, differs, false AS absent)"
    df = candidates.selectExpr(
        "*", f"transform({absent_runs}, absence -> {absence_event}) AS absences"
    )
    df = key_order.with_totals(
        df,
        {
            "arrivals": f"collect_set(IF(size(absences) > 0 AND deleted_flg = 'N', {arrival_event}, NULL))"
        },
    )
    # Use a generator to evaluate the replay once; Spark would inline a plain column into every predicate on it.
    return df.selectExpr(
        "*",
        f"explode(array(IF(size(absences) > 0, {_DELETION_RUNS_SQL}, NULL))) AS deletions",
    )


def _timeline_position_sql(timestamp_sql: str, runs_sql: str) -> str:
    """Build SQL mapping run timestamps to 1, 3, 5, ... and the intervals before, between and after them to 0, 2, 4, ..."""
    return f"size(filter({runs_sql}, run -> run < {timestamp_sql})) + size(filter({runs_sql}, run -> run <= {timestamp_sql}))"


def _filter_version_starts(candidates: DataFrame) -> DataFrame:
    """Keep the rows that start a version: tracked changes, and the first row dated after a tombstone."""
    df = candidates.selectExpr(
        "*", "array_max(filter(deletions, run -> run < run_ts)) AS last_deletion"
    )
    is_reinsert = (
        "previous.run_ts < last_deletion OR previous.effective_from <= last_deletion"
    )
    return df.where(
        f"IF(last_deletion IS NULL, differs, effective_from > last_deletion AND (differs OR {is_reinsert}))"
    )


def _close_versions_and_add_tombstones(
    versions: DataFrame, dimension: Dimension, key_order: KeyOrder
) -> DataFrame:
    """Set each version's ``effective_to`` and append a tombstone copy if the version is followed by a deletion."""
    next_deletion = "array_min(filter(deletions, run -> run > run_ts AND coalesce(run < successor.run_ts, true)))"
    version_structs = """
        IF(
            deletion IS NULL,
            array(struct(effective_from, deleted_flg, run_ts, successor)),
            array(
                struct(
                    effective_from, deleted_flg, run_ts,
                    struct(deletion AS effective_from, deletion AS run_ts) AS successor
                ),
                struct(deletion AS effective_from, 'Y' AS deleted_flg, deletion AS run_ts, successor)
            )
        )
    """
    return (
        key_order.with_neighbours(
            versions, ["effective_from", "run_ts"], {"successor": 1}
        )
        .selectExpr("*", f"{next_deletion} AS deletion")
        .selectExpr(dimension.key, *dimension.attributes, f"inline({version_structs})")
        .withColumn("effective_to", version_end("successor.effective_from"))
        .withColumn("closed_run_ts", F.expr("successor.run_ts"))
        .selectExpr(*dimension.table.columns)
    )
