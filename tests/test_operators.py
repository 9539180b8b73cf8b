"""Tests for the skew-resistant operators against plain Python reference results."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tellerhouse.operators.bloom import build_bloom_filter, apply_bloom_filter
from tellerhouse.operators.facts import get_rejected_transactions
from tellerhouse.operators.intervals import join_at, merge_at
from tellerhouse.operators.joins import (
    lookup_join,
    find_unmatched_rows,
    prune_by_id_blocks,
)
from tellerhouse.operators.marks import (
    advance_watermarks,
    filter_changed_since,
    compute_watermark,
    build_watermark_row,
    read_watermarks,
)
from tellerhouse.operators.sequences import KeyOrder
from tellerhouse.schemas import CARDS_WATERMARK, CLIENTS_WATERMARK, REPORT_WATERMARK
from tests.support.frames import (
    at,
    to_multiset,
    executed_plan,
    make_df,
    landed,
    settings,
)

SEQUENCE_SCHEMA = "key string, step int, value int"


@pytest.fixture(scope="module")
def sequences():
    """Return rows sorted by key and step, with about two thirds on one hot key."""
    rng = Random(5)
    keys = ["hot"] * 40 + list("abcdefghijklmnopqrst")
    return sorted(
        (rng.choice(keys), step, rng.choice([None, *range(step)]))
        for step in range(150)
    )


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("length", [12, 150])
def test_with_neighbours_returns_lag_and_lead_values(
    spark, many_small_tasks, sequences, split, length
):
    rows = [row for row in sequences if row[1] < length]
    expected = []
    for _, group in groupby(rows, lambda row: row[0]):
        steps = [None] * 3 + [row[1] for row in group] + [None]
        expected += zip(steps[3:-1], steps, steps[2:], steps[4:])
    order = KeyOrder("key", ["step"], split)
    result_df = order.with_neighbours(
        make_df(spark, SEQUENCE_SCHEMA, rows),
        ["step"],
        {"far": -3, "near": -1, "ahead": 1},
    )
    assert to_multiset(
        result_df.select("step", "far.step", "near.step", "ahead.step")
    ) == to_multiset(expected)


@pytest.mark.parametrize("split", [False, True])
def test_max_before_and_totals(spark, many_small_tasks, sequences, split):
    expected = []
    for key, step, _ in sequences:
        group = [row for row in sequences if row[0] == key]
        preceding_values = [
            value
            for _, other_step, value in group
            if other_step < step and value is not None
        ]
        expected.append((step, max(preceding_values, default=None), len(group)))
    order = KeyOrder("key", ["step"], split)
    running_max_df = order.with_max_before(
        make_df(spark, SEQUENCE_SCHEMA, sequences), "value", "best"
    )
    assert to_multiset(
        order.with_totals(running_max_df, {"size": "count(*)"}).select(
            "step", "best", "size"
        )
    ) == to_multiset(expected)


def test_hot_key_is_detected_and_split_across_partitions(spark, many_small_tasks):
    uniform_df = spark.range(60_000).selectExpr("string(id div 3) AS key", "id AS step")
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id)) AS key", "id AS step"
    )
    assert not KeyOrder.measured(uniform_df, "key", ["step"]).split
    order = KeyOrder.measured(skewed_df, "key", ["step"])
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        lagged_df = order.with_neighbours(skewed_df, ["step"], {"previous": -1}).filter(
            "previous IS NOT NULL"
        )
        partition_sizes = [
            row["count"]
            for row in lagged_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 29_999
    assert max(partition_sizes) < 10_000


def test_split_window_recovers_from_lost_shuffle_output(
    spark, many_small_tasks, sequences
):
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId()
    order = KeyOrder("key", ["step"], split=True)
    lagged_df = order.with_neighbours(
        make_df(spark, SEQUENCE_SCHEMA, sequences), ["step"], {"previous": -1}
    )
    expected = to_multiset(lagged_df)

    # Unregister one map output per shuffle to simulate executor loss.
    tracker = jvm_context.env().mapOutputTracker()
    block_manager_id = jvm_context.env().blockManager().blockManagerId()
    shuffle_ids = [
        i
        for i in range(first_shuffle_id, jvm_context.newShuffleId())
        if tracker.containsShuffle(i)
    ]
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert len(shuffle_ids) == 3
    assert to_multiset(lagged_df) == expected


def test_lookup_join_allows_aqe_skew_join_on_aggregated_table(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id div 2 * 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in executed_plan(df.join(lookup_df, "key", "left"))
        assert "skew=true" in executed_plan(lookup_join(df, lookup_df, "key", "left"))


def test_null_join_keys_never_match_or_drop_unmatched_rows(spark):
    df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, found int", [("a", 1), (None, 2)])
    assert to_multiset(lookup_join(df, lookup_df, "key", "left")) == to_multiset(
        [("a", 1), ("b", None), (None, None)]
    )
    assert to_multiset(find_unmatched_rows(df, lookup_df, "key")) == to_multiset(
        [("b",), (None,)]
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key bigint", [(1,)]),
            "key",
        )


@pytest.mark.parametrize("look_up", [join_at, merge_at])
def test_point_in_time_lookup_by_join_and_by_sorting(spark, many_small_tasks, look_up):
    def make_ts(seconds):
        return at("2024-01-01") + timedelta(seconds=seconds)

    versions = [
        (key, make_ts(start), make_ts(start + 6), start)
        for key in "ab"
        for start in range(10, 90, 10)
    ]
    events = [
        (key, make_ts(offset))
        for key in ("a", "a", "b", "c", None)
        for offset in range(100)
    ]
    expected = [
        (
            key,
            ts,
            next(
                (
                    name
                    for version_key, start, end, name in versions
                    if version_key == key and start <= ts <= end
                ),
                None,
            ),
        )
        for key, ts in events
    ]
    history_df = make_df(
        spark,
        "key string, effective_from timestamp_ntz, effective_to timestamp_ntz, name int",
        versions,
    )
    result_df = look_up(
        make_df(spark, "key string, time timestamp_ntz", events),
        history_df,
        "key",
        "time",
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(("max_blocks", "most_left"), [(100, 20_000), (0, 50_001)])
def test_id_block_pruning_reduces_rows_without_losing_matches(
    spark, max_blocks, most_left
):
    stored_df = spark.range(100_000).selectExpr("lpad(string(id), 12, '0') AS id")
    incoming_df = make_df(
        spark, "id string", [("000000035000",), ("000000085000",), (None,)]
    )
    pruned_df = prune_by_id_blocks(stored_df, incoming_df, "id", max_blocks)
    assert pruned_df.join(incoming_df, "id").count() == 2
    assert pruned_df.count() <= most_left


def test_id_block_pruning_handles_short_ids_and_empty_batches(spark):
    stored_df = make_df(spark, "id string", [("7",), ("abc",)])
    assert to_multiset(prune_by_id_blocks(stored_df, stored_df, "id")) == to_multiset(
        stored_df
    )
    assert prune_by_id_blocks(stored_df, stored_df.filter("false"), "id").isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr("id", "'passport ' || id AS key")
    filtered_df = apply_bloom_filter(
        keys_df, "key", build_bloom_filter(keys_df.filter("id < 10000"), "key", 10_000)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000
    assert false_positives < 50_000 * 0.005
    assert apply_bloom_filter(
        keys_df, "key", build_bloom_filter(keys_df.filter("false"), "key", 0)
    ).isEmpty()


def test_watermarks_never_decrease_and_use_defaults_for_empty_input(spark):
    early, late = at("2024-01-01"), at("2024-02-01")
    control_df = landed(
        spark,
        "load_marks",
        [(*CARDS_WATERMARK, late), (*CARDS_WATERMARK, early), (*CARDS_WATERMARK, None)],
    )
    empty_input_watermark_df = compute_watermark(
        control_df.filter("false"), "max_update_dt", REPORT_WATERMARK
    )
    advanced_df = advance_watermarks(
        control_df,
        [build_watermark_row(spark, early, CARDS_WATERMARK), empty_input_watermark_df],
    )
    assert to_multiset(advanced_df) == to_multiset(
        [(*CARDS_WATERMARK, late), (*REPORT_WATERMARK, at("1899-01-01"))]
    )
    watermarks = read_watermarks(control_df)
    assert (watermarks[CARDS_WATERMARK], watermarks[CLIENTS_WATERMARK]) == (
        late,
        at("1800-01-01"),
    )


def test_watermark_filter_is_exclusive_at_second_precision(spark):
    watermark = at("2024-01-01 10:00:00")
    after_watermark = at("2024-01-01 10:00:01")
    rows = [
        ("at the mark", None, at("2024-01-01 10:00:00.9")),
        ("updated", None, after_watermark),
        ("created", after_watermark, None),
        ("update time wins", after_watermark, watermark),
        ("undated", None, None),
    ]
    extract_df = make_df(
        spark, "name string, create_dt timestamp_ntz, update_dt timestamp_ntz", rows
    )
    assert {
        row.name for row in filter_changed_since(extract_df, watermark).collect()
    } == {"updated", "created"}


def test_rejects_report_first_failed_check_without_building_clean_rows(spark):
    # Synthetic transactions; oper_type holds the expected reject reason.
    ts = "2024-01-01 10:00:00"
    rows = [
        ("", "x", "x", " ", "no_id"),
        ("1", "x", "x", " ", "bad_date"),
        ("2", ts, "x", " ", "bad_amount"),
    ]
    rows += [("3", ts, "5", " ", "no_card"), ("4", ts, "5", "card", "valid")]
    rejects_df = get_rejected_transactions(
        landed(spark, "transaction_feed", [(*row, None, None, at(ts)) for row in rows])
    )
    assert "Generate" not in executed_plan(rejects_df)
    assert to_multiset(rejects_df.select("oper_type", "reason")) == to_multiset(
        (row[-1], row[-1]) for row in rows[:-1]
    )
