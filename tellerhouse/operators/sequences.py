"""Skew-tolerant window operations over the ordered rows of each key.

A window partitioned by key sends all rows of a key to a single task. A *split* scan instead
range-partitions the rows evenly by key and sort order, as a global sort would, and scans each
partition independently. Only a key's few boundary rows are then brought together to propagate
values across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.tellerhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
KEY_BUCKETS = 1024
# Isolate hot keys with fine-grained buckets, so that few other keys share a bucket with them.
FINE_KEY_BUCKETS = 16_384
ROWS_PER_SCAN_TASK = 500_000


def key_bucket_sql(key: str, num_buckets: int = KEY_BUCKETS) -> str:
    """Build SQL that hashes a key into a fixed number of buckets, whose sizes are used to detect skew."""
    return f"pmod(xxhash64({key}), {num_buckets})"


def holds_hot_key(spark: SparkSession, bucket_sizes: Sequence[int]) -> bool:
    """Return whether any bucket exceeds the average size by more than both the hot-key setting and a 10% noise margin."""
    return max(bucket_sizes, default=0) > _hot_bucket_threshold(
        spark, sum(bucket_sizes) / KEY_BUCKETS
    )


def _hot_bucket_threshold(spark: SparkSession, average: float) -> float:
    return average + max(
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
        average / 10,
    )


def scan_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    offsets: Mapping[str, int],
    keep: str,
) -> DataFrame:
    """Apply :meth:`KeyOrder.with_neighbours`, using a split scan for hot keys only.

    All other keys take one shuffle, with the partition count scaled to keep task size bounded.
    ``rows`` is counted first, so it should be materialized.
    """
    spark = rows.sparkSession
    bucket_sql = key_bucket_sql(key, FINE_KEY_BUCKETS)
    bucket_sizes = dict(rows.groupBy(F.expr(bucket_sql)).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_threshold = _hot_bucket_threshold(spark, total_rows / FINE_KEY_BUCKETS)
    num_partitions = ceil(total_rows / ROWS_PER_SCAN_TASK)
    hot_buckets = ", ".join(
        str(bucket_id)
        for bucket_id, size in bucket_sizes.items()
        if size > hot_threshold
    )

    non_skewed_df = (
        rows.filter(f"{bucket_sql} NOT IN ({hot_buckets})") if hot_buckets else rows
    )
    is_large = num_partitions > spark.sparkContext.defaultParallelism
    partitioned_df = (
        non_skewed_df.repartition(num_partitions, key)
        if is_large
        else non_skewed_df.repartition(key)
    )
    # Sorting by hash first is faster for keys with a common prefix, such as card numbers.
    windowed_df = KeyOrder(
        f"xxhash64({key}), {key}", order, split=False
    ).with_neighbours(partitioned_df, columns, offsets, keep)
    if not hot_buckets:
        return windowed_df
    skewed_df = rows.filter(f"{bucket_sql} IN ({hot_buckets})")
    return windowed_df.union(
        KeyOrder(key, order, split=True).with_neighbours(
            skewed_df, columns, offsets, keep
        )
    )


def with_row_number(
    rows: DataFrame, key: str, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number per non-null ``key``, in one shuffle and without forcing a key into a single task.

    Rows are range-partitioned, sorted and materialized with their position. The cumulative sum runs
    only over the per-partition row counts.
    """
    sorted_df = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _at"
    )
    materialized_df = materialize(indexed_df, "ranges")
    partition_stats = materialized_df.groupBy(key, "_range").agg(
        F.expr("count(*) AS size"), F.expr("min(_at) AS first")
    )
    offset_sql = f"sum(size) OVER (PARTITION BY {key} ORDER BY _range) - size - first + 1 AS _shift"
    joined_df = lookup_join(
        materialized_df,
        materialize(partition_stats.selectExpr(key, "_range", offset_sql), "shifts"),
        [key, "_range"],
    )
    return joined_df.selectExpr(*rows.columns, f"_at + _shift AS {name}")


@dataclass(frozen=True)
class KeyOrder:
    """Window operations partitioned by a non-null ``key`` and sorted by the ``order`` columns.

    Results are the same with and without ``split``. Without it, consecutive operations share one shuffle.
    """

    key: str
    order: Sequence[str]
    split: bool

    @classmethod
    def measured(cls, rows: DataFrame, key: str, order: Sequence[str]) -> KeyOrder:
        """Create an instance with ``split`` enabled only if ``rows`` has a hot key. Costs one scan of the key column."""
        bucket_counts = (
            rows.filter(f"{key} IS NOT NULL")
            .groupBy(F.expr(key_bucket_sql(key)))
            .count()
        )
        return cls(
            key,
            order,
            holds_hot_key(
                rows.sparkSession,
                [bucket["count"] for bucket in bucket_counts.collect()],
            ),
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key unless ``split`` is set, so that later groupings that include the key reuse the shuffle."""
        return rows if self.split else rows.repartition(self.key)

    def with_neighbours(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        offsets: Mapping[str, int],
        keep: str = "true",
    ) -> DataFrame:
        """Add a lag or lead struct of ``columns`` for each entry in ``offsets``.

        Negative offsets lag, and the struct is null if the key has no row at that offset. The sort
        order must have no ties. The result is then filtered by the ``keep`` predicate.
        """
        struct_sql = f"struct({', '.join(columns)})"

        def build_offset_expr(offset: int, window: str) -> str:
            return f"{'lag' if offset < 0 else 'lead'}({struct_sql}, {abs(offset)}) OVER ({window})"

        def build_offset_columns(window: str) -> list[str]:
            return [
                f"{build_offset_expr(offset, window)} AS {name}"
                for name, offset in offsets.items()
            ]

        if not self.split:
            return rows.selectExpr("*", *build_offset_columns(self._window())).filter(
                keep
            )

        max_offset = max(abs(offset) for offset in offsets.values())
        local_window = self._window("_range")
        is_boundary_row = f"lag(true, {max_offset}) OVER ({local_window}) IS NULL OR lead(true, {max_offset}) OVER ({local_window}) IS NULL"
        windowed_df = self._in_ranges(rows).selectExpr(
            "*", *build_offset_columns(local_window), f"{is_boundary_row} AS _near_cut"
        )
        boundary_window = self._window("IF(_near_cut, -1, _range)")
        coalesced_exprs = [
            f"coalesce({name}, {build_offset_expr(offset, boundary_window)}) AS {name}"
            for name, offset in offsets.items()
        ]
        return (
            windowed_df.filter(f"_near_cut OR ({keep})")
            .selectExpr(*rows.columns, *coalesced_exprs)
            .filter(keep)
        )

    def with_max_before(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the running maximum of ``column`` over the key's preceding rows, or null if there are none."""
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        if not self.split:
            return rows.selectExpr(
                "*",
                f"max({column}) OVER ({self._window()} {preceding_frame}) AS {name}",
            )

        local_window = self._window("_range")
        full_partition_window = f"PARTITION BY {self.key}, _range"
        windowed_df = self._in_ranges(rows).selectExpr(
            "*",
            f"max({column}) OVER ({local_window} {preceding_frame}) AS _max_inside",
            f"IF(row_number() OVER ({local_window}) = 1, struct(max({column}) OVER ({full_partition_window}) AS max), NULL) AS _lead",
        )
        boundary_window = self._window("IF(_lead IS NULL, _range, -1)")
        propagated_df = windowed_df.selectExpr(
            "*",
            f"max(_lead.max) OVER ({boundary_window} {preceding_frame}) AS _max_outside",
        )
        return propagated_df.selectExpr(
            *rows.columns,
            f"greatest(_max_inside, max(_max_outside) OVER ({full_partition_window})) AS {name}",
        )

    def with_totals(self, rows: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        """Add per-key aggregates to every row."""
        if not self.split:
            totals = [
                f"{sql} OVER (PARTITION BY {self.key}) AS {name}"
                for name, sql in aggregates.items()
            ]
            return rows.selectExpr("*", *totals)
        rows = materialize(rows, "sequence")
        totals = rows.groupBy(self.key).agg(
            *[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        )
        return lookup_join(rows, totals, self.key)

    def _window(self, *partition_exprs: str) -> str:
        return f"PARTITION BY {', '.join((self.key, *partition_exprs))} ORDER BY {', '.join(self.order)}"

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so a plan may use this DataFrame only once: a second use could get
        # different boundaries. Task retries are safe because the boundaries are fixed before the shuffle starts.
        return rows.repartitionByRange(self.key, *self.order).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
