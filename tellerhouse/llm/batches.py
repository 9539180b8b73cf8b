"""Helpers for applying array kernels to a DataFrame in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target input size per kernel call. Values are never split, so a slice may exceed this by at most one value.
SLICE_BYTES = 2 << 20
# Fixed overhead added per row, which also bounds the row count when values are tiny.
ROW_BYTES = 256

Kernel = Callable[[pa.Array], Mapping[str, Any]]
GroupKernel = Callable[[pa.RecordBatch], pa.RecordBatch]


def sanitize_text(column: str) -> Column:
    """Cast a column to string for kernel input, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:8]}"


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Return row ranges that split a string, binary or numeric list array into chunks of about ``SLICE_BYTES``."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    row_sizes = (
        lengths.fill_null(0).to_numpy().astype(np.int64) * (8 if is_list else 1)
        + ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Iterate over ``values`` in the chunks defined by :func:`slice_bounds`."""
    return (values[bounds] for bounds in slice_bounds(values))


def derive(rows: DataFrame, source: Column, columns: str, kernel: Kernel) -> DataFrame:
    """Add ``columns`` (a DDL schema string) by applying ``kernel`` to slices of ``source``.

    Only ``source`` is sent to the Python worker. Existing columns with the same names are replaced and all
    others are preserved. Each task gets its own copy of the kernel, so the kernel can safely keep a cache.
    """
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_schema(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                outputs = kernel(values)
                arrays = [pa.array(outputs[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic, or filtering on a derived column would make Spark evaluate it twice.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = temp_column_name("derived")
    result_df = rows.withColumn(result_col, kernel_udf(source))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    kernel: GroupKernel,
    schema: str,
    order: Sequence[str],
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``kernel`` to each group.

    Similar to ``applyInArrow``, but rows are sorted by ``order`` and small groups are transferred in shared batches.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            pa.concat_batches([chunk for _, chunk in chunks])
            for _, chunks in groupby(split_by_key(batches), itemgetter(0))
        )
        return filter(len, map(kernel, groups))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(apply_kernel, schema)
    )
