"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.storage.files import FileSystem

# A thread-local Spark property, like the job group, so that concurrent steps inherit it.
_SCOPE_PROPERTY = "tellerhouse.scratchScope"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It lasts until the application, or its scope, ends."""
    if scope_folder := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return FileSystem(spark, scope_folder).make_new_folder(scope_folder, label)
    scratch_root = _get_scratch_root(spark)
    return FileSystem(spark, scratch_root).make_temporary_folder(
        scratch_root, f"tellerhouse-{label}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created within the context. Required for long-running streams."""
    sc = spark.sparkContext
    scratch_root = _get_scratch_root(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with FileSystem(spark, scratch_root).temporary_folder(
        scratch_root, "tellerhouse-scope"
    ) as scope_folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write the DataFrame to scratch space and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives Spark accurate size
    statistics, so that it broadcasts the result only when it is actually small.
    """
    return _stored(df, create_scratch_folder(df.sparkSession, label))


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run ``job``, store its result as :func:`materialize` does, and delete its intermediate scratch data."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return _stored(job(), folder)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
