"""Replay stored inputs, unchanged, to jobs that read from folders.

Used to rebuild a warehouse from the landed copies of past deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.sources.drop_folder import DropFolder, get_run_folders
from tellerhouse.storage.files import FileSystem
from tellerhouse.storage.scratch import create_scratch_folder

# Percent-encode characters that allow path traversal or have a special meaning in Spark paths.
_UNSAFE_IN_NAMES = {ord(char): f"%{ord(char):02X}" for char in "%+./:\\\0"}


def restore_drop_files(drop_files_df: DataFrame) -> DropFolder:
    """Restore files from the landed table to scratch space, one subfolder per run.

    The files are written on the executors. Writes are idempotent, so task retries are safe.
    """
    spark = drop_files_df.sparkSession
    folder = create_scratch_folder(spark, "drop")
    uri_parts = urlsplit(folder)
    uri = f"{uri_parts.scheme.replace('s3a', 's3')}://{uri_parts.netloc}{quote(uri_parts.path)}"
    escape_table = _UNSAFE_IN_NAMES

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for run_folder in batch["run_folder"].unique():
                fs.create_dir(f"{root}/{run_folder}")
            for run_folder, file_name, content in zip(*batch.columns):
                path = (
                    f"{root}/{run_folder}/{file_name.as_py().translate(escape_table)}"
                )
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    run_folder = F.expr(
        "'run_ts=' || replace(string(run_ts), ':', '%3A') AS run_folder"
    )
    written_df = drop_files_df.select(run_folder, "file_name", "file_bytes").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
    return DropFolder(spark, folder, encoded_names=True)


class Backlog:
    """Pending run folders in ``staging_folder``, each moved as a unit to a stream's input folder, ``inbox``."""

    def __init__(self, spark: SparkSession, staging_folder: str) -> None:
        self.inbox = create_scratch_folder(spark, "inbox")
        self._holding = staging_folder
        self._files = FileSystem(spark, staging_folder)
        self._waiting = get_run_folders(self._files, staging_folder)

    @classmethod
    def of_rows(cls, landed_df: DataFrame) -> Backlog:
        """Create a backlog by writing a landed table as Parquet, partitioned by ``run_ts``."""
        staging_folder = create_scratch_folder(landed_df.sparkSession, "backlog")
        landed_df.write.mode("append").partitionBy("run_ts").parquet(staging_folder)
        return cls(landed_df.sparkSession, staging_folder)

    @property
    def runs(self) -> list[datetime]:
        """Timestamps of the pending runs, oldest first."""
        return list(self._waiting)

    def deliver_through(self, last_run: datetime) -> None:
        for run in self.runs:
            if run <= last_run:
                folder_name = self._waiting.pop(run)
                self._files.move(
                    f"{self._holding}/{folder_name}", f"{self.inbox}/{folder_name}"
                )


def replay_deliveries(
    backlogs: Iterable[Backlog], *, run_by_run: bool = False
) -> Iterator[datetime]:
    """Replay the backlogs in run order, yielding after each delivery so that a stream can process it.

    By default, all earlier runs are delivered as one backfill, followed by the latest run on its own.
    """
    backlogs = list(backlogs)
    runs = sorted({run for backlog in backlogs for run in backlog.runs})
    for last_run in runs if run_by_run else runs[-2:]:
        for backlog in backlogs:
            backlog.deliver_through(last_run)
        yield last_run
