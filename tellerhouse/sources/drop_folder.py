"""List, read and move the files that branches deliver to the drop folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cached_property
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tellerhouse.functions.times import timestamp_sql
from tellerhouse.storage.files import FileEntry, FileSystem

# Files are matched to feeds by case-sensitive name prefix. The extension is ignored.
FEED_PREFIXES = {
    "transactions": "transact",
    "terminals": "terminal",
    "blacklist": "passport",
}
UNKNOWN_FEED = "other"
# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
BYTES_PER_TASK = 64 << 20

_RUN_FOLDER_PREFIX = "run_ts="
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
# Moves are I/O-bound file system calls; no file content passes through the driver.
_PARALLEL_MOVES = 16


class DroppedFile(NamedTuple):
    """Metadata of a file discovered by a run."""

    run_ts: datetime
    file_name: str
    size: int
    path: str


def classify_feed(file_name_col: str) -> Column:
    """Return an expression that maps a file name column to its feed."""
    cases = [
        f"WHEN startswith({file_name_col}, '{prefix}') THEN '{feed}'"
        for feed, prefix in FEED_PREFIXES.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE '{UNKNOWN_FEED}' END")


def route_files(listing_df: DataFrame) -> DataFrame:
    """Aggregate file counts and total bytes per run and feed, and flag missing feeds."""
    agg_exprs = [
        f"struct('{feed}' AS feed, count_if(feed = '{feed}') AS files, "
        f"sum(IF(feed = '{feed}', size, 0)) AS total_bytes)"
        for feed in (*FEED_PREFIXES, UNKNOWN_FEED)
    ]
    return (
        listing_df.withColumn("feed", classify_feed("file_name"))
        .groupBy("run_ts")
        .agg(F.expr(f"array({', '.join(agg_exprs)}) AS feeds"))
        .selectExpr("run_ts", "inline(feeds)")
        .selectExpr("*", f"files = 0 AND feed != '{UNKNOWN_FEED}' AS missing")
    )


def run_folder_name(run_ts: datetime) -> str:
    """Return a run's subfolder name, formatted as a Hive-style ``run_ts`` partition."""
    return _RUN_FOLDER_PREFIX + run_ts.isoformat(sep=" ").replace(":", "%3A")


def get_run_folders(fs: FileSystem, folder: str) -> dict[datetime, str]:
    """Return the run subfolder names in ``folder``, keyed by run timestamp in ascending order."""
    names = [
        entry.name
        for entry in fs.entries(folder)
        if entry.name.startswith(_RUN_FOLDER_PREFIX)
    ]
    runs = [
        datetime.fromisoformat(unquote(name.removeprefix(_RUN_FOLDER_PREFIX)))
        for name in names
    ]
    return dict(sorted(zip(runs, names)))


class DropFolder:
    """A folder of input files for a single run or a backlog of runs.

    If ``run_ts`` is set, the files are directly under ``path``. Otherwise, ``path`` contains one
    subfolder per run, named by :func:`run_folder_name`. Set ``encoded_names`` if the file names on
    disk are percent-encoded, as they are for restored files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        run_ts: datetime | None = None,
        *,
        encoded_names: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.run_ts = run_ts
        self.encoded_names = encoded_names
        self._files = FileSystem(spark, path)
        if not self._files.exists(path):
            raise FileNotFoundError(f"there is no drop folder at {path}")

    @cached_property
    def folders(self) -> dict[datetime, str]:
        """Folder paths keyed by run timestamp, oldest first."""
        if self.run_ts is not None:
            return {self.run_ts: self.path}
        return {
            run: f"{self.path}/{name}"
            for run, name in get_run_folders(self._files, self.path).items()
        }

    @cached_property
    def files(self) -> list[DroppedFile]:
        """A snapshot of the file listing, cached on first access. Only these files are archived."""
        decode_name = unquote if self.encoded_names else str
        return [
            DroppedFile(
                run, decode_name(entry.name), entry.size, f"{folder}/{entry.name}"
            )
            for run, folder in self.folders.items()
            for entry in self._entries[run]
            if entry.is_file
        ]

    @cached_property
    def _entries(self) -> dict[datetime, list[FileEntry]]:
        return {
            run: self._files.entries(folder) for run, folder in self.folders.items()
        }

    def of_run(self, run_ts: datetime) -> DropFolder:
        """Return the drop folder for a single run of a backlog."""
        return DropFolder(
            self.spark, self.folders[run_ts], run_ts, encoded_names=self.encoded_names
        )

    def listing(self) -> DataFrame:
        """Return ``run_ts``, ``file_name`` and ``size`` for all files, including empty and unrecognized ones."""
        schema = pa.schema(
            {"run_ts": pa.timestamp("us"), "file_name": pa.string(), "size": pa.int64()}
        )
        arrow_table = pa.Table.from_pylist(
            [file._asdict() for file in self.files], schema
        )
        return self.spark.createDataFrame(
            arrow_table, "run_ts timestamp_ntz, file_name string, size bigint"
        )

    def files_of(self, *feeds: str) -> list[DroppedFile]:
        """Return the files that belong to the given feeds."""
        return [
            file
            for file in self.files
            if file.file_name.startswith(tuple(map(FEED_PREFIXES.get, feeds)))
        ]

    def scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: str,
        feeds: Sequence[str],
        *columns: str,
    ) -> DataFrame:
        """Read the feeds' files with ``reader`` and select ``run_ts``, ``file_name`` and ``columns``."""
        # Partition discovery provides run_ts for a backlog, but only if there is a file to read.
        is_partitioned = self.run_ts is None and bool(self.files_of(*feeds))
        run_ts_expr = (
            "run_ts" if is_partitioned else timestamp_sql(self.run_ts or datetime.min)
        )
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        file_name_expr = (
            f"url_decode({file_name_expr})" if self.encoded_names else file_name_expr
        )
        df = (
            reader.schema(
                f"{schema}, run_ts timestamp_ntz" if is_partitioned else schema
            )
            .option(
                "pathGlobFilter",
                "{" + ",".join(FEED_PREFIXES[feed] for feed in feeds) + "}*",
            )
            .load(self._locations(feeds))
            .selectExpr(
                f"{run_ts_expr} AS run_ts", f"{file_name_expr} AS file_name", *columns
            )
        )
        return df if df.isStreaming else df.coalesce(self._most_tasks(feeds))

    def move(
        self,
        files: Sequence[DroppedFile],
        target_root: str,
        rename: Callable[[str], str] = str,
    ) -> None:
        """Move files into per-run subfolders of ``target_root``, which must be on the same file system."""
        target_folders = {
            run: f"{target_root}/{run_folder_name(run)}"
            for run in {file.run_ts for file in files}
        }
        self._files.make_folder(target_root)
        for folder in target_folders.values():
            self._files.make_folder(folder)

        def move_file(file: DroppedFile) -> None:
            target_path = (
                f"{target_folders[file.run_ts]}/{rename(file.path.rpartition('/')[2])}"
            )
            try:
                self._files.move(file.path, target_path)
            except FileExistsError:
                self._files.move(file.path, f"{target_path}.{uuid4().hex[:8]}")

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_file, files))

    def _most_tasks(self, feeds: Sequence[str]) -> int:
        """Return the maximum number of partitions for a scan of the given feeds.

        Spark treats each file as at least 4 MB, so without a limit thousands of small files would
        produce many tiny tasks and output files.
        """
        sizes = [file.size for file in self.files_of(*feeds)]
        num_partitions = ceil(len(sizes) * max(sizes, default=0) / BYTES_PER_TASK)
        return max(num_partitions, self.spark.sparkContext.defaultParallelism)

    def _locations(self, feeds: Sequence[str]) -> str | list[str]:
        """Return the folder path, or explicit file paths if Spark might read a subfolder (e.g. an archive) as data."""
        if self.run_ts is None or all(
            entry.is_file for entry in self._entries[self.run_ts]
        ):
            return self.path
        return [
            _GLOB_CHARACTER.sub(r"\\\g<0>", file.path) for file in self.files_of(*feeds)
        ]
