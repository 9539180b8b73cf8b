"""Parquet tables that are updated atomically, one load at a time.

Every write goes to a new folder, ``<root>/<table>/load=<id>``. A load commits by publishing a small
manifest that lists each table's current folders, and readers use the latest manifest. A load that
fails partway is therefore never visible and can safely be retried. Nothing is overwritten or
deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerhouse.storage.files import FileSystem
from tellerhouse.storage.scratch import create_scratch_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table that is read as the union of its load folders."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def stored_schema(self) -> str:
        return self.schema

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the storage schema."""
        return df.selectExpr(*self.columns)

    def visible(self, stored_df: DataFrame, load_ids: Sequence[str]) -> DataFrame:
        """Return the stored rows from ``load_ids`` that are visible to readers."""
        return stored_df


@dataclass(frozen=True)
class SparseTable(Table):
    """A table that receives a few rows from each of many tasks. Writes are rebalanced to avoid small files."""

    def to_stored(self, df: DataFrame) -> DataFrame:
        return super().to_stored(df).hint("rebalance")


@dataclass(frozen=True)
class HistoryTable(Table):
    """An SCD Type 2 table. Each load rewrites the open versions; closed versions are written once."""

    partition_by: tuple[str, ...] = ("is_open",)

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, is_open boolean"

    def to_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns, "closed_run_ts IS NULL AS is_open")

    def visible(self, stored_df: DataFrame, load_ids: Sequence[str]) -> DataFrame:
        return stored_df.filter(f"NOT is_open OR load = '{load_ids[-1]}'")


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table maintained by upserts. Each load writes only the keys it changes or deletes."""

    key: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, present boolean"

    def to_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *self.columns, "present" if "present" in df.columns else "true AS present"
        )

    def visible(self, stored_df: DataFrame, load_ids: Sequence[str]) -> DataFrame:
        value_columns = ", ".join(
            column for column in self.columns if column not in self.key
        )
        latest_df = stored_df.groupBy(*self.key).agg(
            F.expr(f"max(struct(load, present, {value_columns})) AS newest")
        )
        return latest_df.filter("newest.present").selectExpr(*self.key, "newest.*")


@dataclass
class Manifest:
    """The warehouse metadata published when a load commits.

    ``folders`` and ``runs`` map each table to its load folders and its ingested runs.
    ``sizes`` holds, per table and run, the delivered row count when the run was last ingested.
    ``consumed`` holds, per source table, the number of folders each derived table has processed.
    ``batches`` holds each stream's last micro-batch ID, and ``policies`` the settings all loads must share.
    """

    sequence: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    runs: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, dict[str, int]] = field(default_factory=dict)
    consumed: dict[str, dict[str, int]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    policies: dict[str, bool] = field(default_factory=dict)


@dataclass(frozen=True)
class TableFolders:
    """A subset of one table's load folders."""

    warehouse: Warehouse
    table: Table
    loads: Sequence[str]

    def __len__(self) -> int:
        return len(self.loads)

    def __getitem__(self, index: slice) -> TableFolders:
        return TableFolders(self.warehouse, self.table, self.loads[index])

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read these folders as a single DataFrame.

        ``prefilter`` is applied to the stored rows before upserts are resolved. If it keeps a row
        of a keyed table, it must also keep all later versions of that key.
        """
        spark = self.warehouse.spark
        schema = f"{self.table.stored_schema}, load string"
        if self.loads:
            stored_df = (
                spark.read.schema(schema)
                .option("basePath", self._root)
                .parquet(*self._paths)
            )
            df = self.table.visible(prefilter(stored_df), self.loads)
        else:
            df = spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        return df.selectExpr(*self.table.columns)

    def partitions(self) -> DataFrame:
        """Return the table's single partition column, one row per partition per folder, without opening data files.

        Spark only creates partitions for values present in the data, so these match the values from :meth:`read`.
        """
        spark, (column,) = self.warehouse.spark, self.table.partition_by
        fs = FileSystem(spark, self._root)
        prefix = f"{column}="
        names = [entry.name for path in self._paths for entry in fs.entries(path)]
        values = [
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]
        data_type = StructType.fromDDL(self.table.stored_schema)[column].dataType
        values_df = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(values)).alias(column)
        )
        return values_df.select(
            F.nullif(column, F.lit(_NULL_PARTITION)).cast(data_type).alias(column)
        )

    @property
    def _root(self) -> str:
        return f"{self.warehouse.root}/{self.table.name}"

    @property
    def _paths(self) -> list[str]:
        return [f"{self._root}/load={load_id}" for load_id in self.loads]


class Snapshot:
    """A view of all tables as of one committed load."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        self.warehouse = warehouse
        self.manifest = manifest

    def folders(self, table: Table) -> TableFolders:
        """Return the table's folders, oldest first. The result is empty if the table has never been written."""
        return TableFolders(
            self.warehouse, table, tuple(self.manifest.folders.get(table.name, ()))
        )

    def read(self, table: Table) -> DataFrame:
        return self.folders(table).read()

    def runs(self, table: Table) -> list[datetime]:
        """Return the runs ingested into the table, oldest first."""
        return sorted(
            map(datetime.fromisoformat, self.manifest.runs.get(table.name, []))
        )


class Load(Snapshot):
    """An uncommitted load. It reads its own writes; other readers see them only after :meth:`commit`."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        super().__init__(warehouse, manifest)
        self.manifest.sequence += 1
        self.has_writes = False

    def append(self, table: Table, df: DataFrame) -> TableFolders:
        """Append ``df`` to the table and return the new folder."""
        load_id = self._write(table, df)
        self.manifest.folders.setdefault(table.name, []).append(load_id)
        return TableFolders(self.warehouse, table, [load_id])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.manifest.folders[table.name] = [self._write(table, df)]

    def upsert(
        self, table: KeyedTable, df: DataFrame, removing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the keys in ``removing`` that are not also in ``df``."""
        changes = df.selectExpr(*table.columns, "true AS present")
        if removing is not None:
            changes = changes.union(
                removing.selectExpr(*table.columns, "false AS present")
            )
        self.append(table, changes)

    def consume(self, table: Table, into: Table) -> tuple[TableFolders, TableFolders]:
        """Return an append-only table's (processed, unprocessed) folders for ``into`` and advance its offset.

        Each derived table therefore sees every row exactly once, regardless of which job appended it.
        """
        folders = self.folders(table)
        offsets = self.manifest.consumed.setdefault(table.name, {})
        offset, offsets[into.name] = offsets.get(into.name, 0), len(folders)
        return folders[:offset], folders[offset:]

    def note_runs(self, table: Table, runs: Iterable[datetime]) -> None:
        self.manifest.runs[table.name] = [
            run.isoformat() for run in sorted({*self.runs(table), *runs})
        ]

    def commit(self) -> None:
        """Publish all writes atomically. Fails if another load has committed since this one began."""
        self.warehouse.publish(self.manifest)

    def _write(self, table: Table, df: DataFrame) -> str:
        load_id = f"{self.manifest.sequence:08d}-{uuid4().hex[:12]}"
        folder = f"{self.warehouse.root}/{table.name}/load={load_id}"
        table.to_stored(df).write.partitionBy(*table.partition_by).parquet(folder)
        self.has_writes = True
        return load_id


class Warehouse:
    """The tables stored under ``root``. The folder does not need to exist before the first load."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._manifests = f"{self.root}/_manifests"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def exists(self) -> bool:
        return self._files.exists(self._manifests)

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables, isolated from later loads."""
        return Snapshot(self, self._newest_manifest())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Load:
        return Load(self, self._newest_manifest())

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table in a separate load and return the stored result."""
        load = self.begin()
        load.replace(table, df)
        load.commit()
        return load.read(table)

    def compact(self, tables: Iterable[Table]) -> None:
        """Compact each table into one folder without changing its contents. Skips incrementally consumed tables."""
        load = self.begin()
        for table in tables:
            if (
                len(load.folders(table)) > 1
                and table.name not in load.manifest.consumed
            ):
                load.replace(table, load.read(table))
        if load.has_writes:
            load.commit()

    def unused_folders(self) -> list[str]:
        """List folders of replaced tables and aborted loads, safe to delete once no older snapshot is being read."""
        manifest = self._newest_manifest()
        unused = []
        for table, active_ids in sorted(manifest.folders.items()):
            stored_ids = [
                entry.name.removeprefix("load=")
                for entry in self._files.entries(f"{self.root}/{table}")
            ]
            past_ids = [
                load_id
                for load_id in stored_ids
                if load_id < f"{manifest.sequence + 1:08d}"
            ]
            unused += [
                f"{self.root}/{table}/load={load_id}"
                for load_id in sorted(set(past_ids) - set(active_ids))
            ]
        return unused

    def publish(self, manifest: Manifest) -> None:
        text = json.dumps(asdict(manifest), indent=1, sort_keys=True)
        self._files.publish_text(
            f"{self._manifests}/{manifest.sequence:08d}.json", text
        )

    def _newest_manifest(self) -> Manifest:
        entries = self._files.entries(self._manifests) if self.exists() else []
        names = [entry.name for entry in entries if entry.name.endswith(".json")]
        return (
            Manifest(
                **json.loads(self._files.read_text(f"{self._manifests}/{max(names)}"))
            )
            if names
            else Manifest()
        )
