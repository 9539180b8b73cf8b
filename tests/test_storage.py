"""Tests for atomic warehouse loads and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tellerhouse.session import run_concurrently
from tellerhouse.storage.files import FileSystem
from tellerhouse.storage.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)
from tellerhouse.storage.warehouse import HistoryTable, KeyedTable, Table
from tests.support.frames import at, to_multiset, make_df

LOG_TABLE = Table("log", "n int")
OTHER_TABLE = Table("other", "n int")
BALANCES_TABLE = KeyedTable("balances", "name string, n int", key=("name",))
VERSIONS_TABLE = HistoryTable("versions", "n int, closed_run_ts timestamp_ntz")


def append(warehouse, table, *rows):
    load = warehouse.begin()
    load.append(table, make_df(warehouse.spark, table.schema, rows))
    load.commit()


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(BALANCES_TABLE).dtypes == [("name", "string"), ("n", "int")]
    assert warehouse.read(BALANCES_TABLE).isEmpty()


def test_commits_are_atomic_and_snapshots_are_isolated(spark, warehouse):
    append(warehouse, LOG_TABLE, (1,))
    initial_snapshot = warehouse.snapshot()
    load = warehouse.begin()
    load.append(LOG_TABLE, make_df(spark, "n int", [(2,)]))
    load.replace(OTHER_TABLE, load.read(LOG_TABLE))
    assert (
        to_multiset(warehouse.read(LOG_TABLE)),
        to_multiset(warehouse.read(OTHER_TABLE)),
    ) == (to_multiset([(1,)]), to_multiset([]))
    load.commit()
    assert (
        to_multiset(warehouse.read(LOG_TABLE))
        == to_multiset(warehouse.read(OTHER_TABLE))
        == to_multiset([(1,), (2,)])
    )
    assert to_multiset(initial_snapshot.read(LOG_TABLE)) == to_multiset([(1,)])


def test_conflicting_commit_is_rejected(spark, warehouse):
    stale_load = warehouse.begin()
    stale_load.append(LOG_TABLE, make_df(spark, "n int", [(1,)]))
    append(warehouse, LOG_TABLE, (2,))
    with pytest.raises(FileExistsError):
        stale_load.commit()
    assert to_multiset(warehouse.read(LOG_TABLE)) == to_multiset([(2,)])


def test_history_table_keeps_closed_versions_and_only_latest_open_versions(warehouse):
    closed_run_ts = at("2024-01-01")
    append(warehouse, VERSIONS_TABLE, (1, closed_run_ts), (2, None))
    append(warehouse, VERSIONS_TABLE, (2, closed_run_ts), (3, None))
    expected = to_multiset([(1, closed_run_ts), (2, closed_run_ts), (3, None)])
    assert to_multiset(warehouse.read(VERSIONS_TABLE)) == expected
    warehouse.compact([VERSIONS_TABLE])
    assert to_multiset(warehouse.read(VERSIONS_TABLE)) == expected


def test_upsert_updates_inserts_and_deletes_rows(spark, warehouse):
    append(warehouse, BALANCES_TABLE, ("kept", 1), ("lowered", 9), ("removed", 1))
    load = warehouse.begin()
    outdated_df = make_df(
        spark, BALANCES_TABLE.schema, [("lowered", 9), ("removed", 1)]
    )
    load.upsert(
        BALANCES_TABLE,
        make_df(spark, BALANCES_TABLE.schema, [("lowered", 2), ("new", None)]),
        removing=outdated_df,
    )
    load.commit()
    assert to_multiset(warehouse.read(BALANCES_TABLE)) == to_multiset(
        [("kept", 1), ("lowered", 2), ("new", None)]
    )
    filtered_df = (
        warehouse.snapshot()
        .folders(BALANCES_TABLE)
        .read(lambda df: df.join(outdated_df, "name", "left_semi"))
    )
    assert to_multiset(filtered_df) == to_multiset([("lowered", 2)])


def test_rows_are_consumed_once_unless_load_is_uncommitted(warehouse):
    append(warehouse, LOG_TABLE, (1,))
    committed_load = warehouse.begin()
    committed_load.consume(LOG_TABLE, into=OTHER_TABLE)
    committed_load.commit()
    append(warehouse, LOG_TABLE, (2,))
    warehouse.begin().consume(LOG_TABLE, into=OTHER_TABLE)
    warehouse.compact([LOG_TABLE])
    assert [
        to_multiset(part.read())
        for part in warehouse.begin().consume(LOG_TABLE, into=OTHER_TABLE)
    ] == [to_multiset([(1,)]), to_multiset([(2,)])]
    assert [
        len(part) for part in warehouse.begin().consume(LOG_TABLE, into=BALANCES_TABLE)
    ] == [0, 2]


def test_compaction_leaves_unused_folders_on_disk(spark, warehouse):
    append(warehouse, LOG_TABLE, (1,))
    append(warehouse, LOG_TABLE, (2,))
    assert warehouse.unused_folders() == []
    warehouse.compact([LOG_TABLE, OTHER_TABLE])
    warehouse.begin().append(LOG_TABLE, make_df(spark, "n int", [(3,)]))
    unused_folders = warehouse.unused_folders()
    assert (
        len(unused_folders) == 2
    ), "the folder of a load that may still finish is not unused"
    assert all(Path(folder.removeprefix("file:")).is_dir() for folder in unused_folders)
    assert to_multiset(warehouse.read(LOG_TABLE)) == to_multiset([(1,), (2,)])


def test_materialized_rows_are_read_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert to_multiset(materialized_df) == to_multiset([(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir", "") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        getLocalProperty=lambda _name: None,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_files = materialize(spark.range(1)).inputFiles()
    with scratch_scope(spark):
        scoped_files, _ = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles(), lambda: None
        )
    assert {Path(urlsplit(file).path).exists() for file in scoped_files} == {False}
    assert {Path(urlsplit(file).path).exists() for file in unscoped_files} == {True}


def test_materialize_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    assert materialize_result(spark, build_result, "result").count() == 3
    assert not any(
        Path(urlsplit(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_directory_listing_returns_name_size_and_type_of_every_entry(spark, tmp_path):
    (tmp_path / "sub folder").mkdir()
    for name, content in {"_hidden": "", "ж%20;a=b,\n}": "abc"}.items():
        (tmp_path / name).write_text(content)
    hidden_file, folder, special_chars_file = FileSystem(spark, str(tmp_path)).entries(
        str(tmp_path)
    )
    assert (hidden_file, special_chars_file) == (
        ("_hidden", 0, True),
        ("ж%20;a=b,\n}", 3, True),
    )
    assert (folder.name, folder.is_file) == ("sub folder", False)


def test_run_concurrently_raises_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
