"""Run micro-batches as warehouse loads with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerhouse.plans.loader import Loader
from tellerhouse.schemas import FACT_TRANSACTIONS, LANDED_SCHEMAS
from tellerhouse.sources.drop_folder import UNLIMITED_FILE_AGE
from tellerhouse.storage.scratch import scratch_scope
from tellerhouse.storage.warehouse import Load, Table, Warehouse


def read_inbox(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Read the landed input ``name`` as a stream from a folder with one Parquet subfolder per run.

    Move each subfolder in only once it is complete, so that a micro-batch never contains a partial run.
    """
    return (
        spark.readStream.schema(LANDED_SCHEMAS[name])
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(inbox)
    )


def start_loading(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Loader, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch in a separate load.

    ``every`` is the trigger interval, such as ``"5 minutes"``; if omitted, the query processes the available
    data and stops. Progress is checkpointed in the warehouse under ``name``. Spark replays any batch it failed
    to commit to the checkpoint, so the load also records the batch ID and skips batches already loaded.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so track batches per query ID.
        query_key = f"{name}/{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        loader = Loader(warehouse)
        last_batch_ids = loader.tables.manifest.batches
        if batch_id > last_batch_ids.get(query_key, -1):
            last_batch_ids[query_key] = batch_id
            with scratch_scope(warehouse.spark):
                process_batch(loader, batch_df)
                loader.finish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(load_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    ).start()


def start_deriving(
    table: Table,
    feed: DataFrame,
    warehouse: Warehouse,
    update_table: Callable[[Load, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that loads the transaction feed into the fact table and updates ``table`` incrementally.

    ``update_table`` is called with the transactions that ``table`` has not yet processed, if there are any.
    """

    def process_batch(loader: Loader, batch_df: DataFrame) -> None:
        loader.add_transactions(batch_df)
        _, new_folders = loader.tables.consume(FACT_TRANSACTIONS, into=table)
        if not (transactions := new_folders.read()).isEmpty():
            update_table(loader.tables, transactions)

    return start_loading(table.name, feed, warehouse, process_batch, every)
