"""Load a bank's warehouse and screen its card transactions."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.catalog import all_queries
from tellerhouse.functions.times import timestamp_ntz_lit
from tellerhouse.operators.marks import read_watermarks
from tellerhouse.plans import export
from tellerhouse.plans.daily import backfill, daily_run
from tellerhouse.plans.loader import OutOfOrderExtract
from tellerhouse.schemas import (
    BANK_DIMENSIONS,
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FILE_LOG,
    FRAUD_REPORT,
    LOAD_MARKS,
    SOURCE_SCHEMAS,
    Dimension,
)
from tellerhouse.session import build_session, run_concurrently
from tellerhouse.sources.database import Database, read_source_changes
from tellerhouse.sources.landed import DAILY_INPUTS, read_inputs
from tellerhouse.storage.warehouse import Warehouse
from tellerhouse.streaming.activity import CARD_SESSIONS, TERMINAL_HOURS
from tellerhouse.streaming.alerts import GUESSING_ALERTS

# Tables that need compaction: they are read in full, and every load adds a small directory.
COMPACTED_TABLES = (
    *(dimension.table for dimension in DIMENSIONS),
    FACT_BLACKLIST,
    FILE_LOG,
    TERMINAL_HOURS,
    CARD_SESSIONS,
    GUESSING_ALERTS,
)
# Export type -> (source table, run timestamp column, target table creation function, append function).
_EXPORTS = {
    "fact": (
        FACT_TRANSACTIONS,
        "run_ts",
        export.create_fact_table,
        export.export_transactions,
    ),
    "report": (
        FRAUD_REPORT,
        "report_dt",
        export.create_report_table,
        export.export_report,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tellerhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (FileNotFoundError, OutOfOrderExtract) as error:
        raise SystemExit(str(error)) from error


def _run_daily_load(options: Namespace) -> None:
    """Load one day's files and source tables, and append its fraud report."""
    spark = build_session()
    run_ts = options.run_ts or datetime.now().replace(microsecond=0)
    warehouse = Warehouse(spark, options.warehouse)
    sources = _read_source_extracts(spark, options, warehouse)
    daily_run(
        options.drop_folder,
        sources,
        warehouse,
        run_ts,
        options.archive,
        keep_null_expiry=options.never_expires,
    )


def _run_backfill(options: Namespace) -> None:
    """Backfill all days from a landing directory."""
    spark = build_session()
    inputs = read_inputs(spark, options.landed, DAILY_INPUTS)
    backfill(
        inputs,
        Warehouse(spark, options.warehouse),
        keep_null_expiry=options.never_expires,
    )


def _run_query(options: Namespace) -> None:
    """Run a query, and write its result as Parquet or show the first rows."""
    query = all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    for name in ("now", "warehouse"):
        if getattr(options, name) and name not in query_params:
            raise SystemExit(f"{options.name} takes no --{name}")
    spark = build_session()
    query_kwargs = (
        {"now": options.now or datetime.now().replace(microsecond=0)}
        if "now" in query_params
        else {}
    )
    if options.warehouse:
        query_kwargs["warehouse"] = Warehouse(spark, options.warehouse)
    result = query(spark, options.data, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries(_options: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _export_table(options: Namespace) -> None:
    """Append the transaction fact table or fraud report to a database table, optionally for a single run."""
    spark = build_session()
    database = _database_from_options(options)
    table, run_col, create_table, append_rows = _EXPORTS[
        "report" if options.report else "fact"
    ]
    df = _open_existing_warehouse(spark, options.warehouse).read(table)
    if options.create:
        create_table(spark, database, options.table)
    append_rows(
        (
            df.filter(df[run_col] == timestamp_ntz_lit(options.run_ts))
            if options.run_ts
            else df
        ),
        database,
        options.table,
    )


def _compact_tables(options: Namespace) -> None:
    """Compact small data directories and print the directories the warehouse no longer uses."""
    warehouse = _open_existing_warehouse(build_session(), options.warehouse)
    warehouse.compact(COMPACTED_TABLES)
    print(*warehouse.unused_folders(), sep="\n")


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse at {root}")
    return warehouse


def _read_source_extracts(
    spark: SparkSession, options: Namespace, warehouse: Warehouse
) -> dict[str, DataFrame]:
    if options.sources:
        return {
            name: spark.read.schema(schema).parquet(f"{options.sources}/{name}.parquet")
            for name, schema in SOURCE_SCHEMAS.items()
        }
    database = _database_from_options(options)
    watermarks = read_watermarks(warehouse.read(LOAD_MARKS))

    def read_changes(dimension: Dimension) -> tuple[str, DataFrame]:
        table = f"{options.jdbc_schema}.{dimension.name}"
        return dimension.source, read_source_changes(
            spark, database, dimension, table, watermarks[dimension.mark]
        )

    return dict(
        run_concurrently(
            spark, *[partial(read_changes, dimension) for dimension in BANK_DIMENSIONS]
        )
    )


def _database_from_options(options: Namespace) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(options.jdbc_url, properties, options.connections)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tellerhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    warehouse_parser, load_parser, jdbc_parser = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    daily_parser = add_command(
        "daily-run", _run_daily_load, warehouse_parser, load_parser, jdbc_parser
    )
    daily_parser.add_argument(
        "--drop-folder", required=True, help="the folder with the day's files"
    )
    daily_parser.add_argument(
        "--run-ts", type=_parse_naive_timestamp, help="the run's time (default: now)"
    )
    daily_parser.add_argument(
        "--archive",
        help="where consumed files go (default: 'archive' in the warehouse)",
    )
    daily_parser.add_argument(
        "--jdbc-schema",
        default="bank",
        help="the schema of the source tables (default: bank)",
    )
    source_group = daily_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--sources",
        help="folder with Parquet extracts bank_clients, bank_accounts and bank_cards",
    )
    source_group.add_argument(
        "--jdbc-url", help="database with the tables clients, accounts and cards"
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, warehouse_parser, load_parser
    )
    backfill_parser.add_argument(
        "--landed", required=True, help="the folder of landed inputs"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of those that 'list' names",
    )
    query_parser.add_argument(
        "--data", required=True, help="a folder of landed inputs, or a warehouse"
    )
    query_parser.add_argument("--output", help="a new folder for the result")
    query_parser.add_argument(
        "--now",
        type=_parse_naive_timestamp,
        help="the time at which a report judges (default: now)",
    )
    query_parser.add_argument(
        "--warehouse", help="where a job keeps its tables (default: scratch space)"
    )

    export_parser = add_command("export", _export_table, warehouse_parser, jdbc_parser)
    export_parser.add_argument("--jdbc-url", required=True)
    export_parser.add_argument("--table", required=True)
    export_parser.add_argument(
        "--report",
        action="store_true",
        help="export the fraud report instead of the fact",
    )
    export_parser.add_argument(
        "--run-ts", type=_parse_naive_timestamp, help="export only this run"
    )
    export_parser.add_argument(
        "--create", action="store_true", help="create the table first"
    )

    add_command("list", _list_queries)
    add_command("compact", _compact_tables, warehouse_parser)
    return parser


def _build_parent_parsers() -> tuple[ArgumentParser, ArgumentParser, ArgumentParser]:
    warehouse_parser, load_parser, jdbc_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    load_parser.add_argument(
        "--never-expires",
        action="store_true",
        help="a missing expiry means 'never', not 'expired'",
    )
    jdbc_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file with user, password and the like",
    )
    jdbc_parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most connections per table",
    )
    return warehouse_parser, load_parser, jdbc_parser


def _parse_naive_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise ArgumentTypeError("give the bank's local time, without a zone")
    return timestamp.replace(microsecond=0)
