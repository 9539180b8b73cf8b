"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerhouse.schemas import LANDED_SCHEMAS
from tellerhouse.sql_definitions import build_definition_sql

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "binary": pa.binary(),
}

at = datetime.fromisoformat


def make_df(spark, ddl, rows):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def landed(spark, table_name, rows):
    return make_df(spark, LANDED_SCHEMAS[table_name], rows)


def write_landed(output_dir, **tables):
    """Write all landed inputs to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in LANDED_SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, rounding doubles to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def sql(data_dir, statement):
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection.execute(statement)


def run_sql_definition(data_dir, name, **inputs):
    """Run the named SQL definition and return its rows."""
    return sql(data_dir, build_definition_sql(name, **inputs)).fetchall()


def assert_matches_definition(actual_df, data_dir, name, **inputs):
    expected = sql(data_dir, build_definition_sql(name, **inputs))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def rows_per_scan(df):
    """Execute the DataFrame and return the output row count of each Parquet scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return [scan.metrics().apply("numOutputRows").value() for scan in scans]


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
