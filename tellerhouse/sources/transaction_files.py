"""Parse semicolon-delimited transaction files, reading fields by position as strings.

Spark's CSV reader pads short lines, skips whitespace-only lines and treats the first non-blank line
as the header. Each of these would hide malformed input, so the files are read as plain text and
split with built-in expressions. Large files are still read in parallel blocks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import find_unmatched_rows
from tellerhouse.operators.quarantine import build_quarantine_records
from tellerhouse.schemas import TRANSACTION_FIELDS
from tellerhouse.sources.drop_folder import (
    BINARY_FILE_SCHEMA,
    UNLIMITED_FILE_AGE,
    DropFolder,
)
from tellerhouse.storage.scratch import materialize

MAX_HEADERS_IN_FILTER = 2000

# Matches a field and its trailing semicolon. The field is either quoted (inner quotes doubled) or unquoted.
_FIELD = '("(?:[^"]++|"")*+"|[^;]*+);'
# File extensions from which Hadoop and Spark infer a compression codec.
_COMPRESSED_NAME = (
    "(?i)[.](br|bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)$"
)


def read_transaction_files(drop_folder: DropFolder) -> DataFrame:
    """Return one materialized row per data line of the transaction files; see :func:`parse_lines`."""
    return parse_lines(scan_lines(drop_folder))


def scan_lines(folder: DropFolder, *, streaming: bool = False) -> DataFrame:
    """Read all lines of the transaction files, including headers, as a batch or streaming DataFrame.

    The files are plain text regardless of extension. Spark's text source would try to decompress
    those with a compression extension, so they are read as binary files, each by a single task.
    """

    def scan_files(fmt: str, schema: str, *columns: str) -> DataFrame:
        reader = (
            folder.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
            if streaming
            else folder.spark.read
        )
        return folder.scan(
            reader.format(fmt).option("lineSep", "\n"),
            schema,
            ["transactions"],
            *columns,
        )

    is_misnamed = f"regexp_like(_metadata.file_name, '{_COMPRESSED_NAME}') AS misnamed"
    lines = scan_files(
        "text",
        "value string",
        is_misnamed,
        "_metadata.file_block_start AS block",
        "value",
    )
    if any(
        re.search(_COMPRESSED_NAME, file.path)
        for file in folder.files_of("transactions")
    ):
        binary_df = scan_files(
            "binaryFile", BINARY_FILE_SCHEMA, is_misnamed, "0L AS block", "content"
        ).filter("misnamed")
        exploded_df = binary_df.selectExpr(
            "* EXCEPT (content)", r"explode(split(string(content), '\n'))"
        )
        lines = lines.filter("NOT misnamed").union(exploded_df)
    return lines.drop("misnamed")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header and empty lines, and split the remaining lines into the seven fields.

    Lines with the wrong field count have ``well_formed`` set to false, null fields and their raw text
    in ``line``. ``lines`` must come directly from :func:`scan_lines` to preserve file order.

    The source provides no line numbers, so rows are materialized with a monotonically increasing ID.
    The header has the lowest ID in a file's first block. Finding it shuffles only one row per file.
    """
    split_expr = f"IF(contains(line, '\"'), regexp_extract_all(line || ';', '{_FIELD}'), split(line, ';'))"
    parsed_df = (
        lines.selectExpr("*", "monotonically_increasing_id() AS position")
        .selectExpr(
            "*",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .selectExpr("*", f"explode(array({split_expr})) AS fields")
        .selectExpr("*", f"size(fields) = {len(TRANSACTION_FIELDS)} AS well_formed")
        .selectExpr(
            "position",
            "block",
            "run_ts",
            "file_name",
            *[
                f"IF(well_formed, {_field_text_sql(i)}, NULL) AS {name}"
                for i, name in enumerate(TRANSACTION_FIELDS)
            ],
            "well_formed",
            "IF(well_formed, NULL, line) AS line",
        )
    )
    staged_df = materialize(parsed_df, "lines")
    headers_df = (
        staged_df.filter("block = 0")
        .groupBy("run_ts", "file_name")
        .agg(F.expr("min(position) AS position"))
    )
    non_empty_df = staged_df.filter("well_formed OR line != ''")
    return _drop_headers(non_empty_df, headers_df.select("position")).drop(
        "position", "block"
    )


def to_transaction_feed(lines: DataFrame) -> DataFrame:
    """Project the well-formed lines to the landed transaction feed schema."""
    return lines.filter("well_formed").selectExpr(*TRANSACTION_FIELDS, "run_ts")


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return quarantine records for the malformed lines, including their raw text."""
    malformed_df = lines.filter("NOT well_formed").selectExpr(
        "run_ts", "file_name", "line"
    )
    return build_quarantine_records(
        malformed_df, "drop_files", "file_name", F.lit("malformed_line")
    )


def _drop_headers(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Remove header rows. If there are few, use a filter to avoid a join in every downstream consumer."""
    positions = [
        str(row.position)
        for row in headers_df.limit(MAX_HEADERS_IN_FILTER + 1).collect()
    ]
    if len(positions) > MAX_HEADERS_IN_FILTER:
        return find_unmatched_rows(
            lines, materialize(headers_df, "headers"), "position"
        )
    return (
        lines.filter(f"position NOT IN ({', '.join(positions)})")
        if positions
        else lines
    )


def _field_text_sql(index: int) -> str:
    field_expr = f"fields[{index}]"
    unquoted_expr = (
        f"""replace(substring({field_expr}, 2, length({field_expr}) - 2), '""', '"')"""
    )
    return f"""nullif(IF({field_expr} LIKE '"%"', {unquoted_expr}, {field_expr}), '')"""
