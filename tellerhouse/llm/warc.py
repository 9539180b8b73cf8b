"""Read and write WARC files as a chunk table: one row per record id and chunk number, with a running digest.

The reader and writer both stream rows, so memory use is bounded by the chunk size rather than the largest
record. Tasks open files through ``pyarrow.fs``, which reads its credentials from the environment.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerhouse.llm.batches import slice_bounds
from tellerhouse.llm.warc_format import (
    REVISIT_PROFILE,
    CorruptArchiveError,
    format_digest,
    read_chunks,
    write_record,
)
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.files import FileSystem
from tellerhouse.storage.scratch import materialize

CHUNK_BYTES = 32 << 10
MIN_REVISIT_BYTES = 1000

CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_id string, chunk_no int, is_last boolean, data binary, "
    "running_bytes bigint, running_sha1 string, record_type string, page_id bigint, refers_to_record string, "
    "fields map<string, string>, http_head binary"
)

# A record's WARC fields, HTTP header, and block length (HTTP header plus payload).
_Header = tuple[dict, bytes, int]

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty folder and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as
    a response and the rest as revisits that refer to it. Each task commits one ``.warc.gz`` by renaming it, so task
    retries are idempotent. A ``_SUCCESS`` marker is written on completion.

    A null ``html`` becomes an empty payload, and the field for a null ``url`` or ``page_id`` is omitted. A row with
    a null id is written as a response that no revisit refers to. Duplicate rows are each written with the same
    record id. Other columns are ignored, and empty input produces no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return _write(
        _build_page_chunks(pages, chunk_bytes, min_revisit_bytes),
        folder,
        partial(_build_page_header, date),
    )


def write_chunks(chunks: DataFrame, folder: str) -> int:
    """Write complete records from a chunk table, such as filtered :func:`read_archives` output, to new archives.

    Rows may be in any order. The job fails if a record is missing a chunk.
    """
    record_key = ["archive", "record_no"]
    partitioned = chunks.select(
        *record_key, "chunk_no", "fields", "http_head", "data"
    ).repartition(*record_key)
    return _write(
        partitioned.sortWithinPartitions(*record_key, "chunk_no"),
        folder,
        _header_from_chunk,
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder into a DataFrame with ``CHUNK_SCHEMA``.

    Every record has a chunk 0, even if its payload is empty; only that chunk carries ``http_head`` and the WARC
    ``fields``, with lowercase names. The last chunk's running size and digest cover the full payload, and the
    digest is verified against the record's SHA-1. A corrupt archive fails the job with its path in the error.
    A folder with no archives returns no rows.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_chunk_rows(path, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + _ROW_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.mapInArrow(read_partition, CHUNK_SCHEMA)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. For a
    revisit, the size, SHA-1 and ``refers_to`` page id come from the referenced response, and are null if that
    response is not in ``chunks``.
    """
    last_chunks = chunks.where("is_last AND record_type IN ('response', 'revisit')")
    payload = F.struct("running_bytes", "running_sha1", "page_id").alias("payload")
    records = materialize(
        last_chunks.select(
            "record_id", "record_type", "refers_to_record", "page_id", payload
        ),
        "records",
    )
    responses = records.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "payload"
    ).dropDuplicates(["refers_to_record"])
    revisits = lookup_join(
        records.where("record_type = 'revisit'").drop("payload"),
        targets,
        "refers_to_record",
        "left",
    )
    return responses.unionByName(revisits).selectExpr(
        "page_id",
        "payload.running_bytes AS payload_bytes",
        "payload.running_sha1 AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', payload.page_id, NULL) AS refers_to",
    )


def _build_page_chunks(
    pages: DataFrame, chunk_bytes: int, min_revisit_bytes: int
) -> DataFrame:
    """Split each page into contiguous, ordered chunks. Deduplicate by SHA-256, as SHA-1 collisions can be forged."""
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    hashed = payloads.selectExpr(
        "*", "length(payload) AS size", "sha2(payload, 256) AS content"
    )
    agg_exprs = F.max("page_id").alias("original"), F.count("*").alias("copies")
    originals = (
        hashed.where(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*agg_exprs)
        .where("copies > 1")
    )
    records = lookup_join(
        hashed, originals.drop("copies"), "content", "left"
    ).selectExpr(
        "'' AS archive",
        "monotonically_increasing_id() AS record_no",
        "page_id",
        "make_valid_utf8(url) AS url",
        "size",
        "sha1(payload) AS sha1",
        "IF(page_id < original, original, NULL) AS refers_to",
        "IF(page_id < original, X'', payload) AS body",
    )
    last_chunk_expr = f"greatest(length(body) - 1, 0) DIV {chunk_bytes}"
    data_expr = (
        f"substring(body, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data"
    )
    exploded = records.selectExpr(
        "*", f"explode(sequence(0, {last_chunk_expr})) AS chunk_no"
    )
    return exploded.selectExpr("* EXCEPT (body)", data_expr)


def _write(chunks: DataFrame, folder: str, header_of: Callable[[dict], _Header]) -> int:
    """Stream each partition to one archive. Each record's chunks must be contiguous and in order."""
    fs = FileSystem(chunks.sparkSession, folder)
    fs.make_folder(folder)
    if fs.entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    partition_counts = chunks.mapInArrow(
        partial(_write_archive, fs.qualified(folder), header_of), "records bigint"
    )
    record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
    fs.publish_text(f"{folder}/_SUCCESS", "")
    return record_count


def _write_archive(
    folder: str, header_of: Callable[[dict], _Header], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[bounds] for batch in batches for bounds in slice_bounds(batch["data"])
    )
    rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    fs, base_path = _resolve_filesystem(folder)
    temp_path = f"{base_path}/.{uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for _, chunks in groupby(
            chain([first_row], rows), itemgetter("archive", "record_no")
        ):
            fields, http_head, block_bytes = header_of(first_chunk := next(chunks))
            write_record(
                stream,
                fields,
                chain(
                    [http_head, first_chunk["data"]], map(itemgetter("data"), chunks)
                ),
                block_bytes,
            )
            record_count += 1
    fs.move(
        temp_path, f"{base_path}/records-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _build_page_header(date: str, page: dict) -> _Header:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["refers_to"], page["sha1"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % page["size"]
    return fields, http_head, len(http_head) + (0 if is_revisit else page["size"])


def _header_from_chunk(chunk: dict) -> _Header:
    if chunk["chunk_no"]:
        raise ValueError(
            f"record {chunk['record_no']} of {chunk['archive']} lacks its first chunk"
        )
    fields = dict(chunk["fields"])
    block_bytes = int(fields.pop("content-length"))
    return fields, chunk["http_head"], block_bytes


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page/{page_id}/{sha1}').urn}>"


def _read_chunk_rows(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1 << 20
    ) as stream:
        try:
            for chunk in read_chunks(
                gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream,
                chunk_bytes,
            ):
                fields = chunk.fields
                yield chunk._asdict() | {
                    "archive": path,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                    "refers_to_record": fields.get("warc-refers-to"),
                    "fields": None if chunk.chunk_no else fields,
                    "http_head": None if chunk.chunk_no else chunk.http_head,
                }
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path, which is not percent-encoded, to an Arrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
