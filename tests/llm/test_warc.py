"""Tests for the WARC write/read round trip and its bounded memory use. The corrupt archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from itertools import repeat

import duckdb
import pytest
from pyspark.errors import PythonException

from tellerhouse.llm import queries
from tellerhouse.llm.definitions import ARCHIVED_PAGES_SQL
from tellerhouse.llm.warc import (
    summarize_archived_pages,
    read_archives,
    write_archives,
    write_chunks,
)
from tellerhouse.llm.warc_format import (
    CorruptArchiveError,
    format_digest,
    read_chunks,
    write_record,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support.frames import to_multiset, make_df

SCHEMA = "page_id bigint, url string, html string"


def sha1(payload):
    return hashlib.sha1(payload).hexdigest()


def record(payload, digest_payload=None):
    digest = format_digest(sha1(digest_payload or payload))
    headers = f"warc-type: resource\r\nWARC-Record-ID:\r\n <urn:a>\r\nWARC-Payload-Digest: {digest}"
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_chunks_reassemble_payloads_and_include_running_digests(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 100,
        "x" * 101,
        generate_text(1, 20_000),
        record(b"inner").decode(),
        "\r\n\r\n",
    ]
    urls = [
        None,
        "",
        "http://a.example/é x\r\nWARC-Type: forged",
        *repeat("http://a.example/", len(texts) - 3),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, SCHEMA, zip(range(len(texts)), urls, texts)).repartition(3)
    )
    archive_dir = str(tmp_path / "odd name%20")
    assert write_archives(pages_df, archive_dir, chunk_bytes=33) == len(texts)

    reassembled = defaultdict(bytes)
    chunks = (
        read_archives(spark, archive_dir, chunk_bytes=100)
        .orderBy("page_id", "chunk_no")
        .collect()
    )
    for chunk in chunks:
        assert len(reassembled[chunk.page_id]) == 100 * chunk.chunk_no
        reassembled[chunk.page_id] += chunk.data
        assert chunk.running_bytes == len(reassembled[chunk.page_id])
        assert chunk.running_sha1 == sha1(reassembled[chunk.page_id])
        assert chunk.is_last == (
            reassembled[chunk.page_id] == (texts[chunk.page_id] or "").encode()
        )
    assert [payload.decode() for payload in reassembled.values()] == [
        text or "" for text in texts
    ]
    assert len({chunk.record_id for chunk in chunks}) == len(texts)
    target_uris = [chunk.fields.get("warc-target-uri") for chunk in chunks[:3]]
    assert target_uris == [None, "", "http://a.example/é%20x%0D%0AWARC-Type:%20forged"]


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large, small = "é" * 500, "a" * 999
    rows = [(page_id, None, large) for page_id in (3, 9, 9, 5, 5, None)] + [
        (1, None, small),
        (2, None, small),
    ]
    write_archives(make_df(spark, SCHEMA, rows).repartition(4), str(tmp_path))
    large_summary = (1000, sha1(large.encode()))
    small_summary = (999, sha1(small.encode()))
    expected = [(page_id, *large_summary, "revisit", 9) for page_id in (3, 5, 5)]
    expected += [
        (page_id, *large_summary, "response", None) for page_id in (9, 9, None)
    ]
    expected += [(page_id, *small_summary, "response", None) for page_id in (1, 2)]
    assert to_multiset(
        summarize_archived_pages(read_archives(spark, str(tmp_path)))
    ) == to_multiset(expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(large.encode()) == 3


def test_write_chunks_copies_selected_records_and_rejects_missing_chunks(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        SCHEMA,
        [
            (page_id, "http://a.example/", generate_text(page_id, 300))
            for page_id in range(6)
        ],
    )
    write_archives(pages_df, f"{tmp_path}/all")
    selected_df = read_archives(spark, f"{tmp_path}/all", chunk_bytes=100).filter(
        "page_id % 2 = 0"
    )
    assert write_chunks(selected_df.orderBy("running_sha1"), f"{tmp_path}/even") == 3
    assert to_multiset(
        summarize_archived_pages(read_archives(spark, f"{tmp_path}/even"))
    ) == to_multiset(summarize_archived_pages(selected_df))
    with pytest.raises(PythonException, match="do not add up"):
        write_chunks(selected_df.filter("chunk_no != 1"), f"{tmp_path}/broken")


def test_large_record_round_trips_in_bounded_memory(tmp_path):
    block = b"0123456789abcdef" * 4096
    num_blocks = 1024
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        write_record(
            stream,
            {"WARC-Record-ID": "<urn:a>"},
            repeat(block, num_blocks),
            len(block) * num_blocks,
        )
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        (last_chunk,) = (
            chunk for chunk in read_chunks(stream, 1 << 16) if chunk.is_last
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (last_chunk.running_bytes, last_chunk.running_sha1) == (
        64 << 20,
        sha1(block * num_blocks),
    )
    assert peak_bytes < 4 << 20


def test_reads_third_party_archives_and_ignores_temp_files_from_failed_tasks(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(record(b"one") + record(b"two"))
    (tmp_path / ".abandoned.draft").write_bytes(gzip.compress(record(b"lost")))
    chunks_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "record_type", "data"
    )
    assert to_multiset(chunks_df) == to_multiset(
        [("<urn:a>", "resource", b"one"), ("<urn:a>", "resource", b"two")]
    )


@pytest.mark.parametrize(
    "content",
    [b"junk\r\n", record(b"whole")[:-6], record(b"one", b"other"), b"WARC/1.1\r\n"],
)
def test_read_chunks_raises_on_corrupt_archive(content):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(content), 4))


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record(generate_text(1, 500).encode()))[:-40]
    )
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives_and_reusing_output_dir_raises(spark, tmp_path):
    assert write_archives(make_df(spark, SCHEMA, []), str(tmp_path)) == 0
    assert summarize_archived_pages(read_archives(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, SCHEMA, []), str(tmp_path))


def test_archive_round_trip_matches_sql_definition(spark, sample, tmp_path):
    pages_df = queries.read_table(spark, sample, "pages")
    pages_df.union(pages_df.selectExpr("-1 - page_id", "url", "html")).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    assert to_multiset(queries.archive_round_trip(spark, str(tmp_path))) == to_multiset(
        connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    )
