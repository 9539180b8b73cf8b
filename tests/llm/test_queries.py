"""Tests that every corpus query returns the expected schema and row count for empty tables and null values."""

import pytest

from tellerhouse.llm import queries
from tests.llm.support import with_clashing_columns
from tests.support.frames import make_df

TABLES = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, kind int",
}
COLUMNS = {
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.jaccard_components: "doc_id n_shingles component_id n_links",
    queries.packed_pieces: "doc_id piece:int start length ids_crc32 sequence_id offset",
    queries.url_verdicts: "page_id host:string path:string rule:string verdict:string block_score:double",
    queries.token_round_trip: "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    queries.toxicity_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean kept:boolean "
        "content_share:double"
    ),
    queries.language_predictions: "doc_id held_out:boolean lang_pred:string score:double",
    queries.archive_round_trip: "page_id payload_bytes payload_digest:string record_type:string refers_to",
    queries.embedding_components: "vec_id n_links component_id kept:boolean",
}


@pytest.fixture(scope="module", params=[0, 3])
def nulls(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    for name, schema in TABLES.items():
        df = make_df(
            spark, schema, [(row_id, None, None) for row_id in range(request.param)]
        )
        with_clashing_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_schema_and_row_count_on_empty_or_null_input(spark, nulls, query):
    data_dir, expected_count = nulls
    result_df = query(spark, data_dir)
    assert [
        f"{name}:{dtype}".removesuffix(":bigint") for name, dtype in result_df.dtypes
    ] == COLUMNS[query].split()
    assert len(result_df.collect()) == expected_count
