"""Integration tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tellerhouse.llm.queries import PACKING_TOKENIZER, read_table
from tellerhouse.llm.tokens import tokenizer_path
from tellerhouse.storage.scratch import materialize
from tests.llm.support import generate_text, with_clashing_columns
from tests.support.frames import make_df

# Synthetic documents, keyed by expected outcome or drop reason.
TEXTS = {
    "stays": generate_text(1, 200),
    "stays in several pieces": generate_text(2, 4000),
    "is redacted": f"{generate_text(3, 50)} Write to someone@example.com today.",
    "is null": None,
    "is too short": "Just three words.",
    "is boilerplate": " | ".join(generate_text(4, 60).split()),
    "has no letter": " ".join(f"{number}." for number in range(100, 160)),
    "is a copy": generate_text(1, 200),
    "is a near copy": f"{generate_text(1, 200)} The end.",
}


def write_tables(spark, data_dir, rows):
    docs_df = make_df(spark, "doc_id bigint, text string", rows)
    enriched_df = docs_df.selectExpr(
        "*", "'aa' AS lang", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    with_clashing_columns(enriched_df).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int, toxic int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    case_names = list(TEXTS)
    data_dir = write_tables(
        spark, tmp_path, [*enumerate(TEXTS.values()), (0, TEXTS["stays"])]
    )
    docs_df = source_df = read_table(spark, data_dir, "documents")
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == source_df.dtypes
        dropped_by_stage.append(
            {
                case_names[row.doc_id]
                for row in docs_df.join(output_df, "doc_id", "left_anti").collect()
            }
        )
        docs_df = output_df
    assert dropped_by_stage == [
        {"is null", "is too short", "is boilerplate"},
        {"has no letter"},
        {"is a copy", "is a near copy"},
        set(),
    ]
    assert docs_df.filter("n_chars = length(text)").count() == 3

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .orderBy("doc_id", "piece")
        .collect()
    )
    token_buffers = [
        b"".join(row.ids for row in pieces if row.doc_id == doc_id)
        for doc_id in range(3)
    ]
    token_ids = [np.frombuffer(buffer, "<u4")[:-1].tolist() for buffer in token_buffers]
    expected = [
        text.replace("someone@example.com", "[EMAIL]")
        for text in list(TEXTS.values())[:3]
    ]
    assert (
        Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)).decode_batch(token_ids)
        == expected
    )


@pytest.mark.parametrize("texts, survivors", [([], set()), (TEXTS.values(), {0, 1, 2})])
def test_pipeline_runs_end_to_end(spark, tmp_path, texts, survivors):
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, enumerate(texts))
    )
    assert {row.doc_id for row in packed_df.collect()} == survivors
