"""Tests that sampling is bounded and deterministic, and that UDFs are evaluated once per row."""

from collections import Counter

from pyspark.sql import functions as F

from tellerhouse.llm.batches import derive, sanitize_text
from tellerhouse.llm.training import sample_texts
from tests.support.frames import executed_plan, make_df


def test_sampling_is_bounded_stratified_and_independent_of_partitioning(spark):
    rows = [(doc_id, "common", f"{doc_id:0100d}") for doc_id in range(3000)] + [
        (-1, "rare", "x"),
        (-2, "rare", "x" * 9000),
    ]
    examples_df = make_df(
        spark, "id bigint, label string, text string", [*rows, (-3, None, "x")]
    )
    assert Counter(sample_texts(examples_df, 100, 1 << 20)["label"].to_pylist()) == {
        "common": 50,
        "rare": 2,
    }
    byte_limited_sample = sample_texts(examples_df, 1000, 8000)
    assert Counter(byte_limited_sample["label"].to_pylist()) == {
        "common": 40,
        "rare": 1,
    }
    assert sample_texts(examples_df.repartition(7), 1000, 8000) == byte_limited_sample


def test_filter_on_derived_column_evaluates_udf_once(spark):
    # The first text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT explode(array(string(X'61FF'), 'b')) AS text")
    filtered_df = derive(
        docs_df, sanitize_text("text"), "copy string", lambda texts: {"copy": texts}
    ).filter(F.length("copy") > 1)
    assert [row.copy for row in filtered_df.select("copy").collect()] == ["a\ufffd"]
    assert executed_plan(filtered_df.select("copy")).count("ArrowEvalPython") == 1
