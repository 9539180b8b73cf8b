"""Corpus preprocessing pipeline: quality and language filtering, near-deduplication, PII redaction and packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the ``documents`` schema. Each result is materialized, so losing an executor
recomputes at most part of one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.llm import jaccard, language, packing, personal_data, quality
from tellerhouse.llm.queries import PACKING_TOKENIZER, read_table
from tellerhouse.llm.tokens import tokenizer_path
from tellerhouse.storage.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or mostly boilerplate documents, using a line model trained on ``labels``."""
    return quality.filter_by_quality(
        docs, quality.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no dominant language among the corpus languages."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders and recompute ``n_chars``."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized chunks and assign each a position in a 2,048-token sequence."""
    chunks = packing.split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    return packing.place_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
