"""Corpus processing jobs with production settings. Each job reads full tables from a folder.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.llm import (
    bpe,
    embeddings,
    jaccard,
    language,
    packing,
    personal_data,
    quality,
    toxicity,
    urls,
    warc,
)
from tellerhouse.llm.identifiers import BASE_KINDS
from tellerhouse.llm.tokens import tokenizer_path
from tellerhouse.llm.training import assign_fold
from tellerhouse.storage.scratch import create_scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXIC_SCORE = 0.7

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    annotated = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base_spans = F.filter("spans", lambda span: span.is_base)
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard.jaccard_join(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, folder, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, using ``URL_RULES`` and falling back to the words in the URL."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER)
    )
    digests = [
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return tokenized.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two of three folds; the third is ``held_out``.

    Documents labelled toxic are the positive examples. The other labels are only used to estimate the class prior.
    """
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    labels = (
        read_table(spark, folder, "labels").filter(~held_out).filter("toxic IN (0, 1)")
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity_model(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts, filter flags and content share."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(
        docs, quality.fit_line_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "content_share"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds; the fifth is ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, then read them back and summarize them."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    return warc.summarize_archived_pages(warc.read_archives(spark, archive_dir))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return connected components of vectors with cosine similarity of at least 0.95, and a representative of each."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )
