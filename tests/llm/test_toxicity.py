"""Tests for toxicity classification with positive-unlabelled (PU) learning. All insults are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tellerhouse.llm import queries, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, make_df

INSULTS = ["grobnak", "zuffle", "wexpit"]


def make_confirmed_df(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where 20% of texts are toxic and only 25% of those are labelled."""
    texts = [
        f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 3] if doc_id < 120 else ''} {generate_text(-doc_id, 9)}"
        for doc_id in range(600)
    ]
    docs_df = with_clashing_columns(documents(spark, [*texts, None, ""]))
    return toxicity.fit_toxicity_model(
        docs_df,
        make_confirmed_df(spark, [*range(30), 0, 0, None, 600, 9999]),
        prior=0.2,
    )


def test_unlabelled_positives_are_not_treated_as_negatives(spark, model):
    toxic_texts = [f"{generate_text('new', 40)} {insult}" for insult in INSULTS] + [
        "you,GROBNAK!!",
        "“Zuffle”",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *(generate_text(f"new{i}", 40) for i in range(50))]
    scores = [
        row.score
        for row in collect_sorted(
            toxicity.score_toxicity(documents(spark, toxic_texts + clean_texts), model)
        )
    ]
    assert min(scores[: len(toxic_texts)]) > 0.7
    assert 0 <= min(scores) <= max(scores[len(toxic_texts) :]) < 0.1


def test_classifies_long_texts_correctly(spark, model):
    long_text = generate_text("long", 50_000)
    clean_row, toxic_row = collect_sorted(
        toxicity.score_toxicity(
            documents(spark, [long_text, f"{long_text} zuffle"]), model
        ).drop("text")
    )
    assert clean_row.score < 0.1 and toxic_row.score > 0.7


def test_stem_scores_as_toxic_only_when_repeated_within_a_passage():
    def make_text(doc_id, n_occurrences):
        return " ".join(
            f"{generate_text(f'{doc_id}-{i}', 15)} grobnak{doc_id}x{i}"
            for i in range(n_occurrences)
        )

    texts = [make_text(doc_id, 3 if doc_id < 120 else 1) for doc_id in range(600)]
    model = toxicity.train(pa.array(texts[:40]), pa.array(texts), prior=0.2)
    widely_spaced_text = f" {generate_text('gap', toxicity.PASSAGE_WORDS)} ".join(
        ["grobnaks"] * 3
    )
    repeated_score, *other_scores = model.score(
        pa.array([make_text(600, 3), widely_spaced_text, *["grobnaks"] * 3])
    )["score"]
    assert repeated_score > 0.7 and max(other_scores) < 0.1


def test_score_depends_only_on_text(spark, model):
    docs_df = make_df(
        spark,
        "doc_id bigint, text string",
        [(1, "a zuffle"), (1, "a zuffle"), (None, "a zuffle")],
    )
    scored_df = toxicity.score_toxicity(with_clashing_columns(docs_df), model)
    assert list(to_multiset(scored_df.select("score", "label")).values()) == [3]


def test_pu_risk_matches_supervised_risk_and_is_non_negative():
    rng = np.random.default_rng(0)
    toxic_logits = rng.normal(1, 1, 200)
    clean_logits = rng.normal(-1, 1, 800)
    unlabelled_logits = np.concatenate([toxic_logits, clean_logits])
    supervised_risk = (
        toxicity.sigmoid(-toxic_logits).sum() + toxicity.sigmoid(clean_logits).sum()
    ) / 1000
    risk = toxicity.non_negative_risk(toxic_logits, unlabelled_logits, 0.2)
    assert risk.value == pytest.approx(supervised_risk)
    risk_delta = (
        toxicity.non_negative_risk(
            toxic_logits + 1e-6, unlabelled_logits - 1e-6, 0.2
        ).value
        - risk.value
    )
    assert risk_delta / 1e-6 == pytest.approx(
        risk.toxic_slopes.sum() - risk.mixed_slopes.sum(), rel=1e-3
    )

    overfit_risk = toxicity.non_negative_risk(
        toxic_logits + 9, unlabelled_logits - 9, 0.2
    )
    assert overfit_risk.value >= 0
    assert (overfit_risk.toxic_slopes > 0).all() and (
        overfit_risk.mixed_slopes < 0
    ).all()


@pytest.mark.parametrize("texts", [[], [None, "some words"]])
def test_scores_default_to_prior_without_labelled_positives(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.fit_toxicity_model(docs_df, make_confirmed_df(spark, []), prior=0.1),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.1] * len(texts)
    )


def test_query_detects_held_out_toxic_documents_without_label_leakage(
    spark, sample, tmp_path
):
    label_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample, "labels")
    }
    rows = collect_sorted(queries.toxicity_scores(spark, sample))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = to_multiset(
        (label_by_doc_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in label_by_doc_id
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]

    flipped_labels = [
        (row.doc_id, label_by_doc_id[row.doc_id] ^ row.held_out)
        for row in rows
        if row.doc_id in label_by_doc_id
    ]
    make_df(spark, "doc_id bigint, toxic int", flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(queries.toxicity_scores(spark, str(tmp_path))) == rows
