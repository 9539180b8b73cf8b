"""Tests for language identification: CNN gradients, full-text scoring and held-out accuracy."""

import numpy as np
import pytest

from tellerhouse.llm import language, queries
from tests.llm.support import (
    collect_sorted,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, make_df

# Three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ten sur".split(),
    "bb": "zür sch ei ung ver".split(),
    "cc": "да ни по ст ов".split(),
}
SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_text(lang, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 3
    rows = [
        (doc_id, generate_language_text(lang, 40, doc_id + 1), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (900, None, "dd"),
        (901, "123", "dd"),
        (902, generate_language_text("aa", 40), None),
        (None, "text", "ee"),
    ]
    return language.fit_language_model(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), max_docs=80, steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = language.ByteCnn.untrained(["a", "b", "c"], 2, rng)
    network = language.ByteCnn(
        untrained.languages, *[param.astype(float) for param in untrained.parameters]
    )
    windows = rng.integers(
        257, size=(4, language.WINDOW_BYTES + max(language.FILTER_WIDTHS) - 1)
    )
    targets = np.array([0, 1, 2, 1])
    for param, gradient in zip(
        network.parameters, network.gradients(windows, targets), strict=True
    ):
        direction = rng.normal(size=param.shape) * (
            network.filters != 0 if param is network.filters else 1
        )
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            param += step * direction
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(4), targets]).mean()
            )
        assert (gradient * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        )


def test_training_learns_rare_languages_and_skips_invalid_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    docs_df = with_clashing_columns(
        documents(
            spark, [generate_language_text(lang, 15).upper() for lang in SYLLABLES]
        )
    )
    rows = collect_sorted(language.identify_language(docs_df, model))
    assert [row.lang_pred for row in rows] == model.languages
    assert all(0.9 < row.score <= 1 for row in rows)


def test_scores_long_text_without_truncation(spark, model):
    prefix = generate_language_text("aa", 10_000)
    body = generate_language_text("bb", 30_000)
    (row,) = language.identify_language(
        documents(spark, [f"{prefix} {body}"]), model
    ).collect()
    assert row.lang_pred == "bb"
    assert row.score == pytest.approx(
        len(body.encode()) / len(row.text.encode()), abs=0.02
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.identify_language(
        documents(spark, [None, "", " \n", "12 ½ ٣ -- 😀", "\u0301"]), model
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == {("und", 0.0): 5}
    assert (
        language.identify_language(documents(spark, ["中", "1 x"]), model)
        .filter("lang_pred = 'und'")
        .isEmpty()
    )


def test_filter_preserves_duplicate_rows_and_input_columns(spark, model):
    mixed_text = " ".join(
        generate_language_text(lang, 300).encode()[:1280].decode(errors="ignore")
        for lang in SYLLABLES
    )
    rows = [
        (1, generate_language_text("aa", 30)),
        (1, generate_language_text("aa", 30)),
        (None, generate_language_text("bb", 30)),
        (2, "42"),
        (3, mixed_text),
    ]
    docs_df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    assert to_multiset(language.filter_by_language(docs_df, model)) == to_multiset(
        docs_df.collect()[:3]
    )
    assert to_multiset(
        language.filter_by_language(docs_df, model, ["bb"])
    ) == to_multiset(docs_df.collect()[2:3])


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = make_df(spark, SCHEMA, [])
    empty_model = language.fit_language_model(empty_df)
    assert language.identify_language(empty_df, empty_model).collect() == []
    assert (
        language.identify_language(documents(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.filter_by_language(documents(spark, ["words"]), empty_model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, sample):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    rows = queries.language_predictions(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_doc_id)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
