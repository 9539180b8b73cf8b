"""Tests for quality filtering: counts against a reference, CRF inference against brute force, and held-out accuracy."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tellerhouse.llm import quality, queries
from tellerhouse.llm.crf import ChainCrf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, make_df

# Synthetic site navigation boilerplate.
NAV_MENU_TEXT = "Home | News | Shop | Help\nSIGN UP NOW!!\n<< 1 | 2 | 3 >>"


def defined_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def get_quality_counts(rows):
    return [
        tuple(row[name] for name in (*quality.COUNT_COLUMNS, "base_failed"))
        for row in rows
    ]


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "a\n" * 50_000,
        "a b\r\na b\na b\n \n \n",
        "a a a a a",
        "a a a a a a",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é#", "\n", " "], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        f"a b c d e {generate_text(2, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ] + [generate_text(3, 9), generate_text(3, 10)]
    rows = collect_sorted(
        quality.score_quality(with_clashing_columns(documents(spark, texts))).drop(
            "text"
        )
    )
    assert get_quality_counts(rows) == list(map(defined_counts, texts))
    assert not any(row.kept and row.base_failed for row in rows)
    assert [row.kept for row in rows[-4:]] == [False, True, False, True]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(2, 6, 3))
    label_sequences = np.array(list(product((0, 1), repeat=6)))
    transition_scores = np.array(
        [
            sum(model.transitions[pair] for pair in pairwise(labels))
            for labels in label_sequences
        ]
    )
    scores = features @ model.weights @ label_sequences.T + transition_scores
    decoded = model.viterbi(features.reshape(12, 3), np.array([0, 6, 6, 12]))
    assert decoded.tolist() == label_sequences[scores.argmax(axis=1)].ravel().tolist()
    probabilities = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
    unary_marginals, pairwise_marginals = model.marginals(features)
    assert unary_marginals[..., 1] == pytest.approx(probabilities @ label_sequences)
    assert pairwise_marginals[..., 0, 1] == pytest.approx(
        probabilities @ (label_sequences[:, :-1] < label_sequences[:, 1:])
    )


def test_classifies_ambiguous_lines_by_context_and_documents_by_content_share(spark):
    article = f"{generate_text(1, 30)}\nMore\n{generate_text(2, 30)}"
    nav_links = "\n".join(f"Page{i} | Up | Down" for i in range(30))
    docs_df = documents(
        spark,
        [
            f"{NAV_MENU_TEXT}\nNext\n* Log in *\n{article}",
            f"{generate_text(3, 12)}\n{nav_links}",
            None,
        ],
    )
    assert [
        row.content for row in collect_sorted(quality.extract_content(docs_df))
    ] == [article, generate_text(3, 12), ""]
    quality_flags = [
        (row.base_failed, row.kept)
        for row in collect_sorted(quality.score_quality(docs_df))
    ]
    assert quality_flags == [(False, True), (False, False), (True, False)]


def test_trained_model_filters_boilerplate_missed_by_initial_model(spark):
    def make_price_list(seed):
        return "\n".join(
            f"{generate_text(10 * seed + line, 6)} {1000 + seed}{line} {9000 + seed}."
            for line in range(6)
        )

    articles = [
        "\n".join(generate_text(f"{seed}/{line}", 8) for line in range(6))
        for seed in range(60)
    ]
    docs_df = documents(spark, articles + [make_price_list(seed) for seed in range(60)])
    labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, int(doc_id < 60)) for doc_id in range(0, 120, 2)],
    )
    assert quality.filter_by_quality(docs_df).count() == 120
    filtered_df = quality.filter_by_quality(
        docs_df, quality.fit_line_model(docs_df, labels_df)
    )
    assert [row.doc_id for row in collect_sorted(filtered_df)] == list(range(60))


def test_model_is_accurate_on_held_out_documents(spark, sample):
    docs_df, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    scored_df = quality.score_quality(
        docs_df, quality.fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(held_out_df.select("quality", "kept"))
    assert confusion_matrix[1, True] >= 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= 10 * max(confusion_matrix[0, True], 1)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, 0), (2, None), (None, 0), (99, 0)]]
)
def test_falls_back_to_initial_model_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [generate_text(1, 30), None, generate_text(2, 30)])
    assert (
        quality.fit_line_model(
            docs_df, make_df(spark, "doc_id bigint, quality int", labels)
        )
        is quality.INITIAL_MODEL
    )


def test_filter_preserves_duplicate_rows_and_input_columns(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (2, None),
        (3, NAV_MENU_TEXT),
    ]
    docs_df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    assert to_multiset(quality.filter_by_quality(docs_df)) == to_multiset(
        docs_df.collect()[:3]
    )
    assert quality.filter_by_quality(docs_df.filter("text IS NULL")).collect() == []
    assert quality.score_quality(documents(spark, [])).collect() == []


def test_query_counts_match_reference_implementation(spark, small_sample):
    rows = sorted(
        read_table_rows(small_sample, "documents"), key=lambda row: row["doc_id"]
    )
    actual = collect_sorted(queries.quality_verdicts(spark, small_sample))
    assert get_quality_counts(actual) == [defined_counts(row["text"]) for row in rows]
