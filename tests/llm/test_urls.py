"""Tests for URL filtering by rules, falling back to word segmentation when none match. All sites are fictional."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tellerhouse.llm import queries
from tellerhouse.llm.segmentation import (
    UNKNOWN_LETTER_COST,
    UNKNOWN_WORD_COST,
    best_split,
    segment_names,
)
from tellerhouse.llm.urls import Rule, filter_urls
from tests.llm.support import collect_sorted, with_clashing_columns
from tests.support.frames import to_multiset, make_df

SCHEMA = "page_id bigint, url string, html string"


def pages(spark, urls, title=None):
    return make_df(
        spark,
        SCHEMA,
        [
            (page_id, url, title and f"<TITLE>{title}</TITLE>")
            for page_id, url in enumerate(urls)
        ],
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "word" * 5000
    cases = {
        "http://example.com/en/a?x=/b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "HTTPS://Blog.EXAMPLE.com/en/": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/1": (
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://example.com?q=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/y://z#top": ("net", "/fr/y://z", "net/fr/", "block"),
        "http://Éa.internet/fr/\nb": ("Éa.internet", "/fr/\nb", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_sorted(
        filter_urls(with_clashing_columns(pages(spark, cases)), queries.URL_RULES),
        "page_id",
    )
    assert [tuple(row[1:5]) for row in actual] == list(cases.values())


def test_handles_tied_rules_duplicate_rows_and_null_ids(spark):
    rules = [
        Rule("allow", "a.org", "/"),
        Rule("block", "a.org", "/"),
        Rule("allow", "org", "/x/"),
    ]
    rows = [
        (1, "ftp://a.org/x/", None),
        (1, "ftp://a.org/x/", ""),
        (None, "ftp://b.org/x/", None),
    ]
    result_df = filter_urls(make_df(spark, SCHEMA, rows), rules).select(
        "page_id", "rule", "verdict"
    )
    assert to_multiset(result_df) == {
        (1, "a.org/", "block"): 2,
        (None, "org/x/", "allow"): 1,
    }


def test_segments_hostnames_and_learns_co_occurring_words(spark):
    topics = "garden river school music travel history recipe weather".split()
    clean_urls = [
        f"http://{first}{second}.example/{second}"
        for first, second in combinations(topics, 2)
    ]
    clean_urls += [
        "http://sussexgarden.example/",
        "http://alphabetschool.example/",
        *["http://garden.example/a"] * 500,
    ]
    gambling_urls = [
        f"http://lucky{word}.example/bonus"
        for word in ("casino", "poker", "slots", "bets", "roulette")
    ]
    co_occurrence_urls = ["http://luckybonus.example/bonus"]
    pages_df = pages(
        spark,
        gambling_urls + co_occurrence_urls + clean_urls,
        title=" ".join([*topics, "lucky"]),
    )
    assert [
        row.verdict for row in collect_sorted(filter_urls(pages_df), "page_id")
    ] == ["block"] * 6 + ["allow"] * len(clean_urls)


def test_host_labels_override_keyword_list(spark):
    host_labels = {"zorp.example": "block", "adult-learning.example": "allow"}
    host_labels_df = make_df(spark, "host string, verdict string", host_labels.items())
    pages_df = pages(
        spark,
        [
            "http://zorp.example/",
            "http://adult-learning.example/",
            "http://river.example/",
        ],
    )
    actual = collect_sorted(
        filter_urls(pages_df, judged_hosts=host_labels_df), "page_id"
    )
    assert [row.verdict for row in actual] == ["block", "allow", "allow"]


def test_segmentation_prefers_frequent_words(spark):
    word_probabilities = [("now", 0.1), ("here", 0.1), ("no", 0.1), ("where", 0.01)]
    names_df = make_df(spark, "name string", [("nowhere",), ("xqzvhere",), ("q",)])
    segmented_df = segment_names(
        names_df, make_df(spark, "word string, probability double", word_probabilities)
    )
    assert dict(segmented_df.collect()) == {
        "nowhere": ["now", "here"],
        "xqzvhere": ["xqzv", "here"],
        "q": ["q"],
    }


@given(
    st.dictionaries(st.sampled_from(list(combinations(range(8), 2))), st.floats(0, 25))
)
def test_viterbi_finds_minimum_cost_segmentation(costs):
    def compute_cost(boundaries):
        return sum(
            costs.get((a, b), UNKNOWN_WORD_COST + UNKNOWN_LETTER_COST * (b - a))
            for a, b in pairwise(boundaries)
        )

    words = best_split("abcdefg", costs)
    assert "".join(words) == "abcdefg"
    min_cost = min(
        compute_cost([0, *boundaries, 7])
        for count in range(7)
        for boundaries in combinations(range(1, 7), count)
    )
    assert math.isclose(compute_cost([*map("abcdefg".index, words), 7]), min_cost)


@pytest.mark.parametrize("urls", [[], [None]])
def test_preserves_row_count_on_empty_or_null_input(spark, urls):
    assert filter_urls(pages(spark, urls)).count() == len(urls)


def test_query_blocks_unwanted_sites_with_no_matching_rule(spark, sample):
    unmatched_df = queries.url_verdicts(spark, sample).filter("rule IS NULL")
    confusion_matrix = to_multiset(
        unmatched_df.selectExpr(
            "host RLIKE 'casino|bets|adult|pills|spam|ads-'", "verdict"
        )
    )
    assert set(confusion_matrix) == {(True, "block"), (False, "allow")}
