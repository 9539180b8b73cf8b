"""URL filtering with allow/block rules for known sites and a naive Bayes classifier over URL tokens for the rest."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.segmentation import extract_alpha_tokens, segment_names
from tellerhouse.operators.joins import lookup_join
from tellerhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname words that indicate gambling, pornography, drug sales, spam or ad networks.
BLOCKLIST_WORDS = tuple("""
    bet bets betting casino gambling jackpot poker roulette slots
    adult escort porn porno sex xxx
    cialis pills viagra
    phishing spam warez
    ads adserver popunder
    """.split())
# Common hostname words, plus benign words that contain a blocklisted word as a substring.
BENIGN_WORDS = tuple("""
    www com org net edu gov info blog news shop store forum wiki docs mail web site online home daily best free top
    alphabet better between beta diabetes elizabeth tibet essex middlesex sussex roads leads reads heads downloads
    """.split())

# Probability mass reserved for the two lists above in the unigram model.
LISTED_WORDS_SHARE = 0.1
# Interpolation weight of the pooled distribution in each per-class token probability.
SMOOTHING = 0.01


class Rule(NamedTuple):
    """Matches URLs on ``host`` (which must be lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
    judged_hosts: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row of ``pages``.

    The longest matching rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches,
    a page is blocked when its score exceeds 0.5. Hosts and paths are segmented into words using unigram counts
    from all ``html`` titles and all paths. The classifier trains on every host, labelled by its ``verdict`` in
    ``judged_hosts`` or, failing that, by whether the hostname contains a ``blocklist`` word. Tokens are counted
    once per host so that large sites cannot dominate. Rules are not used as labels, since they may be unrelated
    to a site's topic.

    A URL that is null or lacks ``://`` gets an empty host and path, no rule and a score of 0. URLs are never
    truncated. Each row is classified by its own URL, even if its id is null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    title = F.regexp_extract("html", r"(?i)<title\b[^<>]*+>([^<]*+)", 1).alias("title")
    parsed = pages.select("page_id", *split_url(F.col("url")), title)
    urls = materialize(
        parsed.withColumn("serial", F.monotonically_increasing_id()), "urls"
    )

    tokens = materialize(
        _tokenize_urls(urls, _build_unigram_model(urls, [*blocklist, *BENIGN_WORDS])),
        "tokens",
    )
    weights, prior = _fit_naive_bayes(
        materialize(
            _count_tokens_by_class(tokens, blocklist, judged_hosts), "token-counts"
        )
    )
    # Sum as decimals so that the result does not depend on row order.
    evidence = (
        lookup_join(tokens, weights, "token")
        .groupBy("serial")
        .agg(F.expr("sum(weight::decimal(18, 9)) AS evidence"))
    )
    score = F.coalesce(0.5 + 0.5 * F.tanh((prior + F.col("evidence")) / 2), F.lit(0.0))

    scored_urls = urls.join(evidence, "serial", "left").withColumn(
        "best", _match_longest_rule(rules)
    )
    verdict = F.coalesce("best.verdict", F.when(score > 0.5, BLOCK).otherwise(ALLOW))
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        verdict.alias("verdict"),
        score.alias("block_score"),
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract ``host`` (ASCII-lowercased, including any userinfo and port) and ``path`` (without query or fragment)."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*+)([^?#]*+)", group), F.lit(""))
        for group in (1, 2)
    )
    lowercase_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return lowercase_host.alias("host"), path.alias("path")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_unigram_model(urls: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    """Estimate word probabilities from titles, paths and ``seed_words``.

    Hostnames are excluded because a concatenated name would enter the vocabulary and never be segmented.
    """
    words = urls.select(
        F.explode(extract_alpha_tokens(F.concat_ws(" ", "title", "path"))).alias("word")
    )
    counts = materialize(words.groupBy("word").count(), "unigrams")
    total = counts.agg(F.sum("count")).first()[0] or 1
    corpus_probs = counts.select(
        "word", ((1 - LISTED_WORDS_SHARE) * F.col("count") / total).alias("probability")
    )
    seed_probs = _words_to_df(urls, seed_words).withColumn(
        "probability", F.lit(LISTED_WORDS_SHARE / len(seed_words))
    )
    return (
        corpus_probs.union(seed_probs)
        .groupBy("word")
        .agg(F.sum("probability").alias("probability"))
    )


def _tokenize_urls(urls: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return one row per token in each URL's host and path. Each distinct name is segmented only once."""
    url_parts = urls.selectExpr(
        "serial", "host", "stack(2, true, host, false, path) AS (in_host, side)"
    )
    names = url_parts.select(
        "serial",
        "host",
        "in_host",
        F.explode(extract_alpha_tokens(F.col("side"))).alias("name"),
    )
    segmented = lookup_join(
        names, segment_names(names.select("name").distinct(), unigrams), "name"
    )
    return segmented.selectExpr("serial", "host", "in_host", "explode(words) AS token")


def _count_tokens_by_class(
    tokens: DataFrame, blocklist: Sequence[str], judged_hosts: DataFrame | None
) -> DataFrame:
    """Count the ``bad`` and ``good`` examples containing each token. The empty token holds the class totals.

    Each host is one training example, and each blocklisted word is an additional blocked example.
    """
    is_blocklisted = F.col("in_host") & F.col("token").isin(list(blocklist))
    host_tokens = tokens.groupBy("host", "token").agg(
        F.bool_or(is_blocklisted).alias("announced")
    )
    host_labels = host_tokens.groupBy("host").agg(
        F.bool_or("announced").alias("blocked")
    )
    if judged_hosts is not None:
        overrides = judged_hosts.groupBy("host").agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("ruling")
        )
        host_labels = host_labels.join(overrides, "host", "left").selectExpr(
            "host", "coalesce(ruling, blocked) AS blocked"
        )
    return (
        _words_to_df(tokens, blocklist)
        .selectExpr("explode(array(word, '')) AS token", "true AS blocked")
        .union(lookup_join(host_tokens, host_labels, "host").select("token", "blocked"))
        .union(host_labels.selectExpr("'' AS token", "blocked"))
        .groupBy("token")
        .agg(
            F.expr("count_if(blocked) AS bad"), F.expr("count_if(NOT blocked) AS good")
        )
    )


def _fit_naive_bayes(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return a DataFrame of ``token`` and ``weight`` (its log-likelihood ratio), and the prior log odds."""
    sum_exprs = [
        f"coalesce(sum(IF(token {op} '', {label}, 0)), 0) + 1"
        for op in ("=", "!=")
        for label in ("bad", "good")
    ]
    bad_examples, good_examples, bad_tokens, good_tokens = counts.selectExpr(
        *sum_exprs
    ).first()
    smoothing_term = (
        SMOOTHING * (F.col("bad") + F.col("good")) / (bad_tokens + good_tokens)
    )
    p_given_bad = (1 - SMOOTHING) * F.col("bad") / bad_tokens + smoothing_term
    p_given_good = (1 - SMOOTHING) * F.col("good") / good_tokens + smoothing_term
    return counts.select(
        "token", F.log(p_given_bad / p_given_good).alias("weight")
    ), math.log(bad_examples / good_examples)


def _words_to_df(df: DataFrame, words: Sequence[str]) -> DataFrame:
    return df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(words)).cast("array<string>")).alias("word")
    )
