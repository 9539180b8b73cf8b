"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

The unlabelled data is a mixture with a known toxic fraction, the class *prior*. The loss on non-toxic text can
therefore be estimated as the loss on the unlabelled data minus the prior times the loss on the positives.
Overfitting drives that estimate below zero, and training corrects for it (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", 2017).

The binary features, or *cues*, indicate whether a word or word prefix occurs, and whether it repeats within a
passage: a stem that is benign once can indicate toxicity when repeated. Weights are non-negative, so padding
abusive text with benign text cannot lower its score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import owners, pack, unpack
from tellerhouse.llm.batches import derive, iter_slices, sanitize_text
from tellerhouse.llm.shingles import hash_shingles
from tellerhouse.llm.training import (
    Adam,
    sample_labelled_texts,
    returning_memory,
    sample_texts,
    sigmoid,
)
from tellerhouse.llm.words import TokenizedTexts, split_words

MAX_TOXIC_DOCS = 4000
MAX_UNLABELLED_DOCS = 12_000
MAX_TRAINING_BYTES = 48 << 20
MAX_CUES = 20_000
# Feature selection thresholds: minimum document frequency in toxic texts, and minimum G statistic.
MIN_TOXIC_TEXTS, MIN_EVIDENCE = 3, 9.0
TRAINING_STEPS = 300
# L2 penalty: moving a weight one unit from its initial value costs as much as this many false negatives.
REGULARIZATION = 0.01
# Lower bound on the bias, so that a single cue can still classify a text as toxic.
MIN_LOGIT = -4.0

# Prefix lengths for stemming. Each word has a trailing space, so the longest stems match whole words.
STEM_LENGTHS = (4, 5, 6, 7, 40)
# A cue requires 1 to MAX_USES occurrences of its stem within a window of PASSAGE_WORDS words.
MAX_USES, PASSAGE_WORDS = 3, 200

# A cue is encoded as its stem plus one marker per repeat. The marker is punctuation, so no word contains it.
_REPEAT_MARKER = "+"
_DEDUP_SHINGLE_WORDS = 5
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "«»‘’‚“”„–—…¡¿"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model that scores a text as the sigmoid of ``bias`` plus the ``weights`` of its matching ``cues``."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> dict:
        text_idx, cue_idx = _find_cues(_words(texts), self.cues)
        return {
            "score": sigmoid(
                self.bias + np.bincount(text_idx, self.weights[cue_idx], len(texts))
            )
        }


@returning_memory()
def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC_DOCS,
    max_unlabelled: int = MAX_UNLABELLED_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model using documents whose ``doc_id`` is in ``confirmed`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. The two samples are capped at ``max_toxic`` and
    ``max_unlabelled`` untruncated texts, and at ``max_bytes`` each. Null, duplicate and unknown ids in
    ``confirmed`` are ignored. If there are no positives, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    toxic_df = sample_labelled_texts(
        docs, confirmed.selectExpr("doc_id", "1 AS label"), max_toxic
    )
    unlabelled_df = docs.select(
        F.col("doc_id").alias("id"),
        F.lit(0).alias("label"),
        sanitize_text("text").alias("text"),
    )
    positives = sample_texts(toxic_df, max_toxic, max_bytes)["text"].combine_chunks()
    unlabelled = sample_texts(unlabelled_df, max_unlabelled, max_bytes)[
        "text"
    ].combine_chunks()
    return train(positives, unlabelled, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1], computed solely from each row's full ``text``.

    Null and empty texts get the minimum score, like any text without a cue. Identical texts get identical
    scores. Other columns are preserved unless the output overwrites them. Empty input returns no rows.
    """
    return derive(docs, sanitize_text("text"), "score double", model.score)


def train(
    positives: pa.Array, unlabelled: pa.Array, prior: float, steps: int = TRAINING_STEPS
) -> ToxicityModel:
    """Minimise the non-negative PU risk, regularising towards initial weights based on each cue's G statistic."""
    positives = _deduplicate_texts(positives)
    unlabelled = _deduplicate_texts(unlabelled)
    cues, initial_weights = _select_cues(positives, unlabelled, prior)
    if not len(cues):
        clipped_prior = min(max(prior, 1e-6), 1 - 1e-6)
        return ToxicityModel(
            cues, np.zeros(0), math.log(clipped_prior / (1 - clipped_prior))
        )

    x_pos = _SparseCueMatrix.of(positives, cues)
    x_unl = _SparseCueMatrix.of(unlabelled, cues)
    weights = initial_weights.copy()
    bias = np.array([MIN_LOGIT])
    l2_coef = 2 * REGULARIZATION * prior / len(positives)
    # Sampling noise alone can push the estimated false positive risk about this far below zero.
    tolerance = 2 * math.sqrt(prior / len(unlabelled) + prior**2 / len(positives))
    optimiser = Adam([weights, bias], rate=0.1, steps=steps)
    for _ in range(steps):
        risk = non_negative_risk(
            x_pos.logits(weights, bias), x_unl.logits(weights, bias), prior, tolerance
        )
        grad = x_pos.per_cue(risk.toxic_slopes) + x_unl.per_cue(risk.mixed_slopes)
        optimiser.descend(
            [
                grad + l2_coef * (weights - initial_weights),
                risk.toxic_slopes.sum() + risk.mixed_slopes.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(bias, MIN_LOGIT, out=bias)
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], bias.item())


class RiskEstimate(NamedTuple):
    """The estimated error rate and the training gradient for each example's logit."""

    value: float
    toxic_slopes: np.ndarray
    mixed_slopes: np.ndarray


def non_negative_risk(
    pos_logits: np.ndarray, unl_logits: np.ndarray, prior: float, tolerance: float = 0
) -> RiskEstimate:
    """Compute the non-negative PU risk under the sigmoid loss from positive and unlabelled logits.

    The estimated false positive risk is clamped at zero. If it falls below ``-tolerance``, the returned gradients
    serve only to increase it.
    """
    pos_probs = sigmoid(pos_logits)
    unl_probs = sigmoid(unl_logits)
    fn_risk = prior * (1 - pos_probs.mean())
    fp_risk = unl_probs.mean() - prior * pos_probs.mean()
    pos_grad = prior * pos_probs * (1 - pos_probs) / len(pos_probs)
    unl_grad = unl_probs * (1 - unl_probs) / len(unl_probs)
    if fp_risk < -tolerance:
        return RiskEstimate(fn_risk, pos_grad, -unl_grad)
    if fp_risk < 0:
        return RiskEstimate(fn_risk, -pos_grad, np.zeros(len(unl_probs)))
    return RiskEstimate(fn_risk + fp_risk, -2 * pos_grad, unl_grad)


@dataclass(frozen=True)
class _SparseCueMatrix:
    """Binary feature matrix in coordinate (COO) format: ``text[i]`` contains ``cue[i]``."""

    text: np.ndarray
    cue: np.ndarray
    texts: int
    cues: int

    @classmethod
    def of(cls, texts: pa.Array, cues: pa.Array) -> _SparseCueMatrix:
        matches = [
            (batch.offset - texts.offset, *_find_cues(_words(batch), cues))
            for batch in iter_slices(texts)
        ]
        text_idx = np.concatenate(
            [offset + local_idx for offset, local_idx, _ in matches]
        )
        return cls(
            text_idx,
            np.concatenate([cue_idx for _, _, cue_idx in matches]),
            len(texts),
            len(cues),
        )

    def logits(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        return bias + np.bincount(self.text, weights[self.cue], self.texts)

    def per_cue(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cue, text_values[self.text], self.cues)


def _deduplicate_texts(texts: pa.Array) -> pa.Array:
    """Keep one text per MinHash value. Near-duplicates usually share it, and would make their words look toxic."""
    min_hashes = []
    for batch in iter_slices(texts):
        hashes, offsets = hash_shingles(batch, _DEDUP_SHINGLE_WORDS)
        min_hashes += [
            hashes[start:stop].min() if stop > start else 0
            for start, stop in pairwise(offsets)
        ]
    return texts.take(np.unique(np.array(min_hashes, np.uint64), return_index=True)[1])


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, removing punctuation and appending a space to each word."""
    data, offsets = unpack(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words = split_words(pc.ascii_lower(pack(cleaned, offsets).view(pa.string())))
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _TYPOGRAPHIC_MARKS))
    return TokenizedTexts(
        pc.binary_join_element_wise(normalized, " ", ""), words.ids, words.offsets
    )


def _stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    return (pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS)


def _find_cues(words: TokenizedTexts, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, cue index) matches, sorted so that a text's sum is independent of other texts."""
    cue_stems = pc.utf8_rtrim(cues, _REPEAT_MARKER).dictionary_encode()
    cue_lookup = np.full((len(cue_stems.dictionary), MAX_USES), -1)
    cue_lookup[
        cue_stems.indices.to_numpy(),
        pc.count_substring(cues, _REPEAT_MARKER).to_numpy(),
    ] = np.arange(len(cues))

    stem_lookup = np.stack(
        [
            pc.index_in(stems, cue_stems.dictionary).fill_null(-1)
            for stems in _stems(words.vocabulary)
        ]
    )
    hits = np.flatnonzero((stem_lookup >= 0).any(axis=0)[words.ids])
    stem_idx, positions = _distinct_pairs(stem_lookup[:, words.ids[hits]], hits)
    text_idx = owners(words.offsets)[positions]

    cue_idx = cue_lookup[stem_idx]
    for lag in range(1, MAX_USES):
        earlier = slice(None, -lag)
        later = slice(lag, None)
        is_repeat = np.zeros(len(stem_idx), bool)
        is_repeat[later] = (stem_idx[earlier] == stem_idx[later]) & (
            text_idx[earlier] == text_idx[later]
        )
        is_repeat[later] &= positions[later] - positions[earlier] < PASSAGE_WORDS
        cue_idx[~is_repeat, lag] = -1
    return _distinct_pairs(text_idx[:, None], cue_idx)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs, dropping any with a negative element."""
    pairs = first.astype(np.int64) << 32 | second
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _document_frequencies(texts: pa.Array, cues: pa.Array) -> np.ndarray:
    """Count the texts that contain each cue."""
    return sum(
        np.bincount(_find_cues(_words(batch), cues)[1], minlength=len(cues))
        for batch in iter_slices(texts)
    )


def _select_cues(
    positives: pa.Array, unlabelled: pa.Array, prior: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the top cues by G statistic among those that occur mostly in toxic texts, and their initial weights.

    If a cue is significant after correcting for the number of candidates, its initial weight is large enough to
    classify a text as toxic on its own.
    """
    if not (len(positives) and len(unlabelled)):
        return positives[:0], np.zeros(0)
    stems = positives[:0]
    for batch in iter_slices(positives):
        stems = pa.chunked_array([stems, *_stems(_words(batch).vocabulary)]).unique()
    stems = stems.filter(_document_frequencies(positives, stems) >= MIN_TOXIC_TEXTS)
    candidates = pa.concat_arrays(
        [
            pc.binary_join_element_wise(stems, _REPEAT_MARKER * n, "")
            for n in range(MAX_USES)
        ]
    )
    pos_freq = _document_frequencies(positives, candidates)
    candidates = candidates.filter(pos_freq >= MIN_TOXIC_TEXTS)
    pos_freq = pos_freq[pos_freq >= MIN_TOXIC_TEXTS]
    unl_freq = _document_frequencies(unlabelled, candidates)

    pos_rate = pos_freq / len(positives)
    unl_rate = unl_freq / len(unlabelled)
    # Correct for length bias: if toxic texts tend to be longer, every word is more likely to appear in them.
    baseline_rate = 1 - (1 - unl_rate) ** max(
        _median_length(positives) / _median_length(unlabelled), 1
    )
    baseline_rate = np.minimum(baseline_rate, pos_rate)
    pooled_rate = np.average(
        [pos_rate, baseline_rate], axis=0, weights=[len(positives), len(unlabelled)]
    )
    g_stats = 2 * len(positives) * _bernoulli_kl_divergence(pos_rate, pooled_rate)
    g_stats += (
        2 * len(unlabelled) * _bernoulli_kl_divergence(baseline_rate, pooled_rate)
    )
    selected_idx = np.flatnonzero(
        (g_stats >= MIN_EVIDENCE) & (prior * pos_rate > (1 + prior) / 2 * unl_rate)
    )
    # Drop stems that only occur as a prefix of a longer stem, to avoid counting the same word twice.
    scored_cues = list(
        zip(candidates.take(selected_idx).to_pylist(), g_stats[selected_idx])
    )
    redundant = {
        (shorter_cue, g_stat)
        for cue, g_stat in scored_cues
        for shorter_cue in _with_shorter_stems(cue)
    }
    selected_idx = selected_idx[
        np.array([scored_cue not in redundant for scored_cue in scored_cues], bool)
    ]
    top_idx = selected_idx[np.argsort(-g_stats[selected_idx], kind="stable")[:MAX_CUES]]
    margin = g_stats[top_idx] / 2 - math.log1p(len(candidates))
    return candidates.take(top_idx), np.clip(margin - MIN_LOGIT, 0, -2 * MIN_LOGIT)


def _median_length(texts: pa.Array) -> float:
    return max(np.median(pc.binary_length(texts)), 1)


def _with_shorter_stems(cue: str) -> list[str]:
    stem_end = len(cue.rstrip(_REPEAT_MARKER))
    return [
        cue[:length] + cue[stem_end:] for length in STEM_LENGTHS if length < stem_end
    ]


def _bernoulli_kl_divergence(rate: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute the Kullback-Leibler divergence between two Bernoulli distributions."""
    rate = rate.clip(1e-12, 1 - 1e-12)
    expected = expected.clip(1e-12, 1 - 1e-12)
    return rate * np.log(rate / expected) + (1 - rate) * np.log(
        (1 - rate) / (1 - expected)
    )
