"""Quality filtering: exact count-based rules for short and repetitive texts, and a line classifier for the rest.

A conditional random field labels each line as content or boilerplate using language-independent features and
the neighbouring labels: a short line is content within an article and boilerplate within a menu.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tellerhouse.llm.arrays import (
    byte_lookup_table,
    lengths_to_offsets,
    owners,
    row_sums,
    mix_hash64,
    unpack,
)
from tellerhouse.llm.batches import derive, iter_slices, temp_column_name, sanitize_text
from tellerhouse.llm.crf import ChainCrf
from tellerhouse.llm.training import (
    sample_labelled_texts,
    returning_memory,
    sample_texts,
)
from tellerhouse.llm.words import TokenizedTexts, split_words, window_hashes

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_BYTES = 24 << 20

SYMBOLS = "#*$%&|<>"

# Line features and their weights before training. Positive weights favour the content label.
INITIAL_WEIGHTS = {
    "constant": -1.0,
    "log_characters": 0.6,
    "ends_sentence": 1.5,
    "is_repeated_line": -2.0,
    "symbol_share": -30.0,
    "capital_share": -6.0,
    "digit_share": -2.0,
    "exclamation_share": -10.0,
    "separator_word_share": -5.0,
    "stuttered_word_share": -10.0,
}
INITIAL_MODEL = ChainCrf(
    np.array(list(INITIAL_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lines per training sequence, and the maximum number of consecutive lines sampled from one document.
_SEQUENCE_LINES, _RUN_LINES = 16, 8
# Regularization strength: roughly the number of training lines needed to shift an initial weight.
_REGULARIZATION = 2.0

_SYMBOLS = byte_lookup_table(SYMBOLS.encode())
_CAPITALS = byte_lookup_table(string.ascii_uppercase.encode())
_DIGITS = byte_lookup_table(string.digits.encode())
_EXCLAMATION = byte_lookup_table(b"!")
_SENTENCE_ENDS = byte_lookup_table(b'.?"')
# Non-ASCII characters are classified by their UTF-8 lead byte. C2 and E2 mostly start punctuation and symbols.
_ALPHANUMERIC = byte_lookup_table(
    (string.ascii_letters + string.digits).encode()
    + bytes({*range(0xC3, 0x100)} - {0xE2})
)


@returning_memory()
def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ChainCrf:
    """Train the line classifier on a sample of labelled documents, capped at ``max_docs`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``quality``: lines are treated as content in documents labelled 1 and as
    boilerplate in documents labelled 0. Segments of both classes are interleaved to mimic a web page. Other
    labels and texts without words are ignored. Returns ``INITIAL_MODEL`` if the sample does not contain
    both classes.
    """
    binary_labels = labels.selectExpr("doc_id", "CAST(quality AS int) AS label").where(
        "label IN (0, 1)"
    )
    sample = sample_texts(
        sample_labelled_texts(docs, binary_labels, max_docs), max_docs, max_bytes
    )
    rng = np.random.default_rng(0)
    segments = []
    for texts in iter_slices(sample["text"].combine_chunks()):
        lines = _Lines.of(texts)
        for features in np.split(lines.features, lines.offsets[1:-1]):
            segments.append(
                features[rng.integers(max(len(features) - _RUN_LINES, 0) + 1) :][
                    :_RUN_LINES
                ]
            )
    order = rng.permutation(len(segments))
    line_labels = np.repeat(
        sample["label"].to_numpy()[order], [len(segments[doc_idx]) for doc_idx in order]
    )
    if len(set(line_labels)) < 2:
        return INITIAL_MODEL
    sequences = np.resize(
        np.arange(len(line_labels)),
        (len(line_labels) // _SEQUENCE_LINES + 1, _SEQUENCE_LINES),
    )
    features = np.concatenate([segments[doc_idx] for doc_idx in order])
    return INITIAL_MODEL.refined(
        features[sequences], line_labels[sequences], _REGULARIZATION
    )


def score_quality(
    docs: DataFrame,
    model: ChainCrf = INITIAL_MODEL,
    min_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality counts, ``base_failed``, ``kept`` and the character-level ``content_share`` of each full ``text``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by repeated 5-grams. A text fails the base rules with fewer than 10 words or more than
    20% repeated words. It is kept if it passes them and its content share is at least ``min_share``.

    A null or blank text has all-zero counts and is not kept. Rows are scored independently, regardless of
    id. Other columns are preserved unless overwritten, and empty input returns no rows.
    """
    fields = [f"{name} bigint" for name in COUNT_COLUMNS] + [
        "base_failed boolean",
        "kept boolean",
        "content_share double",
    ]
    return derive(
        docs,
        sanitize_text("text"),
        ", ".join(fields),
        partial(_score_batch, model, min_share),
    )


def filter_by_quality(
    docs: DataFrame,
    model: ChainCrf = INITIAL_MODEL,
    min_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, with their original columns unchanged."""
    kept_col = temp_column_name("kept")

    def compute_keep_mask(texts: pa.Array) -> dict:
        return {kept_col: _score_batch(model, min_share, texts)["kept"]}

    return (
        derive(docs, sanitize_text("text"), f"{kept_col} boolean", compute_keep_mask)
        .where(kept_col)
        .drop(kept_col)
    )


def extract_content(docs: DataFrame, model: ChainCrf = INITIAL_MODEL) -> DataFrame:
    """Add ``content``: the lines of ``text`` classified as content, or an empty string if there are none."""

    def remove_boilerplate(texts: pa.Array) -> dict:
        lines = _Lines.of(texts)
        is_content = model.viterbi(lines.features, lines.offsets)
        content_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(is_content)[lines.offsets],
            lines.texts.filter(is_content),
        )
        return {"content": pc.binary_join(content_lines, "\n")}

    return derive(docs, sanitize_text("text"), "content string", remove_boilerplate)


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines of a batch of texts. ``offsets`` and ``counts`` are per text; other fields are per line."""

    texts: pa.Array
    characters: np.ndarray
    features: np.ndarray
    offsets: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> _Lines:
        raw_lines = pc.split_pattern(texts, "\n")
        words = split_words(raw_lines.flatten())
        has_word = words.counts > 0
        lines = raw_lines.flatten().filter(has_word)
        offsets = lengths_to_offsets(has_word)[raw_lines.offsets.to_numpy()]
        n_words = words.counts[has_word]
        line_bounds = lengths_to_offsets(n_words)

        vocab_bytes, vocab_offsets = unpack(words.vocabulary)

        def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
            return row_sums(byte_mask[vocab_bytes], vocab_offsets)

        def sum_per_line(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                word_values.astype(np.int32)[words.ids],
                line_bounds[:-1],
                dtype=np.int32,
            )

        n_chars = sum_per_line(pc.utf8_length(words.vocabulary).to_numpy())
        n_symbols = sum_per_line(count_per_word(_SYMBOLS))
        is_duplicate = pd.Series(
            owners(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
        ).duplicated()
        features = {
            "constant": np.ones(len(lines)),
            "log_characters": np.log(np.minimum(n_chars, 200)),
            "ends_sentence": _SENTENCE_ENDS[
                vocab_bytes[vocab_offsets[words.ids[line_bounds[1:] - 1] + 1] - 1]
            ],
            "is_repeated_line": is_duplicate,
            "symbol_share": n_symbols / n_chars,
            "capital_share": sum_per_line(np.maximum(count_per_word(_CAPITALS) - 1, 0))
            / n_chars,
            "digit_share": sum_per_line(count_per_word(_DIGITS)) / n_chars,
            "exclamation_share": sum_per_line(count_per_word(_EXCLAMATION)) / n_chars,
            "separator_word_share": sum_per_line(count_per_word(_ALPHANUMERIC) == 0)
            / n_words,
            "stuttered_word_share": _count_consecutive_repeats(words.ids, line_bounds)
            / n_words,
        }
        counts = {
            "n_words": row_sums(n_words, offsets),
            "word_chars": row_sums(n_chars, offsets),
            "n_symbols": row_sums(n_symbols, offsets),
            "n_dup_lines": row_sums(is_duplicate.to_numpy(), offsets),
            "n_repeat_words": _count_repeated_ngram_words(
                TokenizedTexts(words.vocabulary, words.ids, line_bounds[offsets])
            ),
        }
        return cls(
            lines,
            n_chars,
            np.column_stack([features[name] for name in INITIAL_WEIGHTS]),
            offsets,
            counts,
        )


def _count_consecutive_repeats(
    word_ids: np.ndarray, line_bounds: np.ndarray
) -> np.ndarray:
    """Count the words in each line that equal the previous word."""
    is_repeat = np.diff(word_ids, prepend=-1) == 0
    is_repeat[line_bounds[:-1]] = False
    return np.diff(np.searchsorted(np.flatnonzero(is_repeat), line_bounds))


def _count_repeated_ngram_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by a repeated n-gram. Hash matches are verified against the word ids."""
    text_idx = owners(words.offsets)
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(
        mix_hash64((text_idx << 32 | words.ids).view(np.uint64)), REPEAT_WINDOW
    )[starts]
    sorted_hashes = np.sort(hashes)
    candidates = starts[
        pd.Series(hashes).isin(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
    ]
    windows = candidates[:, None] + np.arange(REPEAT_WINDOW)
    is_duplicate = pd.DataFrame(
        np.column_stack([text_idx[candidates], words.ids[windows]])
    ).duplicated(keep=False)
    is_covered = np.zeros(len(text_idx), bool)
    is_covered[windows[is_duplicate.to_numpy()]] = True
    return np.bincount(text_idx[is_covered], minlength=len(words.counts))


def _score_batch(model: ChainCrf, min_share: float, texts: pa.Array) -> dict:
    lines = _Lines.of(texts)
    n_words = lines.counts["n_words"]
    n_repeated = lines.counts["n_repeat_words"]
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    content_chars = row_sums(
        lines.characters * model.viterbi(lines.features, lines.offsets), lines.offsets
    )
    share = content_chars / np.maximum(lines.counts["word_chars"], 1)
    return lines.counts | {
        "base_failed": failed,
        "kept": ~failed & (share >= min_share),
        "content_share": share,
    }
