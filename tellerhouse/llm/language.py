"""Language identification with a small convolutional network over UTF-8 bytes (based on Kim, 2014).

The model embeds a window of bytes, applies convolution filters of several widths, max-pools each filter, and predicts
the language with a softmax layer. Each text is split into consecutive windows, and their predictions are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import lengths_to_offsets, owners, unpack
from tellerhouse.llm.batches import derive, temp_column_name, sanitize_text
from tellerhouse.llm.training import Adam, returning_memory, sample_texts, softmax

UNDETERMINED = "und"
MIN_SCORE = 0.4
MAX_TRAINING_DOCS = 4000
MAX_TRAINING_BYTES = 24 << 20

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
TRAINING_STEPS = 1000
# Windows per batch, chosen so that the activations fit in the CPU cache.
BATCH_WINDOWS = 48

_PADDING = 256
_WIDEST = max(FILTER_WIDTHS)


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN language classifier. ``filters`` has one column per filter, zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], filters_per_width: int, rng: np.random.Generator
    ) -> ByteCnn:
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        n_filters = filters_per_width * len(FILTER_WIDTHS)
        filters = init_normal(
            0.2, _WIDEST * EMBEDDING_SIZE, n_filters
        ) * _filter_width_mask(n_filters)
        output = init_normal(0.1, n_filters, len(languages)), init_normal(
            0, len(languages)
        )
        return cls(
            languages,
            init_normal(0.3, _PADDING + 1, EMBEDDING_SIZE),
            filters,
            init_normal(0, n_filters),
            *output,
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window of byte values."""
        return self._classify(self._convolve(self._patches(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``.

        Gradients flow only through the positions selected by max pooling.
        """
        patches = self._patches(windows)
        activations = self._convolve(patches)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        rows = np.arange(len(windows))[:, None]
        max_idx = activations.argmax(axis=0)
        grad_logits[rows[:, 0], targets] -= 1
        grad_logits /= len(windows)
        grad_pool = grad_logits @ self.output.T * (hidden > 0)
        grad_conv = np.einsum(
            "wfp,wf->pf", patches[max_idx, rows], grad_pool
        ) * _filter_width_mask(grad_pool.shape[1])
        grad_embedding = np.zeros_like(self.embedding)
        pooled_bytes = windows[rows[..., None], max_idx[..., None] + np.arange(_WIDEST)]
        flat_idx = pooled_bytes[..., None] * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        np.add.at(
            grad_embedding.reshape(-1),
            flat_idx.ravel(),
            (grad_pool[..., None] * self.filters.T).ravel(),
        )
        return [
            grad_embedding,
            grad_conv,
            grad_pool.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def identify(self, texts: pa.Array) -> dict:
        """Return each text's most likely language (``lang_pred``) and byte-weighted mean probability (``score``)."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        data, offsets = unpack(pc.utf8_lower(texts))
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        first_window = lengths_to_offsets(
            -(-np.diff(offsets) // WINDOW_BYTES) * has_letter
        )
        rows = owners(first_window)
        starts = (
            offsets[rows] + (np.arange(len(rows)) - first_window[rows]) * WINDOW_BYTES
        )
        ends = offsets[rows + 1]

        window_probs = np.empty((len(rows), len(self.languages)))
        for batch_start in range(0, len(rows), BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + BATCH_WINDOWS)
            window_probs[batch] = self.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
        weights = np.minimum(ends - starts, WINDOW_BYTES) / (ends - offsets[rows])
        scores = np.column_stack(
            [np.bincount(rows, weights * probs, len(texts)) for probs in window_probs.T]
        )
        best = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pc.take([*self.languages, UNDETERMINED], best),
            "score": scores.max(axis=1).clip(0, 1),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in the widest filter's receptive field, indexed by position and window."""
        embedded = self.embedding.take(
            sliding_window_view(windows.T, _WIDEST, axis=0), axis=0
        )
        return embedded.reshape(WINDOW_BYTES, len(windows), -1)

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)


@returning_memory()
def fit_language_model(
    docs: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
    filters_per_width: int = FILTERS_PER_WIDTH,
    steps: int = TRAINING_STEPS,
) -> ByteCnn:
    """Train a language classifier on a sample of the ``text`` and ``lang`` columns.

    The ``max_docs`` and ``max_bytes`` limits are split equally among the languages. Windows are sampled at
    random offsets. Rows with no id, no language or no letters are ignored. If no rows remain, the model has
    no languages and labels every text as undetermined.
    """
    examples = docs.select(
        F.col("doc_id").alias("id"),
        F.col("lang").alias("label"),
        sanitize_text("text").alias("text"),
    )
    sample = sample_texts(examples, max_docs, max_bytes)
    sample = sample.filter(_has_letter(sample["text"]))
    languages, first_row, counts = np.unique(
        sample["label"].to_pylist(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    model = ByteCnn.untrained(languages.tolist(), filters_per_width, rng)
    if not len(sample):
        return model

    data, offsets = unpack(pc.utf8_lower(sample["text"].combine_chunks()))
    optimiser = Adam(model.parameters, rate=0.02, steps=steps)
    for _ in range(steps):
        targets = rng.integers(len(languages), size=BATCH_WINDOWS)
        rows = first_row[targets] + rng.integers(counts[targets])
        # Truncate some windows to match the windows that short texts produce at inference time.
        lengths = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, BATCH_WINDOWS), np.diff(offsets)[rows]
        )
        starts = rng.integers(offsets[rows], offsets[rows + 1] - lengths + 1)
        optimiser.descend(
            model.gradients(_extract_windows(data, starts, starts + lengths), targets)
        )
    return model


def identify_language(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from the full ``text`` of each row.

    The score ranges from 0 to 1 and approximates the fraction of the text in the predicted language. A text
    that is null or has no letters gets ``und`` with score 0. Ties are broken alphabetically. Each prediction
    depends only on the row's text. Other columns are preserved unless an output column overwrites them, and
    empty input returns no rows.
    """
    return derive(
        docs, sanitize_text("text"), "lang_pred string, score double", model.identify
    )


def filter_by_language(
    docs: DataFrame,
    model: ByteCnn,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Matching rows are returned unchanged.
    """
    allowed = pa.array(model.languages if languages is None else languages, pa.string())
    keep_col = temp_column_name("kept")

    def compute_keep_mask(texts: pa.Array) -> dict:
        predictions = model.identify(texts)
        return {
            keep_col: pc.and_(
                pc.is_in(predictions["lang_pred"], allowed),
                predictions["score"] >= min_score,
            )
        }

    return (
        derive(docs, sanitize_text("text"), f"{keep_col} boolean", compute_keep_mask)
        .filter(keep_col)
        .drop(keep_col)
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _filter_width_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return np.arange(_WIDEST * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one byte window per start offset, extended to fit the widest filter and padded past the end offset."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _WIDEST - 1)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int64(_PADDING)
    )
