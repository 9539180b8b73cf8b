"""Shared training utilities for the small NumPy models: fold assignment, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.llm.batches import sanitize_text

MAX_CLASSES = 1000

_HASH_RANGE = 1 << 40
# Pre-sample slightly more than each class's quota, so that sampling variance rarely leaves it short.
_OVERSAMPLING_FACTOR = 1.2


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused Arrow pool memory after training, since the job that follows may run for hours."""
    yield
    pa.default_memory_pool().release_unused()


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign each row to a fold by the CRC-32 of its id cast to string, so that other tools can reproduce the split."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for up to ``max_rows`` rows of ``labels`` (``doc_id``, ``label``).

    Labels are sampled before the join, which bounds the broadcast size and avoids shuffling the corpus.
    """
    labelled_ids = (
        labels.selectExpr("doc_id AS id", "label", "'' AS text").dropna().distinct()
    )
    texts = docs.select(
        F.col("doc_id").alias("id"), sanitize_text("text").alias("text")
    )
    return texts.join(
        F.broadcast(
            _stratified_sample(labelled_ids, max_rows, max_rows).select("id", "label")
        ),
        "id",
    )


def sample_texts(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a stratified sample of untruncated texts, splitting ``max_rows`` and ``max_bytes`` evenly by label.

    ``examples`` has ``id``, ``label`` and a non-null ``text``; the result has ``label`` and ``text``. Rows are
    sampled by a hash of the id, so neither the sample nor its order depends on partitioning. Rows with a null
    id or label are dropped, as is any single text that exceeds its label's byte quota.
    Raises ``ValueError`` if there are more than ``MAX_CLASSES`` distinct labels.
    """
    sample = (
        _stratified_sample(examples.dropna(), max_rows, max_bytes)
        .select("label", "draw", "text")
        .toArrow()
    )
    return sample.sort_by(
        [(name, "ascending") for name in sample.column_names]
    ).drop_columns("draw")


def _stratified_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    with_size = examples.withColumn("bytes", F.octet_length("text"))
    totals = (
        with_size.groupBy("label")
        .agg(F.count("*"), F.sum("bytes"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(totals) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    hashed = with_size.withColumn(
        "draw", F.pmod(F.xxhash64("id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    if not totals:
        return hashed.limit(0)

    row_quota = max_rows // len(totals)
    byte_quota = max_bytes // len(totals)
    fractions = {
        label: min(row_quota / rows, byte_quota / max(size, 1))
        for label, rows, size in totals
    }
    fraction = F.create_map(
        *(F.lit(item) for pair in fractions.items() for item in pair)
    )[F.col("label")]
    presampled = hashed.filter(
        (F.col("draw") < _OVERSAMPLING_FACTOR * fraction)
        & (F.col("bytes") <= byte_quota)
    )
    running_window = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_quota = (F.count("*").over(running_window) <= row_quota) & (
        F.sum("bytes").over(running_window) <= byte_quota
    )
    return presampled.withColumn("fits", within_quota).filter("fits")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) whose learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._done)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._done)) + 1e-8)
            )
