"""Dictionary-encode texts as word ids, so that per-word computations run once per distinct word in a slice."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellerhouse.llm.arrays import lengths_to_offsets, ranges, mix_hash64


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word. Unlike ``ids``, hashes are stable across slices and tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of each sliding window of ``width`` words that fits within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = TokenizedTexts.numbered(
        token_lists.flatten(), token_lists.offsets.to_numpy()
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_word = (pc.binary_length(words.vocabulary).to_numpy() > 0)[words.ids]
    return TokenizedTexts(
        words.vocabulary, words.ids[is_word], lengths_to_offsets(is_word)[words.offsets]
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = mix_hash64(hashes[:num_windows])
    for offset in range(1, width):
        combined = mix_hash64(combined + hashes[offset : offset + num_windows])
    return combined
