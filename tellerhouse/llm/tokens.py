"""Text tokenization that encodes each distinct word only once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that training loaders read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tellerhouse.llm.arrays import pack, unpack
from tellerhouse.llm.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 24 << 20

_PROBE_TEXT = "It's 12  o'clock,\n in the café ( New York ), e.g., 3.5 times... "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_at_word_ends(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly before a space that follows a visible character, and before "," or "." following a-z.

    Visible characters are printable ASCII and two-byte characters from U+00C0 onward; none of them is whitespace.
    """
    data, offsets = unpack(texts)
    candidates = (
        np.flatnonzero(
            (data[2:] == ord(" ")) | (data[2:] == ord(",")) | (data[2:] == ord("."))
        )
        + 2
    )
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] == ord(" "), after_visible, after_letter
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.numbered(
        pack(data, boundaries).view(pa.string()), np.searchsorted(boundaries, offsets)
    )


class Splitter:
    """The normaliser and pre-tokenizer of a ``tokenizers`` file, loaded without its large vocabulary.

    Pre-tokens and special tokens must not cross word boundaries.
    """

    def __init__(self, config: dict) -> None:
        steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        self._tokenizer = Tokenizer.from_str(
            json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        words = split_at_word_ends(pa.array([_PROBE_TEXT]))
        per_word_pieces = [
            piece
            for word in words.vocabulary.take(words.ids).to_pylist()
            for piece in self.pieces(word)
        ]
        special_tokens = split_at_word_ends(
            pa.array(
                [token["content"] for token in config["added_tokens"]], pa.string()
            )
        )
        if (
            per_word_pieces != self.pieces(_PROBE_TEXT)
            or (special_tokens.counts > 1).any()
        ):
            raise ValueError(
                "tokenizers that do not encode a text word by word are not supported"
            )

    def pieces(self, text: str) -> list[str]:
        """Normalise a text that has no special tokens, and split it into pre-tokens that BPE encodes independently."""
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]


class WordCache:
    """A per-task cache of token ids by word that calls ``encode_words`` only for cache misses."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        words = split_at_word_ends(texts)
        cache_hits = pc.index_in(words.vocabulary, self._words)
        uncached_words = words.vocabulary.filter(cache_hits.is_null())
        cache_indices = cache_hits.fill_null(-1).to_numpy().copy()
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        ids, word_offsets = unpack(self._ids.take(cache_indices[words.ids]), ID_TYPE)
        return ids, word_offsets[words.offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
