"""Byte-level BPE encoding and decoding of a corpus, matching the output of the ``tokenizers`` library.

The library is used only to normalise and pre-tokenize distinct words. :mod:`tellerhouse.llm.merges` applies the merges.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import lengths_to_offsets, pack, unpack
from tellerhouse.llm.batches import derive, sanitize_text
from tellerhouse.llm.merges import MergeTable
from tellerhouse.llm.tokens import ID_TYPE, Splitter, WordCache

# Byte-level vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100 in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_OTHER_BYTES)
}
# ASCII, Latin-1 and Russian letters. No Unicode normalisation form combines any two of them.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x410, 0x450)])
    )
)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    Special tokens are recognised in the text but never added. Null or empty text produces no IDs, as does blank
    text if the tokenizer drops whitespace. Rows are encoded independently and without truncation. Other columns
    are preserved unless an output column has the same name. An empty input produces an empty result.
    """
    cache = WordCache(Encoder(tokenizer_file).encode_words)

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = cache.encode(texts)
        return {"ids": pack(ids, offsets), "n_tokens": np.diff(offsets)}

    return derive(
        docs, sanitize_text("text"), "ids binary, n_tokens bigint", encode_batch
    )


def decode(encoded_docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    Special tokens are preserved, unknown IDs are skipped, and null decodes to an empty string.
    """
    decoder = Decoder(tokenizer_file)

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": decoder.decode(*unpack(ids, ID_TYPE))}

    return derive(
        encoded_docs, F.coalesce("ids", F.lit(b"")), "decoded string", decode_batch
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    cache = WordCache(Encoder(tokenizer_file).encode_words)
    decoder = Decoder(tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> dict:
        ids, offsets = cache.encode(texts)
        return {
            "ids": pack(ids, offsets),
            "n_tokens": np.diff(offsets),
            "decoded": decoder.decode(ids, offsets),
        }

    return derive(
        docs,
        sanitize_text("text"),
        "ids binary, n_tokens bigint, decoded string",
        round_trip_batch,
    )


class Encoder:
    """Encodes words as token IDs."""

    def __init__(self, tokenizer_file: str) -> None:
        config = _load_tokenizer_config(tokenizer_file)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._splitter = splitter = Splitter(config)
        self.merges = MergeTable(merges, max(vocabulary.values()) + 1)

        self._inner_symbols, self._last_symbols = np.zeros(
            (2, 256 + len(_OTHER_BYTES)), np.int32
        )
        for character in _BYTE_OF:
            self._inner_symbols[ord(character)] = vocabulary[character]
            self._last_symbols[ord(character)] = vocabulary[character + suffix]

        self._added = {
            token["content"]: np.array(token["id"], ID_TYPE).tobytes()
            for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")

        # A run of plain letters with an optional leading space is one piece, so it can be translated per character.
        char_map = {
            letter: "".join(splitter.pieces(letter)) for letter in _PLAIN_LETTERS
        }
        char_map[" "] = "".join(splitter.pieces(" a")).removesuffix(char_map["a"])
        self._plain_spelling = str.maketrans(char_map)
        for probe in (_PLAIN_LETTERS, f" {_PLAIN_LETTERS[::-1]}"):
            if splitter.pieces(probe) != [probe.translate(self._plain_spelling)]:
                raise ValueError(
                    "tokenizers that split a run of letters are not supported"
                )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a binary value of packed token IDs."""
        is_plain = pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$")
        plain_words, other_words = (
            words.filter(mask).to_numpy(zero_copy_only=False)
            for mask in (is_plain, pc.invert(is_plain))
        )
        plain_ids = self._encode_pieces(
            "\n".join(plain_words).translate(self._plain_spelling).splitlines()
        )

        word_parts = [self._parts(word) for word in other_words]
        unique_pieces = list(
            {
                part: None
                for part in chain.from_iterable(word_parts)
                if isinstance(part, str)
            }
        )
        ids_by_piece = dict(
            zip(
                unique_pieces,
                self._encode_pieces(unique_pieces).to_numpy(zero_copy_only=False),
            )
        )
        other_ids = pa.array(
            [
                b"".join([ids_by_piece.get(part, part) for part in parts])
                for parts in word_parts
            ],
            pa.binary(),
        )
        plain_first_order = pc.array_sort_indices(is_plain, order="descending")
        return pa.concat_arrays([plain_ids, other_ids]).take(
            pc.array_sort_indices(plain_first_order)
        )

    def symbols(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-merge symbol IDs and piece offsets for non-empty pieces in the byte-level alphabet."""
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._last_symbols[code_points[offsets[1:] - 1]]
        return symbols, offsets

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        tokens, offsets = self.merges.encode(*self.symbols(pieces))
        return pack(tokens.astype(ID_TYPE), offsets)

    def _parts(self, word: str) -> list[str | bytes]:
        """Split a word into pre-tokenized pieces (``str``) and already encoded special token IDs (``bytes``)."""
        parts: list[str | bytes] = []
        for segment in self._around_added.split(word):
            parts += (
                [self._added[segment]]
                if segment in self._added
                else self._splitter.pieces(segment)
            )
        return parts


class Decoder:
    """Decodes token IDs to text by restoring their bytes, or joining tokens with spaces if no decoder is configured."""

    def __init__(self, tokenizer_file: str) -> None:
        config = _load_tokenizer_config(tokenizer_file)
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._restores_bytes = config["decoder"] is not None
        bytes_by_id = {
            token_id: self._spell(token) for token, token_id in vocabulary.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_known = self._is_known.take(ids, mode="clip")
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids))
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _spell(self, token: str) -> bytes:
        if self._restores_bytes and all(character in _BYTE_OF for character in token):
            return bytes(_BYTE_OF[character] for character in token)
        return token.encode()


def _load_tokenizer_config(tokenizer_file: str) -> dict:
    """Load the tokenizer config, rejecting unsupported settings that would silently produce different results.

    The file is read on the driver, so executors do not need a copy. Truncation and padding settings are ignored.
    """
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(decoder["type"])
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {sorted(set(unsupported))}")
    return config
