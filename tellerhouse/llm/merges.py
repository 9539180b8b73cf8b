"""Vectorized byte-pair encoding (BPE): tokenize by greedy longest match, verify, and fall back to exact merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields
the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from tellerhouse.llm.arrays import lengths_to_offsets, owners, ranges

# Words of up to this many symbols use vectorized merging, which is quadratic in word length.
SHORT_WORD_LENGTH = 48

_NOT_FOUND = np.iinfo(np.int32).max


class _PairMap:
    """Vectorized lookup table from pairs of small integers to integers. Missing keys map to ``_NOT_FOUND``."""

    def __init__(self, entries: dict[tuple[int, int], int]) -> None:
        self._keys = pd.Index(
            [first << 32 | second for first, second in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), _NOT_FOUND], np.int32)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        return self._values[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)


class MergeTable:
    """BPE merge rules. ``merges`` lists (left, right, merged) token ids in priority order.

    A *symbol* is a base token that is not produced by any merge.
    """

    def __init__(
        self, merges: Sequence[tuple[int, int, int]], vocabulary_size: int
    ) -> None:
        self._merges = np.array(merges, np.int32).reshape(-1, 3)
        self._ranks = _PairMap(
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        )
        self._made_at = np.full(vocabulary_size, -1, np.int32)
        self._made_at[self._merges[:, 2]] = np.arange(len(merges))

        transitions: dict[tuple[int, int], int] = {}
        tokens_by_state = {}
        for token, symbols in self._sound_spellings().items():
            state = 0
            for symbol in symbols:
                state = transitions.setdefault((state, symbol), len(transitions) + 1)
            tokens_by_state[state] = token
        self._trie = _PairMap(transitions)
        self._token_at = np.array(
            [tokens_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as a flat symbol array with offsets. Return the tokens and their offsets."""
        greedy_tokens, greedy_offsets = self.propose(symbols, offsets)
        # A word never has more tokens than symbols, so it can be rewritten in place.
        tokens = np.empty_like(symbols)
        counts = np.diff(greedy_offsets)
        starts = offsets[:-1]
        tokens[ranges(starts, counts)] = greedy_tokens
        for word_ids, exact in self._merge_exactly(
            symbols, offsets, self.refuted(greedy_tokens, greedy_offsets)
        ):
            counts[word_ids] = exact.shape[1]
            tokens[starts[word_ids, None] + np.arange(exact.shape[1])] = exact
        return tokens[ranges(starts, counts)], lengths_to_offsets(counts)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match. Return the tokens and their offsets."""
        word_end = offsets[1:][owners(offsets)]
        starts = np.arange(len(symbols))
        longest_match = symbols.copy()
        match_end = starts + 1
        states = np.zeros(len(symbols), np.int32)
        depth = 0
        while len(starts):
            states = self._trie.get(states, symbols[starts + depth])
            starts = starts[states != _NOT_FOUND]
            states = states[states != _NOT_FOUND]
            depth = depth + 1
            tokens = self._token_at[states]
            matched = starts[tokens >= 0]
            longest_match[matched], match_end[matched] = (
                tokens[tokens >= 0],
                matched + depth,
            )
            active = starts + depth < word_end[starts]
            starts, states = starts[active], states[active]

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1][np.diff(offsets) > 0]
        while len(positions):
            is_token_start[positions] = True
            positions = match_end[positions[match_end[positions] < word_end[positions]]]
        return (
            longest_match[is_token_start],
            lengths_to_offsets(is_token_start)[offsets],
        )

    def refuted(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        word_ids = owners(offsets)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        compatible = self._compatible(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NOT_FOUND)
        )
        return np.unique(word_ids[pairs[~compatible]])

    def _merge_exactly(
        self, symbols: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges to the selected words, lowest rank first, breaking ties by leftmost position.

        Yields word indices with a matrix of their tokens. Words of equal length are merged one step as a batch,
        then combined with the words that started one symbol shorter.
        """
        lengths = np.diff(offsets)[word_ids]
        for idx in word_ids[lengths > SHORT_WORD_LENGTH]:
            yield np.array([idx]), np.array(
                [self._merge_long(symbols[offsets[idx] : offsets[idx + 1]].tolist())]
            )
        active_ids = word_ids[:0]
        tokens = np.empty((0, SHORT_WORD_LENGTH), symbols.dtype)
        for length in range(SHORT_WORD_LENGTH, 1, -1):
            new_ids = word_ids[lengths == length]
            active_ids = np.concatenate([active_ids, new_ids])
            tokens = np.concatenate(
                [tokens, symbols[offsets[new_ids, None] + np.arange(length)]]
            )
            ranks = self._ranks.get(tokens[:, :-1], tokens[:, 1:])
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active_ids)), positions]
            done = min_ranks == _NOT_FOUND
            yield active_ids[done], tokens[done]
            keep_mask = ~done[:, None] & (np.arange(length) != positions[:, None])
            active_ids = active_ids[~done]
            tokens = tokens[keep_mask].reshape(-1, length - 1)
            tokens[np.arange(len(active_ids)), positions[~done]] = self._merges[
                min_ranks[~done], 2
            ]
        yield active_ids, tokens

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single word in O(n log n), using a heap of merges over a linked list of tokens."""
        rules = self._rules
        tokens: list[int | None] = [None, *symbols, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap = [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in rules
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if rules.get((tokens[pos], tokens[right])) != rule:
                continue
            tokens[pos], tokens[right] = rule[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if next_rule := rules.get((tokens[left], tokens[next_pos[left]])):
                    heapq.heappush(heap, (next_rule, left))
        return [token for token in tokens if token is not None]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self._merges.tolist())
        }

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by any merge ranked below ``rank_limit``.

        The merges that produced the two tokens are undone in reverse order. At each step, the two tokens at
        the boundary must not have a merge rule that takes priority over the one just undone.
        """
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks.get(left, right) < rank_limit
            compatible[pairs[crosses_boundary]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            active = ~crosses_boundary & (last_rank >= 0)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            undo_right = self._made_at[right] == last_rank
            left = np.where(undo_right, left, self._merges[last_rank, 1])
            right = np.where(undo_right, self._merges[last_rank, 0], right)
            # Equal-rank merges apply left to right, so one across the boundary precedes one in the right token.
            rank_limit = last_rank + undo_right
        return compatible

    def _sound_spellings(self) -> dict[int, tuple[int, ...]]:
        """Return the symbols of each token whose text encodes back to itself. Greedy matching may use only these."""
        left, right, merged = self._merges.T
        ranks = np.arange(len(merged))
        in_order = (self._made_at[merged] == ranks) & (
            np.maximum(self._made_at[left], self._made_at[right]) < ranks
        )
        symbols_by_token = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._made_at < 0).tolist()
        }
        for first, second, token in self._merges[
            in_order & self._compatible(left, right, ranks)
        ].tolist():
            if first in symbols_by_token and second in symbols_by_token:
                symbols_by_token[token] = (
                    symbols_by_token[first] + symbols_by_token[second]
                )
        return symbols_by_token
