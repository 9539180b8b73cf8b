"""A prefix tree over ordered sets for batched Jaccard similarity search.

Each set is a bitset with one bit per element in the global order, so each tree level covers 64 elements.
Sets with a common prefix share a path, and a probe's overlap with that path is computed once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np


@dataclass(frozen=True)
class BitSets:
    """A batch of bitsets. ``bits`` may omit elements unique to one set; ``sizes`` still counts them."""

    bits: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> BitSets:
        return BitSets(self.bits[indices], self.sizes[indices])

    def remaining(self) -> np.ndarray:
        """Return suffix popcounts: for each set and depth, the number of set bits from that depth onward."""
        counts = np.zeros((len(self.bits), self.bits.shape[1] + 1), np.int32)
        counts[:, :-1] = np.bitwise_count(self.bits)
        return counts[:, ::-1].cumsum(axis=1, dtype=np.int32)[:, ::-1]


@dataclass
class _Node:
    """A trie node whose ``members`` share a prefix up to depth ``stop``; its incoming edge begins at ``start``."""

    members: np.ndarray
    start: int
    stop: int
    smallest_size: int
    longest_rest: int
    children: list[_Node] = field(default_factory=list)


def build_bit_matrix(
    row_indices: np.ndarray, elements: np.ndarray, n_sets: int, n_elements: int
) -> np.ndarray:
    """Build a matrix of 64-bit words for ``n_sets`` sets of elements below ``n_elements``, with the given bits set."""
    bits = np.zeros((n_sets, n_elements // 64 + 1), np.uint64)
    masks = np.uint64(1) << (elements % 64).astype(np.uint64)
    np.bitwise_or.at(
        bits.reshape(-1), row_indices * bits.shape[1] + elements // 64, masks
    )
    return bits


def is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether Jaccard similarity (overlap / union) meets the threshold, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class PrefixTree:
    """A path-compressed trie of one or more sets."""

    def __init__(self, sets: BitSets) -> None:
        self._sets = sets
        self._remaining = sets.remaining()
        self._root = self._node(np.arange(len(sets.bits)), 0)
        stack = [self._root]
        while stack:
            node = stack.pop()
            if node.stop < sets.bits.shape[1]:
                branches: dict[int, list[int]] = {}
                for member, word in zip(
                    node.members.tolist(), sets.bits[node.members, node.stop].tolist()
                ):
                    branches.setdefault(word, []).append(member)
                node.children = [
                    self._node(np.array(members), node.stop)
                    for members in branches.values()
                ]
                stack += node.children

    def search(
        self, probes: BitSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each stored set that matches any probe, with the indices of the matching probes.

        A subtree is pruned for a probe when its overlap upper bound misses the threshold even for the subtree's
        smallest set. The bound is the overlap so far plus the smaller of the probe's suffix size and the
        largest suffix size in the subtree.
        """
        probe_suffix_sizes = probes.remaining()
        stack = [
            (
                self._root,
                np.arange(len(probes.bits)),
                np.zeros(len(probes.bits), np.int64),
            )
        ]
        while stack:
            node, candidates, overlap = stack.pop()
            edge = slice(node.start, node.stop)
            intersection = (
                probes.bits[candidates, edge] & self._sets.bits[node.members[0], edge]
            )
            overlap = overlap + np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = overlap + np.minimum(
                probe_suffix_sizes[candidates, node.stop], node.longest_rest
            )
            can_match = is_similar(
                max_overlap, probes.sizes[candidates] + node.smallest_size, threshold
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            if node.children:
                stack += [(child, candidates, overlap) for child in node.children]
                continue
            for member in node.members.tolist():
                matches = candidates[
                    is_similar(
                        overlap,
                        probes.sizes[candidates] + self._sets.sizes[member],
                        threshold,
                    )
                ]
                if len(matches):
                    yield member, matches

    def _node(self, members: np.ndarray, start: int) -> _Node:
        suffixes = self._sets.bits[members, start:]
        mismatches = np.flatnonzero((suffixes != suffixes[0]).any(axis=0))
        stop = start + (int(mismatches[0]) if len(mismatches) else suffixes.shape[1])
        return _Node(
            members,
            start,
            stop,
            self._sets.sizes[members].min(),
            self._remaining[members, stop].max(),
        )
