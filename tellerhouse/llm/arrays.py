"""Utilities for ragged arrays, stored as a flat array of values plus the start offset of each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive indices beginning at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def unpack(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, read-only ``dtype`` view of a string or binary array, along with its row offsets."""
    _, offset_buffer, data_buffer = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into one binary value per row. This is the inverse of :func:`unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers bijectively so that every input bit affects the high bits."""
    return (values ^ (values >> np.uint64(29))) * _ODD_MULTIPLIER


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, using vectorised union-find with path compression."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
