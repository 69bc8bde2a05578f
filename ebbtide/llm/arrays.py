"""Executor-side NumPy helpers shared by several operators.

Ragged arrays are stored as a flat array of values plus offsets (``bounds``), as in Arrow: list ``i``
is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_RANGES_PER_BATCH = 2**15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_true(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each list."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and, for each rank, the index of one occurrence."""
    order = np.argsort(keys)
    run_offsets = get_run_offsets(keys[order])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = get_parent_indices(run_offsets)
    return ranks, order[run_offsets[:-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Salt the hashes so that equal hashes stay equal only if their salts match."""
    return hashes + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_GAMMA


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _RANGES_PER_BATCH):
        batch = slice(batch_start, batch_start + _RANGES_PER_BATCH)
        block_counts = np.maximum((ends[batch] - starts[batch] + 7) >> 3, 1)
        bounds = lengths_to_offsets(block_counts)
        positions = np.repeat(
            starts[batch] - 8 * bounds[:-1], block_counts
        ) + np.arange(0, 8 * bounds[-1], 8)
        remaining = np.repeat(ends[batch], block_counts) - positions
        terms = mix64(
            salt_hashes(
                mix64(blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
                remaining,
            )
        )
        hashes[batch] = np.diff(np.cumsum(terms)[bounds[1:] - 1], prepend=np.uint64(0))
    return hashes


def to_byte_buffer(cells: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary column, treating nulls as empty."""
    cells = cells.cast(pa.large_binary()).fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.chunk(0) if cells.num_chunks == 1 else cells.combine_chunks()
    if not len(cells):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one list."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each list of unsigned integers as one binary value, seven bits per byte."""
    values = values.astype(np.uint64)
    max_width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_width), np.uint8)
    is_used = np.empty((len(values), max_width), bool)
    has_more = np.ones(len(values), bool)
    for byte_index in range(max_width):
        is_used[:, byte_index], low_bits = has_more, values.astype(np.uint8) & 127
        values >>= 7
        has_more = values > 0
        encoded[:, byte_index] = low_bits | (has_more.view(np.uint8) << 7)
    data = encoded[is_used]
    return to_binary_array(
        data, np.flatnonzero(np.concatenate([[True], data < 128]))[bounds]
    )


def unpack(cells: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and offsets."""
    data, byte_bounds = to_byte_buffer(cells)
    last_byte_indices = np.flatnonzero(data < 128)
    widths = np.diff(last_byte_indices, prepend=-1).astype(np.uint8)
    values = data[last_byte_indices].astype(np.uint64)
    for offset_from_end in range(1, widths.max(initial=0)):
        has_more = (widths > offset_from_end).view(np.uint8)
        values <<= 7 * has_more
        values |= data[last_byte_indices - offset_from_end] & (127 * has_more)
    return values, np.searchsorted(last_byte_indices, byte_bounds)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each list, then :func:`pack` it. Lists must be ascending and non-empty."""
    deltas = values.astype(np.uint64)
    deltas[1:] = np.diff(deltas)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_ascending(cells: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_ascending` into values and offsets."""
    deltas, bounds = unpack(cells)
    values = np.cumsum(deltas)
    values -= np.repeat(values[bounds[:-1]] - deltas[bounds[:-1]], np.diff(bounds))
    return values, bounds


def iter_chunk_slices(texts: ArrowColumn, chunk_bytes: int = 2**20) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes, so memory use is independent of batch size.

    An oversized text is never split. Empty input yields one empty slice.
    """
    _, bounds = to_byte_buffer(texts)
    chunk_offsets = (
        get_run_offsets(bounds[:-1] // chunk_bytes).tolist() if len(texts) else [0, 0]
    )
    return (slice(start, end) for start, end in pairwise(chunk_offsets))
