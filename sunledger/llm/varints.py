"""Varint encoding of unsigned integer lists as binary values, with seven data bits per byte.

Spark uses eight bytes for each element of an array of longs. Counts and frequency ranks are mostly
small and take one or two bytes as varints. Encoding is vectorized across all lists in a column, so
many short lists cost no more than a few long ones.
"""

import numpy as np
import pyarrow as pa

from sunledger.llm.words import offsets

_CONTINUATION_BIT = 0x80


def pack_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list ``values[bounds[i]:bounds[i + 1]]`` as one binary value."""
    remaining = values.astype(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    starts = offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(starts[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_lists` into ``values`` and ``bounds``."""
    encoded = packed.to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    last_byte_idx = np.flatnonzero(data < _CONTINUATION_BIT)
    sizes = np.diff(last_byte_idx, prepend=-1).astype(np.uint8)
    values = data[last_byte_idx].astype(np.uint64)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = (
            values[pending] << 7 | data[last_byte_idx[pending] - i] - _CONTINUATION_BIT
        )
    return values, last_byte_idx.searchsorted(offsets(list(map(len, encoded))))


def pack_sorted(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode non-empty ascending lists and pack them with :func:`pack_lists`."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack_lists(deltas, bounds)


def unpack_sorted(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_sorted` into ``values`` and ``bounds``."""
    deltas, bounds = unpack_lists(packed)
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums
        - np.repeat(prefix_sums[bounds[:-1]] - deltas[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
