"""Vectorized 64-bit hash functions that avoid a Python call per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.ragged import lengths_to_offsets, concat_ranges, unpack_bytes

GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 8
# Chunk size that keeps the hashes in the CPU cache between mixing steps.
_CACHED_VALUES = 2**14
_BYTE_PREFIX_MASKS = np.array(
    [256**count - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 output function. ``seed`` selects a member of the hash family."""
    hashes = np.empty_like(values)
    for start in range(0, len(values), _CACHED_VALUES):
        chunk_slice = slice(start, start + _CACHED_VALUES)
        chunk = np.add(
            values[chunk_slice],
            (seed + 1) * GOLDEN_RATIO % 2**64,
            out=hashes[chunk_slice],
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            chunk ^= chunk >> shift
            chunk *= multiplier
        chunk ^= chunk >> 31
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash all bytes of each string. The array must not contain nulls."""
    data, offsets = unpack_bytes(strings)
    return hash_ranges(data, offsets[:-1], np.diff(offsets))


def hash_ranges(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range of ``data`` given by ``offsets`` and ``lengths``.

    The hash is a sum over 8-byte blocks. Each is mixed with its distance from the end, so order and length matter.
    """
    block_view = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, _BLOCK_BYTES)), strides=(1,)
    )

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = block_view[starts] & _BYTE_PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return splitmix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO)

    hashes = hash_blocks(offsets, lengths)
    long_ranges = np.flatnonzero(lengths > _BLOCK_BYTES)
    n_tail_blocks = (lengths[long_ranges] - 1) // _BLOCK_BYTES
    range_ids = np.repeat(long_ranges, n_tail_blocks)
    block_offsets = _BLOCK_BYTES * concat_ranges(
        np.ones_like(long_ranges), n_tail_blocks
    )
    tail_hashes = hash_blocks(
        offsets[range_ids] + block_offsets, lengths[range_ids] - block_offsets
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes
