"""Compute MinHash signatures for all passages of a text without enumerating the passages.

In the Cartesian tree of a text's token hashes, each node is the minimum of its subtree. All passages that lie within
the subtree and include the node therefore have the same MinHash, and form one *compact window*. Only about 2n / w
nodes have a subtree of w tokens or more. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large
Language Model Memorization Evaluation", 2023.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.hashing import GOLDEN_RATIO, splitmix64
from tillbook.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillbook.llm.words import hash_words

_TOKENS_PER_TABLE = 2**13
_LOW_32_BITS_MASK = 2**32 - 1
# The multiplier spreads positions evenly over 32 bits, and its modular inverse recovers them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class Tokens(NamedTuple):
    """Word shingles for a batch of texts: their hashes, per-text offsets, and spans in code points."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Tokens:
        """Build word shingles from texts. Case and punctuation are significant; the type of whitespace is not."""
        return cls(*hash_words(texts)).runs(shingle_words)

    def runs(self, length: int) -> Tokens:
        """Return one token for each n-gram of ``length`` consecutive tokens within a text."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        start_indices = concat_ranges(self.offsets[:-1], counts)
        # Build a polynomial rolling hash of each n-gram by doubling, following the binary digits of its length.
        rolling, span = self.hashes, 1
        for bit in f"{length:b}"[1:]:
            rolling = rolling[:-span] + rolling[span:] * pow(GOLDEN_RATIO, span, 2**64)
            span = 2 * span
            if bit == "1":
                rolling = rolling[:-1] + self.hashes[span:] * pow(
                    GOLDEN_RATIO, span, 2**64
                )
                span = span + 1
        return Tokens(
            splitmix64(rolling[start_indices]),
            lengths_to_offsets(counts),
            self.starts[start_indices],
            self.ends[length - 1 :][start_indices],
        )

    def found_in(self, other: Tokens) -> np.ndarray:
        """Return whether each token of the i-th text also occurs in the i-th text of ``other``."""
        probe_keys, build_keys = (
            side.hashes + offsets_to_segment_ids(side.offsets).view(np.uint64)
            for side in (self, other)
        )
        found = np.zeros(len(probe_keys), bool)
        # Process texts in small chunks so the hash table fits in the CPU cache.
        chunk_bounds = np.flatnonzero(
            np.diff(other.offsets[:-1] // _TOKENS_PER_TABLE, prepend=-1, append=-1)
        )
        for probe_range, build_range in zip(
            pairwise(self.offsets[chunk_bounds]), pairwise(other.offsets[chunk_bounds])
        ):
            found[slice(*probe_range)] = pc.is_in(
                probe_keys[slice(*probe_range)],
                pa.array(build_keys[slice(*build_range)]),
            )
        return found


class Windows(NamedTuple):
    """Compact windows sorted by position. Each covers the passages within ``[left, right)`` that contain ``centre``."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> Windows:
    """Build each text's Cartesian tree level by level, returning nodes whose subtrees have at least ``width`` tokens."""
    # Encode the position in the low 32 bits so the minimum also gives the argmin. Hashing the position keeps the tree
    # shallow for runs of equal tokens.
    keys = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    keys.view("<u4")[::2] = np.arange(len(keys), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    levels = [np.empty((3, 0), np.int64)]
    left, right = offsets[:-1], offsets[1:]
    while len(active_indices := np.flatnonzero(right - left >= width)):
        left = left[active_indices]
        right = right[active_indices]
        minima = np.minimum.reduceat(keys[: right[-1] + 1], _interleave(left, right))[
            ::2
        ]
        centres = (minima * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK).view(np.int64)
        levels.append(np.array([left, centres, right]))
        left = _interleave(left, centres + 1)
        right = _interleave(centres, right)
    nodes = np.concatenate(levels, axis=1)
    return Windows(*nodes.take(np.argsort(nodes[1], kind="stable"), axis=1))


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), np.int64)
    interleaved[::2], interleaved[1::2] = even, odd
    return interleaved


def group_windows_by_minhash(
    tokens: Tokens, width: int, seeds: Iterable[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group passages of ``width`` tokens that have the same MinHash for every seed.

    The passage start positions of a compact window form an interval, so the groups are an interval join of the windows
    across hash functions. Return each group's signature and the start token indices of its first and last passages.
    """
    intervals = []
    for seed in seeds:
        left, centre, right = build_compact_windows(
            splitmix64(tokens.hashes, seed), tokens.offsets, width
        )
        intervals.append(
            (
                np.maximum(left, centre - width + 1),
                np.minimum(centre, right - width),
                centre,
                seed,
            )
        )
    is_group_start = np.zeros(len(tokens.hashes), bool)
    for min_starts, *_ in intervals:
        is_group_start[min_starts] = True
    first_starts = np.flatnonzero(is_group_start)
    last_starts = np.full(len(first_starts), len(tokens.hashes))
    signatures = np.zeros(len(first_starts), np.uint64)
    for min_starts, max_starts, centre, seed in intervals:
        is_window_start = np.zeros_like(is_group_start)
        is_window_start[min_starts] = True
        window_indices = np.cumsum(is_window_start[first_starts]) - 1
        last_starts = np.minimum(last_starts, max_starts[window_indices])
        signatures = splitmix64(
            signatures + tokens.hashes[centre[window_indices]], seed
        )
    return signatures, first_starts, last_starts
