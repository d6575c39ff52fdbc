"""Vectorised word splitting and hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.hashing import hash_ranges
from tillbook.llm.ragged import lengths_to_offsets, pack_bytes, unpack_bytes


class Words(NamedTuple):
    """A flat, ordered array of words with per-text ``offsets``."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. The input must not contain nulls."""
    data, byte_offsets = unpack_bytes(texts)
    in_word, starts, ends = _find_words(data, byte_offsets)
    offsets = np.searchsorted(starts, byte_offsets)
    values = pack_bytes(data[in_word], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return Words(values, offsets)


def hash_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, per-text offsets, and word start and end positions in code points.

    Words match those of ``split_words`` but are read in place, without copying.
    """
    data, byte_offsets = unpack_bytes(texts)
    _, starts, ends = _find_words(data, byte_offsets)
    offsets = np.searchsorted(starts, byte_offsets)
    split_points = np.append(starts, len(data))
    # Whitespace is one byte per character, so including it after a word does not affect the extra byte count.
    extra_bytes = lengths_to_offsets(
        np.diff(split_points)
        - pc.utf8_length(pack_bytes(data, split_points).view(pa.string())).to_numpy()
    )
    text_starts = np.repeat(
        byte_offsets[:-1] - extra_bytes[offsets[:-1]], np.diff(offsets)
    )
    spans = (
        starts - extra_bytes[:-1] - text_starts,
        ends - extra_bytes[1:] - text_starts,
    )
    return hash_ranges(data, starts, ends - starts), offsets, *spans


def _find_words(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the bytes inside words, and each word's start and end byte offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    return (
        in_word,
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each text."""
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            texts.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
