"""A byte-level BPE vocabulary with vectorised merging of pre-tokens.

Pre-tokens are bucketed by length into padded matrices, one pre-token per row. At each step, every row merges its
leftmost lowest-rank pair and shifts the remaining tokens left. The two new adjacent pairs are then looked up in a hash
table. Rows with no merges remaining are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillbook.llm.ragged import (
    factorize,
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    unpack_bytes,
    unpack_lists,
)

# The split pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum pre-token length per matrix, in bytes. Cost is quadratic in row length, so longer pre-tokens use a heap.
_MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 512, 2048)
_ID_BITS = 21
# Sentinel used for row padding and as the rank of pairs that cannot be merged.
_NO_TOKEN = 2**_ID_BITS - 1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


class MergeTable:
    """A linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = [
            (ranks[token[:split]] << _ID_BITS | ranks[token[split:]]) << _ID_BITS | rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._entries = np.full(2**self._bits, -1, np.int64)
        pending = np.array(pairs, np.int64)
        slots = self._home_slots(pending >> _ID_BITS)
        while len(pending):
            free = self._entries[slots] < 0
            self._entries[slots[free]] = pending[free]
            collided = self._entries[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._entries)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair."""
        keys = (left.astype(np.int64) << _ID_BITS | right).ravel()
        slots = self._home_slots(keys)
        found = self._entries[slots]
        probing = np.flatnonzero((found >= 0) & (found >> _ID_BITS != keys))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._entries)
            found[probing] = entries = self._entries[slots[probing]]
            probing = probing[(entries >= 0) & (entries >> _ID_BITS != keys[probing])]
        return (found & _NO_TOKEN).astype(np.int32).reshape(left.shape)

    def rank(self, left: int, right: int) -> int:
        """Look up the merge rank of a single pair."""
        key = left << _ID_BITS | right
        slot = key * _GOLDEN_RATIO % 2**64 >> (64 - self._bits)
        while (entry := self._entries.item(slot)) >= 0 and entry >> _ID_BITS != key:
            slot = (slot + 1) % len(self._entries)
        return entry & _NO_TOKEN

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> (64 - self._bits)).view(
            np.int64
        )


class Vocabulary:
    """BPE tokens indexed by rank, with the pattern that splits text into pre-tokens. A token's rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= _NO_TOKEN
        ):
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte, and ranks below {_NO_TOKEN}"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.splitter = regex.compile(pattern)
        if self.splitter.groups:
            raise ValueError("the split pattern must have no capturing group")
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file containing one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens and per-text offsets."""
        pieces = [
            self.splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        return pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ), lengths_to_offsets(list(map(len, pieces)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        pieces, piece_offsets = self.split(texts)
        ids, offsets = unpack_lists(self.encode_pieces(pieces))
        return ids, offsets[piece_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs to bytes, or to null if it contains an unknown ID."""
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        return pc.binary_join(pack_lists(tokens, offsets), b"")

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each pre-token's IDs. Duplicates are encoded once, and exact vocabulary matches skip merging."""
        piece_indices, unique_pieces = factorize(pieces.cast(pa.binary()))
        data, offsets = unpack_bytes(unique_pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        exact_match_ids = (
            pc.index_in(unique_pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        buckets = np.where(
            exact_match_ids == _NO_TOKEN, np.searchsorted(_MATRIX_WIDTHS, lengths), -1
        )
        # Allocate one slot per byte; each pre-token's IDs go in the leading slots of its byte range.
        ids = np.full(len(data), _NO_TOKEN, np.int32)
        ids[starts[buckets < 0]] = exact_match_ids[buckets < 0]
        for bucket in np.unique(
            buckets[(buckets >= 0) & (buckets < len(_MATRIX_WIDTHS))]
        ):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            ids[positions] = self._merge_rows(
                self._byte_ids[data[positions]], lengths[rows]
            )
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            positions = slice(offsets[row], offsets[row + 1])
            ids[positions] = self._merge_by_heap(
                self._byte_ids[data[positions]].tolist()
            )
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return pack_lists(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        ).take(piece_indices)

    def _merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to sequences of the given lengths, padding each result to its original length."""
        # Pad one column on each side so that every pair has two neighbours.
        columns = np.arange(lengths.max() + 2)
        input_mask = (columns >= 1) & (columns <= lengths[:, None])
        result = np.full(input_mask.shape, _NO_TOKEN, np.int32)
        tokens = result.copy()
        tokens[input_mask] = ids
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        source_rows = np.arange(len(tokens))
        while len(tokens):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged != _NO_TOKEN
            if not active.all():
                result[source_rows[~active], : tokens.shape[1]] = tokens[~active]
                source_rows, tokens, ranks, merge_pos, merged = (
                    array[active]
                    for array in (source_rows, tokens, ranks, merge_pos, merged)
                )
            rows = np.arange(len(merge_pos))
            shift_mask = columns[: ranks.shape[1]] > merge_pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                tokens[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.ranks(
                merged, tokens[rows, merge_pos + 1]
            )
        return result[input_mask]

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one long sequence in the same order as ``_merge_rows``, replacing consumed tokens with padding."""
        ids = [_NO_TOKEN, *ids, _NO_TOKEN]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def make_heap_entry(pos: int) -> tuple[int, int]:
            return self._pairs.rank(ids[pos], ids[next_pos[pos]]), pos

        heap = sorted(map(make_heap_entry, range(len(ids) - 1)))
        while (best := heapq.heappop(heap))[0] != _NO_TOKEN:
            rank, pos = best
            if best == make_heap_entry(pos):
                ids[pos], ids[next_pos[pos]] = rank, _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, make_heap_entry(prev_pos[pos]))
                heapq.heappush(heap, make_heap_entry(pos))
        return ids[1:-1]
