"""Incremental token counting that avoids re-encoding whole texts after edits.

Each document stores a segment tree whose leaves are short runs of pre-tokens. Each node holds the character and token
counts of its subtree. An edit uses the character counts to find the leaf just before it, then re-splits the text from
there until a pre-token ends on an existing leaf boundary. Only those pre-tokens are re-encoded, and only their leaves
and ancestors are updated.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text, with_arrow_columns
from tillbook.llm.ragged import lengths_to_offsets, concat_ranges, segment_sum
from tillbook.llm.vocabulary import Vocabulary

LEAF_PIECES = 16
# Leaves are split when insertions grow them beyond this many pre-tokens.
_MAX_LEAF_PIECES = 4 * LEAF_PIECES
# The split pattern's lookahead past a pre-token and its trailing whitespace, in characters.
_LOOKAHEAD = 4
_TREE_COLUMNS = "n_tokens long, char_sums array<long>, token_sums array<long>"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums`` (node i has children 2i, 2i + 1).

    A null or empty text has one empty leaf and no tokens. Each row is counted in full and independently, including
    duplicate rows.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        pieces, piece_offsets = vocabulary.split(texts)
        piece_lengths = pc.utf8_length(pieces).to_numpy()
        if piece_lengths.sum() != pc.utf8_length(texts).to_numpy().sum():
            raise ValueError("the split pattern must match every character")
        n_leaves = -(-np.diff(piece_offsets) // LEAF_PIECES)
        leaf_starts = np.repeat(
            piece_offsets[:-1], n_leaves
        ) + LEAF_PIECES * concat_ranges(np.zeros_like(n_leaves), n_leaves)
        leaf_offsets = np.append(leaf_starts, len(pieces))
        leaf_chars = segment_sum(piece_lengths, leaf_offsets).tolist()
        leaf_tokens = _count_leaf_tokens(vocabulary, pieces, leaf_offsets)
        spans = [slice(*pair) for pair in pairwise(lengths_to_offsets(n_leaves))]
        return _tree_columns(
            [_build_segment_tree(leaf_chars[span]) for span in spans],
            [_build_segment_tree(leaf_tokens[span]) for span in spans],
        )

    return with_arrow_columns(docs, compute, _TREE_COLUMNS, sanitize_text(text))


def apply_edits(
    counted_docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    edits: str = "edits",
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or a previous call, updating the text, tree and ``n_tokens``.

    ``edits`` is a list of (``start``, ``removed``, ``inserted``), measured in code points from 0 and applied
    sequentially. Out-of-range positions are clamped to the text. A null list, edit or start is a no-op, a null
    ``removed`` is treated as 0, and a null ``inserted`` or text as empty. ``encoded_chars`` reports the number of
    characters re-encoded.
    """

    def compute(
        texts: pa.Array, char_sums: pa.Array, token_sums: pa.Array, edit_lists: pa.Array
    ) -> dict[str, pa.Array]:
        buffers = list(
            map(
                _EditBuffer,
                texts.to_pylist(),
                _as_lists(char_sums),
                _as_lists(token_sums),
            )
        )
        for buffer, doc_edits in zip(buffers, edit_lists.to_pylist()):
            for edit in doc_edits or []:
                if edit and edit["start"] is not None:
                    buffer.edit(
                        edit["start"],
                        edit["removed"] or 0,
                        edit["inserted"] or "",
                        vocabulary.splitter,
                    )
        changed_leaves = [
            pieces for buffer in buffers for pieces in buffer.changed.values()
        ]
        all_pieces = pa.array(list(chain.from_iterable(changed_leaves)), pa.string())
        counts = iter(
            _count_leaf_tokens(
                vocabulary,
                all_pieces,
                lengths_to_offsets(list(map(len, changed_leaves))),
            )
        )
        for buffer in buffers:
            for leaf in buffer.changed:
                _set_leaf(buffer.token_sums, leaf, next(counts))
        return _tree_columns(
            [buffer.char_sums for buffer in buffers],
            [buffer.token_sums for buffer in buffers],
        ) | {
            text: pa.array([buffer.text for buffer in buffers], pa.string()),
            "encoded_chars": pa.array(
                [sum(map(len, chain(*buffer.changed.values()))) for buffer in buffers]
            ),
        }

    schema = f"{_TREE_COLUMNS}, `{text}` string, encoded_chars long"
    return with_arrow_columns(
        counted_docs,
        compute,
        schema,
        sanitize_text(text),
        *map(F.col, ("char_sums", "token_sums", edits)),
    )


class _EditBuffer:
    """A document being edited. Token counting for ``changed`` leaves is deferred and batched across buffers."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]):
        self.text = text
        self.char_sums = char_sums
        self.token_sums = token_sums
        self.changed: dict[int, list[str]] = {}

    def edit(
        self, start: int, removed: int, inserted: str, splitter: regex.Pattern
    ) -> None:
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        context_start = start
        while context_start and self.text[context_start - 1].isspace():
            context_start -= 1
        first_leaf, position = _find_leaf(self.char_sums, context_start - _LOOKAHEAD)
        last_leaf, boundary = _find_leaf(self.char_sums, end - 1)
        boundary += _get_leaf(self.char_sums, last_leaf) + len(inserted) - (end - start)
        self.text = self.text[:start] + inserted + self.text[end:]

        pieces = []
        matches = splitter.finditer(self.text, position)
        while position != boundary:
            if position < boundary:
                pieces.append(next(matches)[0])
                position += len(pieces[-1])
            else:
                last_leaf += 1
                boundary += _get_leaf(self.char_sums, last_leaf)
        self._refill(first_leaf, last_leaf - first_leaf + 1, pieces)

    def _refill(self, first_leaf: int, n_leaves: int, pieces: list[str]) -> None:
        """Distribute pre-tokens evenly across consecutive leaves."""
        if len(pieces) > n_leaves * _MAX_LEAF_PIECES:
            n_required = len(pieces) // LEAF_PIECES
            self._insert_leaves(first_leaf, n_required - n_leaves)
            n_leaves = n_required
        for i in range(n_leaves):
            leaf_pieces = self.changed[first_leaf + i] = pieces[
                i * len(pieces) // n_leaves : (i + 1) * len(pieces) // n_leaves
            ]
            _set_leaf(self.char_sums, first_leaf + i, sum(map(len, leaf_pieces)))

    def _insert_leaves(self, index: int, count: int) -> None:
        n_used = max(_find_leaf(self.char_sums, self.char_sums[1] - 1)[0], index) + 1

        def expand_tree(tree: list[int]) -> list[int]:
            leaves = tree[len(tree) // 2 :]
            return _build_segment_tree(
                leaves[:index] + [0] * count + leaves[index:n_used]
            )

        self.char_sums, self.token_sums = expand_tree(self.char_sums), expand_tree(
            self.token_sums
        )
        self.changed = {
            leaf + count * (leaf >= index): pieces
            for leaf, pieces in self.changed.items()
            if leaf < n_used
        }


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _get_leaf(tree: list[int], leaf: int) -> int:
    return tree[len(tree) // 2 + leaf]


def _set_leaf(tree: list[int], leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


def _find_leaf(char_sums: list[int], position: int) -> tuple[int, int]:
    """Return the index and start offset of the leaf containing ``position``, or the first leaf if it is negative."""
    node, start = 1, 0
    while node < len(char_sums) // 2:
        node *= 2
        if position >= start + char_sums[node]:
            start += char_sums[node]
            node += 1
    return node - len(char_sums) // 2, start


def _count_leaf_tokens(
    vocabulary: Vocabulary, pieces: pa.Array, leaf_offsets: np.ndarray
) -> list[int]:
    return segment_sum(
        vocabulary.encode_pieces(pieces).value_lengths().to_numpy(), leaf_offsets
    ).tolist()


def _as_lists(trees: pa.Array) -> list[list[int]]:
    return [tree.tolist() for tree in trees.to_numpy(zero_copy_only=False)]


def _tree_columns(
    char_sums: list[list[int]], token_sums: list[list[int]]
) -> dict[str, pa.Array]:
    columns = {
        "n_tokens": [tree[1] for tree in token_sums],
        "char_sums": char_sums,
        "token_sums": token_sums,
    }
    return {name: pa.array(values) for name, values in columns.items()}
