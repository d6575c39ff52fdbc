"""Find approximate passage matches within an edit budget using a q-gram filter followed by banded alignment.

An edit changes at most q of a passage's m - q + 1 q-grams, so a match with k edits keeps at least m - q + 1 - kq of
them (the q-gram lemma), and these lie on k + 1 adjacent diagonals. Only bands of diagonals with that many shared
q-grams are aligned, and the filter has no false negatives. See Rasmussen, Stoye and Myers, "Efficient q-Gram Filters
for Finding All Epsilon-Matches over a Given Length", 2006.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_SPACE = ord(" ")
# Padding sentinel between texts that never matches.
_GAP = 0
_IS_SEPARATOR = np.array(
    [code < 128 and not chr(code).isalnum() for code in range(129)]
)
_MULTIPLIER = np.uint32(0x9E3779B1)
# A hit is packed into one integer: the diagonal in this many low bits, and the passage index in the high bits.
_DIAGONAL_BITS = 40
# Batch sizes that bound memory usage.
_HITS_PER_STEP = 2**20
_BANDS_PER_STEP = 2**12
# Local alignment scores +1 per character and subtracts this per edit, so unrelated text scores negatively.
_EDIT_COST = 2


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching.

    Texts are lowercased, and each run of ASCII whitespace and punctuation is collapsed to one space. A text matches if
    it contains an entire item, or a substring of at least ``passage_chars`` starting anywhere in one. The edit budget
    is ``error_rate`` times the matched length, capped so that at least one q-gram stays intact. Items shorter than
    ``min_chars`` are skipped because they would match almost everywhere.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_chars: int = 100
    min_chars: int = 24

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= min(self.min_chars, self.passage_chars)
            or not 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "q must lie between 1 and the length of a passage, and error_rate from 0 to under 1"
            )


class _NormalisedTexts(NamedTuple):
    """Normalised texts concatenated in ``chars``, each preceded by padding, with their start and end offsets."""

    chars: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sources: np.ndarray
    source_starts: np.ndarray

    def position_in_text(
        self, text_idx: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Map a position in ``chars``, clamped to the text's bounds, to a code point offset in the original text."""
        return (
            self.sources[
                np.clip(position, self.starts[text_idx], self.ends[text_idx] - 1)
            ]
            - self.source_starts[text_idx]
        )


class QGramIndex:
    """A q-gram index over items, each split into equal-length passages of at least ``passage_chars``.

    Any match of at least twice that length contains a shorter match. Each passage is therefore indexed with enough
    trailing overlap to cover any such shorter match that starts within it.
    """

    def __init__(self, items: pa.Array, config: MatchConfig):
        self._q = q = config.q
        normalised = _normalise_texts(items, gap=1)
        sizes = normalised.ends - normalised.starts
        n_parts = np.where(
            sizes >= config.min_chars, np.maximum(sizes // config.passage_chars, 1), 0
        )
        self._item = item = offsets_to_segment_ids(lengths_to_offsets(n_parts))
        self._part = part = concat_ranges(np.zeros_like(n_parts), n_parts)
        self._starts, ends = (
            normalised.starts[item] + boundary * sizes[item] // n_parts[item]
            for boundary in (part, part + 1)
        )
        self._chars, self._lengths = normalised.chars, ends - self._starts
        self._reaches = (
            np.minimum(ends + 2 * config.passage_chars - 2, normalised.ends[item])
            - self._starts
        )
        self._shortest = np.minimum(self._lengths, config.passage_chars)
        self._longest = np.minimum(self._reaches, 2 * config.passage_chars - 1)
        lengths = np.arange(2 * config.passage_chars)
        self._allowed = np.minimum(
            (lengths * config.error_rate).astype(np.int64), (lengths - q) // q
        )
        self._budgets = self._allowed[self._longest]
        thresholds = np.stack(
            [lengths - q + 1 - self._allowed * q, lengths - self._allowed * _EDIT_COST]
        )
        thresholds[:, config.passage_chars :] = np.minimum.accumulate(
            thresholds[:, config.passage_chars :], axis=1
        )
        self._min_hits, self._min_gains = thresholds[:, self._longest]
        n_grams = self._reaches - q + 1

        passage = offsets_to_segment_ids(lengths_to_offsets(n_grams))
        positions = concat_ranges(self._starts, n_grams)
        self._slot_bits = (8 * len(positions) + 1).bit_length()
        slots = self._slots(self._chars)[positions]
        self._slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._slot_bits)
        ).astype(np.int32)
        self._slot_used = np.diff(self._slot_offsets) > 0
        # Adding a text position to an entry gives the packed hit.
        self._entries = (
            (passage << _DIAGONAL_BITS) - (positions - self._starts[passage])
        )[np.argsort(slots)]

    def search(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the best match per passage and text (leftmost on ties) and the offsets of each text's matches.

        If a text matches no full passage of an item, fall back to the best substring match starting in each passage.
        """
        # Pad enough that no alignment can span two texts or run past the array bounds.
        max_span = int(self._reaches.max(initial=0) + self._budgets.max(initial=0))
        normalised = _normalise_texts(
            texts, gap=max_span + int(self._budgets.max(initial=0)) + 1
        )
        bands = self._filter(normalised.chars)
        bands = np.concatenate(
            [
                bands[:0],
                *(
                    self._promising(normalised.chars, batch)
                    for batch in _batch_bands(bands)
                ),
            ]
        )
        passage, diagonal = np.divmod(bands, 2**_DIAGONAL_BITS)
        lengths = self._lengths[passage]
        alignments = [
            self._matches(
                normalised.chars,
                passage,
                diagonal,
                np.zeros_like(passage),
                lengths,
                lengths,
            )
        ]

        def pack_item_text_key(passage: np.ndarray, position: np.ndarray) -> np.ndarray:
            return (self._item[passage] << _DIAGONAL_BITS) + np.searchsorted(
                normalised.starts, position
            )

        has_full_match = np.isin(
            pack_item_text_key(passage, diagonal + max_span),
            pack_item_text_key(alignments[0][0], alignments[0][2]),
        )
        for batch in _batch_bands(bands[~has_full_match]):
            passage, diagonal = np.divmod(batch, 2**_DIAGONAL_BITS)
            counts = np.minimum(self._lengths, self._reaches - self._shortest + 1)[
                passage
            ]
            start_offset = concat_ranges(np.zeros_like(counts), counts)
            passage, diagonal = np.repeat(passage, counts), np.repeat(diagonal, counts)
            max_length = np.minimum(
                self._longest[passage], self._reaches[passage] - start_offset
            )
            alignments.append(
                self._matches(
                    normalised.chars,
                    passage,
                    diagonal,
                    start_offset,
                    self._shortest[passage],
                    max_length,
                )
            )
        alignments = np.hstack(alignments)
        passage, start, end, edits = alignments = alignments[
            :, np.lexsort((alignments[2], alignments[1], alignments[3]))
        ]
        text_idx = np.searchsorted(normalised.starts, end) - 1
        _, best_idx = np.unique(
            text_idx * len(self._lengths) + passage, return_index=True
        )
        text_idx, (passage, start, end, edits) = (
            text_idx[best_idx],
            alignments[:, best_idx],
        )
        matches = {
            "item": self._item[passage],
            "passage": self._part[passage],
            "start": normalised.position_in_text(text_idx, start),
            "end": normalised.position_in_text(text_idx, end - 1) + 1,
            "edits": edits,
        }
        return matches, np.searchsorted(text_idx, np.arange(len(texts) + 1))

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions only add false positives to the filter."""
        hashes = np.zeros(max(len(chars) - self._q + 1, 0), np.uint32)
        for shift in range(self._q):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self._slot_bits)

    def _filter(self, chars: np.ndarray) -> np.ndarray:
        """Return the lowest hit of each band with enough hits. A band starts at every diagonal, so bands overlap."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._slot_used.take(slots))
        entry_starts = self._slot_offsets.take(slots[positions])
        counts = self._slot_offsets.take(slots[positions] + 1) - entry_starts
        batch_starts = np.unique(
            np.searchsorted(
                np.cumsum(counts), np.arange(0, counts.sum(), _HITS_PER_STEP), "right"
            )
        )
        bands = [np.empty(0, np.int64)]
        for start, end in zip(batch_starts, [*batch_starts[1:], len(positions)]):
            # Overlap batches by at least one match length so that no match is split at a boundary.
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[end - 1] + 2 * self._longest.max()
                ),
            )
            hits = self._entries.take(
                concat_ranges(entry_starts[batch], counts[batch])
            ) + np.repeat(positions[batch], counts[batch])
            hits.sort()
            min_hits = self._min_hits.min()
            lookahead = hits[min_hits - 1 :]
            band_starts = np.flatnonzero(
                lookahead - hits[: len(lookahead)] <= self._budgets.max()
            )
            passage = hits[band_starts] >> _DIAGONAL_BITS
            hit_counts = (
                np.searchsorted(
                    hits, hits[band_starts] + self._budgets[passage], "right"
                )
                - band_starts
            )
            bands.append(
                np.unique(hits[band_starts[hit_counts >= self._min_hits[passage]]])
            )
        return np.unique(np.concatenate(bands))

    def _promising(self, chars: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Keep the bands whose best local alignment score meets the lower bound for a match within the edit budget."""
        passage, diagonal = np.divmod(bands, 2**_DIAGONAL_BITS)
        indexed_lengths = self._reaches[passage]
        max_edits = int(self._budgets[passage].max())
        text, pattern = self._sides(
            chars,
            diagonal - max_edits,
            self._starts[passage],
            indexed_lengths.max(),
            2 * max_edits + 1,
        )
        cells = np.zeros((2 * max_edits + 1, len(bands)), np.int32)
        min_cost = np.zeros(len(bands), np.int32)
        for row, pattern_chars in enumerate(pattern):
            _advance_alignment_row(
                cells, text[row : row + len(cells)] != pattern_chars, _EDIT_COST
            )
            np.minimum(cells - 1, 0, out=cells)
            np.minimum(
                min_cost, cells.min(axis=0), out=min_cost, where=row < indexed_lengths
            )
        return bands[-min_cost >= self._min_gains[passage]]

    def _matches(self, chars: np.ndarray, *candidate_columns: np.ndarray) -> np.ndarray:
        """Run ``_align`` on the candidates in batches and concatenate the results."""
        batches = _batch_bands(np.column_stack(candidate_columns))
        return np.hstack(
            [
                np.empty((4, 0), np.int64),
                *(self._align(chars, *batch.T) for batch in batches),
            ]
        )

    def _align(
        self,
        chars: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
        start_offset: np.ndarray,
        min_length: np.ndarray,
        max_length: np.ndarray,
    ) -> np.ndarray:
        """Return (passage, start, end, edits) for the best alignment around each diagonal, if within the edit budget.

        The pattern starts ``start_offset`` characters into the passage. Ties on edit count go to the longest match.
        """
        max_edits = int(self._allowed[max_length.max()])
        text_start = diagonal + start_offset - max_edits
        width = 2 * max_edits + 1
        text, pattern = self._sides(
            chars,
            text_start,
            self._starts[passage] + start_offset,
            max_length.max(),
            width,
        )
        # Each cell encodes edits * width + the starting diagonal of its path.
        cells = np.repeat(
            np.arange(width, dtype=np.int32)[:, None], len(passage), axis=1
        )
        best = np.full((4, len(passage)), max_edits + 1)
        for length, pattern_chars in enumerate(pattern, 1):
            _advance_alignment_row(
                cells, text[length - 1 : length - 1 + width] != pattern_chars, width
            )
            if (
                is_valid_length := (min_length <= length) & (length <= max_length)
            ).any():
                edits, start_diagonal = np.divmod(cells.min(axis=0), width)
                improved = np.flatnonzero(
                    is_valid_length
                    & (edits <= np.minimum(best[3], self._allowed[length]))
                )
                end = text_start[improved] + cells[:, improved].argmin(axis=0) + length
                best[:, improved] = (
                    passage[improved],
                    text_start[improved] + start_diagonal[improved],
                    end,
                    edits[improved],
                )
        return best[:, best[3] <= max_edits]

    def _sides(
        self,
        chars: np.ndarray,
        text_start: np.ndarray,
        pattern_start: np.ndarray,
        n_rows: int,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gather the text and pattern characters into matrices with one column per alignment."""
        text = chars.take(text_start + np.arange(n_rows + width)[:, None], mode="clip")
        return text, self._chars.take(
            pattern_start + np.arange(n_rows)[:, None], mode="clip"
        )


def _advance_alignment_row(
    cells: np.ndarray, mismatches: np.ndarray, edit_cost: int
) -> None:
    """Advance the banded alignments by one row, in place. Each row has one cell per diagonal."""
    deletion_costs = cells[1:] + edit_cost
    cells += mismatches * np.int32(edit_cost)
    np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
    for shift in (2**power for power in range((len(cells) - 1).bit_length())):
        np.minimum(cells[shift:], cells[:-shift] + shift * edit_cost, out=cells[shift:])


def _batch_bands(bands: np.ndarray) -> list[np.ndarray]:
    return [
        bands[start : start + _BANDS_PER_STEP]
        for start in range(0, len(bands), _BANDS_PER_STEP)
    ]


def _normalise_texts(texts: pa.Array, gap: int) -> _NormalisedTexts:
    strings = pc.utf8_lower(texts).to_pylist()
    chars = np.frombuffer(
        (" " * gap).join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    gap_starts = lengths_to_offsets([len(text) + gap for text in strings])
    in_gap = np.zeros(len(chars), bool)
    in_gap[gap_starts[:, None] + np.arange(gap)] = True
    is_separator = _IS_SEPARATOR.take(chars, mode="clip")
    source_positions = np.flatnonzero(
        ~(is_separator & np.roll(is_separator, 1)) | in_gap
    )
    chars = np.where(is_separator, np.uint32(_SPACE), chars)
    chars[in_gap] = _GAP
    chars = chars.take(source_positions)
    starts = np.searchsorted(source_positions, gap_starts[:-1] + gap)
    ends = np.searchsorted(source_positions, gap_starts[1:])
    ends -= chars[ends - 1] == _SPACE
    chars[ends] = _GAP
    return _NormalisedTexts(
        chars, starts, ends, source_positions, gap_starts[:-1] + gap
    )
