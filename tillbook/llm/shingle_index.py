"""Inverted index for finding the earlier excerpts in a tile that may share a passage with a query excerpt.

The index only enumerates the boundaries of the runs that two excerpts share (``tillbook.llm.shared_runs``), so the cost
of a near-duplicate pair is proportional to its number of edits. Candidates are not verified here, and no pair that
would pass verification is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from tillbook.llm.compact_windows import Tokens
from tillbook.llm.hashing import splitmix64
from tillbook.llm.passage_candidates import SPAN_PACKING_BASE
from tillbook.llm.ragged import (
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from tillbook.llm.shared_runs import Runs, flag_candidate_runs

if TYPE_CHECKING:
    from tillbook.llm.substrings import Similarity

# Batch sizes that bound the intermediate arrays. Larger inputs are processed in more batches.
RUNS_PER_STEP = 2**16
POSITIONS_PER_STEP = 2**16
_TOLERANCE = 1e-9


def may_match(
    is_shared: np.ndarray, is_unmatched: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Flag the rows that have a sufficiently long and dense span of shared positions, at least one still unmatched."""
    positions = np.arange(is_shared.shape[1], dtype=np.int32)
    gains = np.cumsum(is_shared, axis=1, dtype=np.int32) - similarity.threshold * (
        positions + 1
    )
    prefix_min = np.minimum.accumulate(np.where(is_shared, gains, np.inf), axis=1) - (
        1 - similarity.threshold
    )
    last_unmatched = np.maximum.accumulate(
        np.where(is_shared & is_unmatched, positions, -1), axis=1
    )
    latest_start = np.minimum(last_unmatched, positions - similarity.width + 1)
    is_dense = (
        gains
        >= np.take_along_axis(prefix_min, latest_start.clip(0), axis=1) - _TOLERANCE
    )
    return (is_shared & is_dense & (latest_start >= 0)).any(axis=1)


def excerpts_that_may_match(
    is_shared: np.ndarray,
    is_unmatched: np.ndarray,
    bounds: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Apply ``may_match`` to slices of flat arrays.

    In each row of ``bounds``, the outer two values delimit a slice and the inner two delimit the range in which
    unmatched positions count.
    """
    lengths = bounds[:, 3] - bounds[:, 0]
    order = np.argsort(-lengths, kind="stable")
    matches = np.zeros(len(bounds), bool)
    while len(order):
        batch_rows, order = np.split(
            order, [POSITIONS_PER_STEP // lengths[order[0]] + 1]
        )
        start, unmatched_start, unmatched_end, end = bounds[batch_rows].T[:, :, None]
        positions = start + np.arange(lengths[batch_rows[0]])
        is_eligible = (
            is_unmatched.take(positions, mode="clip")
            & (unmatched_start <= positions)
            & (positions < unmatched_end)
        )
        matches[batch_rows] = may_match(
            is_shared.take(positions, mode="clip") & (positions < end),
            is_eligible,
            similarity,
        )
    return matches


class ShingleIndex:
    """Map each shingle of ``queries`` to its ``earlier`` occurrences: those in the same tile with a smaller ``doc_id``.

    Tiles must be sorted.
    """

    def __init__(
        self,
        tokens: Tokens,
        tile_ids: np.ndarray,
        excerpts: pa.Array,
        queries: np.ndarray,
        width: int,
    ):
        self._offsets = tokens.offsets
        self._lengths = np.diff(tokens.offsets)
        keys, _ = factorize(
            tokens.hashes
            + np.repeat(splitmix64(tile_ids.astype(np.uint64)), self._lengths)
        )
        entries = np.sort(keys * SPAN_PACKING_BASE + np.arange(len(keys)))
        self._order = entries & (SPAN_PACKING_BASE - 1)
        self._holders = offsets_to_segment_ids(tokens.offsets)[self._order]

        document_keys, _ = factorize(
            tile_ids * SPAN_PACKING_BASE + factorize(excerpts.field("doc_id"))[0]
        )
        query_positions = concat_ranges(tokens.offsets[queries], self._lengths[queries])
        document_start = tokens.offsets[
            np.searchsorted(document_keys, document_keys[queries])
        ].repeat(self._lengths[queries])
        key_offsets = lengths_to_offsets(np.bincount(keys))
        self._first = np.zeros_like(keys)
        self.earlier = np.zeros_like(keys)
        self._first[query_positions] = key_offsets[keys[query_positions]]
        self.earlier[query_positions] = (
            np.searchsorted(
                entries, keys[query_positions] * SPAN_PACKING_BASE + document_start
            )
            - self._first[query_positions]
        )

        is_duplicate = np.diff(self._holders, prepend=-1) == 0
        is_duplicate[key_offsets[:-1]] = False
        self.repeats_itself = np.zeros(len(excerpts), bool)
        self.repeats_itself[self._holders[is_duplicate]] = True
        self._texts = np.zeros(len(excerpts), np.uint64)
        self._texts[self.repeats_itself] = (
            factorize(excerpts.field("text").filter(self.repeats_itself))[0] + 1
        )
        duplicates = np.flatnonzero(is_duplicate)
        self._fewest = _min_distinct_shingles(
            self._order[duplicates - 1], self._order[duplicates], tokens.offsets, width
        )
        self._edges = [
            _RunBoundaries(keys, self._order, tokens.offsets, key_offsets, direction)
            for direction in (-1, 1)
        ]

    def holders(
        self, query: int, is_unmatched: np.ndarray, similarity: Similarity
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each source excerpt that sufficiently overlaps ``query``, along with the shared query positions.

        The caller may clear entries of ``is_unmatched`` during iteration.

        Sources that contain the same query shingles at the same relative offsets have the same verification result,
        unless they contain duplicate shingles and their texts differ. Only the first source of each such equivalence
        class is yielded.
        """
        query_slice = slice(*self._offsets[query : query + 2])
        entry_starts, unique_indices, shingle_ids = np.unique(
            self._first[query_slice], return_index=True, return_inverse=True
        )
        counts = self.earlier[query_slice][unique_indices]
        entries = concat_ranges(entry_starts, counts)
        sources = self._holders[entries]
        min_source = sources.min()
        match_positions = np.zeros(
            (sources.max() - min_source + 1, len(counts)), np.int32
        )
        positions = self._order[entries] - self._offsets[sources] + 1
        match_positions[
            sources - min_source, np.repeat(np.arange(len(counts)), counts)
        ] = positions
        num_shared = np.count_nonzero(match_positions, axis=1)
        min_union_size = (
            self._fewest[query]
            + self._fewest[min_source : min_source + len(match_positions)]
            - num_shared
        )
        has_unmatched = match_positions[:, shingle_ids[is_unmatched]].any(axis=1)
        candidates = np.flatnonzero(
            has_unmatched
            & (num_shared >= similarity.threshold * min_union_size - _TOLERANCE)
        )
        match_positions = match_positions[candidates][:, shingle_ids]
        candidates = candidates + min_source
        relative_offsets = (
            match_positions.max(axis=1, keepdims=True) + 1 - match_positions
        ) * (match_positions > 0)
        dedup_keys = (
            relative_offsets.astype(np.uint64)
            @ splitmix64(np.arange(len(shingle_ids), dtype=np.uint64))
            + self._texts[candidates]
        )
        first_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
        candidates = candidates[first_indices]
        is_shared = match_positions[first_indices] > 0
        for i in np.flatnonzero(may_match(is_shared, is_unmatched, similarity)):
            if is_unmatched[is_shared[i]].any():
                yield candidates[i], np.flatnonzero(is_shared[i])

    def promising_runs(
        self, queries: np.ndarray, is_unmatched: np.ndarray, similarity: Similarity
    ) -> Iterator[Runs]:
        """Yield batches of runs that have an unmatched position and may be part of a passage.

        Query excerpts must not contain duplicate shingles.
        """
        query_positions = concat_ranges(self._offsets[queries], self._lengths[queries])
        counts = sum(
            boundaries.candidates(
                query_positions,
                self._first[query_positions],
                self.earlier[query_positions],
            )[1]
            for boundaries in self._edges
        )
        batch_ids = np.cumsum(
            segment_sum(counts, lengths_to_offsets(self._lengths[queries]))
        ) // (2 * RUNS_PER_STEP)
        cum_unmatched = lengths_to_offsets(is_unmatched)
        for batch in np.split(queries, np.flatnonzero(np.diff(batch_ids)) + 1):
            (pair_keys, start, source_start), (_, last, _) = (
                self._run_edges(batch, boundaries) for boundaries in self._edges
            )
            runs = Runs(
                *np.divmod(pair_keys, len(self._lengths)), start, last + 1, source_start
            )
            query_offsets = self._offsets[runs.seeker]
            has_unmatched = (
                cum_unmatched[query_offsets + runs.end]
                > cum_unmatched[query_offsets + start]
            )
            yield runs.select(
                has_unmatched
                & flag_candidate_runs(
                    runs, has_unmatched, self.repeats_itself[runs.holder], similarity
                )
            )

    def _run_edges(
        self, queries: np.ndarray, boundaries: _RunBoundaries
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair key, query position and source position of one boundary of each run, in sorted order.

        The source position is only valid if the source has no duplicate shingles.
        """
        query_positions = concat_ranges(self._offsets[queries], self._lengths[queries])
        query_ids = np.repeat(queries, self._lengths[queries])
        token_indices, entries = boundaries.find(
            query_positions, self._first[query_positions], self.earlier[query_positions]
        )
        source_ids = self._holders[entries]
        bits = int(self._lengths[~self.repeats_itself].max(initial=0)).bit_length()
        mask = 2**bits - 1
        packed_query = (query_ids * len(self._lengths) << 2 * bits) + (
            query_positions - self._offsets[query_ids] << bits
        )
        packed = np.sort(
            packed_query[token_indices]
            + (source_ids << 2 * bits)
            + (self._order[entries] - self._offsets[source_ids] & mask)
        )
        return packed >> 2 * bits, packed >> bits & mask, packed & mask


def _min_distinct_shingles(
    before: np.ndarray, duplicates: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum number of distinct shingles in any passage of each excerpt.

    ``duplicates`` holds the positions of repeated shingles, and ``before`` the previous occurrence of each.
    """
    is_within_window = duplicates - before < width
    before = before[is_within_window]
    duplicates = duplicates[is_within_window]
    excerpt_ids = np.searchsorted(offsets, duplicates, "right") - 1
    starts = np.maximum(duplicates - width + 1, offsets[excerpt_ids])
    duplicate_counts = np.searchsorted(
        np.sort(starts), starts, "right"
    ) - np.searchsorted(np.sort(before), starts)
    max_duplicates = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_duplicates, excerpt_ids, duplicate_counts)
    return width - max_duplicates


class _RunBoundaries:
    """Find run boundaries: pairs of occurrences of a shingle whose neighbours in the given ``direction`` differ.

    Near-duplicates usually have the same neighbour. One occurrence of each shingle therefore supplies a reference
    neighbour, and occurrences that match it are only compared with those that do not.
    """

    def __init__(
        self,
        keys: np.ndarray,
        order: np.ndarray,
        offsets: np.ndarray,
        key_offsets: np.ndarray,
        direction: int,
    ):
        edge_positions = (offsets[:-1] if direction < 0 else offsets[1:] - 1)[
            np.diff(offsets) > 0
        ]
        self._of_token = np.roll(keys.astype(np.int32), -direction)
        self._of_token[edge_positions] = -1 - edge_positions
        self._of_entry = self._of_token[order]
        self._usual = np.repeat(
            self._of_entry[(key_offsets[:-1] + key_offsets[1:]) // 2],
            np.diff(key_offsets),
        )
        differs_from_reference = self._of_entry != self._usual
        self._n_unusual = lengths_to_offsets(differs_from_reference)
        self._entries = np.concatenate(
            [np.flatnonzero(differs_from_reference), np.arange(len(keys))]
        )

    def candidates(
        self, query_positions: np.ndarray, entry_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each token's list of candidate entries."""
        matches_reference = self._of_token[query_positions] == self._usual[entry_starts]
        mismatches_before = self._n_unusual[entry_starts]
        starts = np.where(
            matches_reference, mismatches_before, self._n_unusual[-1] + entry_starts
        )
        return starts, np.where(
            matches_reference,
            self._n_unusual[entry_starts + counts] - mismatches_before,
            counts,
        )

    def find(
        self, query_positions: np.ndarray, entry_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run boundary as an index into ``query_positions`` and the corresponding index entry.

        For each token, the search covers ``counts`` entries beginning at ``entry_starts``.
        """
        starts, lengths = self.candidates(query_positions, entry_starts, counts)
        entries = self._entries[concat_ranges(starts, lengths)]
        is_boundary = self._of_entry[entries] != np.repeat(
            self._of_token[query_positions], lengths
        )
        return (
            np.repeat(np.arange(len(query_positions)), lengths)[is_boundary],
            entries[is_boundary],
        )
