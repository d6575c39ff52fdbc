"""Vectorized prefilter for the regions of excerpt pairs where ``passage_check`` can find a similar passage.

The overlap between a query excerpt (``seeker``) and a source excerpt (``holder``) consists of a few *runs*: sequences
of shingles that are consecutive in both. Verification only splits between runs, so every span it checks is a *series*
of runs, from index ``first`` to index ``last``.
"""

from __future__ import annotations

from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from tillbook.llm.passage_candidates import SPAN_PACKING_BASE
from tillbook.llm.ragged import (
    count_true,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

if TYPE_CHECKING:
    from tillbook.llm.substrings import Similarity

_TOLERANCE = 1e-9
# Sums over many pairs have larger floating-point error.
_SUM_TOLERANCE = 0.01
_DISSIMILAR, _UNDECIDED, _SIMILAR = range(3)


class Runs(NamedTuple):
    """Ranges ``[start, end)`` that a query (``seeker``) shares with a source (``holder``), sorted in field order."""

    seeker: np.ndarray
    holder: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_start: np.ndarray

    def select(self, selector: np.ndarray) -> Runs:
        """Return the runs selected by a boolean mask or an index array."""
        return Runs(*(column[selector] for column in self))


def flag_candidate_runs(
    runs: Runs,
    has_unmatched: np.ndarray,
    source_has_duplicates: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Flag the runs that verification may return as part of a passage with an unmatched position.

    Query excerpts must not contain duplicate shingles.
    """
    is_pair_start = (np.diff(runs.seeker, prepend=-1) != 0) | (
        np.diff(runs.holder, prepend=-1) != 0
    )
    pair_offsets = np.append(np.flatnonzero(is_pair_start), len(is_pair_start))
    is_out_of_order = source_has_duplicates | (
        ~is_pair_start & (np.diff(runs.source_start, prepend=0) < 0)
    )
    in_order = np.repeat(
        count_true(is_out_of_order, pair_offsets) == 0, np.diff(pair_offsets)
    )
    dense_indices = np.flatnonzero(
        np.repeat(
            _is_dense_enough(runs, pair_offsets, has_unmatched, in_order, similarity),
            np.diff(pair_offsets),
        )
    )
    in_order = in_order[dense_indices]
    runs = runs.select(dense_indices)
    is_pair_start = is_pair_start[dense_indices]
    cum_unmatched = lengths_to_offsets(has_unmatched[dense_indices])
    verdicts = _verdicts(runs, np.roll(is_pair_start, -1), in_order, similarity)

    extra_runs, first = np.nonzero(verdicts)
    is_eligible = cum_unmatched[first + extra_runs + 1] > cum_unmatched[first]
    extra_runs = extra_runs[is_eligible]
    first = first[is_eligible]
    is_candidate = np.zeros(len(has_unmatched), bool)
    is_candidate[
        dense_indices[
            concat_ranges(first[~in_order[first]], extra_runs[~in_order[first]] + 1)
        ]
    ] = True

    pair_offsets = np.append(np.flatnonzero(is_pair_start), len(is_pair_start))
    candidate_pairs = np.unique(
        np.searchsorted(pair_offsets, first[in_order[first]], "right")
    )
    first = pair_offsets[candidate_pairs - 1]
    last = pair_offsets[candidate_pairs] - 1
    while len(first):
        may_be_similar = verdicts[last - first, first] != _DISSIMILAR
        is_candidate[
            dense_indices[
                concat_ranges(first[may_be_similar], (last - first + 1)[may_be_similar])
            ]
        ] = True
        needs_split = ~may_be_similar & (first < last)
        first, last = _split_series(
            runs, first[needs_split], last[needs_split], verdicts
        )
        is_eligible = (cum_unmatched[last + 1] > cum_unmatched[first]) & (
            runs.end[last] - runs.start[first] >= similarity.width
        )
        first, last = np.divmod(
            np.unique((first * SPAN_PACKING_BASE + last)[is_eligible]),
            SPAN_PACKING_BASE,
        )
    return is_candidate


def _is_dense_enough(
    runs: Runs,
    pair_offsets: np.ndarray,
    has_unmatched: np.ndarray,
    in_order: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Flag the pairs that may contain a series that has an unmatched position and passes ``_verdicts``.

    Such a series needs a matching series that is wide enough in the source. The gain of that match must reach the
    threshold times its length in the query. If the match has no unmatched position, its length is extended to the
    previous or next run that has one. The check is linear in the number of runs.
    """
    threshold = similarity.threshold
    lengths = runs.end - runs.start
    run_indices = np.arange(len(has_unmatched))
    shared_before = lengths_to_offsets(lengths)[:-1]
    source_start = np.where(in_order, runs.source_start, runs.start)
    # Offset each pair far from the previous one so that a series spanning both can never be dense enough.
    pair_shifts = offsets_to_segment_ids(pair_offsets) * (
        8 * (runs.end + source_start).max(initial=0)
    )
    gain_before = (
        shared_before
        - pair_shifts
        - threshold * ((source_start - shared_before) * in_order)
    )
    scaled_start = threshold * (runs.start + pair_shifts)
    scaled_end = threshold * (runs.end + pair_shifts)
    last_unmatched = np.maximum.accumulate(run_indices * has_unmatched)
    next_unmatched = np.minimum.accumulate(
        np.where(has_unmatched, run_indices, len(run_indices) - 1)[::-1]
    )[::-1]

    source_start += pair_shifts
    first = (
        np.searchsorted(
            source_start, source_start + lengths - similarity.width, "right"
        )
        - 1
    )
    prefix_min = np.minimum.accumulate(gain_before - scaled_start)
    gain_after = gain_before + lengths + _SUM_TOLERANCE
    contains_unmatched = (
        gain_after - scaled_end >= prefix_min[np.minimum(first, last_unmatched)]
    )
    follows_unmatched = (
        gain_after - scaled_end
        >= np.minimum.accumulate(gain_before - scaled_start[last_unmatched])[first]
    )
    precedes_unmatched = gain_after - scaled_end[next_unmatched] >= prefix_min[first]
    return (
        count_true(
            (first >= 0)
            & (contains_unmatched | follows_unmatched | precedes_unmatched),
            pair_offsets,
        )
        > 0
    )


def _verdicts(
    runs: Runs, closes_pair: np.ndarray, in_order: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Classify each series as dissimilar, undecided or similar, in a matrix indexed by ``[last - first, first]``.

    A passage of n shingles reaches the threshold t if its source match has c of those shingles and g others, and the
    gain c - t * g is at least t * n. When the source contains the runs exactly once and ``in_order``, the match is the
    series with the highest gain within the passage. Otherwise g is treated as 0, which gives an upper bound that can
    only reject a series. Ties remain undecided.
    """
    width = similarity.width
    threshold = similarity.threshold
    cum_shared = lengths_to_offsets(runs.end - runs.start)
    source_end = runs.source_start + runs.end - runs.start
    best_wide, best_narrow = np.zeros((2, len(in_order) + 1))
    first, rows = np.arange(len(in_order)), []
    while len(first):
        last = first + len(rows)
        num_shared = cum_shared[last + 1] - cum_shared[first]
        length = runs.end[last] - runs.start[first]
        source_length = source_end[last] - runs.source_start[first]
        is_exact = in_order[first]
        gain = num_shared - threshold * (source_length - num_shared) * is_exact
        is_narrow = is_exact & (source_length < width)
        wide_gain = np.maximum(
            np.maximum(best_wide[first], best_wide[1:][first]), gain * ~is_narrow
        )
        narrow_gain = np.maximum(
            np.maximum(best_narrow[first], best_narrow[1:][first]), gain * is_narrow
        )
        best_wide[first], best_narrow[first] = wide_gain, narrow_gain
        candidates = np.flatnonzero(
            (length >= width) & (wide_gain >= threshold * length - _TOLERANCE)
        )
        is_similar = is_exact[candidates] & (
            wide_gain[candidates]
            > np.maximum(threshold * length[candidates], narrow_gain[candidates])
            + _TOLERANCE
        )
        rows.append(np.full(len(in_order), _DISSIMILAR, np.int8))
        rows[-1][first[candidates]] = np.where(is_similar, _SIMILAR, _UNDECIDED)
        first = first[~closes_pair[last]]
    return np.array(rows, np.int8).reshape(len(rows), len(in_order))


def _split_series(
    runs: Runs, first: np.ndarray, last: np.ndarray, verdicts: np.ndarray
) -> np.ndarray:
    """Split each dissimilar series into the subseries that verification checks next.

    A series with a similar core splits into that core, its prefix and its suffix. Otherwise it splits at the widest
    gap. If the core is undecided, both splits are returned.
    """
    offsets = lengths_to_offsets(last - first + 1)
    run_indices = concat_ranges(first, last - first + 1)
    series_ids = offsets_to_segment_ids(offsets)
    lengths = runs.end[run_indices] - runs.start[run_indices]
    gaps = runs.start[run_indices] - runs.end[run_indices - 1]
    gaps[offsets[:-1]] = 0

    def argmax_per_series(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and the middle run index among those tied for the maximum value in each series."""
        ties = np.flatnonzero(
            values == np.maximum.reduceat(values, offsets[:-1])[series_ids]
        )
        bounds = np.searchsorted(ties, offsets)
        return (
            run_indices[ties[bounds[:-1]]],
            run_indices[ties[(bounds[:-1] + bounds[1:]) // 2]],
        )

    _, split_index = argmax_per_series(gaps)
    end_scores = np.cumsum(lengths - gaps) - series_ids * SPAN_PACKING_BASE
    start_scores = end_scores - lengths + 1
    core_last, _ = argmax_per_series(end_scores - np.minimum.accumulate(start_scores))
    core_first, _ = argmax_per_series(
        np.where(
            run_indices <= core_last[series_ids], -start_scores, -SPAN_PACKING_BASE
        )
    )
    core_verdicts = verdicts[core_last - core_first, core_first]
    core_splits = np.array(
        [[first, core_first, core_last + 1], [core_first - 1, core_last, last]]
    )
    gap_splits = np.array([[first, split_index], [split_index - 1, last]])
    selected_splits = (
        core_splits[:, :, core_verdicts != _DISSIMILAR],
        gap_splits[:, :, core_verdicts != _SIMILAR],
    )
    subseries = np.hstack([bounds.reshape(2, -1) for bounds in selected_splits])
    return subseries[:, subseries[0] <= subseries[1]]
