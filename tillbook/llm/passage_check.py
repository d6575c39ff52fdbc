"""Verify candidate text spans against their sources using the exact Jaccard similarity of their shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillbook.llm.compact_windows import Tokens
from tillbook.llm.ragged import (
    count_true,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    concat_ranges,
    unpack_lists,
)

_PASSAGES_TYPE = "array<struct<start long, end long, source_start long, source_end long, similarity double>>"
_RUNS_TYPE = "array<struct<signature long, start long, end long>>"
SCHEMA = f"passages {_PASSAGES_TYPE}, open_runs {_RUNS_TYPE}, source_runs {_RUNS_TYPE}"


def check_candidates(
    target: Tokens, source: Tokens, contested: pa.Array, width: int, threshold: float
) -> dict[str, pa.Array]:
    """Compare the texts in ``target`` and ``source`` row by row and return the columns of ``SCHEMA``.

    ``passages`` are matches of at least ``width`` tokens on both sides. ``open_runs`` are the ``contested`` runs of
    ``width`` tokens left unresolved by those matches, which may still occur in a third text. ``source_runs`` are
    their occurrences in the source, if any.
    """
    is_shared = target.found_in(source)
    candidates, bounds, similarities = [], [], []
    is_covered = np.zeros(len(target.hashes), bool)
    for candidate in np.flatnonzero(
        count_true(is_shared, target.offsets) >= threshold * width
    ):
        (start, end), (source_start, source_end) = (
            target.offsets[candidate:][:2],
            source.offsets[candidate:][:2],
        )
        hash_arrays = target.hashes[start:end], source.hashes[source_start:source_end]
        positions = np.flatnonzero(is_shared[start:end])
        for span, source_span, similarity in similar_stretches(
            *hash_arrays, positions, width, threshold
        ):
            candidates.append(candidate)
            bounds += [
                start + span.start,
                start + span.stop,
                source_start + source_span.start,
                source_start + source_span.stop,
            ]
            similarities.append(similarity)
            is_covered[start + span.start : start + span.stop] = True
    start_idx, end_idx, source_start_idx, source_end_idx = (
        np.array(bounds, np.int64).reshape(-1, 4).T
    )
    passages = pa.RecordBatch.from_pydict(
        {
            "start": target.starts[start_idx],
            "end": target.ends[end_idx - 1],
            "source_start": source.starts[source_start_idx],
            "source_end": source.ends[source_end_idx - 1],
            "similarity": np.array(similarities),
        }
    ).to_struct_array()

    target_runs = target.runs(width)
    source_runs = source.runs(width)
    first_tokens = (
        np.arange(len(target_runs.hashes))
        + (target.offsets - target_runs.offsets)[
            offsets_to_segment_ids(target_runs.offsets)
        ]
    )
    is_unresolved = _within(contested, target_runs.offsets)
    in_passage = is_unresolved & is_covered[first_tokens]
    is_unresolved[in_passage] = ~_select_tokens(target_runs, in_passage).found_in(
        source_runs
    )
    unresolved_runs = _select_tokens(target_runs, is_unresolved)
    return {
        "passages": pack_lists(
            passages, np.searchsorted(candidates, np.arange(len(target.offsets)))
        ),
        "open_runs": _pack_runs(unresolved_runs),
        "source_runs": _pack_runs(
            _select_tokens(source_runs, source_runs.found_in(unresolved_runs))
        ),
    }


def similar_stretches(
    target: np.ndarray,
    source: np.ndarray,
    shared_positions: np.ndarray,
    width: int,
    threshold: float,
    position_mask: np.ndarray | None = None,
) -> Iterator[tuple[slice, slice, float]]:
    """Yield ``(span, source_span, similarity)`` for the spans of ``target`` that are similar to a span of ``source``.

    If ``position_mask`` is given, a span must contain a position where it is true. A dissimilar span is trimmed if that
    makes it match, and is otherwise split at its widest gap. A similar span is split at a wide gap only if both parts
    also match, which excludes the new text between them without losing any shared tokens.
    """
    if len(target) >= width and np.array_equal(target, source):
        yield slice(0, len(target)), slice(0, len(target)), 1.0
        return

    match_cache: dict[tuple[int, int], tuple[slice, float]] = {}

    def verify_span(positions: np.ndarray) -> tuple[slice, slice, float] | None:
        span = slice(positions[0], positions[-1] + 1)
        passage = target[span]
        if len(passage) < width or len(positions) < threshold * len(passage):
            return None
        if (bounds := (span.start, span.stop)) not in match_cache:
            match_cache[bounds] = _find_best_match(passage, source, threshold)
        source_span, similarity = match_cache[bounds]
        is_similar = (
            similarity >= threshold and source_span.stop - source_span.start >= width
        )
        return (span, source_span, similarity) if is_similar else None

    pending = [shared_positions]
    while pending:
        positions = pending.pop()
        if (
            len(positions) < threshold * width
            or positions[-1] - positions[0] + 1 < width
        ):
            continue
        if position_mask is not None and not position_mask[positions].any():
            continue
        full_match = verify_span(positions)
        gaps = np.concatenate([[0], positions[1:] - positions[:-1] - 1])
        max_gap = gaps.max()
        if full_match and max_gap <= (1 - threshold) * width:
            yield full_match
            continue
        max_gap_idx = np.flatnonzero(gaps == max_gap)
        split_idx = max_gap_idx[len(max_gap_idx) // 2]
        parts = [positions[split_idx:], positions[:split_idx]]
        if full_match and not all(map(verify_span, parts)):
            yield full_match
        elif max_gap > 0:
            prefix_scores = np.cumsum(1 - gaps)
            last = (prefix_scores - np.minimum.accumulate(prefix_scores)).argmax()
            first = prefix_scores[: last + 1].argmin()
            before = positions[:first]
            trimmed = positions[first : last + 1]
            after = positions[last + 1 :]
            should_trim = (
                not full_match
                and len(trimmed) < len(positions)
                and verify_span(trimmed)
            )
            pending += [after, trimmed, before] if should_trim else parts


def _find_best_match(
    passage: np.ndarray, source: np.ndarray, threshold: float
) -> tuple[slice, float]:
    """Return the highest-scoring span of ``source`` and its Jaccard similarity to ``passage``.

    Tokens that occur in the passage score 1 and all others score ``-threshold``.
    """
    sorted_passage = np.sort(passage)
    in_passage = (
        sorted_passage.take(sorted_passage.searchsorted(source), mode="clip") == source
    )
    prefix_scores = np.concatenate([[0], np.where(in_passage, 1, -threshold).cumsum()])
    end = (prefix_scores - np.minimum.accumulate(prefix_scores)).argmax()
    source_span = slice(prefix_scores[: end + 1].argmin(), end)
    n_passage = _count_distinct(sorted_passage)
    n_source = _count_distinct(np.sort(source[source_span]))
    n_source_only = _count_distinct(
        np.sort(source[source_span][~in_passage[source_span]])
    )
    return source_span, (n_source - n_source_only) / (n_passage + n_source_only)


def _count_distinct(sorted_values: np.ndarray) -> int:
    return len(sorted_values) - int(
        np.count_nonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _within(intervals: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions in each sequence that fall within one of its (start, end) intervals."""
    bounds, list_offsets = unpack_lists(intervals)
    segment_ids = offsets_to_segment_ids(list_offsets)
    starts, ends = (
        np.clip(
            offsets[segment_ids] + bounds,
            offsets[segment_ids],
            offsets[segment_ids + 1],
        )
        .reshape(-1, 2)
        .T
    )
    mask = np.zeros(offsets[-1], bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


def _select_tokens(tokens: Tokens, mask: np.ndarray) -> Tokens:
    offsets = lengths_to_offsets(count_true(mask, tokens.offsets))
    return Tokens(tokens.hashes[mask], offsets, tokens.starts[mask], tokens.ends[mask])


def _pack_runs(runs: Tokens) -> pa.Array:
    fields = [runs.hashes.view(np.int64), runs.starts, runs.ends]
    return pack_lists(
        pa.StructArray.from_arrays(fields, ["signature", "start", "end"]), runs.offsets
    )
