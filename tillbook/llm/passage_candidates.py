"""Merge the intervals of a document's linked windows, across all bands, into candidates for verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillbook.llm.ragged import pack_lists, concat_ranges

# Multiplier for packing a (start, end) or (group, position) pair into a single integer.
SPAN_PACKING_BASE = 2**32


def merge_links(
    links: pa.Array, doc_ids: pa.Array, num_bands: int
) -> dict[str, pa.Array | np.ndarray]:
    """Merge overlapping or adjacent links into one candidate per contiguous span of each (document, source) pair.

    ``links`` holds one list per document. Each link has its window's ``span`` in code points, the index range of its
    ``passages``, a ``source_doc_id`` and a ``source_span``. A passage linked in every band is *contested*: only these
    can be exact duplicates of an earlier passage. Only the latest source can contain that earlier passage, so its
    candidate records the range in ``contested``, as (start, end) pairs relative to the candidate's first passage.
    """
    flat_links = links.flatten()
    span, passages, source_span = (
        flat_links.field(name).to_numpy()
        for name in ("span", "passages", "source_span")
    )
    source_ids = flat_links.field("source_doc_id").to_numpy(zero_copy_only=False)
    doc_idx = links.value_parent_indices().to_numpy()
    _, pair_ids = np.unique(
        doc_idx * SPAN_PACKING_BASE + np.unique(source_ids, return_inverse=True)[1],
        return_inverse=True,
    )
    order = np.argsort(pair_ids * SPAN_PACKING_BASE + span // SPAN_PACKING_BASE)
    doc_idx = doc_idx[order]
    pair_ids = pair_ids[order]
    (start, end), (passage_start, passage_end), (source_start, source_end) = (
        np.divmod(packed[order], SPAN_PACKING_BASE)
        for packed in (span, passages, source_span)
    )
    running_max_end = np.maximum.accumulate(pair_ids * SPAN_PACKING_BASE + end)
    is_group_start = pair_ids * SPAN_PACKING_BASE + start > np.concatenate(
        [[-1], running_max_end[:-1]]
    )
    group_starts = np.flatnonzero(is_group_start)

    candidate_ids, bounds = _find_overlaps(
        doc_idx * SPAN_PACKING_BASE + passage_start,
        doc_idx * SPAN_PACKING_BASE + passage_end,
        np.cumsum(is_group_start) - 1,
        num_bands,
    )
    relative_bounds = (
        bounds % SPAN_PACKING_BASE - passage_start[group_starts][candidate_ids, None]
    )
    return {
        "doc_id": doc_ids.take(doc_idx[group_starts]),
        "start": start[group_starts],
        "end": np.maximum.reduceat(end, group_starts),
        "source_doc_id": flat_links.field("source_doc_id").take(order[group_starts]),
        "source_start": np.minimum.reduceat(source_start, group_starts),
        "source_end": np.maximum.reduceat(source_end, group_starts),
        "contested": pack_lists(
            relative_bounds.ravel(),
            2 * np.searchsorted(candidate_ids, np.arange(len(group_starts) + 1)),
        ),
    }


def _find_overlaps(
    starts: np.ndarray, ends: np.ndarray, candidate_ids: np.ndarray, num_bands: int
) -> tuple[np.ndarray, ...]:
    """Return the highest candidate ID and the bounds of each range covered by ``num_bands`` intervals, sorted by ID."""
    edges, edge_idx = np.unique(np.stack([starts, ends]), return_inverse=True)
    segment_ids = concat_ranges(edge_idx[0], edge_idx[1] - edge_idx[0])
    max_candidate = np.full(len(edges), -1)
    np.maximum.at(
        max_candidate, segment_ids, np.repeat(candidate_ids, edge_idx[1] - edge_idx[0])
    )
    max_candidate[np.bincount(segment_ids, minlength=len(edges)) < num_bands] = -1
    change_points = np.flatnonzero(np.diff(max_candidate, prepend=-1))
    overlaps = np.column_stack([change_points[:-1], change_points[1:]])[
        max_candidate[change_points[:-1]] >= 0
    ]
    overlaps = overlaps[np.argsort(max_candidate[overlaps[:, 0]], kind="stable")]
    return max_candidate[overlaps[:, 0]], edges[overlaps]
