"""Compare windows not covered by the first occurrence of their signature against all other earlier occurrences.

Windows are compared as *excerpts*: the window text padded on both sides by the minimum passage length.

1. One shuffle finds the uncovered shingles that occur in any earlier excerpt. Windows without a sufficiently long and
   dense span of these shingles cannot match any source and are pruned. The remaining windows are *queries*.
2. The queries and sources of each signature are hashed into shards, and each pair of a query shard and a source shard
   forms a tile, so no single task has to process all rows of a skewed signature.
3. Within each tile, a shingle index (``tillbook.llm.shingle_index``) finds candidate sources for the uncovered
   shingles, and the candidates are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.buckets import BucketedRows, find_run_offsets
from tillbook.llm.compact_windows import Tokens
from tillbook.llm.hashing import splitmix64
from tillbook.llm.passage_candidates import SPAN_PACKING_BASE
from tillbook.llm.passage_check import similar_stretches
from tillbook.llm.passes import (
    make_partition_mapper,
    map_slices,
    materialize_with_shuffle_cleanup,
)
from tillbook.llm.ragged import (
    count_true,
    factorize,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from tillbook.llm.shingle_index import ShingleIndex, excerpts_that_may_match
from tillbook.operators.lookups import LookupTable
from tillbook.operators.shaping import get_parallelism, limit_output_partitions

if TYPE_CHECKING:
    from tillbook.llm.substrings import Similarity

# Target shard size, which bounds memory per tile. More sources or queries produce more tiles.
HOLDERS_PER_LOT = 1024
_WINDOW_FIELDS = ("signature", "lots", "span")
_SOURCE_FIELDS = ("source_doc_id", "source_span")
_COVERED, _OPEN, _HELD = np.arange(3, dtype=np.int8)


def find_additional_repeats(
    texts: DataFrame,
    links: DataFrame,
    covered_spans: DataFrame,
    similarity: Similarity,
    n_files: int,
) -> DataFrame:
    """Find passages beyond ``covered_spans`` that the windows in ``links`` share with any earlier source.

    ``covered_spans`` must have ``doc_id``, ``text_hash``, ``start`` and ``end``, and at least one row per linked text.
    """
    id_type = dict(texts.dtypes)["doc_id"]
    common_fields = f"doc_id {id_type}, text_hash long, start long"
    joined = texts.join(_holders(links, covered_spans, n_files), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    docs = joined.withColumn("covers", F.try_element_at("covers", F.col("text_hash")))
    docs = materialize_with_shuffle_cleanup(
        limit_output_partitions(
            docs.withColumn("row", F.monotonically_increasing_id()), n_files
        )
    )

    def build_excerpts(rows: DataFrame, *held: str) -> DataFrame:
        inputs = rows.select("text", "windows", "covers", "doc_id", "text_hash", *held)
        schema = (
            f"signature long, lots long, {common_fields}, text string, open array<int>"
        )
        return map_slices(
            limit_output_partitions(inputs, n_files),
            partial(_extract_excerpts, similarity),
            schema,
        )

    queries = materialize_with_shuffle_cleanup(
        build_excerpts(
            docs.join(_find_previously_seen_shingles(docs, similarity), "row"), "held"
        )
    )
    n_query_shards = F.ceil(F.count("*") / HOLDERS_PER_LOT).alias("seeker_lots")
    query_signatures = LookupTable(
        limit_output_partitions(
            queries.groupBy("signature").agg(
                n_query_shards, F.max("doc_id").alias("last")
            ),
            n_files,
        )
    )
    windows = docs.select("row", "doc_id", F.inline("windows"))
    source_windows = (
        query_signatures.join(windows, ["signature"], salt="row")
        .where("doc_id < last")
        .groupBy("row")
    )
    sources = docs.drop("windows").join(
        source_windows.agg(F.collect_list(F.struct(*_WINDOW_FIELDS)).alias("windows")),
        "row",
    )
    excerpts = query_signatures.join(
        queries.union(build_excerpts(sources)),
        ["signature"],
        salt="doc_id",
        like=windows,
    )
    tiles = _build_tiles(excerpts, max(n_files, get_parallelism(texts)))
    schema = f"{common_fields}, end long, source_doc_id {id_type}, source_start long, source_end long, similarity double"
    matches = map_slices(tiles, partial(_search, similarity), schema)
    # Multiple windows and tiles can find the same span. Deduplicate, keeping the earliest source.
    order = [
        "start",
        F.desc("end"),
        "source_doc_id",
        F.desc("similarity"),
        "source_start",
        "source_end",
    ]
    preceding = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_spans = matches.withColumn("reached", F.max("end").over(preceding)).where(
        "reached IS NULL OR end > reached"
    )
    return materialize_with_shuffle_cleanup(
        limit_output_partitions(maximal_spans.drop("reached"), n_files)
    )


def _holders(links: DataFrame, covered_spans: DataFrame, n_files: int) -> DataFrame:
    """Per document, collect the ``windows`` of signatures with unchecked pairs and the covered spans (``covers``)."""
    spans = F.collect_set(
        F.col("start").cast("long") * SPAN_PACKING_BASE + F.col("end")
    ).alias("spans")
    spans_by_text = (
        covered_spans.repartition("doc_id").groupBy("doc_id", "text_hash").agg(spans)
    )
    entries = F.collect_list(F.struct("text_hash", "spans"))
    covers = spans_by_text.groupBy("doc_id").agg(
        F.map_from_entries(entries).alias("covers")
    )
    contains_span = f"s div {SPAN_PACKING_BASE} <= span div {SPAN_PACKING_BASE} AND span % {SPAN_PACKING_BASE} <= s % {SPAN_PACKING_BASE}"
    is_uncovered = F.expr(
        f"exists(map_values(covers), spans -> NOT exists(spans, s -> {contains_span}))"
    )
    signature_stats = (
        links.join(covers.hint("merge"), "doc_id")
        .groupBy("signature")
        .agg(
            F.count("*").alias("links"),
            F.min(
                F.when(F.col("doc_id") != F.col("source_doc_id"), F.col("doc_id"))
            ).alias("second"),
            F.max(F.when(is_uncovered, F.col("doc_id"))).alias("last_open"),
            # All links of a signature have the same source.
            *(F.min(name).alias(name) for name in _SOURCE_FIELDS),
        )
    )
    n_shards = F.ceil(F.col("links") / HOLDERS_PER_LOT).alias("lots")
    unchecked = LookupTable(
        limit_output_partitions(
            signature_stats.where("second < last_open").select(
                "signature", *_SOURCE_FIELDS, n_shards
            ),
            n_files,
        )
    )
    later_occurrences = unchecked.join(
        links.select("signature", "doc_id", "span"), ["signature"], salt="doc_id"
    ).drop(*_SOURCE_FIELDS)
    occurrences = later_occurrences.union(
        unchecked.rows.select("signature", *_SOURCE_FIELDS, "lots")
    )
    windows = F.collect_set(F.struct(*_WINDOW_FIELDS)).alias("windows")
    return (
        occurrences.repartition("doc_id")
        .groupBy("doc_id")
        .agg(windows)
        .join(covers, "doc_id", "left")
        .hint("merge")
    )


def _find_previously_seen_shingles(
    docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Per ``row``, collect in ``held`` the positions of uncovered shingles seen in an earlier document's excerpt."""
    schema = f"key long, doc_id {dict(docs.dtypes)['doc_id']}, row long, place int, state byte"
    shingle_mapper = make_partition_mapper(
        docs.sparkSession, partial(_extract_shingles, similarity), schema
    )
    # Excerpts overlap, so a window rarely adds more than one passage's worth of shingles.
    estimated_rows = (
        docs.agg(F.sum(F.size("windows.lots"))).first()[0] or 0
    ) * similarity.width
    bucketed = BucketedRows(
        docs.select("text", "windows", "covers", "doc_id", "row"),
        shingle_mapper,
        schema,
        _keys,
        estimated_rows,
    )
    seen_positions = bucketed.map_by_key(
        partial(map, _find_seen_positions), "row long, place int"
    )
    return (
        seen_positions.repartition("row")
        .groupBy("row")
        .agg(F.collect_list("place").alias("held"))
    )


def _extract_shingles(
    similarity: Similarity,
    texts: pa.Array,
    windows: pa.Array,
    covers: pa.Array,
    ids: pa.Array,
    rows: pa.Array,
) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Yield the shingles in the excerpts of these texts, each with its ``state``.

    To avoid hot keys, a shingle's hash is used as its ``key`` only in the earliest of these texts that contains it.
    In the others it is already known to be seen: covered positions are dropped, and uncovered ones each get a new key.
    """
    bounds = _WindowBounds(texts, windows, covers, similarity)
    tokens = bounds.tokens
    start_counts, end_counts = (
        np.bincount(bound, minlength=len(tokens.hashes) + 1)
        for bound in (bounds.lowest, bounds.beyond)
    )
    indices = np.flatnonzero(np.cumsum(start_counts - end_counts) > 0)
    doc_indices = offsets_to_segment_ids(np.searchsorted(indices, tokens.offsets))
    keys = tokens.hashes[indices]
    order = np.argsort(keys)
    is_seen = np.empty(len(indices), bool)
    is_seen[order] = _has_earlier(keys[order], _dense_rank(ids)[doc_indices[order]])
    is_covered = bounds.is_covered[indices]
    row_ids = rows.to_numpy()[doc_indices]
    positions = indices - tokens.offsets[doc_indices]
    keys[is_seen] = splitmix64(
        splitmix64(row_ids[is_seen].view(np.uint64))
        + positions[is_seen].view(np.uint64)
    )
    states = np.where(is_seen, _HELD, np.where(is_covered, _COVERED, _OPEN))
    selected = np.flatnonzero(~(is_seen & is_covered))
    yield {
        "key": keys[selected].view(np.int64),
        "doc_id": ids.take(doc_indices[selected]),
        "row": row_ids[selected],
        "place": positions[selected].astype(np.int32),
        "state": states[selected],
    }


def _find_seen_positions(shingles: pa.RecordBatch) -> pa.RecordBatch:
    """Return ``row`` and ``place`` of uncovered shingles seen in an earlier document. Equal keys must be adjacent."""
    keys = _keys(shingles)
    states = shingles["state"].to_numpy()
    run_lengths = np.diff(find_run_offsets(keys))
    is_seen = states == _HELD
    shared = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    is_seen[shared] |= (states[shared] == _OPEN) & _has_earlier(
        keys[shared], _dense_rank(shingles["doc_id"].take(shared))
    )
    return shingles.select(["row", "place"]).filter(is_seen)


def _keys(shingles: pa.RecordBatch) -> np.ndarray:
    return shingles["key"].to_numpy()


def _dense_rank(ids: pa.Array) -> np.ndarray:
    return np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]


def _has_earlier(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return whether each rank exceeds the minimum rank in its run of equal keys."""
    offsets = find_run_offsets(keys)
    return ranks > np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets))


class _WindowBounds:
    """Index ranges into ``tokens``: ``[first, after)`` for each window and ``[lowest, beyond)`` for its excerpt."""

    def __init__(
        self,
        texts: pa.Array,
        windows: pa.Array,
        covers: pa.Array,
        similarity: Similarity,
    ):
        self.tokens = tokens = Tokens.of(texts, similarity.shingle_words)
        base_offsets = offsets_to_segment_ids(tokens.offsets) * SPAN_PACKING_BASE
        starts = base_offsets + tokens.starts
        ends = base_offsets + tokens.ends
        fields = windows.flatten()
        doc_indices = windows.value_parent_indices().to_numpy()
        start, end = (
            doc_indices * SPAN_PACKING_BASE + bound
            for bound in np.divmod(fields.field("span").to_numpy(), SPAN_PACKING_BASE)
        )
        token_start = np.searchsorted(starts, start)
        token_end = np.searchsorted(ends, end, "right")
        # A window may come from a different text with the same id, so drop any that do not fit.
        is_valid = token_end - token_start >= similarity.width
        self.fields = fields.filter(is_valid)
        self.doc = doc_indices[is_valid]
        self.first = token_start[is_valid]
        self.after = token_end[is_valid]
        self.lowest = np.maximum(
            self.first - similarity.min_words, tokens.offsets[self.doc]
        )
        self.beyond = np.minimum(
            self.after + similarity.min_words, tokens.offsets[self.doc + 1]
        )

        spans, offsets = unpack_lists(covers.fill_null([]))
        cover_start, cover_end = (
            offsets_to_segment_ids(offsets) * SPAN_PACKING_BASE + bound
            for bound in np.divmod(spans, SPAN_PACKING_BASE)
        )
        max_cover_end = np.zeros(len(starts) + 1, np.int64)
        np.maximum.at(max_cover_end, np.searchsorted(starts, cover_start), cover_end)
        self.is_covered = ends <= np.maximum.accumulate(max_cover_end)[:-1]


def _extract_excerpts(
    similarity: Similarity,
    texts: pa.Array,
    windows: pa.Array,
    covers: pa.Array,
    ids: pa.Array,
    hashes: pa.Array,
    held: pa.Array | None = None,
) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Yield each window's excerpt. If ``held`` is given, yield only queries, with uncovered positions in ``open``."""
    bounds = _WindowBounds(texts, windows, covers, similarity)
    if held is None:
        selected = np.arange(len(bounds.doc))
        uncovered_positions = pack_lists(
            np.empty(0, np.int32), np.zeros(len(selected) + 1, np.int32)
        )
    else:
        selected, uncovered_positions = _select_query_windows(bounds, held, similarity)
    strings = texts.to_pylist()
    doc_indices = bounds.doc[selected]
    starts = bounds.tokens.starts[bounds.lowest[selected]]
    ends = bounds.tokens.ends[bounds.beyond[selected] - 1]
    spans = zip(doc_indices.tolist(), starts.tolist(), ends.tolist())
    yield {
        "signature": bounds.fields.field("signature").take(selected),
        "lots": bounds.fields.field("lots").take(selected),
        "doc_id": ids.take(doc_indices),
        "text_hash": hashes.take(doc_indices),
        "start": starts,
        "text": pa.array(
            [strings[i][start:end] for i, start, end in spans], pa.string()
        ),
        "open": uncovered_positions,
    }


def _select_query_windows(
    bounds: _WindowBounds, held: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, pa.Array]:
    """Return the windows that could yield a new passage, and their uncovered shingle positions.

    Assumes the best case, in which a single source contains every previously seen or covered shingle.
    """
    positions, offsets = unpack_lists(held)
    is_uncovered = np.zeros_like(bounds.is_covered)
    is_uncovered[bounds.tokens.offsets[offsets_to_segment_ids(offsets)] + positions] = (
        True
    )
    is_shared = is_uncovered | bounds.is_covered
    cum_uncovered = lengths_to_offsets(is_uncovered)
    cum_shared = lengths_to_offsets(is_shared)
    meets_threshold = (
        cum_shared[bounds.beyond] - cum_shared[bounds.lowest]
        >= similarity.threshold * similarity.width
    )
    windows = np.flatnonzero(
        meets_threshold & (cum_uncovered[bounds.after] > cum_uncovered[bounds.first])
    )
    candidate_bounds = np.column_stack(
        [bounds.lowest, bounds.first, bounds.after, bounds.beyond]
    )[windows]
    windows = windows[
        excerpts_that_may_match(is_shared, is_uncovered, candidate_bounds, similarity)
    ]
    n_preceding = cum_uncovered[bounds.first[windows]]
    counts = cum_uncovered[bounds.after[windows]] - n_preceding
    uncovered_positions = np.flatnonzero(is_uncovered)[
        concat_ranges(n_preceding, counts)
    ] - np.repeat(bounds.lowest[windows], counts)
    return windows, pack_lists(
        uncovered_positions.astype(np.int32), lengths_to_offsets(counts)
    )


def _build_tiles(excerpts: DataFrame, n_partitions: int) -> DataFrame:
    """Collect a sorted list of excerpts for each combination of signature, query shard and source shard."""

    def assign_shards(is_sharded: Column, count_col: str) -> Column:
        hashed_shard = F.array(F.pmod(F.xxhash64("doc_id", "start"), F.col(count_col)))
        return F.explode(
            F.when(is_sharded, hashed_shard).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    is_query = F.size("open") > 0
    sharded = excerpts.withColumn(
        "seeker_lot", assign_shards(is_query, "seeker_lots")
    ).withColumn("lot", assign_shards(~is_query, "lots"))
    tile_keys = ["signature", "seeker_lot", "lot"]
    members = F.sort_array(
        F.collect_list(F.struct("doc_id", "start", "text_hash", "text", "open"))
    ).alias("members")
    return (
        sharded.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(members)
        .select("members")
    )


def _search(
    similarity: Similarity, tiles: pa.Array
) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Verify each excerpt, in order, against the earlier excerpts in its tile that share a still-uncovered shingle."""
    excerpts = tiles.flatten()
    tile_ids = tiles.value_parent_indices().to_numpy()
    # Identical excerpts give identical results, so only the first is needed as a source.
    is_needed = excerpts.field("open").value_lengths().to_numpy() > 0
    is_needed[
        np.unique(
            tile_ids * SPAN_PACKING_BASE + factorize(excerpts.field("text"))[0],
            return_index=True,
        )[1]
    ] = True
    excerpts = excerpts.filter(is_needed)
    tile_ids = tile_ids[is_needed]
    tokens = Tokens.of(excerpts.field("text"), similarity.shingle_words)
    positions, offsets = unpack_lists(excerpts.field("open"))
    index = ShingleIndex(
        tokens, tile_ids, excerpts, np.flatnonzero(np.diff(offsets)), similarity.width
    )
    is_uncovered = np.zeros(len(tokens.hashes), bool)
    is_uncovered[tokens.offsets[offsets_to_segment_ids(offsets)] + positions] = True
    is_seen = index.earlier > 0
    is_uncovered &= is_seen
    meets_threshold = (
        count_true(is_seen, tokens.offsets) >= similarity.threshold * similarity.width
    )
    queries = np.flatnonzero(
        meets_threshold & (count_true(is_uncovered, tokens.offsets) > 0)
    )

    matches, similarities = [], []
    for query, source, shared in _pairs(
        index, tokens, queries, is_uncovered, similarity
    ):
        query_slice, source_slice = (
            slice(*tokens.offsets[i : i + 2]) for i in (query, source)
        )
        sides = tokens.hashes[query_slice], tokens.hashes[source_slice]
        spans = similar_stretches(
            *sides,
            shared,
            similarity.width,
            similarity.threshold,
            is_uncovered[query_slice],
        )
        for query_span, source_span, score in spans:
            is_uncovered[query_slice][query_span] = False
            matches.append(
                (
                    query,
                    query_span.start,
                    query_span.stop,
                    source,
                    source_span.start,
                    source_span.stop,
                )
            )
            similarities.append(score)

    sides = np.array(matches, np.int64).reshape(-1, 6).T
    columns = {
        "text_hash": excerpts.field("text_hash").take(sides[0]),
        "similarity": np.array(similarities),
    }
    for prefix, (query, token_start, token_end) in (
        ("", sides[:3]),
        ("source_", sides[3:]),
    ):
        base_offsets = excerpts.field("start").to_numpy()[query]
        columns[f"{prefix}doc_id"] = excerpts.field("doc_id").take(query)
        columns[f"{prefix}start"] = (
            base_offsets + tokens.starts[tokens.offsets[query] + token_start]
        )
        columns[f"{prefix}end"] = (
            base_offsets + tokens.ends[tokens.offsets[query] + token_end - 1]
        )
    yield columns


def _pairs(
    index: ShingleIndex,
    tokens: Tokens,
    queries: np.ndarray,
    is_uncovered: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (query, source, shared positions) candidates in the order they should be verified.

    The caller may clear entries of ``is_uncovered`` during iteration.
    """
    for query in queries[index.repeats_itself[queries]]:
        query_slice = slice(*tokens.offsets[query : query + 2])
        for source, shared in index.holders(
            query, is_uncovered[query_slice], similarity
        ):
            yield query, source, shared
    for runs in index.promising_runs(
        queries[~index.repeats_itself[queries]], is_uncovered, similarity
    ):
        for start, end in pairwise(
            np.flatnonzero(np.diff(runs.seeker, prepend=-1, append=-1))
        ):
            query = runs.seeker[start]
            pending = np.arange(start, end)
            query_slice = slice(*tokens.offsets[query : query + 2])
            query_shingles = tokens.hashes[query_slice].tolist()
            while len(pending):
                source = runs.holder[pending[0]]
                source_shingles = set(
                    tokens.hashes[slice(*tokens.offsets[source : source + 2])].tolist()
                )
                yield query, source, np.flatnonzero(
                    np.fromiter(map(source_shingles.__contains__, query_shingles), bool)
                )
                cum_uncovered = lengths_to_offsets(is_uncovered[query_slice])
                pending = pending[
                    (runs.holder[pending] > source)
                    & (
                        cum_uncovered[runs.end[pending]]
                        > cum_uncovered[runs.start[pending]]
                    )
                ]
