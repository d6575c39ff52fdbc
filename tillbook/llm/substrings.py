"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Build the compact windows of each text (``tillbook.llm.compact_windows``), combined across a band's hash functions.
2. Link each window to the first window in the corpus with the same signature. A passage shared by a million documents
   thus produces a million links rather than all pairs. Overlapping links between two documents are merged into one
   candidate (``tillbook.llm.passage_candidates``).
3. Fetch the text on both sides of each candidate and verify it exactly (``tillbook.llm.passage_check``).
4. Recheck by exact word matching the few passages where a first occurrence that shares only part of the passage may
   have masked a full match between two later documents. No exact duplicate is missed.
5. Compare windows that still have unmatched shingles with the other earlier documents that share their signature
   (``tillbook.llm.later_holders``), so a dissimilar first occurrence cannot mask a near-duplicate either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.llm.buckets import BucketedRows, find_run_offsets
from tillbook.llm.columns import sanitize_text, with_arrow_columns
from tillbook.llm.compact_windows import Tokens, group_windows_by_minhash
from tillbook.llm.later_holders import find_additional_repeats
from tillbook.llm.passage_candidates import SPAN_PACKING_BASE, merge_links
from tillbook.llm.passage_check import SCHEMA, check_candidates
from tillbook.llm.passes import (
    SliceMapper,
    make_partition_mapper,
    map_slices,
    materialize_with_shuffle_cleanup,
)
from tillbook.llm.ragged import offsets_to_segment_ids
from tillbook.llm.spans import replace_spans
from tillbook.operators.lookups import SALT, SaltPlan
from tillbook.operators.shaping import limit_output_partitions

# Fraction of documents sampled to detect hot signatures. Affects performance only, not results.
HOT_SAMPLE_RATE = 0.005
_PASSAGE_COLUMNS = (
    "doc_id",
    "text_hash",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "similarity",
)


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH settings for duplicate passage detection.

    Passages of at least ``min_words`` words are duplicates if the Jaccard similarity of their shingles reaches
    ``threshold``. They are compared if all hashes in at least one band match. With the defaults, recall is 98% for
    minimum-length passages at the threshold, and higher for longer or more similar ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 4
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.width, self.shingle_words, self.bands, self.hashes_per_band) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "counts must be positive, a passage must hold a shingle, and threshold must be a share"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


DEFAULT_SIMILARITY = Similarity()


def find_duplicate_passages(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY, *, text: str = "text"
) -> DataFrame:
    """Return one row for each passage that duplicates a passage in a document with a smaller ``doc_id``.

    The columns are ``doc_id``, ``text_hash``, ``start``, ``end``, ``source_doc_id``, ``source_start``, ``source_end``
    and ``similarity``. Positions are 0-based code point offsets, and passages with different sources may overlap. Texts
    are searched in full. Null texts, short texts and null ids produce no output. Rows with the same id are never
    matched with each other; ``text_hash`` distinguishes their texts, and duplicate rows count once.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        sanitize_text(text).alias("text"), "doc_id"
    )
    num_files = texts.rdd.getNumPartitions()
    generate_windows = partial(_generate_windows, similarity)
    schema = f"signature long, doc_id {dict(texts.dtypes)['doc_id']}, span long, passages long"
    sampled_df = map_slices(
        texts.sample(HOT_SAMPLE_RATE, seed=1), generate_windows, schema
    )
    links_df = _link_to_first_occurrence(
        texts,
        generate_windows,
        schema,
        SaltPlan(sampled_df.select("signature"), HOT_SAMPLE_RATE),
        num_files,
    )
    candidates_df = materialize_with_shuffle_cleanup(
        limit_output_partitions(
            _build_candidates(links_df, similarity.bands), num_files
        )
    )

    def verify_batch(
        query_texts: pa.Array, source_texts: pa.Array, contested: pa.Array
    ) -> dict[str, pa.Array]:
        tokenized_sides = (
            Tokens.of(side, similarity.shingle_words)
            for side in (query_texts, source_texts)
        )
        return check_candidates(
            *tokenized_sides, contested, similarity.width, similarity.threshold
        )

    input_cols = ("own", "source", "contested")
    verified_df = with_arrow_columns(
        _with_texts(candidates_df, texts), verify_batch, SCHEMA, *map(F.col, input_cols)
    )
    verified_df = materialize_with_shuffle_cleanup(
        limit_output_partitions(verified_df.drop(*input_cols), num_files)
    )
    exploded_df = verified_df.withColumn("passage", F.explode("passages"))
    base_offset_cols = {
        "start": "start",
        "end": "start",
        "source_start": "source_start",
        "source_end": "source_start",
    }
    passages = exploded_df.withColumns(
        {
            name: F.col(base_col) + F.col("passage")[name]
            for name, base_col in base_offset_cols.items()
        }
    )
    passages = passages.withColumn("similarity", F.col("passage.similarity")).select(
        *_PASSAGE_COLUMNS
    )
    exact_matches_df = _find_exact_duplicates(verified_df, num_files).select(
        *_PASSAGE_COLUMNS
    )
    matches_df = materialize_with_shuffle_cleanup(
        limit_output_partitions(passages.union(exact_matches_df), num_files)
    )
    linked_texts_df = verified_df.select(
        "doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("end")
    )
    matched_spans_df = matches_df.select(*linked_texts_df.columns).union(
        linked_texts_df
    )
    additional_matches_df = find_additional_repeats(
        texts, links_df.where("is_crowded"), matched_spans_df, similarity, num_files
    )
    return limit_output_partitions(
        _drop_redundant_passages(matches_df.unionByName(additional_matches_df)),
        num_files,
    )


def remove_duplicate_passages(
    docs: DataFrame, duplicates_df: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages``, preserving all rows and each first occurrence."""
    span = F.struct("start", "end").cast("struct<start int, end int>")
    spans_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
        F.collect_set(span).alias("spans")
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(sanitize_text(text)).alias("text_hash"),
    )
    deduplicated_text = replace_spans(
        sanitize_text(F.col("row")[text]), F.col("spans"), ""
    )
    output_text = F.when(F.col("spans").isNull(), F.col("row")[text]).otherwise(
        deduplicated_text
    )
    joined_df = keyed_df.join(spans_df, ["doc_id", "text_hash"], "left")
    return joined_df.select(
        F.col("row").withField(text, output_text).alias("row")
    ).select("row.*")


def _generate_windows(
    similarity: Similarity, texts: pa.Array, ids: pa.Array
) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Yield each group of ``passages`` that share a ``signature``, and the ``span`` they cover, as packed intervals."""
    tokens = Tokens.of(texts, similarity.shingle_words)
    for seeds in (
        np.arange(similarity.bands * similarity.hashes_per_band)
        .reshape(similarity.bands, -1)
        .tolist()
    ):
        signatures, first, last = group_windows_by_minhash(
            tokens, similarity.width, seeds
        )
        doc_indices = offsets_to_segment_ids(np.searchsorted(first, tokens.offsets))
        doc_offsets = tokens.offsets[doc_indices]
        yield {
            "signature": signatures.view(np.int64),
            "doc_id": ids.take(doc_indices),
            "span": tokens.starts[first] * SPAN_PACKING_BASE
            + tokens.ends[last + similarity.width - 1],
            "passages": (first - doc_offsets) * SPAN_PACKING_BASE
            + last
            + 1
            - doc_offsets,
        }


def _link_to_first_occurrence(
    rows: DataFrame,
    generate_windows: SliceMapper,
    schema: str,
    salt_plan: SaltPlan,
    num_files: int,
    *,
    within_documents: bool = True,
) -> DataFrame:
    """Link each window of ``map_slices(rows, generate_windows, schema)`` to the first window with its signature.

    The first window is the source and is itself excluded from the output. If ``is_crowded`` is false, at most two
    documents contain the link's signature.
    """
    window_mapper = make_partition_mapper(rows.sparkSession, generate_windows, schema)
    add_salts = partial(
        _with_salts, *np.array(salt_plan.counts(), np.int64).reshape(-1, 2).T
    )
    salted_schema = f"{schema}, {SALT} int"
    bucketed_windows = BucketedRows(
        rows,
        lambda batches: map(add_salts, window_mapper(batches)),
        salted_schema,
        _group_keys,
        salt_plan.expected_rows,
    )
    link_schema = f"{salted_schema}, source_doc_id {dict(rows.dtypes)['doc_id']}, source_span long, is_crowded boolean"
    raw_links_df = bucketed_windows.map_by_key(
        lambda batches: map(
            partial(_to_links, within_documents), _with_first_occurrences(batches)
        ),
        link_schema,
    )
    is_later_occurrence = F.col("doc_id") != F.col("source_doc_id")
    if within_documents:
        is_later_occurrence |= F.col("span") != F.col("source_span")
    partial_links_df = materialize_with_shuffle_cleanup(
        limit_output_partitions(
            raw_links_df.where(is_later_occurrence | (F.col(SALT) > 0)), num_files
        )
    )
    # Each salt of a hot signature has its own first window. Take the global minimum; there are few enough to broadcast.
    source = F.struct("source_doc_id", "source_span")
    first_occurrences_df = (
        partial_links_df.where(F.col(SALT) > 0)
        .groupBy("signature")
        .agg(F.min(source).alias("first"))
    )
    links_df = partial_links_df.join(
        F.broadcast(first_occurrences_df), "signature", "left"
    ).withColumns(
        {
            name: F.coalesce(F.col("first")[name], name)
            for name in ("source_doc_id", "source_span")
        }
    )
    return links_df.where(is_later_occurrence)


def _with_salts(
    hot_signatures: np.ndarray, counts: np.ndarray, windows: pa.RecordBatch
) -> pa.RecordBatch:
    """Add a salt column, ranging from 1 to the entry in ``counts`` for hot signatures and set to 0 for all others."""
    hot_indices = pc.index_in(windows["signature"], pa.array(hot_signatures))
    hot_rows = pc.indices_nonzero(hot_indices.is_valid()).to_numpy()
    id_hashes, span_hashes = (
        hash_array(windows[name].take(hot_rows).to_numpy(zero_copy_only=False))
        for name in ("doc_id", "span")
    )
    salts = np.zeros(len(windows), np.int32)
    salts[hot_rows] = (id_hashes + span_hashes).view(np.int64) % counts[
        hot_indices.take(hot_rows).to_numpy()
    ] + 1
    return windows.append_column(SALT, pa.array(salts))


def _group_keys(windows: pa.RecordBatch) -> np.ndarray:
    return windows["signature"].to_numpy() ^ windows[SALT].to_numpy()


def _with_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the first window of each contiguous (signature, salt) group as its source. Drop unsalted singletons."""

    def add_source_columns(windows: pa.RecordBatch) -> pa.RecordBatch:
        group_sizes = np.diff(find_run_offsets(_group_keys(windows)))
        shared_windows = windows.filter(
            np.repeat(group_sizes > 1, group_sizes) | (windows[SALT].to_numpy() > 0)
        )
        shared_windows = shared_windows.sort_by(
            [(name, "ascending") for name in ("signature", SALT, "doc_id", "span")]
        )
        offsets = find_run_offsets(_group_keys(shared_windows))
        for name in ("doc_id", "span"):
            shared_windows = shared_windows.append_column(
                f"source_{name}",
                shared_windows[name].take(offsets[:-1].repeat(np.diff(offsets))),
            )
        return shared_windows

    pending = []
    for batch in filter(len, batches):
        windows = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(_group_keys(windows))[-2]
        yield add_source_columns(windows[:last_group_start])
        pending = [windows[last_group_start:]]
    yield from map(add_source_columns, pending)


def _to_links(within_documents: bool, groups: pa.RecordBatch) -> pa.RecordBatch:
    """Add ``is_crowded`` and drop the first window or document of each group.

    Salted groups are kept in full because each holds only part of its signature's windows.
    """
    offsets = find_run_offsets(_group_keys(groups))
    is_salted = groups[SALT].to_numpy() > 0
    doc_indices = offsets_to_segment_ids(
        find_run_offsets(groups["doc_id"].to_numpy(zero_copy_only=False))
    )
    first, last = (
        np.repeat(bound, np.diff(offsets)) for bound in (offsets[:-1], offsets[1:] - 1)
    )
    is_later_occurrence = (
        np.arange(len(groups)) > first
        if within_documents
        else doc_indices > doc_indices[first]
    )
    is_crowded = is_salted | (doc_indices[last] - doc_indices[first] > 1)
    return groups.append_column("is_crowded", pa.array(is_crowded)).filter(
        is_salted | is_later_occurrence
    )


def _build_candidates(links_df: DataFrame, bands: int) -> DataFrame:
    """Merge each document's links into candidates with ``merge_links``.

    Each window has at most one link, so the size of the collected list is bounded by the document's length.
    """
    collected_links = F.collect_list(
        F.struct("span", "passages", "source_doc_id", "source_span")
    ).alias("links")
    doc_links_df = (
        links_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collected_links)
        .select("links", "doc_id")
    )
    id_type = dict(links_df.dtypes)["doc_id"]
    span_fields = [
        f"{prefix}doc_id {id_type}, {prefix}start int, {prefix}end int"
        for prefix in ("", "source_")
    ]
    schema = ", ".join([*span_fields, "contested array<long>"])
    return map_slices(
        doc_links_df,
        lambda link_lists, doc_ids: [merge_links(link_lists, doc_ids, bands)],
        schema,
    )


def _with_texts(candidates_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's text (``own``) and source text (``source``). Both joins reuse one shuffle of ``texts``."""
    salt_plan = SaltPlan.of(
        candidates_df.select(F.explode(F.array("doc_id", "source_doc_id")).alias("id"))
    )
    lookup_df = texts.select(
        F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash")
    )

    def join_text(df: DataFrame, prefix: str, output_col: str, salt: str) -> DataFrame:
        start = F.col(f"{prefix}start")
        end = F.col(f"{prefix}end")
        joined_df = salt_plan.join(
            df.withColumn("id", F.col(f"{prefix}doc_id")), lookup_df, salt=salt
        )
        text_cols = {
            output_col: F.substring("text", start + 1, end - start),
            f"{prefix}text_hash": F.col("hash"),
        }
        return joined_df.withColumns(text_cols).drop(*lookup_df.columns)

    pairs_df = join_text(
        join_text(candidates_df, "source_", "source", salt="doc_id"),
        "",
        "own",
        salt="start",
    )
    return pairs_df.withColumn(
        "source",
        F.when(F.col("doc_id") != F.col("source_doc_id"), F.col("source")).otherwise(
            ""
        ),
    )


def _find_exact_duplicates(verified_df: DataFrame, num_files: int) -> DataFrame:
    """Find exact duplicate passages across documents among the runs that verification left unresolved."""

    def select_runs(column: str, prefix: str) -> DataFrame:
        doc_cols = (
            F.col(f"{prefix}{name}").alias(name)
            for name in ("doc_id", "text_hash", "start")
        )
        return verified_df.where(F.size(F.col(column)["signature"]) > 0).select(
            F.col(column).alias("runs"), *doc_cols
        )

    def explode_runs(
        run_lists: pa.Array,
        ids: pa.Array,
        text_hashes: pa.Array,
        base_offsets: pa.Array,
    ) -> Iterator[dict]:
        runs = run_lists.flatten()
        parent_indices = run_lists.value_parent_indices()
        start, end = (
            base_offsets.take(parent_indices).to_numpy() + runs.field(name).to_numpy()
            for name in ("start", "end")
        )
        yield {
            "signature": runs.field("signature"),
            "doc_id": ids.take(parent_indices),
            "text_hash": text_hashes.take(parent_indices),
            "span": start * SPAN_PACKING_BASE + end,
        }

    runs_df = select_runs("open_runs", "").union(select_runs("source_runs", "source_"))
    salt_plan = SaltPlan.of(
        runs_df.select(F.explode("runs.signature").alias("signature"))
    )
    schema = f"signature long, doc_id {dict(runs_df.dtypes)['doc_id']}, text_hash long, span long"
    links_df = _link_to_first_occurrence(
        runs_df, explode_runs, schema, salt_plan, num_files, within_documents=False
    )
    for prefix in ("", "source_"):
        span = F.col(f"{prefix}span")
        links_df = links_df.withColumns(
            {
                f"{prefix}start": F.expr(f"{prefix}span div {SPAN_PACKING_BASE}"),
                f"{prefix}end": span % SPAN_PACKING_BASE,
            }
        )

    # Merge overlapping runs with the same offset from their source into one passage (gaps and islands).
    alignment_keys = [
        "doc_id",
        "text_hash",
        "source_doc_id",
        F.col("start") - F.col("source_start"),
    ]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = links_df.repartition("doc_id").withColumn(
        "opens", F.col("start") > prev_max_end
    )
    islands_df = flagged_df.withColumn("stretch", F.count_if("opens").over(window_spec))
    bound_aggs = [F.min(name).alias(name) for name in ("start", "source_start")]
    bound_aggs += [F.max(name).alias(name) for name in ("end", "source_end")]
    return (
        islands_df.groupBy(*alignment_keys, "stretch")
        .agg(*bound_aggs)
        .withColumn("similarity", F.lit(1.0))
    )


def _drop_redundant_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are implied by another passage.

    A passage is dropped if it is contained in another passage between the same two documents. It is also dropped if,
    among the enclosing passages with similarity 1, the one that ends last has an earlier source, since its own source
    is then just another duplicate.
    """

    def build_preceding_window(*keys: str) -> WindowSpec:
        sort_cols = [
            "start",
            F.desc("end"),
            F.desc("similarity"),
            "source_doc_id",
            "source_start",
            "source_end",
        ]
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    exact_match_key = F.when(
        F.col("similarity") == 1,
        F.struct((-F.col("end")).alias("minus_end"), "source_doc_id"),
    )
    annotated_df = passages.withColumn(
        "around",
        F.min(exact_match_key).over(build_preceding_window("doc_id", "text_hash")),
    )
    annotated_df = annotated_df.withColumn(
        "reached",
        F.max("end").over(
            build_preceding_window("doc_id", "text_hash", "source_doc_id")
        ),
    )
    is_redundant = F.expr(
        "end <= reached OR (end <= -around.minus_end AND around.source_doc_id < source_doc_id)"
    )
    return annotated_df.where(~F.coalesce(is_redundant, F.lit(False))).drop(
        "around", "reached"
    )
