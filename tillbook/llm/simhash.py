"""Near-duplicate document detection with SimHash.

Only distinct fingerprints are searched (see ``tillbook.llm.hamming``), so a group of exact duplicates costs the same as
a single document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.columns import sanitize_text, with_arrow_columns
from tillbook.llm.hamming import find_hamming_components
from tillbook.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    concat_ranges,
)
from tillbook.llm.words import split_words
from tillbook.operators.lookups import SaltPlan
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.shaping import estimate_file_count, limit_output_partitions
from tillbook.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a SimHash ``fingerprint``. A bit is set if it is set in more than half of the text's XXH64 shingle hashes.

    Shingles are word n-grams joined by a space, with ASCII letters lowercased and duplicates included. A text with
    fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_arrow_columns(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        "fingerprint long",
        sanitize_text(text),
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. All texts without
    words, including nulls, fall into one group. Duplicate rows are preserved. Rows with a null id are linked like any
    other, and a group with only null ids has a null ``component_id``.
    """
    members_df = _assign_components(
        docs.select("doc_id", F.col(text).alias("text")), shingle_words, max_distance
    )
    num_files = estimate_file_count(members_df)
    component_ids_df = limit_output_partitions(
        members_df.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        num_files,
    )
    joined_df = SaltPlan.of(members_df.select("component")).join(
        members_df, materialize(component_ids_df), salt="doc_id"
    )
    return limit_output_partitions(
        joined_df.select("doc_id", "fingerprint", "component_id"), num_files
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each ``group_near_duplicates`` group.

    Null ids sort last. Ties between rows with the same id are broken by a content hash.
    """
    row_key = _row_key_column(F.col("doc_id"), text).alias("key")
    members_df = _assign_components(
        docs.select("doc_id", row_key, F.col(text).alias("text")),
        shingle_words,
        max_distance,
    )
    canonical_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))[
        "key"
    ].alias("key")
    canonical_keys_df = members_df.groupBy("component").agg(canonical_key).select("key")
    keyed_df = docs.select(row_key, F.struct("*").alias("row")).withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    return (
        top_n_per_group(keyed_df, ["key"], ["tie"], 1, "rank")
        .join(canonical_keys_df, "key", "left_semi")
        .select("row.*")
    )


def _row_key_column(doc_id: Column, text: str) -> Column:
    return F.concat_ws(":", F.xxhash64(sanitize_text(text)), doc_id)


def _assign_components(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Add ``fingerprint`` and ``component`` columns and drop ``text``."""
    fingerprinted_df = materialize(
        with_fingerprints(df, shingle_words=shingle_words).drop("text")
    )
    fingerprints_df = fingerprinted_df.select("fingerprint")
    num_files = estimate_file_count(fingerprinted_df)
    components_df = find_hamming_components(
        materialize(limit_output_partitions(fingerprints_df.distinct(), num_files)),
        max_distance,
    )
    joined_df = SaltPlan.of(fingerprints_df).join(
        fingerprinted_df, components_df, "left", salt="doc_id"
    )
    return materialize(
        limit_output_partitions(
            joined_df.withColumn("component", F.coalesce("component", "fingerprint")),
            num_files,
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    all_words = pack_lists(
        words.values.cast(pa.binary()), np.array([0, len(words.values)])
    )
    joined_bytes = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    num_words = np.diff(words.offsets)
    num_shingles = np.maximum(num_words - shingle_words + 1, np.minimum(num_words, 1))
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(num_shingles))
    shingle_starts = concat_ranges(words.offsets[:-1], num_shingles)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.offsets[doc_indices + 1]
    )
    byte_spans = zip(
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(joined_bytes[start:end], HASH_SEED)
            for start, end in byte_spans
        ),
        "<u8",
        len(shingle_starts),
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(
            doc_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > num_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
