"""Top-N rows per group and deduplication by key.

Spark plans a filter on a small row number as a window group limit on both sides of the shuffle. Each map task
emits at most that many rows per group, so a skewed group is never shuffled to one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.storage import materialize

# The default of spark.sql.optimizer.windowGroupLimitThreshold: larger limits are not applied map-side.
MAX_LIMIT = 1000
# Number of 64-bit words (one per row) in the broadcast duplicate-key bitmap. False positives only shuffle more rows.
_BITMAP_WORDS = 2**19


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order``, with a 1-based row number in the column ``rank``."""
    if limit > MAX_LIMIT:
        raise ValueError(
            f"a limit above {MAX_LIMIT} would shuffle whole groups; use over_groups instead"
        )
    ranked_df = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank) <= limit)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's latest row by ``order``, including any null fields. Nulls in ``order`` sort lowest."""
    return top_n_per_group(
        rows, keys, [F.desc(column) for column in order], 1, "_recency"
    ).drop("_recency")


def materialize_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    is_new: Column | None = None,
) -> DataFrame:
    """Deduplicate a scan like ``latest_per_key``, so that the result can be read repeatedly without a shuffle.

    Key hashes identify possible duplicates. Only those rows are shuffled, once, and the latest per key materialized.
    All other rows are read directly from the source. Keys duplicated only among rows matching ``is_new`` add no
    cost when reading the older rows.
    """
    is_old = F.lit(True) if is_new is None else ~is_new
    hashed_df = rows.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.pmod(F.shiftright("_hash", 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    hash_counts = hashed_df.groupBy("_hash").agg(
        F.count("*").alias("count"), F.bool_or(is_old).alias("has_old")
    )
    bitmap_aggs = F.bit_or(bit_mask).alias("for_new"), F.bit_or(
        F.when(F.col("has_old"), bit_mask)
    ).alias("for_old")
    bitmaps = materialize(
        hash_counts.where("count > 1")
        .groupBy(word_index.alias("_word"))
        .agg(*bitmap_aggs)
    )

    def join_bitmap(df: DataFrame, bitmap_column: str) -> DataFrame:
        bitmap = bitmaps.where(F.isnotnull(bitmap_column)).select(
            "_word", F.col(bitmap_column).alias("_bits")
        )
        return df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")

    joined_df = join_bitmap(hashed_df.where(is_old), "for_old").union(
        join_bitmap(hashed_df.where(~is_old), "for_new")
    )
    is_possible_duplicate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    deduplicated_df = materialize(
        latest_per_key(
            joined_df.where(is_possible_duplicate).select(*rows.columns), keys, order
        )
    )
    return (
        joined_df.where(~is_possible_duplicate)
        .select(*rows.columns)
        .union(deduplicated_df)
    )
