"""Range-partition ordered groups of any size into slices that one task can handle.

A window or grouped function sends an entire group to one task, which fails on skewed keys such as a large
category, a shared account or a resent id. This module samples the rows to detect large groups and picks
evenly spaced sample rows as their slice *boundaries*. Only those groups are *split*; all others remain a
single slice. The boundaries are materialized, so every retry and every branch of a plan sees the same
slices. They only affect how work is distributed: results do not depend on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.lookups import broadcast_left_join
from tillbook.operators.shaping import with_column_evaluated_once
from tillbook.storage import cached, materialize

# Target rows per slice. Smaller inputs get smaller slices, down to a tenth of this, to use all cores.
SLICE_ROWS_SETTING = "spark.tillbook.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000
# Caps the number of boundaries, and so the size of every broadcast table with one row per slice of a split group.
MAX_SLICES = 2**16
_SAMPLES_PER_SLICE = 16

# Slice id: the group hash in the high bits, which Spark sorts by quickly, and the slice number in the low bits.
SLICE = "_slice"
_NUMBER_BITS = 20
# Flags boundary rows: the last row of every slice except the final slice of its group.
IS_CUT = "_is_cut"


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with ``SLICE`` and ``IS_CUT``. ``SLICE`` increases with ``order`` within each group of ``keys``."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    any_split: bool

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (SLICE, *self.keys)

    @property
    def place(self) -> Column:
        """The ``order`` columns as a single sort key."""
        return F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])

    @property
    def split_rows(self) -> DataFrame:
        """The rows that belong to split groups."""
        return self.rows.where(is_split())

    def across_slices(self, *per: str) -> WindowSpec:
        """Return an ordered window over each group's slices, for a table with one row per slice and ``per``."""
        return Window.partitionBy(
            F.shiftright(SLICE, _NUMBER_BITS), *self.keys, *per
        ).orderBy(SLICE)

    def where(self, condition: Column) -> SlicedFrame:
        """Filter the rows by ``condition``, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition).drop(IS_CUT))

    def unsliced(self) -> DataFrame:
        """Return the rows without the columns added by slicing."""
        return self.rows.drop(SLICE, IS_CUT)


def is_split() -> Column:
    """Check whether a row belongs to a split group. Its slices are numbered from 1; an unsplit group uses 0."""
    return F.col(SLICE).bitwiseAND(2**_NUMBER_BITS - 1) > 0


def slice_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedFrame:
    """Range-partition each group of ``keys`` by the ascending ``order`` columns, which must be unique per group.

    Null is treated as a distinct key value, and empty ``keys`` puts all rows in one group. ``rows`` is sampled
    eagerly and evaluated again later, so ``materialize`` it first if it is expensive to compute.
    """
    if keys:
        hashed_df = rows.withColumn(SLICE, F.shiftleft(F.xxhash64(*keys), _NUMBER_BITS))
    else:
        # Catalyst would constant-fold a plain literal, leaving the join with the boundaries without a join key.
        hashed_df = with_column_evaluated_once(rows, SLICE, F.lit(0).cast("bigint"))
    sort_key = F.struct(*order)

    boundaries_df, max_boundaries = _choose_boundaries(
        hashed_df.select(SLICE, *keys, sort_key.alias("_place"))
    )
    if not max_boundaries:
        return SlicedFrame(
            hashed_df.withColumn(IS_CUT, F.lit(False)),
            tuple(keys),
            tuple(order),
            any_split=False,
        )

    indexed_df = count_boundaries_before(
        broadcast_left_join(hashed_df, boundaries_df, [SLICE, *keys]),
        F.col("_cuts"),
        sort_key,
        max_boundaries,
        "_passed",
    )
    slice_number = F.when(F.isnull("_cuts"), 0).otherwise(F.col("_passed") + 1)
    sliced_df = indexed_df.select(
        *rows.columns,
        (F.col(SLICE) + slice_number).alias(SLICE),
        F.get("_cuts", "_passed").eqNullSafe(sort_key).alias(IS_CUT),
    )
    return SlicedFrame(sliced_df, tuple(keys), tuple(order), any_split=True)


def _choose_boundaries(places: DataFrame) -> tuple[DataFrame | None, int]:
    """Return each large group's sorted boundaries (``_cuts``) and the maximum boundary count of any group.

    The total number of boundaries is less than ``MAX_SLICES``.
    """
    spark = places.sparkSession
    max_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    min_slice_rows = max(max_slice_rows // 10, 1)
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    with cached(places.sample(fraction, seed=1)) as sample_df:
        sample_count = sample_df.count()
        samples_per_task = sample_count / (4 * spark.sparkContext.defaultParallelism)
        samples_per_slice = max(
            min(
                max_slice_rows * fraction,
                max(min_slice_rows * fraction, samples_per_task),
            ),
            sample_count / MAX_SLICES,
        )
        if sample_count < 2 * samples_per_slice:
            return None, 0
        # Collect only a few sort keys per slice, which bounds the list size for even the largest group.
        is_candidate = F.col("_lot") < _SAMPLES_PER_SLICE / samples_per_slice
        groups = sample_df.withColumn("_lot", F.rand(seed=2)).groupBy(
            *places.drop("_place").columns
        )
        group_stats_df = groups.agg(
            F.round(F.count("*") / samples_per_slice).cast("int").alias("_slices"),
            F.sort_array(F.collect_list(F.when(is_candidate, F.col("_place")))).alias(
                "_places"
            ),
        )
        boundaries = F.transform(
            F.sequence(F.lit(1), F.col("_slices") - 1),
            lambda i: F.get(
                "_places", (i / F.col("_slices") * F.size("_places")).cast("int")
            ),
        )
        large_groups_df = group_stats_df.where("_slices > 1 AND size(_places) > 0")
        boundaries_df = materialize(
            large_groups_df.withColumn("_cuts", F.array_distinct(boundaries)).drop(
                "_slices", "_places"
            )
        )
    return boundaries_df, boundaries_df.agg(F.max(F.size("_cuts"))).first()[0] or 0


def count_boundaries_before(
    rows: DataFrame, boundaries: Column, place: Column, max_boundaries: int, name: str
) -> DataFrame:
    """Add column ``name`` with the number of sorted ``boundaries`` below the sort key ``place``, using binary search.

    Each step is a separate projection, so Spark generates code for it. A higher-order function would be interpreted.
    """
    boundary_count = F.col(name)
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        is_before = F.get(boundaries, boundary_count + (2**power - 1)) < place
        rows = rows.withColumn(
            name, boundary_count + F.when(is_before, 2**power).otherwise(0)
        )
    return with_column_evaluated_once(rows, name, boundary_count)
