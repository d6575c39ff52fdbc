"""Window functions over ordered groups that may be far too large for one task.

Each function runs as an ordinary window within a slice (see ``tillbook.operators.slices``). The state that a slice
needs from the rest of its group, its *carry*, comes from a table with one pre-aggregated row per slice. The
input rows are shuffled once, regardless of how many functions are applied to the same slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.lookups import broadcast_left_join
from tillbook.operators.slices import IS_CUT, SLICE, SlicedFrame, slice_groups


class GroupFunction(ABC):
    """A window function decomposed into steps so that it can be evaluated across slices."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute a row's partial result over its own slice only."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice, ordered by ``sort_key``, into the summary that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the summaries of its group."""

    @abstractmethod
    def combine(self, partial_result: Column, carry: Column) -> Column:
        """Compute a row's final result. ``carry`` is null if other slices contribute nothing."""


class _Sum(GroupFunction):
    def __init__(self, value: Column | str):
        self.value = value

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)


class RunningSum(_Sum):
    """The cumulative sum of a non-null value within the group, including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial_result: Column, carry: Column) -> Column:
        return partial_result + F.coalesce(carry, F.lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))


class GroupSum(_Sum):
    """The sum of a non-null value over the whole group."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def combine(self, partial_result: Column, carry: Column) -> Column:
        return F.coalesce(carry, partial_result)


class Lead(GroupFunction):
    """A struct of the given columns from the next row; null for a group's last row."""

    def __init__(self, *columns: str):
        self.row = F.struct(*columns)

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.row).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.row, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def combine(self, partial_result: Column, carry: Column) -> Column:
        return F.coalesce(partial_result, carry)


class LastNonNull(GroupFunction):
    """The group's last non-null value up to and including the current row: a forward fill for as-of joins."""

    def __init__(self, value: Column):
        self.value = value

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, True).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, True).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial_result: Column, carry: Column) -> Column:
        return F.coalesce(partial_result, carry)


def over_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **functions: GroupFunction
) -> DataFrame:
    """Add one column per function, computed over the groups defined by ``slice_groups``."""
    return over_slices(slice_groups(df, keys, order), **functions).unsliced()


def over_slices(
    sliced: SlicedFrame, per: Sequence[str] = (), **functions: GroupFunction
) -> SlicedFrame:
    """Add one column per function, like ``over_groups``, to rows that are already sliced.

    The ``per`` columns split each group into a small number of subpartitions, such as the days of a month.
    """
    partition_keys = [*sliced.slice_keys, *per]
    window = Window.partitionBy(*partition_keys).orderBy(*sliced.order)
    df = sliced.rows.withColumns(
        {name: function.within(window) for name, function in functions.items()}
    )
    if not sliced.any_split:
        return replace(sliced, rows=df)

    summaries = sliced.split_rows.groupBy(*partition_keys).agg(
        *[
            function.summary(sliced.place).alias(name)
            for name, function in functions.items()
        ]
    )
    summary_window = sliced.across_slices(*per)
    carry = F.struct(
        *[
            function.carry(F.col(name), summary_window).alias(name)
            for name, function in functions.items()
        ]
    )
    joined_df = broadcast_left_join(
        df, summaries.select(*partition_keys, carry.alias("_carry")), partition_keys
    )
    results = {
        name: function.combine(F.col(name), F.col("_carry")[name])
        for name, function in functions.items()
    }
    return replace(sliced, rows=joined_df.withColumns(results).drop("_carry"))


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``before``, a struct of ``columns`` from the previous row in the group; null for a group's first row."""
    return with_previous_in_slices(slice_groups(df, keys, order), *columns).unsliced()


def with_previous_in_slices(sliced: SlicedFrame, *columns: str) -> SlicedFrame:
    """Add ``before``, like ``with_previous``, to sliced rows. The rows must not have been filtered since slicing.

    No carry is needed: each slice's last row is replicated to the start of the next slice and dropped after the lag.
    """
    window = Window.partitionBy(*sliced.slice_keys).orderBy(*sliced.order)
    previous_row = F.lag(F.struct(*columns)).over(window)
    if not sliced.any_split:
        return replace(sliced, rows=sliced.rows.withColumn("before", previous_row))
    slice_offsets = F.when(F.col(IS_CUT), F.lit([0, 1])).otherwise(F.lit([0]))
    df = (
        sliced.rows.withColumn("_shift", F.explode(slice_offsets))
        .withColumn(SLICE, F.col(SLICE) + F.col("_shift"))
        .withColumn("before", previous_row)
        .where("_shift = 0")
        .drop("_shift")
    )
    return replace(sliced, rows=df)
