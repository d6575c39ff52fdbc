"""Exact order statistics for groups of any size.

Spark's ``percentile`` and ``median`` collect a group's distinct values in one task. This module instead counts each
distinct value and uses a sliced running sum to determine its range of ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import GroupSum, RunningSum, over_groups
from tillbook.storage import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct value of the non-null ``value_column``, for this module's aggregates.

    ``copies`` is the value's frequency, ``at_or_below`` its cumulative frequency and ``group_size`` the group's total.
    """
    value_counts = df.groupBy(*keys, F.col(value_column).alias("value")).agg(
        F.count("*").alias("copies")
    )
    return over_groups(
        materialize(value_counts),
        keys,
        ["value"],
        at_or_below=RunningSum("copies"),
        group_size=GroupSum("copies"),
    )


def lower_median() -> Column:
    """Return an aggregate for the median, taking the lower middle value if the count is even."""
    return _value_at(F.floor((F.col("group_size") - 1) / 2))


def interpolated_percentile(quantile: float) -> Column:
    """Return an aggregate for the linearly interpolated value at position ``quantile * (n - 1)``."""
    position = quantile * (F.col("group_size") - 1)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def _value_at(position: Column) -> Column:
    """Return an aggregate for the value at a 0-based position in sorted order."""
    return F.min(F.when(F.col("at_or_below") > position, F.col("value")))
