"""Prune scans of a date-sorted state table to the dates present in a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_date_overlap_filter(
    dates_df: DataFrame, start_col: str, end_col: str | None = None
) -> Column:
    """Build a filter for rows whose ``start_col`` date, or range through ``end_col``, overlaps a date in ``dates_df``.

    There are few enough distinct dates to collect. As literals they are pushed down to skip unrelated Parquet pages.
    """
    epoch_days = {
        day for (day,) in dates_df.select(F.unix_date(dates_df[0])).distinct().collect()
    }
    starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    ends = sorted(day + 1 for day in epoch_days if day + 1 not in epoch_days)
    predicates = [
        f"{end_col or start_col} >= date_from_unix_date({start}) AND {start_col} < date_from_unix_date({end})"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(predicates) or "false")
