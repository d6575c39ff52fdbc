"""Per-record running revenue totals and rounding drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents
from tillbook.functions.wallclock import truncate_to_day, truncate_to_month
from tillbook.operators.fold import fold_totals
from tillbook.operators.ordered import RowNumber, RunningSum, over_groups, over_slices
from tillbook.operators.slices import slice_groups
from tillbook.operators.totals import TARGET_KEYS, explode_by_grain
from tillbook.operators.validate import filter_complete


def compute_category_running_totals(records: DataFrame) -> DataFrame:
    """Return the running category total after each complete record."""
    sales = filter_complete(records).select(
        "arrival_seq", "product_category", "total_sales"
    )
    running = over_groups(
        sales,
        ["product_category"],
        ["arrival_seq"],
        row=RowNumber(),
        sum=RunningSum(to_cents()),
    )
    return running.select(
        "arrival_seq",
        F.col("product_category").alias("category"),
        _total("row", "sum").alias("total_sales"),
    )


def compute_calendar_running_totals(records: DataFrame) -> DataFrame:
    """Return the running daily and monthly totals after each complete record, accumulated in arrival order."""
    sales = filter_complete(records).select(
        "arrival_seq",
        truncate_to_day().alias("day"),
        truncate_to_month().alias("month"),
        "total_sales",
    )
    month_slices = slice_groups(sales, ["month"], ["arrival_seq"])
    month_slices = over_slices(
        month_slices, month_row=RowNumber(), month_sum=RunningSum(to_cents())
    )
    with_day_totals = over_slices(
        month_slices, per=["day"], day_row=RowNumber(), day_sum=RunningSum(to_cents())
    )
    return with_day_totals.rows.select(
        "arrival_seq",
        F.col("day").alias("transaction_date"),
        _total("day_row", "day_sum").alias("day_total"),
        _total("month_row", "month_sum").alias("month_total"),
    )


def compute_stepwise_rounded_totals(records: DataFrame) -> DataFrame:
    """Compute category, day and month totals of complete records, rounding after every addition."""
    return fold_totals(
        explode_by_grain(filter_complete(records), "arrival_seq", "total_sales"),
        TARGET_KEYS,
    )


def compute_rounding_drift(records: DataFrame) -> DataFrame:
    """Compute daily revenue three ways: rounded after every addition, unrounded, and rounded per record.

    ``drift_cents`` is the first minus the last. It is 0 on a day whose amounts are all whole cents.
    """
    sales = filter_complete(records).withColumn("transaction_date", truncate_to_day())
    stepwise_totals = fold_totals(sales, ["transaction_date"]).withColumnRenamed(
        "total_sales", "folded_sales"
    )
    daily_sums = sales.groupBy("transaction_date").agg(
        F.sum(to_cents()).alias("summed_cents"),
        # Sum only the small remainders as doubles to minimize order-dependent floating-point error.
        F.sum(F.col("total_sales") - from_cents(to_cents())).alias("remainders"),
    )
    return stepwise_totals.join(daily_sums, "transaction_date").select(
        "transaction_date",
        "folded_sales",
        (from_cents("summed_cents") + F.col("remainders")).alias("plain_sales"),
        "summed_cents",
        (to_cents("folded_sales") - F.col("summed_cents")).alias("drift_cents"),
    )


def _total(row_number_col: str, running_cents_col: str) -> Column:
    """Return the running total, leaving each key's first amount unrounded."""
    return F.when(F.col(row_number_col) == 1, F.col("total_sales")).otherwise(
        from_cents(running_cents_col)
    )
