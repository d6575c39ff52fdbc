"""Customer lifetime value, retention and distinct counts. A shared account counts as one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents
from tillbook.functions.wallclock import truncate_to_day, truncate_to_month
from tillbook.operators.ordered import GroupSum, RowNumber, RunningSum, over_groups
from tillbook.schema import TableSpec
from tillbook.storage import materialize

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    {"transaction_date": "date", "transaction_count": "bigint", "sketch": "binary"},
    keys=("transaction_date",),
)
# 32 KiB per sketch and a standard error of 0.6 percent.
_LOG2_REGISTERS = 15


def compute_customer_totals(transactions: DataFrame) -> DataFrame:
    """Return ``transaction_count``, ``first_purchase``, ``last_purchase`` and ``cents`` per customer."""
    return (
        _filter_known_customers(transactions)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
            F.sum(to_cents()).alias("cents"),
        )
    )


def rank_by_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Rank customers by descending lifetime revenue, with the cumulative revenue share at each rank."""
    customers = materialize(compute_customer_totals(transactions)).withColumn(
        "shortfall", -F.col("cents")
    )
    ranked = over_groups(
        customers,
        [],
        ["shortfall", "customer_id"],
        value_rank=RowNumber(),
        so_far=RunningSum("cents"),
        overall=GroupSum("cents"),
    )
    return ranked.select(
        "customer_id",
        "transaction_count",
        "first_purchase",
        "last_purchase",
        from_cents("cents").alias("revenue"),
        "value_rank",
        F.try_divide("so_far", "overall").alias("cumulative_share"),
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping customers into cohorts by their first active month."""
    customer_months = (
        _filter_known_customers(transactions)
        .groupBy("customer_id", truncate_to_month().alias("month"))
        .agg(F.sum(to_cents()).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = customer_months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("cents").alias("cents")
    )
    months_since = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        months_since.alias("months_since"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        from_cents("cents").alias("revenue"),
    )


def build_daily_sketches(transactions: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customer ids per day, in the ``CUSTOMER_SKETCHES`` schema."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _LOG2_REGISTERS)
    by_day = _filter_known_customers(transactions).groupBy(
        truncate_to_day().alias("transaction_date")
    )
    return by_day.agg(F.count("*").alias("transaction_count"), sketch.alias("sketch"))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall, using only ``build_daily_sketches`` output."""
    day = F.col("transaction_date").cast("string")
    periods = {"day": day, "month": F.substring_index(day, "-", 2), "all": F.lit("all")}
    return (
        sketches.withColumns(periods)
        .unpivot(["transaction_count", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def _filter_known_customers(transactions: DataFrame) -> DataFrame:
    return transactions.where("customer_id IS NOT NULL")
