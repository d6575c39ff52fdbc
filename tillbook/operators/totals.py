"""Aggregate revenue per category, day and month.

A key's total is the sum of its amounts in cents, except that a key with a single row keeps that row's unrounded
amount. Every delivered record is counted, including duplicates and corrections, and currencies are not converted.

The running state of a key is a *partial aggregate*. These can be merged in any order, so Spark combines them
before the shuffle and a hot key costs one row per map task. See ``tillbook.operators.fold`` for totals that are
rounded after every addition; on whole-cent amounts the two agree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents, to_cents_double
from tillbook.functions.wallclock import truncate_to_day, year_and_month
from tillbook.schema import (
    SALES_PER_CATEGORY,
    SALES_PER_DAY,
    SALES_PER_MONTH,
    TableSpec,
)

# Cents are summed exactly as 38-digit decimals, which 64-bit values will not overflow. A message may carry an amount
# beyond the 64-bit range, over 9e16. Its key's total then only has double precision and cannot be reconciled.
_EXACT_CENTS_LIMIT = 2.0**63

# The transaction fields needed to compute the totals.
REVENUE_FIELDS = ("product_category", "total_sales", "transaction_date")
TARGET_KEYS = ("target", "row_key")
AGGREGATE_TYPES = {
    "record_count": "bigint",
    "total_cents": "decimal(38,0)",
    "outsized_cents": "double",
    "largest_amount": "double",
}


class UnbalancedTotalsError(ValueError):
    """Raised when the category, day and month totals do not reconcile."""


@dataclass(frozen=True)
class Grain:
    """A revenue table and the mapping between its key and the ``row_key`` string shared by all three tables."""

    table: TableSpec
    key_of_transaction: Callable[[], Column]
    key_of_table_row: Callable[[], Column]
    table_keys: Callable[[], list[Column]]

    def table_rows(self, aggregates_df: DataFrame) -> DataFrame:
        """Convert this grain's aggregates to its table schema."""
        return self.from_listing(with_total(aggregates_df))

    def from_listing(self, listing_df: DataFrame) -> DataFrame:
        """Select this grain's rows from a ``listing`` and convert them to its table schema."""
        return listing_df.where(F.col("target") == self.table.name).select(
            *self.table_keys(), "total_sales"
        )

    def listing(self, table_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project this grain's table to ``target``, ``row_key``, ``total_sales`` and ``extra_columns``."""
        keys = (
            F.lit(self.table.name).alias("target"),
            self.key_of_table_row().alias("row_key"),
        )
        return table_df.select(*keys, "total_sales", *extra_columns)


CATEGORY = Grain(
    SALES_PER_CATEGORY,
    key_of_transaction=lambda: F.col("product_category"),
    key_of_table_row=lambda: F.col("category"),
    table_keys=lambda: [F.col("row_key").alias("category")],
)
DAY = Grain(
    SALES_PER_DAY,
    key_of_transaction=lambda: truncate_to_day().cast("string"),
    key_of_table_row=lambda: truncate_to_day().cast("string"),
    table_keys=lambda: [truncate_to_day("row_key").alias("transaction_date")],
)
MONTH = Grain(
    SALES_PER_MONTH,
    key_of_transaction=lambda: F.substring_index(
        truncate_to_day().cast("string"), "-", 2
    ),
    key_of_table_row=lambda: F.format_string("%04d-%02d", "year", "month"),
    table_keys=lambda: year_and_month("row_key"),
)
GRAINS = (CATEGORY, DAY, MONTH)


def explode_by_grain(
    transactions_df: DataFrame, *columns: str, grains: tuple[Grain, ...] = GRAINS
) -> DataFrame:
    """Explode each row into one row per grain, with ``target``, ``row_key`` and the given columns."""
    keys = [
        F.struct(
            F.lit(grain.table.name).alias("target"),
            grain.key_of_transaction().alias("row_key"),
        )
        for grain in grains
    ]
    return transactions_df.select(F.inline(F.array(*keys)), *columns)


def aggregate_grain(transactions_df: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate transactions at one grain. On a stream this is a stateful aggregation whose state never expires."""
    amount = F.col("total_sales")
    aggregates_df = transactions_df.groupBy(
        grain.key_of_transaction().alias("row_key")
    ).agg(*_amount_aggregations(amount))
    return aggregates_df.select(F.lit(grain.table.name).alias("target"), "*")


def aggregate_all_grains(transactions_df: DataFrame) -> DataFrame:
    """Aggregate all three grains in one pass by pre-aggregating per category and day, then rolling up."""
    category_daily_df = transactions_df.groupBy(
        "product_category", truncate_to_day().alias("transaction_date")
    ).agg(*_amount_aggregations(F.col("total_sales")))
    return (
        explode_by_grain(category_daily_df, *AGGREGATE_TYPES)
        .groupBy(*TARGET_KEYS)
        .agg(*_rollup_aggregations())
    )


def aggregate_listing(listing_df: DataFrame) -> DataFrame:
    """Aggregate a listing, counting each total as one record for its key."""
    return listing_df.groupBy(*TARGET_KEYS).agg(
        *_amount_aggregations(F.col("total_sales"))
    )


def merge_aggregates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge new aggregates into the existing ones, returning only the keys present in ``new_df``."""
    combined_df = new_df.withColumn("is_added", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    merged_df = combined_df.groupBy(*TARGET_KEYS).agg(
        *_rollup_aggregations(), F.bool_or("is_added").alias("is_added")
    )
    return merged_df.where("is_added").drop("is_added")


def with_total(aggregates_df: DataFrame) -> DataFrame:
    """Add ``total_sales``, the final total computed from each aggregate."""
    summed_amount = from_cents(F.col("total_cents") + F.col("outsized_cents"))
    total = F.when(F.col("record_count") == 1, F.col("largest_amount")).otherwise(
        summed_amount
    )
    return aggregates_df.withColumn("total_sales", total)


def with_bigint_cents(aggregates_df: DataFrame) -> DataFrame:
    """Cast ``total_cents`` to bigint for reporting. A sum that overflows raises an error."""
    return aggregates_df.withColumn("total_cents", F.col("total_cents").cast("bigint"))


def check_balance(aggregates_df: DataFrame) -> None:
    """Raise ``UnbalancedTotalsError`` unless all three grains have the same record count and total cents."""
    totals_by_target = {grain.table.name: (0, 0) for grain in GRAINS}
    is_exact = F.every(F.col("outsized_cents") == 0)
    totals_df = aggregates_df.groupBy("target").agg(
        F.sum("record_count"), F.sum("total_cents"), is_exact
    )
    for target, record_count, total_cents, all_exact in totals_df.collect():
        if not all_exact:
            raise UnbalancedTotalsError(
                f"{target} holds amounts that are too large to be counted in cents"
            )
        totals_by_target[target] = (record_count, total_cents)
    if len(set(totals_by_target.values())) > 1:
        raise UnbalancedTotalsError(
            f"records and cents differ between the revenue tables: {totals_by_target}"
        )


def _amount_aggregations(amount: Column) -> list[Column]:
    exceeds_limit = F.abs(to_cents_double(amount)) >= _EXACT_CENTS_LIMIT
    return [
        F.count("*").alias("record_count"),
        F.sum(
            F.when(exceeds_limit, 0).otherwise(to_cents(amount)).cast("decimal(28,0)")
        ).alias("total_cents"),
        F.sum(F.when(exceeds_limit, to_cents_double(amount)).otherwise(0.0)).alias(
            "outsized_cents"
        ),
        F.max(amount).alias("largest_amount"),
    ]


def _rollup_aggregations() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("record_count", "total_cents", "outsized_cents")
    ]
    return [*sums, F.max("largest_amount").alias("largest_amount")]
