"""Histograms and percentiles of transaction amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.wallclock import year_and_month
from tillbook.operators.quantiles import interpolated_percentile, rank_values

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def compute_histogram(transactions: DataFrame, bucket_width: int = 50) -> DataFrame:
    """Return the transaction count and cumulative share of each non-empty amount bucket, per currency."""
    bucket_start = F.floor(F.col("total_sales") / bucket_width) * bucket_width
    buckets = transactions.groupBy("currency", bucket_start.alias("bucket_start")).agg(
        F.count("*").alias("transaction_count")
    )
    currency_window = Window.partitionBy("currency")
    count = F.sum("transaction_count")
    cumulative_share = count.over(currency_window.orderBy("bucket_start")) / count.over(
        currency_window
    )
    return buckets.withColumn("cumulative_share", cumulative_share)


def compute_exact_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the minimum, maximum and interpolated percentiles of amounts per category and currency."""
    keys = ["product_category", "currency"]
    return (
        rank_values(transactions, keys, "total_sales")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("transaction_count"),
            F.min("value").alias("min_amount"),
            *[
                interpolated_percentile(percent / 100).alias(f"p{percent}")
                for percent in percentiles
            ],
            F.max("value").alias("max_amount"),
        )
    )


def compute_approx_percentiles(
    transactions: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles per month and currency. Each is an observed amount with at most 0.1% rank error."""
    quantiles = [percent / 100 for percent in percentiles]
    groups = transactions.groupBy(*year_and_month(), "currency").agg(
        F.count("*").alias("transaction_count"),
        F.percentile_approx("total_sales", quantiles, _SKETCH_ACCURACY).alias(
            "amounts"
        ),
    )
    amounts = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts")).alias(
        "percentile", "amount"
    )
    return groups.select("*", amounts).select(
        "year", "month", "currency", "percentile", "transaction_count", "amount"
    )
