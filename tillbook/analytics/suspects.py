"""Anomaly detection for served transactions: duplicate charges and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.wallclock import MICROS_PER_SECOND, to_epoch_micros
from tillbook.operators.lookups import LookupTable
from tillbook.operators.ordered import with_previous
from tillbook.operators.quantiles import lower_median, rank_values


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Return purchases that repeat a recent purchase's customer, product, currency and amount under another id."""
    match_keys = ["customer_id", "product_id", "currency", "total_sales"]
    order_cols = ["time", "transaction_id"]
    purchases = transactions.dropna(subset=["customer_id", "product_id"]).where(
        "total_sales > 0"
    )
    events = purchases.select(
        *match_keys, to_epoch_micros().alias("time"), "transaction_id"
    )
    gap_micros = F.col("time") - F.col("before.time")
    return (
        with_previous(events, match_keys, order_cols, *order_cols)
        .where(gap_micros <= within_seconds * MICROS_PER_SECOND)
        .select(
            "transaction_id",
            F.col("before.transaction_id").alias("previous_id"),
            "customer_id",
            "total_sales",
            gap_micros.alias("gap_microseconds"),
        )
    )


def find_price_outliers(transactions: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return transactions whose positive unit price is over ``factor`` times above or below the product's median."""
    priced = transactions.where("product_id IS NOT NULL AND product_price > 0")
    ranked_prices = rank_values(priced, ["product_id"], "product_price")
    median_prices = LookupTable(
        ranked_prices.groupBy("product_id").agg(lower_median().alias("usual_price"))
    )
    ratio = F.col("product_price") / F.col("usual_price")
    return (
        median_prices.join(priced, ["product_id"], salt="transaction_id")
        .where(~ratio.between(1 / factor, factor))
        .select(
            "transaction_id",
            "product_id",
            "product_price",
            "usual_price",
            ratio.alias("price_ratio"),
        )
    )
