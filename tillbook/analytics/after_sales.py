"""Refund matching and price history for served transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents
from tillbook.functions.wallclock import truncate_to_day
from tillbook.operators.ordered import LastNonNull, over_groups


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to its most likely original purchase, since refunds carry no purchase reference.

    Picks the customer's latest purchase of the product in the same currency as of the refund, breaking ties
    by highest id. ``status`` is matched, exceeds_purchase (the refund exceeds the amount paid) or no_purchase.
    """
    match_keys = ["customer_id", "product_id", "currency"]
    events = transactions.where("product_quantity != 0").select(
        *match_keys,
        "transaction_date",
        (F.col("product_quantity") < 0).alias("is_refund"),
        "transaction_id",
        "total_sales",
    )
    is_candidate = (
        ~F.col("is_refund") & F.isnotnull("customer_id") & F.isnotnull("product_id")
    )
    purchase = F.when(
        is_candidate, F.struct("transaction_id", "transaction_date", "total_sales")
    )
    order_cols = ["transaction_date", "is_refund", "transaction_id"]
    refunds = over_groups(
        events, match_keys, order_cols, purchase=LastNonNull(purchase)
    ).where("is_refund")
    status = F.when(F.isnull("purchase"), "no_purchase").when(
        -to_cents() > to_cents("purchase.total_sales"), "exceeds_purchase"
    )
    return refunds.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "total_sales",
        F.col("purchase.transaction_id").alias("purchase_id"),
        F.datediff(
            truncate_to_day(), truncate_to_day("purchase.transaction_date")
        ).alias("days_since_purchase"),
        status.otherwise("matched").alias("status"),
    )


def build_price_history(transactions: DataFrame) -> DataFrame:
    """Return each product's periods of consecutive selling days at the same price, with units and revenue.

    The daily price is the most frequent positive price (lowest on ties), so one outlier on a busy day does not
    start a new period. Aggregating by product and day first bounds the window size, even for skewed products.
    """
    price_totals = (
        transactions.where("product_id IS NOT NULL AND product_price > 0")
        .groupBy("product_id", truncate_to_day().alias("day"), "product_price")
        .agg(
            F.count("*").alias("rows"),
            F.sum("product_quantity").alias("units"),
            F.sum(to_cents()).alias("cents"),
        )
    )
    daily_prices = price_totals.groupBy("product_id", "day").agg(
        F.min_by("product_price", F.struct(-F.col("rows"), "product_price")).alias(
            "product_price"
        ),
        F.sum("units").alias("units"),
        F.sum("cents").alias("cents"),
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    is_price_change = ~F.col("product_price").eqNullSafe(
        F.lag("product_price").over(product_window)
    )
    return (
        daily_prices.withColumn("is_change", is_price_change)
        .withColumn("period", F.count_if("is_change").over(product_window).cast("int"))
        .groupBy("product_id", "period", "product_price")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("units").alias("units"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
