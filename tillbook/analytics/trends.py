"""Revenue trends by category. Windows run over daily or monthly aggregates, which bounds their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents
from tillbook.functions.wallclock import (
    truncate_to_day,
    truncate_to_month,
    year_and_month,
)
from tillbook.storage import materialize


def compute_daily_cents(transactions: DataFrame) -> DataFrame:
    """Return ``cents`` per category for every day from the first sale to the last, zero-filling missing days."""
    keys = ["product_category", "transaction_date"]
    categorized = transactions.where("product_category IS NOT NULL").withColumn(
        "transaction_date", truncate_to_day()
    )
    daily_totals = materialize(
        categorized.groupBy(*keys).agg(F.sum(to_cents()).alias("cents"))
    )
    date_range = daily_totals.agg(
        F.sequence(F.min("transaction_date"), F.max("transaction_date"))
    ).scalar()
    categories = (
        daily_totals.select("product_category")
        .distinct()
        .withColumn("days", date_range)
    )
    date_spine = categories.select(
        "product_category", F.explode("days").alias("transaction_date")
    )
    return date_spine.join(daily_totals, keys, "left").fillna({"cents": 0})


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Return daily revenue per category, with a seven-day moving average and a month-to-date total."""
    rolling_window = (
        Window.partitionBy("product_category")
        .orderBy("transaction_date")
        .rowsBetween(-6, 0)
    )
    month_window = Window.partitionBy("product_category", truncate_to_month()).orderBy(
        "transaction_date"
    )
    return compute_daily_cents(transactions).select(
        "product_category",
        "transaction_date",
        from_cents("cents").alias("revenue"),
        from_cents(F.avg("cents").over(rolling_window)).alias("average_7d"),
        from_cents(F.sum("cents").over(month_window)).alias("month_to_date"),
    )


def compute_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Return monthly revenue per category, with month-over-month and year-over-year growth.

    Growth is null if the comparison month has no revenue.
    """
    category_window = Window.partitionBy("product_category").orderBy(
        12 * F.col("year") + F.col("month")
    )

    def growth_rate(months_back: int) -> Column:
        prior_cents = F.sum("cents").over(
            category_window.rangeBetween(-months_back, -months_back)
        )
        return F.try_divide(F.col("cents") - prior_cents, F.abs(prior_cents))

    categorized = transactions.where("product_category IS NOT NULL")
    monthly_totals = categorized.groupBy("product_category", *year_and_month()).agg(
        F.sum(to_cents()).alias("cents")
    )
    return monthly_totals.withColumns(
        {
            "revenue": from_cents("cents"),
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
        }
    ).drop("cents")
