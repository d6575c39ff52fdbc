"""Dashboard and audit reports over ``stored_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import after_sales, breakdowns, distributions, suspects, trends
from tillbook.sources.tables import InputReader


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a revenue cube over category, brand, currency and payment method."""
    return breakdowns.build_revenue_cube(InputReader(spark, data_dir).transactions())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products in each category."""
    return breakdowns.get_top_products(InputReader(spark, data_dir).transactions())


def brand_share_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of the top five brands and of all other brands combined."""
    return breakdowns.compute_brand_shares(InputReader(spark, data_dir).transactions())


def payment_mix_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down payment methods and refunds by week and currency."""
    return breakdowns.compute_payment_mix(InputReader(spark, data_dir).transactions())


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts per currency, with a bucket width of 50."""
    return distributions.compute_histogram(InputReader(spark, data_dir).transactions())


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per category and currency."""
    return distributions.compute_exact_percentiles(
        InputReader(spark, data_dir).transactions()
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven amount percentiles per month and currency in a single pass."""
    return distributions.compute_approx_percentiles(
        InputReader(spark, data_dir).transactions()
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category, with a seven-day moving average and month-to-date total."""
    return trends.compute_daily_trend(InputReader(spark, data_dir).transactions())


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return trends.compute_monthly_growth(InputReader(spark, data_dir).transactions())


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate charges: purchases resubmitted under a new id within a minute."""
    return suspects.find_duplicate_charges(InputReader(spark, data_dir).transactions())


def unusual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unit prices that are over four times, or under a quarter of, the product's typical price."""
    return suspects.find_price_outliers(InputReader(spark, data_dir).transactions())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase, and flag refunds that are unmatched or exceed the purchase."""
    return after_sales.match_refunds(InputReader(spark, data_dir).transactions())


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from its sales, with units and revenue at every price."""
    return after_sales.build_price_history(InputReader(spark, data_dir).transactions())
