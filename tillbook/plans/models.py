"""Machine learning jobs that train on ``stored_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import anomalies, categories, forecast, recommendations, segments
from tillbook.sources.tables import InputReader


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(InputReader(spark, data_dir).transactions())


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily revenue for the next four weeks."""
    return forecast.forecast_revenue(InputReader(spark, data_dir).transactions())


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names and brands for the last month and for uncategorized transactions."""
    return categories.review_categories(InputReader(spark, data_dir).transactions())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they have not bought yet."""
    return recommendations.recommend_products(
        InputReader(spark, data_dir).transactions()
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each row of ``transaction_records`` against baseline purchasing patterns."""
    inputs = InputReader(spark, data_dir)
    return anomalies.score_records(
        inputs.records(), anomalies.fit_profile(inputs.transactions())
    )
