"""Revenue forecasting from each category's linear trend and day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.trends import compute_daily_cents
from tillbook.functions.money import from_cents

MIN_HISTORY_DAYS = 14


def forecast_revenue(transactions: DataFrame, weeks: int = 4) -> DataFrame:
    """Return daily ``forecast_sales`` per category for the given number of ``weeks`` after the last sale.

    The model is a least-squares fit of daily revenue, including days without sales, with one intercept per
    weekday and a shared slope. The slope is the pooled within-weekday slope, so two aggregations fit all
    categories at once without a solver. Returns no rows if there is less than two weeks of history.
    """
    day = F.unix_date("transaction_date")
    sales = from_cents("cents")
    weekday_stats = (
        compute_daily_cents(transactions)
        .groupBy("product_category", F.weekday("transaction_date"))
        .agg(
            F.count("*").alias("days"),
            F.max(day).alias("last_day"),
            F.avg(day).alias("mean_day"),
            from_cents(F.avg("cents")).alias("mean_sales"),
            F.regr_sxy(sales, day).alias("covariation"),
            F.regr_sxx(sales, day).alias("variation"),
        )
    )
    category_window = Window.partitionBy("product_category")
    fitted = weekday_stats.withColumns(
        {
            "slope": F.try_divide(
                F.sum("covariation").over(category_window),
                F.sum("variation").over(category_window),
            ),
            "history_days": F.sum("days").over(category_window),
        }
    )
    forecast_days = F.sequence(
        F.col("last_day") + 7, F.col("last_day") + 7 * weeks, F.lit(7)
    )
    forecast = F.col("mean_sales") + F.col("slope") * (F.col("day") - F.col("mean_day"))
    return (
        fitted.where(F.col("history_days") >= MIN_HISTORY_DAYS)
        .withColumn("day", F.explode(forecast_days))
        .withColumns(
            {"forecast_date": F.date_from_unix_date("day"), "forecast_sales": forecast}
        )
        .select("product_category", "forecast_date", "forecast_sales")
    )
