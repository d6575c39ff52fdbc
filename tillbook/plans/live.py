"""Streaming jobs that process all available ``transaction_records`` and return their final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.outputs import OutputFolder
from tillbook.sources.loads import OrderedFeed
from tillbook.sources.tables import InputReader
from tillbook.streaming import changelog, charts, corrections, frequent, sessions


def stream_sales_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit the running category, day and month totals for every record, rounding after each addition.

    The totals are order-dependent and the source files are unordered, so records are streamed in ordered batches.
    Later runs process only new records, and fail if any of them sorts before a record already emitted.
    """
    output = OutputFolder(spark, output_dir)
    records = InputReader(spark, data_dir).records().select(*changelog.REQUIRED_COLUMNS)
    for stream in OrderedFeed(records, output.topic_dir("changelog")).deliveries(
        at_least=2
    ):
        changelog.keep_sales_changelog(stream, output.tables, output.run("changelog"))
    return output.tables.table(changelog.SALES_CHANGELOG).read()


def stream_deduplicated_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily revenue, deduplicating redelivered records."""
    records = InputReader(spark, data_dir).record_stream()
    output = OutputFolder(spark, output_dir)
    table = corrections.keep_deduplicated_sales(
        records, output.tables, output.run("deduplicated_sales")
    )
    return table.read().drop("total_cents")


def stream_net_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per category and month, net of corrections."""
    records = InputReader(spark, data_dir).record_stream()
    output = OutputFolder(spark, output_dir)
    table = corrections.keep_net_sales(records, output.tables, output.run("net_sales"))
    return table.read().drop("total_cents")


def stream_sliding_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue per category over a one-hour window that slides every 15 minutes."""
    records = InputReader(spark, data_dir).record_stream()
    output = OutputFolder(spark, output_dir)
    return charts.keep_sliding_sales(
        records, output.tables, output.run("sliding_sales")
    ).read()


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily leaderboard of the top ten products by revenue."""
    records = InputReader(spark, data_dir).record_stream()
    output = OutputFolder(spark, output_dir)
    return charts.keep_leaderboard(
        records, output.tables, output.run("leaderboard")
    ).read()


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each customer's purchases into sessions."""
    records = InputReader(spark, data_dir).record_stream()
    output = OutputFolder(spark, output_dir)
    table = sessions.keep_sessions(records, output.tables, output.run("sessions"))
    return table.read().drop("total_cents", "first_day", "last_day")


def stream_approx_frequent_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate heavy-hitter products, brands and customers (0.5% frequency threshold) in bounded memory."""
    records = InputReader(spark, data_dir).record_stream()
    output = OutputFolder(spark, output_dir)
    summary = frequent.keep_frequency_summary(
        records, output.tables, output.run("frequent_keys")
    )
    return frequent.get_frequent_values(summary.read())
