"""Batch jobs that compute the revenue tables from the complete rows of ``transaction_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import reconcile, revenue_history
from tillbook.operators import totals
from tillbook.operators.validate import filter_complete
from tillbook.plans.outputs import OutputFolder, copy_revenue_tables
from tillbook.sinks.loader import continue_revenue
from tillbook.sinks.revenue import revenue_listing
from tillbook.sources.tables import InputReader
from tillbook.storage import materialize


def sales_per_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the table of revenue per product category."""
    return _recompute_revenue_table(spark, data_dir, output_dir, totals.CATEGORY)


def sales_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the table of revenue per calendar day."""
    return _recompute_revenue_table(spark, data_dir, output_dir, totals.DAY)


def sales_per_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the table of revenue per year and month."""
    return _recompute_revenue_table(spark, data_dir, output_dir, totals.MONTH)


def sales_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category, day and month totals in one pass, and fail unless they reconcile to the cent."""
    aggregates_df = materialize(
        totals.aggregate_all_grains(
            filter_complete(InputReader(spark, data_dir).records())
        )
    )
    totals.check_balance(aggregates_df)
    report_df = totals.with_bigint_cents(totals.with_total(aggregates_df))
    return report_df.select(
        *totals.TARGET_KEYS, "record_count", "total_cents", "total_sales"
    )


def sales_fold_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category, day and month totals in arrival order, rounding to cents after every addition."""
    return revenue_history.compute_stepwise_rounded_totals(
        InputReader(spark, data_dir).records()
    )


def category_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the category table's changelog, with the running total after each record."""
    return revenue_history.compute_category_running_totals(
        InputReader(spark, data_dir).records()
    )


def calendar_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the changelog of the day and month tables, with both running totals after each record."""
    return revenue_history.compute_calendar_running_totals(
        InputReader(spark, data_dir).records()
    )


def rounding_drift_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in daily revenue caused by rounding after every addition."""
    return revenue_history.compute_rounding_drift(
        InputReader(spark, data_dir).records()
    )


def carry_forward_sales_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the revenue tables from stored totals whose messages can no longer be replayed.

    Returns each key with its stored ``opening_sales``, the number of records added, and its new total.
    """
    inputs = InputReader(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    copy_revenue_tables(inputs, output.tables)
    revenue = continue_revenue(
        inputs.records(), output.tables, output.state("carry_forward")
    )

    join_keys = list(totals.TARGET_KEYS)
    opening_df = inputs.revenue_listing().withColumnRenamed(
        "total_sales", "opening_sales"
    )
    added_count = F.col("record_count") - F.isnotnull("opening_sales").cast("int")
    return (
        revenue_listing(output.tables)
        .join(revenue.tallies.read(), join_keys)
        .join(opening_df, join_keys, "left")
        .select(
            *join_keys,
            "opening_sales",
            added_count.alias("record_count"),
            "total_sales",
        )
    )


def audit_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored revenue tables with totals recomputed from ``stored_transactions``.

    Run it before carrying totals forward or replaying the topic, to see which keys can be trusted.
    """
    inputs = InputReader(spark, data_dir)
    return reconcile.reconcile_served_totals(
        inputs.revenue_listing(), inputs.transactions()
    )


def _recompute_revenue_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, grain: totals.Grain
) -> DataFrame:
    table = OutputFolder(spark, output_dir).tables.table(grain.table)
    table.replace(
        grain.table_rows(
            totals.aggregate_grain(
                filter_complete(InputReader(spark, data_dir).records()), grain
            )
        )
    )
    return table.read()
