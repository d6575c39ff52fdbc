"""Data quality checks on the typed feed: line total mismatches and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents, from_cents, line_total
from tillbook.functions.wallclock import truncate_to_day
from tillbook.operators.validate import filter_complete


def find_line_total_mismatches(records: DataFrame) -> DataFrame:
    """Return records, including incomplete ones, whose reported total differs in cents from price times quantity."""
    difference = F.try_subtract(to_cents(), to_cents(line_total()))
    return records.where(to_cents() != to_cents(line_total())).select(
        "arrival_seq",
        "transaction_id",
        "total_sales",
        line_total().alias("line_total"),
        difference.alias("difference_cents"),
    )


def summarize_late_arrivals(
    records: DataFrame, threshold_percent: int = 99
) -> DataFrame:
    """Per transaction date, count complete records received on a later day or before their event time.

    ``settled_after_days`` is the number of days until ``threshold_percent`` of that date's records had arrived.
    """
    days_late = F.greatest(
        F.datediff(truncate_to_day("received_at"), truncate_to_day()), F.lit(0)
    )
    delays = (
        filter_complete(records)
        .withColumn("is_early", F.col("received_at") < F.col("transaction_date"))
        .groupBy(
            truncate_to_day().alias("transaction_date"), days_late.alias("days_late")
        )
        .agg(
            F.count("*").alias("records"),
            F.sum(to_cents()).alias("cents"),
            F.count_if("is_early").alias("early"),
        )
    )
    day_window = Window.partitionBy("transaction_date")
    cumulative_count = F.sum("records").over(day_window.orderBy("days_late"))
    is_late = F.col("days_late") > 0
    return (
        delays.withColumn(
            "is_settled",
            100 * cumulative_count
            >= threshold_percent * F.sum("records").over(day_window),
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(F.when(is_late, F.col("records")).otherwise(0)).alias("late_count"),
            from_cents(F.sum(F.when(is_late, F.col("cents")).otherwise(0))).alias(
                "late_sales"
            ),
            F.sum("early").alias("early_count"),
            F.min(F.when(F.col("is_settled"), F.col("days_late"))).alias(
                "settled_after_days"
            ),
        )
    )
