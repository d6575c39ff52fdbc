"""Version history of transactions across redeliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.compare import differing_fields
from tillbook.functions.money import to_cents, revenue
from tillbook.functions.wallclock import truncate_to_month, year_and_month
from tillbook.operators.ordered import (
    GroupSum,
    Lead,
    RowNumber,
    over_slices,
    with_previous_in_slices,
    with_previous,
)
from tillbook.operators.ranking import latest_per_key
from tillbook.operators.slices import slice_groups
from tillbook.operators.validate import filter_complete
from tillbook.schema import FIELDS

_KEY_COLUMNS = ["transaction_id"]
_ORDER_COLUMNS = ["arrival_seq"]
_VALUE_COLUMNS = [field for field in FIELDS if field != "transaction_id"]


def build_change_feed(records: DataFrame) -> DataFrame:
    """Classify each complete record as an insert, update or repeat, and list its changed columns.

    For each transaction, ``delta_cents`` sums to the amount of its latest record in cents.
    """
    deliveries = filter_complete(records).select("arrival_seq", *FIELDS)
    changes = with_previous(
        deliveries, _KEY_COLUMNS, _ORDER_COLUMNS, *_VALUE_COLUMNS
    ).withColumn(
        "changed_columns",
        F.when(
            F.isnotnull("before"),
            differing_fields(
                F.struct(*_VALUE_COLUMNS), F.col("before"), _VALUE_COLUMNS
            ),
        ),
    )
    change_type = F.when(F.isnull("before"), "insert").when(
        F.col("changed_columns") == "", "repeat"
    )
    return changes.select(
        "arrival_seq",
        "transaction_id",
        change_type.otherwise("update").alias("change_type"),
        F.coalesce("changed_columns", F.lit("")).alias("changed_columns"),
        (to_cents() - F.coalesce(to_cents("before.total_sales"), F.lit(0))).alias(
            "delta_cents"
        ),
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive identical deliveries of a transaction into one version.

    Reverting to earlier values creates a new version. ``valid_to`` is null for the current version.
    """
    lagged = with_previous_in_slices(
        slice_groups(filter_complete(records), _KEY_COLUMNS, _ORDER_COLUMNS),
        *_VALUE_COLUMNS,
    )
    deliveries = over_slices(lagged, nth=RowNumber(), of=GroupSum(F.lit(1)))
    version_starts = deliveries.where(
        F.isnull("before") | (F.struct(*_VALUE_COLUMNS) != F.col("before"))
    )
    return over_slices(
        version_starts, version=RowNumber(), after=Lead("nth", "received_at")
    ).rows.select(
        *FIELDS,
        F.col("version").cast("int"),
        (F.coalesce("after.nth", F.col("of") + 1) - F.col("nth")).alias(
            "delivery_count"
        ),
        F.col("received_at").alias("valid_from"),
        F.col("after.received_at").alias("valid_to"),
    )


def compute_monthly_restatements(records: DataFrame) -> DataFrame:
    """Return each month's transaction count and revenue, both as of month end and after all corrections.

    Each figure uses the latest record per transaction at that point. A correction may move it to another month.
    """
    deliveries = filter_complete(records).select(
        *_KEY_COLUMNS,
        *_ORDER_COLUMNS,
        truncate_to_month("received_at").alias("received"),
        truncate_to_month().alias("dated"),
        "total_sales",
    )
    # Only one row per id and received month is needed, which bounds the window partition size even for hot keys.
    monthly_latest = latest_per_key(
        deliveries, [*_KEY_COLUMNS, "received"], _ORDER_COLUMNS
    )
    received_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("received")
    states = monthly_latest.select(
        F.max(F.struct("arrival_seq", "dated", "total_sales"))
        .over(received_window)
        .alias("state"),
        F.col("received").alias("since"),
        F.lead("received").over(received_window).alias("until"),
    ).select("state.dated", "state.total_sales", "since", "until")

    is_final = F.isnull("until")
    is_current_at_close = (F.col("since") <= F.col("dated")) & (
        is_final | (F.col("dated") < F.col("until"))
    )
    totals = states.groupBy("dated").agg(
        F.count_if(is_current_at_close).alias("closed_count"),
        revenue(F.when(is_current_at_close, F.col("total_sales"))).alias(
            "closed_sales"
        ),
        F.count_if(is_final).alias("final_count"),
        revenue(F.when(is_final, F.col("total_sales"))).alias("final_sales"),
    )
    months = (
        deliveries.select("dated").distinct().join(totals, "dated", "left").fillna(0)
    )
    return months.select(*year_and_month("dated"), *totals.drop("dated").columns)
