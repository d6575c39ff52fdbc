"""Find the heavy hitters in a stream using a bounded-size summary.

Uses the Misra-Gries summary, merged batch by batch as in "Mergeable Summaries" (Agarwal et al., 2012): add
the batch's exact counts to the counters, subtract the k-th largest from all, and keep those that stay
positive. Fewer than k counters remain, and each undercounts by at most 1/k of the field's total, regardless
of ordering and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ranking import top_n_per_group
from tillbook.schema import TableSpec
from tillbook.sinks.parquet import ParquetStore, ParquetTable
from tillbook.sinks.table import Batch
from tillbook.storage import cached
from tillbook.streaming.runner import StreamRun

MAX_COUNTERS = 1000
TRACKED_FIELDS = ("product_id", "product_brand", "customer_id")
# The row with a null field_value holds the field's exact total.
FREQUENCY_SUMMARY = TableSpec(
    "frequency_summary",
    {"field_name": "string", "field_value": "string", "counter": "bigint"},
)


def keep_frequency_summary(
    records: DataFrame,
    store: ParquetStore,
    run: StreamRun,
    fields: Sequence[str] = TRACKED_FIELDS,
) -> ParquetTable:
    """Maintain and return a frequency summary of non-null values, with at most ``MAX_COUNTERS`` rows per field."""
    summary_table = store.table(FREQUENCY_SUMMARY)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        values_df = batch_df.unpivot(
            [], list(fields), "field_name", "field_value"
        ).dropna()
        value_and_total = F.explode(F.array("field_value", F.lit(None))).alias(
            "field_value"
        )
        increments_df = values_df.select(
            "field_name", value_and_total, F.lit(1).alias("counter")
        )
        combined_df = increments_df.unionByName(summary_table.read())
        with cached(
            combined_df.groupBy("field_name", "field_value").agg(
                F.sum("counter").alias("counter")
            )
        ) as counters_df:
            totals_df = counters_df.where(F.isnull("field_value"))
            summary_table.replace(
                _prune_counters(counters_df.dropna())
                .unionByName(totals_df)
                .repartition(1),
                batch,
            )

    run.execute(records.select(*fields), write_batch)
    return summary_table


def get_frequent_values(summary_df: DataFrame, per_mille: int = 5) -> DataFrame:
    """Return all values with a frequency of at least ``per_mille`` / 1000, and possibly some up to 0.001 below it."""
    total = F.max(F.when(F.isnull("field_value"), F.col("counter"))).over(
        Window.partitionBy("field_name")
    )
    estimates_df = summary_df.select(
        "field_name",
        "field_value",
        F.col("counter").alias("count_estimate"),
        total.alias("field_total"),
    )
    upper_bound = F.col("count_estimate") + F.floor(F.col("field_total") / MAX_COUNTERS)
    return estimates_df.dropna().where(
        1000 * upper_bound >= per_mille * F.col("field_total")
    )


def _prune_counters(counters_df: DataFrame) -> DataFrame:
    top_k_df = top_n_per_group(
        counters_df,
        ["field_name"],
        [F.desc("counter"), "field_value"],
        MAX_COUNTERS,
        "place",
    )
    kth_count = F.max(
        F.when(F.col("place") == MAX_COUNTERS, F.col("counter")).otherwise(0)
    )
    decremented_df = top_k_df.withColumn(
        "counter", F.col("counter") - kth_count.over(Window.partitionBy("field_name"))
    )
    return decremented_df.where(F.col("counter") > 0).drop("place")
