"""Maintain a single revenue table from the topic without running the full consumer."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillbook.operators.decode import filter_accepted, validate_messages
from tillbook.operators.shaping import get_parallelism
from tillbook.operators.totals import REVENUE_FIELDS, Grain, aggregate_grain
from tillbook.sinks.table import Store, Table
from tillbook.sources.topics import Topic
from tillbook.streaming.runner import StreamRun


def stream_revenue_totals(
    spark: SparkSession, topic: Topic, grain: Grain, store: Store, run: StreamRun
) -> Table:
    """Aggregate valid messages, upsert the cumulative total of each key a batch updates, and return the table.

    The aggregates are kept in Spark's state store. There is no watermark, so late messages are still counted.
    """
    table = store.table(grain.table)
    messages_df = topic.read_stream(spark).select("message_value")
    if topic.has_few_splits(spark):
        messages_df = messages_df.repartition(get_parallelism(messages_df))
    transactions_df = filter_accepted(validate_messages(messages_df, REVENUE_FIELDS))
    run.execute_aggregation(
        grain.table_rows(aggregate_grain(transactions_df, grain)), table.upsert
    )
    return table
