"""Streaming jobs that consume the ``transaction_messages`` topic until it is drained."""

from __future__ import annotations

import math
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.encode import with_amount_and_date
from tillbook.operators.totals import CATEGORY, DAY, GRAINS, MONTH, Grain
from tillbook.plans.outputs import (
    OutputFolder,
    copy_revenue_tables,
    listing,
    serving_listing,
)
from tillbook.schema import MESSAGES, QUARANTINED_MESSAGES, TRANSACTIONS
from tillbook.sinks.index import open_index
from tillbook.sinks.parquet import ParquetTable
from tillbook.sinks.revenue import revenue_listing
from tillbook.sources.files import get_max_batch_bytes
from tillbook.sources.loads import OrderedFeed
from tillbook.sources.tables import STORED_DOCUMENTS, STORED_TRANSACTIONS, InputReader
from tillbook.sources.topics import ParquetTopic, RelayedTopic
from tillbook.storage import Folder
from tillbook.streaming.consumer import ConsumerSinks, consume
from tillbook.streaming.revenue import stream_revenue_totals
from tillbook.streaming.runner import StopCondition


def sales_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_destination: str | None = None,
    print_records: bool = False,
) -> DataFrame:
    """Stream the topic into the transactions table, the three revenue tables and the index, and list their contents.

    ``index_destination`` is a directory or a search cluster URL.
    ``tillbook consume`` runs the same consumer on any topic, database and index, until stopped or drained.
    """
    output = OutputFolder(spark, output_dir)
    index = open_index(spark, index_destination or output.index_dir)
    sinks = replace(
        ConsumerSinks.serving(output.tables), index=index, print_records=print_records
    )
    consume(spark, InputReader(spark, data_dir).topic(), sinks, output.run("consumer"))

    documents_df = with_amount_and_date(index.read(), "document_json")
    return serving_listing(output.tables).union(
        listing(documents_df, "documents", "document_id")
    )


def sales_stream_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: stop the consumer mid-stream, restart it, and list the serving and quarantine tables."""
    output = OutputFolder(spark, output_dir)
    topic = _split_topic_into_batches(
        InputReader(spark, data_dir), output.topic_dir("drill")
    )
    for stop_condition in (StopCondition.ONE_BATCH, StopCondition.DRAINED):
        consume(
            spark,
            topic,
            ConsumerSinks.serving(output.tables),
            output.run("drill", stop_condition),
        )

    quarantined_df = output.tables.table(QUARANTINED_MESSAGES).read()
    offsets_df = quarantined_df.select(
        F.concat_ws(":", *MESSAGES.keys).alias("place"),
        F.lit(None).cast("double").alias("total_sales"),
    )
    return serving_listing(output.tables).union(
        listing(offsets_df, "quarantine", "place")
    )


def sales_replay_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the whole topic into the stored tables, and label each row as inserted, overwritten or kept.

    Every replay starts with empty state, so its totals overwrite the stored ones instead of adding to them.
    """
    reader = InputReader(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    transactions_table = output.tables.table(TRANSACTIONS)
    transactions_table.adopt(reader.path(STORED_TRANSACTIONS))
    copy_revenue_tables(reader, output.tables)
    tables = [
        transactions_table,
        *(output.tables.table(grain.table) for grain in GRAINS),
    ]
    versions_before = [table.version for table in tables]

    replay_run = output.run(f"replay-{uuid.uuid4().hex}")
    consume(spark, reader.topic(), ConsumerSinks.serving(output.tables), replay_run)

    transactions_df, *revenue_dfs = map(_with_action, tables, versions_before)
    listings = [
        grain.listing(revenue_df, "action")
        for grain, revenue_df in zip(GRAINS, revenue_dfs)
    ]
    return reduce(
        DataFrame.union,
        listings,
        listing(transactions_df, "transactions", "transaction_id", "action"),
    )


def stream_transactions_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic into the stored transactions, keeping the latest message for each id."""
    reader = InputReader(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    table = output.tables.table(TRANSACTIONS)
    table.adopt(reader.path(STORED_TRANSACTIONS))
    sinks = ConsumerSinks(output.tables.table(QUARANTINED_MESSAGES), transactions=table)
    consume(spark, reader.topic(), sinks, output.run("transactions"))
    return table.read()


def stream_document_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_destination: str | None = None,
) -> DataFrame:
    """Upsert the topic into the stored search index, and return each document with its origin.

    ``index_destination`` is a directory, seeded with a copy of ``stored_documents``, or a search cluster URL.
    """
    reader = InputReader(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    index = open_index(
        spark, index_destination or output.index_dir, reader.path(STORED_DOCUMENTS)
    )
    sinks = ConsumerSinks(output.tables.table(QUARANTINED_MESSAGES), index=index)
    consume(spark, reader.topic(), sinks, output.run("index"))

    origin = F.when(F.col("is_upserted"), "stream").otherwise("stored").alias("origin")
    documents_df = index.read().select("document_id", "document_json", origin)
    return with_amount_and_date(
        documents_df, F.when(F.col("origin") == "stream", F.col("document_json"))
    )


def stream_sales_per_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running revenue totals per product category."""
    return _stream_revenue(spark, data_dir, output_dir, CATEGORY)


def stream_sales_per_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running revenue totals per calendar day, including late-arriving messages."""
    return _stream_revenue(spark, data_dir, output_dir, DAY)


def stream_sales_per_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running revenue totals per year and month."""
    return _stream_revenue(spark, data_dir, output_dir, MONTH)


def stream_sales_folded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain all three revenue tables from the topic, rounding to cents after every addition.

    Fractional cents make the result order-dependent. Messages are processed by offset and then by partition,
    regardless of file layout. Later runs process only new messages, and fail if one sorts before a processed message.
    """
    return _fold_topic(
        InputReader(spark, data_dir).messages(),
        OutputFolder(spark, output_dir),
        "folded_revenue",
    )


def stream_partner_sales_folded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the three revenue tables for partner shops, whose amounts include fractional cents.

    Equivalent to ``stream_sales_folded`` on the ``partner_messages`` topic. Requires a separate ``output_dir``.
    """
    return _fold_topic(
        InputReader(spark, data_dir).partner_messages(),
        OutputFolder(spark, output_dir),
        "partner_revenue",
    )


def _fold_topic(messages_df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    sinks = ConsumerSinks(
        output.tables.table(QUARANTINED_MESSAGES),
        revenue=output.tables,
        round_each_addition=True,
    )
    for stream in OrderedFeed(
        messages_df, output.topic_dir(name), RelayedTopic.order
    ).deliveries():
        consume(messages_df.sparkSession, RelayedTopic(stream), sinks, output.run(name))
    return revenue_listing(output.tables)


def _stream_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None, grain: Grain
) -> DataFrame:
    topic = InputReader(spark, data_dir).topic()
    output = OutputFolder(spark, output_dir)
    return stream_revenue_totals(
        spark, topic, grain, output.tables, output.run(grain.table.name)
    ).read()


def _with_action(table: ParquetTable, version_before: int) -> DataFrame:
    action = F.when(F.isnull("before"), "inserted").when(
        F.col("is_rewritten"), "overwritten"
    )
    return table.read_against(version_before, ["total_sales"]).withColumn(
        "action", action.otherwise("kept")
    )


def _split_topic_into_batches(reader: InputReader, staging_dir: str) -> ParquetTopic:
    """Return the topic with at most half its files per batch, first splitting a single file in two in ``staging_dir``."""
    messages_df = reader.messages()
    path = reader.path(MESSAGES)
    if len(messages_df.inputFiles()) < 2:
        records_per_file = math.ceil(messages_df.count() / 2)
        messages_df.write.option("maxRecordsPerFile", records_per_file).parquet(
            staging_dir, mode="ignore"
        )
        messages_df = reader.spark.read.schema(MESSAGES.ddl).parquet(staging_dir)
        path = staging_dir
    num_files = len(messages_df.inputFiles())
    total_bytes = Folder(reader.spark, path).size()
    num_batches = max(2, math.ceil(total_bytes / get_max_batch_bytes(reader.spark)))
    return ParquetTopic(path, files_per_batch=max(num_files // num_batches, 1))
