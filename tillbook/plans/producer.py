"""Jobs that prepare and publish the checkouts in ``pending_transactions``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.encode import with_amount_and_date, with_assigned_ids
from tillbook.operators.totals import TARGET_KEYS
from tillbook.plans.outputs import OutputFolder
from tillbook.schema import (
    CHECKOUTS,
    MAX_TEXT_LENGTH,
    QUARANTINED_MESSAGES,
    TOPIC_NAME,
    TableSpec,
)
from tillbook.sinks.revenue import TALLIES, revenue_listing
from tillbook.sources.tables import InputReader
from tillbook.sources.topics import LinesTopic, ParquetTopic, open_topic
from tillbook.streaming.consumer import ConsumerSinks, consume
from tillbook.streaming.ledger import DeliveryLedger
from tillbook.streaming.producer import publish

IDENTIFIED_CHECKOUTS = TableSpec(
    "identified_checkouts", {**CHECKOUTS.columns, "id_assigned": "boolean"}
)


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish each checkout that has an id as a keyed JSON message, and return the delivered messages.

    ``destination`` is an address accepted by ``open_topic``. Successful deliveries and checkouts that could not
    be sent are recorded in tables under ``output_dir``.
    """
    output = OutputFolder(spark, output_dir)
    topic = open_topic(destination or output.topic_dir(TOPIC_NAME))
    result = publish(InputReader(spark, data_dir).checkouts(), topic)
    result.report_to(output.tables)
    messages = result.delivered.select(
        F.lit(topic.name).alias("topic"), "message_key", "message_value"
    )
    return with_amount_and_date(messages, "message_value")


def publish_and_consume_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the producer and consumer over a JSON Lines directory, and return the rows of the three revenue tables."""
    output = OutputFolder(spark, output_dir)
    topic = LinesTopic(output.topic_dir("lines"))
    publish(InputReader(spark, data_dir).checkouts(), topic).report_to(output.tables)
    sinks = ConsumerSinks(
        output.tables.table(QUARANTINED_MESSAGES), revenue=output.tables
    )
    consume(spark, topic, sinks, output.run("lines"))

    aggregates = output.state("lines").table(TALLIES).read()
    counts = aggregates.select(
        *TARGET_KEYS, F.col("record_count").alias("message_count")
    )
    return revenue_listing(output.tables).join(counts, list(TARGET_KEYS))


def assign_transaction_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a random id to each checkout without one, and persist the rows to keep the ids stable.

    Rerunning with the same ``output_dir`` returns the rows written by the first run.
    """
    table = OutputFolder(spark, output_dir).tables.table(IDENTIFIED_CHECKOUTS)
    if table.is_new:
        table.replace(with_assigned_ids(InputReader(spark, data_dir).checkouts()))
    return table.read()


def delivery_ledger_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish the checkouts, retry the rejected ones, and return the delivery status of each.

    ``destination`` is a Kafka address or a Parquet directory. A broker enforces its own limits. A directory
    simulates failures by rejecting overlong product names on the first attempt, then accepts everything on retry.
    """
    output = OutputFolder(spark, output_dir)
    ledger = DeliveryLedger(output.tables)
    topic = open_topic(destination or output.topic_dir("ledger"))
    ledger.open(InputReader(spark, data_dir).checkouts())
    ledger.send(
        replace(topic, refusal=_name_length_error)
        if isinstance(topic, ParquetTopic)
        else topic
    )
    ledger.send(topic)
    return ledger.table.read().drop("ticket", "message_value")


def _name_length_error(message: Column) -> Column:
    length = F.length(F.from_json(message, "productName string")["productName"])
    return F.when(
        length > MAX_TEXT_LENGTH,
        f"productName has more than {MAX_TEXT_LENGTH} characters",
    )
