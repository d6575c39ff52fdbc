"""Publish checkouts to the topic as keyed JSON messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.encode import with_message
from tillbook.operators.shaping import spread
from tillbook.schema import CHECKOUTS, TableSpec, to_json_key
from tillbook.sinks.parquet import ParquetStore
from tillbook.sinks.table import Batch
from tillbook.sources.topics import Topic
from tillbook.streaming.runner import StreamRun

DELIVERIES = TableSpec(
    "deliveries",
    {
        "location": "string",
        "message_count": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
    },
)
UNSENT_CHECKOUTS = TableSpec(
    "unsent_checkouts", {**CHECKOUTS.columns, "reason": "string"}
)


@dataclass(frozen=True)
class PublishResult:
    """The delivered messages and unsent checkouts from a ``publish`` call."""

    # The messages as stored in the topic.
    delivered: DataFrame
    # The checkouts that could not be sent, with a reason.
    unsent: DataFrame

    def deliveries(self) -> DataFrame:
        """Return the message count and offset range for each partition or file."""
        return self.delivered.groupBy("location").agg(
            F.count("*").alias("message_count"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )

    def report_to(self, store: ParquetStore, batch: Batch | None = None) -> None:
        """Append the results to the ``unsent_checkouts`` table first, then to ``deliveries``."""
        store.table(UNSENT_CHECKOUTS).append(self.unsent, batch)
        store.table(DELIVERIES).append(self.deliveries(), batch)


def publish(checkouts: DataFrame, topic: Topic) -> PublishResult:
    """Publish all valid checkouts, including duplicates, and block until each is delivered or rejected.

    A checkout needs an id for the message key, and its message must fit the topic's size limit. Payload
    validation is left to the consumer. If the topic rejects a message, its error text is used as the reason.
    """
    reason = F.when(F.isnull("transaction_id"), "missing_id")
    if topic.max_message_bytes is not None:
        size_bytes = F.octet_length("message_key") + F.octet_length("message_value")
        reason = reason.when(size_bytes > topic.max_message_bytes, "too_large")
    valid_df = with_message(spread(checkouts)).where(reason.isNull())
    with_reason_df = with_message(checkouts).select(
        *checkouts.columns, reason.alias("reason")
    )
    delivered_df, rejected_df = topic.send(
        valid_df.withColumn("ticket", F.xxhash64("message_value"))
    )
    return PublishResult(
        delivered_df,
        with_reason_df.where(F.col("reason").isNotNull()).unionByName(
            _to_unsent_checkouts(rejected_df)
        ),
    )


def publish_stream(
    checkouts: DataFrame, topic: Topic, report_store: ParquetStore, run: StreamRun
) -> None:
    """Publish a stream of checkouts until the run ends, writing each batch's results to ``report_store``.

    A restart resumes from the checkpoint. A batch is only resent if it was sent but not yet reported.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not report_store.table(DELIVERIES).has(batch):
            publish(batch_df, topic).report_to(report_store, batch)

    run.execute(checkouts, write_batch)


def _to_unsent_checkouts(rejected_df: DataFrame) -> DataFrame:
    fields = F.from_json("message_value", "map<string, string>")
    columns = [
        fields[to_json_key(name)].cast(data_type).alias(name)
        for name, data_type in CHECKOUTS.columns.items()
    ]
    return rejected_df.select(*columns, F.col("refusal").alias("reason"))
