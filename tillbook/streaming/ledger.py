"""Track the delivery status of each checkout to publish: its partition and offset, or the failure reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.encode import with_message
from tillbook.schema import TableSpec
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.topics import Topic

_RECEIPT_COLUMNS = {
    "refusal": "string",
    "topic_partition": "bigint",
    "topic_offset": "bigint",
}
DELIVERY_LEDGER = TableSpec(
    "delivery_ledger",
    {
        "ticket": "bigint",
        "transaction_id": "string",
        "total_sales": "double",
        "status": "string",
        **_RECEIPT_COLUMNS,
        # Retained until the message is delivered.
        "message_value": "string",
    },
    keys=("ticket",),
)


class DeliveryLedger:
    """One row per checkout, including duplicates, whose ``status`` is no_id, waiting, refused, delivered or resent."""

    def __init__(self, store: ParquetStore):
        self.table = store.table(DELIVERY_LEDGER)

    def open(self, checkouts_df: DataFrame) -> None:
        """Initialize the ledger with the checkouts, unless it is already initialized."""
        if self.table.is_new:
            status = F.when(F.isnull("transaction_id"), "no_id").otherwise("waiting")
            tracking_cols = {
                "ticket": F.monotonically_increasing_id(),
                "status": status,
            }
            self.table.replace(
                with_message(checkouts_df).withColumns(
                    tracking_cols | dict.fromkeys(_RECEIPT_COLUMNS, F.lit(None))
                )
            )

    def send(self, topic: Topic) -> None:
        """Send pending messages, retry rejected ones and record the results. A resent row keeps its last error.

        A message is only sent twice if the run is interrupted between sending it and recording the result.
        """
        if not topic.gives_receipts:
            raise ValueError(
                "a ledger needs a topic that tells where each message was delivered"
            )
        pending_df = self.table.read().where("status IN ('waiting', 'refused')")
        if pending_df.isEmpty():
            return
        send_result = topic.send(
            pending_df.select(
                "ticket", F.col("transaction_id").alias("message_key"), "message_value"
            )
        )
        # A retried task may have delivered a message twice.
        first_position = F.min(F.struct("topic_partition", "topic_offset")).alias(
            "place"
        )
        results_df = (
            send_result.delivered.groupBy("ticket")
            .agg(first_position)
            .unionByName(
                send_result.refused.select("ticket", F.col("refusal").alias("error")),
                allowMissingColumns=True,
            )
        )
        is_rejected = F.isnotnull("error")
        status = (
            F.when(is_rejected, "refused")
            .when(F.isnotnull("refusal"), "resent")
            .otherwise("delivered")
        )
        updated_cols = {
            "status": status,
            "refusal": F.coalesce("error", "refusal"),
            "topic_partition": F.col("place.topic_partition"),
            "topic_offset": F.col("place.topic_offset"),
            "message_value": F.when(is_rejected, F.col("message_value")),
        }
        self.table.upsert(
            pending_df.join(results_df, "ticket").withColumns(updated_cols)
        )
