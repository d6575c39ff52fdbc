"""The transaction topic, backed by Kafka, a Parquet directory or a directory of JSON Lines files."""

from __future__ import annotations

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.shaping import is_skewed
from tillbook.schema import MESSAGES, TOPIC_NAME
from tillbook.sources.files import build_file_stream_reader, stream_parquet
from tillbook.storage import Folder, materialize

# Columns of an outgoing message. ``ticket`` is a bigint correlation id assigned by the producer.
_OUTGOING_COLUMNS = ("ticket", "message_key", "message_value")
# Kafka's default maximum request size, and the allowance for overhead beyond the key and value.
_KAFKA_REQUEST_BYTES = 2**20
_KAFKA_OVERHEAD_BYTES = 1024


class SendResult(NamedTuple):
    """The delivered and rejected messages from a send."""

    # Messages as stored in the topic, with ``location`` (partition or file), ``topic_partition`` and ``topic_offset``.
    delivered: DataFrame
    # Rejected messages, with the topic's error message in ``refusal``.
    refused: DataFrame


class Topic(ABC):
    """A log of keyed text messages."""

    name: str = TOPIC_NAME
    # Columns that order the messages for a transaction. Higher values are later.
    order: tuple[str, ...] = ("topic_offset", "topic_partition")
    # Partitioning columns within which that order is preserved across micro-batches.
    ordered_within: tuple[str, ...] = ()
    # Whether delivered messages retain their ``ticket`` and have a partition and an offset.
    gives_receipts: bool = True
    # Combined key and value size at which the topic would reject a message.
    max_message_bytes: int | None = None

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest. The result includes at least ``message_value``."""

    def locate(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return a micro-batch from ``read_stream`` with all ``MESSAGES`` and ``order`` columns."""
        return messages

    def has_few_splits(self, spark: SparkSession) -> bool:
        """Return whether reading all currently available messages would use only a few of the cores."""
        return False

    @abstractmethod
    def send(self, messages: DataFrame) -> SendResult:
        """Send each row's ``ticket``, ``message_key`` and ``message_value``, continuing past rejected messages."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the spark-sql-kafka package; ``options`` are passed to its reader and writer."""

    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_core_and_batch: int = 1_000_000
    # How far the cluster and broker clocks may lag behind the application clock.
    clock_skew_seconds: int = 60
    connector: str = "kafka"
    ordered_within = ("topic_partition",)

    @property
    def max_message_bytes(self) -> int:
        """Follows the option ``kafka.max.request.size``."""
        return (
            int(self.options.get("kafka.max.request.size", _KAFKA_REQUEST_BYTES))
            - _KAFKA_OVERHEAD_BYTES
        )

    def stream_options(self, cores: int) -> dict[str, str]:
        """Build the stream reader options. Hot partitions are split across multiple tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "groupIdPrefix": "tillbook",
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * self.messages_per_core_and_batch),
            **self.options,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = self.stream_options(spark.sparkContext.defaultParallelism)
        return from_kafka(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def send(self, messages: DataFrame) -> SendResult:
        """See ``Topic.send``.

        Spark's Kafka writer reports neither offsets nor which message failed. Messages are therefore tagged with a
        write id and read back. After a failure, undelivered messages are bisected and retried to isolate rejections.
        """
        write_ids = []
        start_timestamp_ms = int(1000 * (time.time() - self.clock_skew_seconds))
        options = {"kafka.bootstrap.servers": self.servers, **self.options}

        def read_delivered(target_write_ids: list[bytes]) -> DataFrame:
            reader = messages.sparkSession.read.format(self.connector).options(
                **options,
                subscribe=self.name,
                includeHeaders=True,
                startingTimestamp=start_timestamp_ms,
                startingOffsetsByTimestampStrategy="latest",
            )
            matched_df = reader.load().where(
                F.arrays_overlap("headers.value", F.lit(target_write_ids))
            )
            ticket = (
                F.map_from_entries("headers")["ticket"]
                .cast("string")
                .cast("bigint")
                .alias("ticket")
            )
            return _with_partition_location(from_kafka(matched_df, ticket))

        pending_chunks = [messages.select(*_OUTGOING_COLUMNS)]
        rejected_df = _empty_rejections(messages)
        while pending_chunks:
            chunk_df = pending_chunks.pop()
            write_id = uuid.uuid4().bytes
            write_ids.append(write_id)
            try:
                to_kafka(chunk_df, write_id).write.save(
                    format=self.connector, mode="append", topic=self.name, **options
                )
            except (Py4JJavaError, PySparkException) as error:
                undelivered_df = materialize(
                    chunk_df.exceptAll(
                        read_delivered([write_id]).select(*_OUTGOING_COLUMNS)
                    )
                )
                min_ticket, max_ticket = undelivered_df.agg(
                    F.min("ticket"), F.max("ticket")
                ).first()
                if min_ticket == max_ticket:
                    rejected_df = rejected_df.union(
                        undelivered_df.withColumn(
                            "refusal", F.lit(_get_root_cause(error))
                        )
                    )
                else:
                    is_lower_half = F.col("ticket") <= (min_ticket + max_ticket) // 2
                    pending_chunks += [
                        undelivered_df.where(~is_lower_half),
                        undelivered_df.where(is_lower_half),
                    ]
        return SendResult(read_delivered(write_ids), rejected_df)


def from_kafka(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert Kafka source records to the message schema, appending ``extra_columns``."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        *extra_columns,
    )


def to_kafka(messages: DataFrame, write_id: bytes) -> DataFrame:
    """Convert messages to Kafka sink rows with a ``ticket`` header and ``write_id`` as the ``publication`` header."""
    headers = {
        "publication": F.lit(write_id),
        "ticket": F.col("ticket").cast("string").cast("binary"),
    }
    return messages.select(
        F.col("message_key").alias("key"),
        F.col("message_value").alias("value"),
        F.array(
            *(
                F.struct(F.lit(k).alias("key"), v.alias("value"))
                for k, v in headers.items()
            )
        ).alias("headers"),
    )


@dataclass(frozen=True)
class ParquetTopic(Topic):
    """A topic archive stored as Parquet files with the ``MESSAGES`` schema.

    ``refusal`` is an optional validation rule that maps a message value to an error message, or to null if valid.
    """

    path: str
    files_per_batch: int | None = None
    partitions: int = 8
    refusal: Callable[[Column], Column] | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGES, self.files_per_batch)

    def has_few_splits(self, spark: SparkSession) -> bool:
        return is_skewed(spark.read.schema(MESSAGES.ddl).parquet(self.path))

    def send(self, messages: DataFrame) -> SendResult:
        """See ``Topic.send``. Partitions by key hash. New offsets exceed all existing ones but may have gaps."""
        messages, rejected_df = _split_by_rejection_rule(messages, self.refusal)
        reader = messages.sparkSession.read.schema(f"{MESSAGES.ddl}, ticket bigint")
        start_offset = 0
        if Folder(messages.sparkSession, self.path).exists():
            start_offset = (
                reader.parquet(self.path)
                .agg(F.coalesce(F.max("topic_offset") + 1, F.lit(0)))
                .first()[0]
            )
        messages.select(
            F.pmod(F.xxhash64("message_key"), F.lit(self.partitions)).alias(
                "topic_partition"
            ),
            (F.monotonically_increasing_id() + start_offset).alias("topic_offset"),
            F.localtimestamp().alias("broker_time"),
            "message_key",
            "message_value",
            "ticket",
        ).write.parquet(self.path, mode="append")
        return SendResult(
            _with_partition_location(
                reader.parquet(self.path).where(F.col("topic_offset") >= start_offset)
            ),
            rejected_df,
        )


@dataclass(frozen=True)
class RelayedTopic(Topic):
    """A read-only topic that wraps an existing stream, such as one from an ``OrderedFeed``."""

    stream: DataFrame

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self.stream

    def send(self, messages: DataFrame) -> SendResult:
        raise TypeError("a relayed topic can only be read")


@dataclass(frozen=True)
class LinesTopic(Topic):
    """A topic stored as JSON Lines files. The message key is the transaction id in the payload."""

    path: str
    files_per_batch: int | None = None
    gives_receipts = False
    order = ("file_time", "topic_partition", "topic_offset")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        lines = build_file_stream_reader(spark, self.files_per_batch).text(
            self.path, recursiveFileLookup=True
        )
        modified_at = F.col("_metadata.file_modification_time")
        return lines.select(
            F.unix_millis(modified_at).alias("file_time"),
            modified_at.cast("timestamp_ntz").alias("broker_time"),
            F.lit(None).cast("string").alias("message_key"),
            F.col("value").alias("message_value"),
        )

    def locate(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Use the batch id as the partition and generate offsets in read order, since text lines have none."""
        return messages.withColumns(
            {
                "topic_partition": F.lit(batch_id).cast("bigint"),
                "topic_offset": F.monotonically_increasing_id(),
            }
        )

    def send(self, messages: DataFrame) -> SendResult:
        output_dir = f"{self.path}/sent-{uuid.uuid4().hex}"
        messages.select("message_value").write.text(output_dir)
        delivered_df = messages.sparkSession.read.text(output_dir).select(
            F.get_json_object("value", "$.transactionId").alias("message_key"),
            F.col("value").alias("message_value"),
            F.col("_metadata.file_path").alias("location"),
            F.lit(None).cast("bigint").alias("topic_offset"),
        )
        return SendResult(delivered_df, _empty_rejections(messages))


def open_topic(uri: str, kafka_options: Mapping[str, str] | None = None) -> Topic:
    """Open the topic at ``kafka://<servers>[/<name>]``, ``lines:<directory>`` or, by default, a Parquet path."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name or TOPIC_NAME, kafka_options or {})
    if uri.startswith("lines:"):
        return LinesTopic(uri.removeprefix("lines:"))
    return ParquetTopic(uri)


def _with_partition_location(messages: DataFrame) -> DataFrame:
    location = F.concat(F.lit("partition "), "topic_partition").alias("location")
    return messages.select(
        *_OUTGOING_COLUMNS, location, "topic_partition", "topic_offset"
    )


def _split_by_rejection_rule(
    messages: DataFrame, rule: Callable[[Column], Column] | None
) -> tuple[DataFrame, DataFrame]:
    """Split messages into (accepted, rejected) DataFrames according to ``rule``."""
    if rule is None:
        return messages, _empty_rejections(messages)
    validated_df = messages.select(
        *_OUTGOING_COLUMNS, rule(F.col("message_value")).alias("refusal")
    )
    return validated_df.where(F.isnull("refusal")), validated_df.where(
        F.isnotnull("refusal")
    )


def _empty_rejections(messages: DataFrame) -> DataFrame:
    return messages.select(*_OUTGOING_COLUMNS, F.lit("").alias("refusal")).limit(0)


def _get_root_cause(error: Exception) -> str:
    if not isinstance(error, Py4JJavaError):
        return str(error)
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
