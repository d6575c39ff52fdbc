"""Batch jobs over the raw topic ``transaction_messages``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import topic_audits
from tillbook.operators.decode import decode_messages, find_rejected_messages
from tillbook.operators.repair import recover_messages
from tillbook.operators.shaping import spread
from tillbook.plans.outputs import OutputFolder
from tillbook.schema import (
    FIELD_TYPES,
    FIELDS,
    MESSAGES,
    QUARANTINED_MESSAGES,
    TableSpec,
)
from tillbook.sources.tables import InputReader
from tillbook.storage import materialize

RECOVERED_MESSAGES = TableSpec(
    "recovered_messages",
    {**MESSAGES.columns, "fault": "string", **FIELD_TYPES},
    keys=MESSAGES.keys,
)
RECOVERED_PARTNER_MESSAGES = replace(
    RECOVERED_MESSAGES, name="recovered_partner_messages"
)


def decode_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode valid messages into typed transactions; if ``strict``, fail on any invalid message."""
    return decode_messages(
        spread(InputReader(spark, data_dir).messages()), strict=strict
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently quarantine messages that cannot be decoded or stored, with the reason and raw payload."""
    quarantine = OutputFolder(spark, output_dir).tables.table(QUARANTINED_MESSAGES)
    rejected_messages = find_rejected_messages(
        spread(InputReader(spark, data_dir).messages())
    )
    quarantine.upsert(rejected_messages.hint("rebalance"))
    return quarantine.read().drop("broker_time")


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover transactions from messages that were rejected only for formatting errors.

    Results are upserted into ``recovered_messages`` with the error type and a valid payload that can be replayed.
    """
    return _recover_into(
        RECOVERED_MESSAGES, InputReader(spark, data_dir).messages(), output_dir
    )


def recover_partner_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover transactions from partner shop messages that were rejected only for formatting errors."""
    return _recover_into(
        RECOVERED_PARTNER_MESSAGES,
        InputReader(spark, data_dir).partner_messages(),
        output_dir,
    )


def reject_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily message reject rate and flag spikes."""
    return topic_audits.compute_reject_rates(InputReader(spark, data_dir).messages())


def strict_decode_stop(
    spark: SparkSession, data_dir: str, fail_on_stop: bool = False
) -> DataFrame:
    """Report each topic partition's progress when decoding stops at its first invalid message.

    With ``fail_on_stop``, a stopped partition fails the query, matching the consumer in strict mode.
    """
    offsets = topic_audits.find_fail_fast_offsets(
        InputReader(spark, data_dir).messages()
    )
    error = F.format_string(
        "topic partition %d halts at offset %d", "topic_partition", "stop_offset"
    )
    return (
        offsets.where(F.assert_true(F.isnull("stop_offset"), error).isNull())
        if fail_on_stop
        else offsets
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition before a replay: offsets, gaps, duplicates, rejects and key mismatches."""
    return topic_audits.audit_partitions(InputReader(spark, data_dir).messages())


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: the JSON keys and value types that producers send, and when each first appeared."""
    return topic_audits.profile_fields(InputReader(spark, data_dir).messages())


def _recover_into(
    spec: TableSpec, messages: DataFrame, output_dir: str | None
) -> DataFrame:
    table = OutputFolder(messages.sparkSession, output_dir).tables.table(spec)
    table.upsert(
        recover_messages(
            materialize(find_rejected_messages(spread(messages)).hint("rebalance"))
        )
    )
    return table.read().select(*MESSAGES.keys, "fault", *FIELDS)
