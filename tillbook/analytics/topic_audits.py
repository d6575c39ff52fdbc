"""Data quality audits of raw topic messages, upstream of the serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import json_text
from tillbook.functions.money import from_cents, to_cents_double
from tillbook.functions.wallclock import truncate_to_day
from tillbook.operators.decode import validate_messages, is_canonical_form
from tillbook.operators.lookups import LookupTable
from tillbook.operators.ordered import with_previous
from tillbook.operators.shaping import spread, with_column_evaluated_once
from tillbook.schema import FIELDS, JSON_KEYS, NUMERIC_FIELDS
from tillbook.storage import materialize


def find_fail_fast_offsets(messages: DataFrame) -> DataFrame:
    """Find where a fail-fast consumer would stop in each topic partition: at its first rejected message.

    ``stop_offset`` is that message's offset, or null if there is none. Earlier messages count as loaded;
    that message and all later ones count as blocked.
    """
    validated = materialize(
        validate_messages(spread(messages), ["total_sales"]).select(
            "topic_partition",
            "topic_offset",
            "total_sales",
            F.isnotnull("reason").alias("is_rejected"),
        )
    )
    rejected = validated.where("is_rejected")
    stop_offsets = LookupTable(
        rejected.groupBy("topic_partition").agg(
            F.min("topic_offset").alias("stop_offset")
        )
    )
    is_loaded = F.isnull("stop_offset") | (F.col("topic_offset") < F.col("stop_offset"))
    return (
        stop_offsets.join(validated, ["topic_partition"], "left", salt="topic_offset")
        .groupBy("topic_partition", "stop_offset")
        .agg(
            F.count_if(is_loaded).alias("loaded_count"),
            F.count_if(~is_loaded).alias("blocked_count"),
            from_cents(
                F.sum(F.when(is_loaded, to_cents_double()).otherwise(0.0))
            ).alias("loaded_sales"),
        )
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each topic partition's offset range and counts of messages, gaps, resends, rejects and wrong keys.

    A gap occurs when consecutive offsets differ by more than 1. A resend duplicates the payload of an earlier
    message in its partition. A valid message has a wrong key if the key differs from its decoded id.
    """
    is_valid = F.isnull("reason")
    key_matches_id = F.col("message_key").eqNullSafe(F.col("transaction_id"))
    partition_stats = (
        validate_messages(spread(messages), ["transaction_id"])
        .groupBy("topic_partition")
        .agg(
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.count("*").alias("message_count"),
            F.count("message_value").alias("texts"),
            # Count hashes instead of full payloads to cut the shuffle to a tenth of the size.
            F.count_distinct(F.unhex(F.sha2("message_value", 256))).alias(
                "distinct_texts"
            ),
            F.count_if(~is_valid).alias("rejected_count"),
            F.count_if(is_valid & ~key_matches_id).alias("wrong_key_count"),
        )
    )
    offsets = messages.select("topic_partition", "topic_offset")
    gaps = (
        with_previous(offsets, ["topic_partition"], ["topic_offset"], "topic_offset")
        .groupBy("topic_partition")
        .agg(
            F.count_if(F.col("topic_offset") > F.col("before.topic_offset") + 1).alias(
                "gap_count"
            )
        )
    )
    return partition_stats.join(gaps, "topic_partition").select(
        "topic_partition",
        "first_offset",
        "last_offset",
        "message_count",
        "gap_count",
        (F.col("texts") - F.col("distinct_texts")).alias("resent_count"),
        "rejected_count",
        "wrong_key_count",
    )


def compute_reject_rates(
    messages: DataFrame, lookback_days: int = 28, z_threshold: float = 3.0
) -> DataFrame:
    """Return the reject count, reject rate and most frequent reject reason for each broker date.

    ``usual_rate`` is the baseline over the preceding ``lookback_days``, or null if they had no messages.
    ``is_spike`` is true when rejects exceed the expected count by more than ``z_threshold`` Poisson standard errors.
    """
    validated = validate_messages(spread(messages), fields=())
    reason_counts = validated.groupBy(
        truncate_to_day("broker_time").alias("broker_date"), "reason"
    ).count()
    reject_count = F.when(F.isnotnull("reason"), F.col("count")).otherwise(0)
    daily_counts = reason_counts.groupBy("broker_date").agg(
        F.sum("count").alias("message_count"),
        F.sum(reject_count).alias("rejected_count"),
        F.min_by("reason", F.struct(-reject_count, "reason")).alias("main_reason"),
    )
    expected = F.col("usual_rate") * F.col("message_count")
    # Adding 1 keeps a single reject from counting as a spike when the baseline rate is zero.
    is_spike = F.col("rejected_count") > expected + z_threshold * F.sqrt(expected + 1)
    # Replicate each day into the next date bucket so that no window partition spans the whole history.
    date_bucket = F.floor(F.unix_date("broker_date") / lookback_days)
    lookback = (
        Window.partitionBy("stretch")
        .orderBy(F.unix_date("broker_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_counts.withColumn(
            "stretch", F.explode(F.array(date_bucket, date_bucket + 1))
        )
        .withColumn("reject_rate", F.col("rejected_count") / F.col("message_count"))
        .withColumn(
            "usual_rate",
            F.sum("rejected_count").over(lookback)
            / F.sum("message_count").over(lookback),
        )
        .where(F.col("stretch") == date_bucket)
        .withColumn("is_spike", is_spike.eqNullSafe(True))
        .drop("stretch")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level JSON keys and value types, with message counts and first and last seen times.

    Includes every message that starts with a strict JSON object, even if it is not a valid transaction.
    A duplicate key within a message counts once, using its last value.
    """
    payload = F.col("message_value")
    members = F.col("members")
    # Fast path: most messages are canonical, with all twelve keys and their expected types. Skip parsing these and
    # count them once under a null placeholder key, which is expanded to all twelve below.
    flagged = with_column_evaluated_once(
        spread(messages),
        "is_plain",
        is_canonical_form(payload) & ~payload.contains("null"),
    )
    parsed = with_column_evaluated_once(
        flagged,
        "members",
        F.when(~F.col("is_plain"), json_text.parse_object_members(payload)),
    )
    keys = F.when(F.col("is_plain"), F.array(F.lit(None))).otherwise(
        F.array_distinct(F.map_keys(members))
    )
    field_stats = (
        parsed.withColumn("key", F.explode(keys))
        .groupBy(
            "key",
            json_text.type_name(json_text.get_last_member(members, F.col("key"))).alias(
                "type"
            ),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )

    expected_types = [
        "number" if field in NUMERIC_FIELDS else "string" for field in FIELDS
    ]
    canonical_fields = F.map_from_arrays(F.lit(list(JSON_KEYS)), F.lit(expected_types))
    expanded_fields = F.when(F.isnull("key"), canonical_fields).otherwise(
        F.create_map("key", "type")
    )
    return (
        field_stats.select(
            "*", F.explode(expanded_fields).alias("json_key", "json_type")
        )
        .groupBy(
            "json_key", "json_type", F.col("json_key").isin(*JSON_KEYS).alias("known")
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
