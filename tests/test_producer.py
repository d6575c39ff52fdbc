"""Tests for checkout publishing and the topic implementations."""

import json
import uuid
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.support import (
    add_parquet_file,
    collect_dicts,
    make_df,
    read_table,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.operators.decode import decode_messages
from tillbook.operators.encode import with_message
from tillbook.plans.producer import assign_transaction_ids, publish_transactions
from tillbook.schema import CHECKOUTS, MESSAGES
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.files import stream_parquet
from tillbook.sources.topics import (
    KafkaTopic,
    LinesTopic,
    ParquetTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tillbook.streaming.consumer import ConsumerSinks, consume
from tillbook.streaming.producer import (
    DELIVERIES,
    UNSENT_CHECKOUTS,
    publish_stream,
    publish,
)
from tillbook.streaming.runner import StreamRun


def test_published_messages_match_source_checkouts(spark, data_dir, tmp_path):
    checkouts = read_table(data_dir, CHECKOUTS.name)
    expected = Counter()
    for row in checkouts:
        if row["transaction_id"] is not None:
            total = row["product_price"] * row["product_quantity"]
            json_members = tuple(
                plain_python.to_json_members(row | {"total_sales": total})
            )
            expected[
                row["transaction_id"],
                json_members,
                total,
                dict(json_members)["transactionDate"],
            ] += 1

    published = collect_sorted_tuples(
        publish_transactions(spark, data_dir, str(tmp_path))
    )
    assert all(
        topic == "financial_transaction" and "\n" not in payload
        for topic, _, payload, *_ in published
    )
    assert expected == Counter(
        (key, json.loads(payload, object_pairs_hook=tuple), *rest)
        for _, key, payload, *rest in published
    )

    report_store = ParquetStore(spark, str(tmp_path / "tables"))
    assert sum(
        row["message_count"]
        for row in collect_dicts(report_store.table(DELIVERIES).read())
    ) == len(published)
    unsent = collect_sorted_tuples(
        report_store.table(UNSENT_CHECKOUTS).read(), "reason"
    )
    assert unsent == [("missing_id",)] * (len(checkouts) - len(published))


@pytest.mark.parametrize("kind", [ParquetTopic, LinesTopic])
def test_consumer_keeps_latest_published_version(spark, tmp_path, kind):
    topic = kind(str(tmp_path / "topic"))
    sinks = ConsumerSinks.serving(ParquetStore(spark, str(tmp_path / "out")))
    first_batch = [
        transaction(2),
        transaction(3, product_category=None),
        transaction(1, product_name="first"),
    ]
    for checkouts in (first_batch, [transaction(1, product_name='a "later"\none')]):
        result = publish(make_df(spark, checkouts, CHECKOUTS), topic)
        assert collect_sorted_tuples(result.delivered, "message_key") == sorted(
            (row["transaction_id"],) for row in checkouts
        )
    consume(spark, topic, sinks, StreamRun(str(tmp_path / "state")))
    stored_rows = collect_dicts(sinks.transactions.read().orderBy("transaction_id"))
    assert stored_rows == [
        transaction(1, product_name='a "later"\none'),
        transaction(2),
    ]
    assert collect_sorted_tuples(sinks.quarantine.read(), "reason") == [
        ("missing_category",)
    ]


def test_streaming_producer_publishes_each_file_once_across_restarts(spark, tmp_path):
    topic = ParquetTopic(str(tmp_path / "topic"))
    report_store = ParquetStore(spark, str(tmp_path / "reports"))
    for new_rows in (
        [transaction(1), transaction(transaction_id=None)],
        [],
        [transaction(2)],
    ):
        add_parquet_file(tmp_path / "checkouts", CHECKOUTS, new_rows)
        checkouts_df = stream_parquet(spark, str(tmp_path / "checkouts"), CHECKOUTS)
        publish_stream(
            checkouts_df, topic, report_store, StreamRun(str(tmp_path / "state"))
        )
    assert collect_sorted_tuples(spark.read.parquet(topic.path), "message_key") == [
        (make_uuid(1),),
        (make_uuid(2),),
    ]
    assert collect_sorted_tuples(
        report_store.table(DELIVERIES).read(), "message_count"
    ) == [(1,), (1,)]
    assert collect_sorted_tuples(
        report_store.table(UNSENT_CHECKOUTS).read(), "reason"
    ) == [("missing_id",)]


def test_same_key_maps_to_same_partition(spark, tmp_path):
    checkouts_df = make_df(spark, [transaction(i % 50) for i in range(200)], CHECKOUTS)
    delivered_df = publish(
        checkouts_df, ParquetTopic(str(tmp_path / "topic"))
    ).delivered
    assert (
        len(set(collect_sorted_tuples(delivered_df, "message_key", "location"))) == 50
    )
    assert (
        len(set(collect_sorted_tuples(delivered_df, "location", "topic_offset"))) == 200
    )


def test_oversized_message_is_reported_without_blocking_others(spark, tmp_path):
    @dataclass(frozen=True)
    class SizeLimitedTopic(ParquetTopic):
        max_message_bytes = 1000

    checkouts_df = make_df(
        spark, [transaction(1, product_name="x" * 1000), transaction(2)], CHECKOUTS
    )
    result = publish(checkouts_df, SizeLimitedTopic(str(tmp_path / "topic")))
    assert collect_sorted_tuples(result.unsent, "transaction_id", "reason") == [
        (make_uuid(1), "too_large")
    ]
    assert collect_sorted_tuples(result.delivered, "message_key") == [(make_uuid(2),)]


def test_transaction_round_trips_through_kafka_format(spark):
    """The test runs without a broker, so it adds the broker's metadata columns manually."""
    checkout = transaction(
        product_name="🎁", transaction_date=datetime(2025, 3, 30, 2, 30)
    )
    sent_df = to_kafka(
        with_message(make_df(spark, [checkout], CHECKOUTS)).withColumn(
            "ticket", F.lit(-7)
        ),
        b"mark",
    )
    assert collect_dicts(sent_df.select("key", "headers")) == [
        {
            "key": make_uuid(1),
            "headers": [
                {"key": "publication", "value": b"mark"},
                {"key": "ticket", "value": b"-7"},
            ],
        }
    ]
    received_df = from_kafka(
        sent_df.selectExpr(
            "binary(key) AS key",
            "binary(value) AS value",
            "3 AS partition",
            "17L AS offset",
            "now() AS timestamp",
        )
    )
    assert dict(received_df.dtypes) == MESSAGES.columns
    assert collect_dicts(decode_messages(received_df)) == [
        {"topic_partition": 3, "topic_offset": 17, **checkout}
    ]


def test_kafka_stream_reads_from_earliest_offset_in_bounded_batches():
    options = KafkaTopic(
        "a:9092", options={"kafka.security.protocol": "SSL"}
    ).stream_options(cores=4)
    assert options == {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "financial_transaction",
        "startingOffsets": "earliest",
        "groupIdPrefix": "tillbook",
        "minPartitions": "4",
        "maxOffsetsPerTrigger": "4000000",
    }


def test_open_topic_selects_implementation_from_uri():
    assert open_topic("kafka://a:9092,b:9092") == KafkaTopic(
        "a:9092,b:9092", "financial_transaction"
    )
    assert open_topic("kafka://a:9092/sales") == KafkaTopic("a:9092", "sales")
    assert open_topic("kafka://a:9092", {"kafka.acks": "all"}).options == {
        "kafka.acks": "all"
    }
    assert (
        open_topic(
            "kafka://a:9092", {"kafka.max.request.size": "5001024"}
        ).max_message_bytes
        == 5_000_000
    )
    assert open_topic("lines:hdfs:///inbox") == LinesTopic("hdfs:///inbox")
    assert open_topic("hdfs:///archive") == ParquetTopic("hdfs:///archive")


def test_id_assignment_fills_only_missing_ids_and_is_idempotent(
    spark, data_dir, tmp_path
):
    stored_df = assign_transaction_ids(spark, data_dir, str(tmp_path))
    rows = collect_sorted_tuples(stored_df)
    checkouts = read_table(data_dir, CHECKOUTS.name)
    assert (
        rows
        == collect_sorted_tuples(stored_df)
        == collect_sorted_tuples(assign_transaction_ids(spark, data_dir, str(tmp_path)))
    )
    assert Counter(
        (None if is_generated else key, *fields) for key, *fields, is_generated in rows
    ) == Counter(tuple(row.values()) for row in checkouts)
    generated_ids = [row[0] for row in rows if row[-1]]
    assert all(str(uuid.UUID(key, version=4)) == key for key in generated_ids)
    assert len(
        set(generated_ids) - {row["transaction_id"] for row in checkouts}
    ) == len(generated_ids)
