"""Tests for producer recovery from rejected messages and for the delivery ledger."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.stand_ins import FakeKafkaConnector
from tests.support import (
    collect_dicts,
    make_df,
    read_table,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.plans.producer import delivery_ledger_job
from tillbook.schema import CHECKOUTS, MESSAGES
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.topics import KafkaTopic, LinesTopic
from tillbook.streaming import producer
from tillbook.streaming.ledger import DeliveryLedger

REJECTED_TRANSACTION = transaction(2, product_name='un"welcome', currency=None)
BATCH_WITH_ONE_REJECTION = [
    transaction(1),
    REJECTED_TRANSACTION,
    transaction(3),
    transaction(1),
]


@pytest.fixture
def kafka(spark, tmp_path):
    spark.dataSource.register(FakeKafkaConnector)
    return KafkaTopic(
        str(tmp_path),
        connector=FakeKafkaConnector.name(),
        options={"refuse": "welcome"},
    )


def test_producer_reports_kafka_rejections_and_delivers_remaining_messages(
    spark, kafka, monkeypatch
):
    # Use one partition: Spark cancels a failed write's other tasks asynchronously, which would make the count flaky.
    monkeypatch.setattr(producer, "spread", lambda df: df.coalesce(1))
    result = producer.publish(
        make_df(spark, BATCH_WITH_ONE_REJECTION, CHECKOUTS), kafka
    )
    assert collect_sorted_tuples(result.delivered, "message_key") == [
        (make_uuid(1),),
        (make_uuid(1),),
        (make_uuid(3),),
    ]
    (unsent,) = collect_dicts(result.unsent)
    assert "made-up refusal" in unsent.pop("reason")
    assert unsent.items() <= REJECTED_TRANSACTION.items()

    next_result = producer.publish(make_df(spark, [transaction(4)], CHECKOUTS), kafka)
    assert collect_sorted_tuples(next_result.deliveries()) == [("partition 0", 1, 3, 3)]


def test_ledger_retries_only_messages_rejected_by_kafka(spark, kafka, tmp_path):
    ledger = DeliveryLedger(ParquetStore(spark, str(tmp_path / "tables")))
    ledger.open(make_df(spark, BATCH_WITH_ONE_REJECTION, CHECKOUTS).coalesce(1))
    with pytest.raises(TypeError):
        replace(kafka, max_failed_writes=1)
    ledger.send(kafka)
    assert collect_sorted_tuples(ledger.table.read(), "status") == [
        *[("delivered",)] * 3,
        ("refused",),
    ]
    ledger.send(replace(kafka, options={}))
    receipts = collect_sorted_tuples(ledger.table.read(), "status", "topic_offset")
    assert receipts == [
        ("delivered", 0),
        ("delivered", 1),
        ("delivered", 2),
        ("resent", 3),
    ]
    with pytest.raises(ValueError, match="where each message"):
        ledger.send(LinesTopic(str(tmp_path / "lines")))


def test_ledger_records_one_partition_and_offset_per_checkout_with_id(
    spark, data_dir, tmp_path
):
    def get_expected_status(row):
        is_resent = len(row["product_name"] or "") > 255
        return (
            "no_id"
            if row["transaction_id"] is None
            else "resent" if is_resent else "delivered"
        )

    checkouts = read_table(data_dir, CHECKOUTS.name)
    topic_dir = tmp_path / "topic"
    first_run, second_run = (
        collect_sorted_tuples(
            delivery_ledger_job(spark, data_dir, str(tmp_path), str(topic_dir))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert Counter(row[:3] for row in first_run) == Counter(
        (
            row["transaction_id"],
            row["product_price"] * row["product_quantity"],
            get_expected_status(row),
        )
        for row in checkouts
    )
    assert all(
        bool(rejection_reason) == (status == "resent")
        for _, _, status, rejection_reason, *_ in first_run
    )
    receipts = sorted(
        (key, partition, offset)
        for key, *_, partition, offset in first_run
        if key is not None
    )
    topic_rows = (
        collect_sorted_tuples(
            spark.read.parquet(str(topic_dir)), "message_key", *MESSAGES.keys
        )
        if checkouts
        else []
    )
    assert receipts == topic_rows
    assert len({row[1:] for row in topic_rows}) == len(topic_rows)
    assert len({row[:2] for row in topic_rows}) == len({row[0] for row in topic_rows})
