"""Tests for recovering rejected messages. The malformed payloads in this module are synthetic."""

import json
from datetime import datetime

import pytest

from tests import plain_python
from tests.hostile_shop import EDGE_CASE_TEXTS
from tests.support import (
    as_json,
    collect_dicts,
    make_df,
    make_message,
    read_table,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.operators.decode import validate_messages, filter_rejected
from tillbook.operators.repair import recover_messages
from tillbook.plans import messages as jobs
from tillbook.schema import FIELDS, MESSAGES
from tillbook.sinks.parquet import ParquetStore
from tillbook.sources.tables import PARTNER_MESSAGES

VALID_JSON = as_json(transaction())


def changed(fields, **overrides):
    return json.dumps(json.loads(as_json(fields)) | overrides)


def to_time_array(timestamp):
    return [*timestamp.timetuple()[:6], 1000 * timestamp.microsecond]


RECOVERABLE_CORRUPTIONS = [
    lambda fields: f" [ {as_json(fields)} ]\n",
    lambda fields: json.dumps(fields, default=datetime.isoformat),
    lambda fields: json.dumps(
        {key.upper(): value for key, value in json.loads(as_json(fields)).items()}
    ),
    lambda fields: changed(fields, shipping={"express": True}),
    lambda fields: changed(fields, total_sales=fields["total_sales"]),
    lambda fields: changed(fields, transactionId=fields["transaction_id"][:-1]),
    lambda fields: changed(fields, transactionDate=str(fields["transaction_date"])),
    lambda fields: changed(
        fields, transactionDate=to_time_array(fields["transaction_date"])
    ),
]


def collect_recovered_records(spark, messages):
    quarantined_df = filter_rejected(
        validate_messages(make_df(spark, messages, MESSAGES))
    )
    return collect_dicts(
        recover_messages(quarantined_df).orderBy("topic_offset").select(*FIELDS)
    )


def test_recoverable_messages_are_restored_exactly(spark):
    timestamp = datetime(2025, 3, 30, 2, 5, 7, 90)
    originals = [
        transaction(
            i, product_name=text, total_sales=0.1 + 0.2, transaction_date=timestamp
        )
        for i, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    cases = [
        (fields, corrupt(fields))
        for corrupt in RECOVERABLE_CORRUPTIONS
        for fields in originals
    ]
    cases.append((transaction(), VALID_JSON.replace('"', "'")))
    cases.append(
        (transaction(), changed(transaction(), transactionDate=[2025, 1, 15, 12, 0]))
    )
    messages = [
        make_message(offset, fields) | {"message_value": payload}
        for offset, (fields, payload) in enumerate(cases)
    ]
    assert collect_recovered_records(spark, messages) == [fields for fields, _ in cases]


def test_recovery_skips_messages_that_require_guessing_or_dropping_data(spark):
    unrecoverable = [
        *[None, "", "[]", VALID_JSON[:-9], f"[{VALID_JSON}, {VALID_JSON}]"],
        VALID_JSON.replace("totalSales", "amount"),
        VALID_JSON.replace('"', "'").replace("copper", "cook's"),
        VALID_JSON.replace("customerId", "custmerId"),
        changed(transaction(), total_sales=9999),
        changed(transaction(), CustomerId=None),
        *[
            changed(transaction(), transactionId=bad_id)
            for bad_id in (None, "", "0000", make_uuid(2**100)[:-1])
        ],
        changed(transaction(), coupon=1, productBrand=["Hearth"]),
        changed(transaction(), productCategory=None),
        changed(transaction(), productName="x" * 256),
        changed(transaction(), totalSales="many"),
        changed(transaction(), transactionDate=[2025, 2, 30, 12, 0]),
        changed(transaction(), transactionDate=[2025, 1, 15]),
        changed(transaction(), transactionDate="2025-01-15T12:00:00+02:00"),
    ]
    messages = [
        make_message(offset, payload) | {"message_key": make_uuid(1)}
        for offset, payload in enumerate(unrecoverable)
    ]
    messages += [
        make_message(99, changed(transaction(), transactionId=None))
        | {"message_key": "till-7"}
    ]
    assert collect_recovered_records(spark, messages) == []


@pytest.mark.parametrize(
    ("job", "topic", "table"),
    [
        (jobs.recover_rejected_messages, MESSAGES, jobs.RECOVERED_MESSAGES),
        (
            jobs.recover_partner_messages,
            PARTNER_MESSAGES,
            jobs.RECOVERED_PARTNER_MESSAGES,
        ),
    ],
)
def test_recovered_messages_report_original_error_and_decode_correctly(
    spark, data_dir, tmp_path, job, topic, table
):
    decode_results = {
        (row["topic_partition"], row["topic_offset"]): plain_python.decode(
            row["message_value"]
        )
        for row in read_table(data_dir, topic.name)
    }
    report = collect_sorted_tuples(
        job(spark, data_dir, str(tmp_path)), *MESSAGES.keys, "fault"
    )
    assert bool(report) == bool(decode_results)
    assert all(
        decode_results[partition, offset] == error
        for partition, offset, error in report
    )
    for row in collect_dicts(
        ParquetStore(spark, str(tmp_path / "tables")).table(table).read()
    ):
        assert plain_python.decode(row["message_value"]) == {
            name: row[name] for name in FIELDS
        }
