"""Tests for strict message decoding. All malformed payloads here are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests import plain_python
from tests.hostile_shop import EDGE_CASE_TEXTS
from tests.support import (
    add_parquet_file,
    as_json,
    collect_dicts,
    make_df,
    make_message,
    get_physical_plan,
    read_table,
    transaction,
    collect_sorted_tuples,
    make_uuid,
)
from tillbook.operators.decode import (
    filter_accepted,
    decode_documents,
    decode_messages,
    validate_messages,
)
from tillbook.operators.shaping import spread
from tillbook.plans.messages import strict_decode_stop
from tillbook.schema import (
    DOCUMENTS,
    FIELDS,
    JSON_KEYS,
    MESSAGES,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
)
from tillbook.session import temporary_settings
from tillbook.sources.tables import InputReader

VALID_JSON = as_json(transaction())


def with_member(member: str) -> str:
    """Return the valid message with a JSON member appended, overriding any earlier one with the same key."""
    return f"{VALID_JSON[:-1]}, {member}}}"


def json_without_key(key: str) -> str:
    return json.dumps(
        {name: value for name, value in json.loads(VALID_JSON).items() if name != key}
    )


ACCEPTED = {
    VALID_JSON: {},
    f" \r\n\t{VALID_JSON}": {},
    f'{VALID_JSON} anything {{ "at": 1 all': {},
    json.dumps(json.loads(VALID_JSON), indent=2, sort_keys=True): {},
    json_without_key("totalSales"): {"total_sales": 0.0},
    json_without_key("productBrand"): {"product_brand": None},
    with_member('"productQuantity": null'): {"product_quantity": 0},
    with_member('"productPrice": "12.5"'): {"product_price": 12.5},
    with_member('"totalSales": 1.5E+2'): {"total_sales": 150.0},
    with_member('"totalSales": 1e300'): {"total_sales": 1e300},
    with_member('"productQuantity": "4"'): {"product_quantity": 4},
    with_member('"productQuantity": -3.7'): {"product_quantity": -3},
    with_member('"productQuantity": 2147483647.5'): {"product_quantity": 2**31 - 1},
    with_member('"productQuantity": -2147483648.5'): {"product_quantity": -(2**31)},
    with_member('"customerId": 1.50'): {"customer_id": "1.50"},
    with_member('"customerId": -0'): {"customer_id": "-0"},
    with_member('"productCategory": 1E+3'): {"product_category": "1E+3"},
    with_member('"productCategory": ""'): {"product_category": ""},
    with_member('"currency": false'): {"currency": "false"},
    with_member('"productName": "[1]"'): {"product_name": "[1]"},
    with_member('"productName": "a\\":1,\\"b:"'): {"product_name": 'a":1,"b:'},
    with_member('"productName": [1], "productName": "x"'): {"product_name": "x"},
    with_member('"product\\u004eame": "\\ud83c\\udf81\\n"'): {"product_name": "🎁\n"},
    with_member(f'"productName": "{"🎁" * 255}"'): {"product_name": "🎁" * 255},
    with_member(f'"transactionId": "{make_uuid(0xABC).upper()}"'): {
        "transaction_id": make_uuid(0xABC)
    },
    with_member('"transactionDate": "2025-03-30T02:30"'): {
        "transaction_date": datetime(2025, 3, 30, 2, 30)
    },
    with_member('"transactionDate": "2025-03-30T02:30Z"'): {
        "transaction_date": datetime(2025, 3, 30, 2, 30)
    },
    with_member('"transactionDate": "2024-02-29T23:59:59.999999999Z"'): {
        "transaction_date": datetime(2024, 2, 29, 23, 59, 59, 999999)
    },
}

REJECTED = {
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        *[
            VALID_JSON[:-1],
            f"[{VALID_JSON}]",
            "[]",
            "null",
            "7",
            '"text"',
            f"x{VALID_JSON}",
            f"﻿{VALID_JSON}",
            " ",
        ],
        VALID_JSON.replace('"', "'"),
        *map(
            with_member,
            ["", '"totalSales": NaN', '"totalSales": -Infinity', '"totalSales": 01'],
        ),
        *map(
            with_member,
            [
                '"totalSales": 1.',
                '"totalSales": +1',
                "currency: 1",
                '"currency": "a\nb"',
            ],
        ),
        *map(
            with_member,
            ['"currency": "\\q"', '"currency": [1,]', '"currency": 1 /* note */'],
        ),
    ],
    "unknown_key": [
        with_member('"coupon": null'),
        with_member('"": 0'),
        VALID_JSON.replace("productId", "ProductId"),
    ],
    "bad_id": [
        "{}",
        json_without_key("transactionId"),
        with_member('"transactionId": null'),
        with_member(
            '"transactionId": "none", "transactionDate": "soon", "productPrice": "free"'
        ),
        with_member(f'"transactionId": "{make_uuid(1)}\\n"'),
    ],
    "bad_date": [
        json_without_key("transactionDate"),
        with_member('"transactionDate": [2025, 1, 15, 12, 0]'),
        *[
            with_member(f'"transactionDate": "{text}"')
            for text in (
                *[
                    "2025-01-15",
                    "2025-01-15 12:00:00",
                    "2025-02-29T00:00",
                    "2025-01-15T24:00",
                ],
                *[
                    "2025-01-15T12:00:60",
                    "2025-01-15T12:00:00+01:00",
                    "2025-01-15T12:00:00.",
                ],
                *["2025-01-15T12:00:00.1234567890", "0000-01-01T00:00"],
            )
        ],
    ],
    "missing_category": [
        json_without_key("productCategory"),
        with_member('"productCategory": null, "totalSales": []'),
    ],
    "bad_number": [
        with_member('"productQuantity": 2147483648'),
        *[
            with_member(f'"totalSales": {value}')
            for value in (
                "true",
                "[1]",
                "{}",
                '""',
                '"1,5"',
                '" 1"',
                '"NaN"',
                '"1d"',
                '"0x1"',
                "1e999",
            )
        ],
    ],
    "bad_text": [
        with_member('"productCategory": []'),
        with_member('"productBrand": {"names": ["a", ":1"]}'),
        with_member(f'"productName": "{"x" * 256}"'),
        with_member(f'"productName": {json.dumps(chr(10) * 50_000)}'),
    ],
}


def decode_texts(spark, texts):
    """Return the decoded fields or the rejection reason for each payload."""
    messages = make_df(
        spark,
        [make_message(offset, text) for offset, text in enumerate(texts)],
        MESSAGES,
    )
    rows = sorted(
        collect_dicts(validate_messages(messages)), key=lambda row: row["topic_offset"]
    )
    return [row["reason"] or {name: row[name] for name in FIELDS} for row in rows]


def documents(spark, texts, fields=FIELDS):
    """Decode each payload as an index document and return its field values."""
    rows = [
        {"document_id": f"{i:06d}", "document_json": text}
        for i, text in enumerate(texts)
    ]
    return [
        row[1:]
        for row in collect_sorted_tuples(
            decode_documents(make_df(spark, rows, DOCUMENTS), fields)
        )
    ]


def make_fuzzed_messages(count: int) -> list[str]:
    """Generate messages with a few random mutations, biased toward JSON syntax characters."""
    rng = random.Random(11)
    tokens = [
        *'{}[]",:\\ \n-+.eE0159tZ',
        "null",
        "true",
        '\\"',
        "\\u0041",
        '"a":1,',
        "",
    ]
    values = [
        "1.50",
        "-0",
        '"7"',
        "[]",
        '{"a": [1, {"b": "}"}]}',
        "null",
        "true",
        '"[1]"',
        '":"',
        "1e5",
    ]
    texts = []
    for i in range(count):
        fields = json.loads(
            as_json(transaction(i, product_name=rng.choice(EDGE_CASE_TEXTS[:8])))
        )
        text = json.dumps(
            fields,
            separators=rng.choice([(",", ":"), (", ", " : ")]),
            ensure_ascii=False,
        )
        if rng.random() < 0.3:
            text = f'{text[:-1]},"{rng.choice(JSON_KEYS)}":{rng.choice(values)}}}'
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 2]) :]
            )
        texts.append(text)
    return texts


def test_accepts_non_canonical_messages(spark):
    assert dict(zip(ACCEPTED, decode_texts(spark, ACCEPTED))) == {
        text: transaction(**overrides) for text, overrides in ACCEPTED.items()
    }


@pytest.mark.parametrize("reason", REJECTED)
def test_rejects_invalid_messages_with_first_matching_reason(spark, reason):
    texts = REJECTED[reason]
    assert dict(zip(texts, decode_texts(spark, texts))) == dict.fromkeys(texts, reason)


def test_fast_path_matches_general_parser(spark):
    """A leading space bypasses the fast path for canonical JSON but must not change the result."""
    values = {
        "productName": [
            '""',
            '"a\\"b\\\\"',
            '"\\ud83c\\udf81\\ud83c"',
            json.dumps("\n" * 255),
            json.dumps("é" * 256),
        ],
        "productCategory": ["null", '"\\u12"', '"a\tb"', json.dumps("\n" * 50_000)],
        "productQuantity": ["0", "-0", "999999999", "-999999999", "2147483648", "1.0"],
        "totalSales": [
            "0.0",
            "-0.0",
            "-0.5",
            "0.1" + "9" * 19,
            "999999999.995",
            "9007199254740993",
            "1e2",
        ],
        "transactionDate": [
            *[
                '"2025-02-29T00:00:00"',
                '"2025-01-15T24:00:00"',
                '"2025-01-15T12:00:60"',
                '"2025-13-01T00:00:00"',
            ],
            *[
                '"1582-10-10T00:00:00"',
                '"2025-03-30T02:30:00.999999999"',
                '"1000-01-01T00:00:00.5"',
            ],
        ],
    }
    original = json.loads(VALID_JSON)
    texts = [
        VALID_JSON.replace(f'"{key}": {json.dumps(original[key])}', f'"{key}": {value}')
        for key in values
        for value in values[key]
    ]
    assert VALID_JSON not in texts
    assert decode_texts(spark, texts) == decode_texts(
        spark, [f" {text}" for text in texts]
    )
    assert documents(spark, texts) == documents(spark, [f" {text}" for text in texts])


def test_fast_path_validates_dates_and_string_lengths(spark):
    years = (1900, 2000, 2023, 2024, 2100)
    days = [
        f"{year}-{month:02d}-{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    texts = [VALID_JSON.replace("2025-01-15", day) for day in days]
    minimal_transaction = transaction(
        **dict.fromkeys(TEXT_FIELDS[1:], ""), **dict.fromkeys(NUMERIC_FIELDS, 0)
    )
    texts += [
        as_json(minimal_transaction | {"currency": "x" * size}).replace(" ", "")
        for size in range(220, 270)
    ]
    assert decode_texts(spark, texts) == [plain_python.decode(text) for text in texts]


@pytest.mark.parametrize("fields", [[], ["total_sales"]])
def test_validates_entire_message_regardless_of_selected_fields(spark, fields):
    texts = [
        *ACCEPTED,
        *(text for invalid_texts in REJECTED.values() for text in invalid_texts),
    ]
    messages = make_df(
        spark,
        [make_message(offset, text) for offset, text in enumerate(texts)],
        MESSAGES,
    )
    columns = ["topic_offset", "reason", *fields]
    assert collect_sorted_tuples(
        validate_messages(messages, fields), *columns
    ) == collect_sorted_tuples(validate_messages(messages), *columns)


def test_decoding_matches_reference_parser_on_fuzzed_messages(spark):
    texts = make_fuzzed_messages(30_000)
    expected = [plain_python.decode(text) for text in texts]
    assert sum(isinstance(result, dict) for result in expected) > 5_000
    assert [
        text
        for text, actual, reference in zip(texts, decode_texts(spark, texts), expected)
        if actual != reference
    ] == []


def test_decoding_matches_reference_parser_on_sample_topic(spark, sample_dir):
    texts = [row["message_value"] for row in read_table(sample_dir, MESSAGES.name)]
    assert decode_texts(spark, texts) == [plain_python.decode(text) for text in texts]


def test_strict_mode_reports_rejected_message_despite_column_pruning(spark):
    messages = make_df(
        spark,
        [make_message(1, VALID_JSON), make_message(17, "{", partition=3)],
        MESSAGES,
    )
    assert decode_messages(messages.where("topic_offset = 1"), strict=True).count() == 1
    with pytest.raises(PySparkException, match="message 3:17 rejected: malformed"):
        decode_messages(messages, strict=True).count()


def test_fail_on_stop_raises_for_halted_partition(spark, sample_dir, empty_dir):
    assert strict_decode_stop(spark, empty_dir, fail_on_stop=True).count() == 0
    with pytest.raises(
        PySparkException, match=r"topic partition \d+ halts at offset \d+"
    ):
        strict_decode_stop(spark, sample_dir, fail_on_stop=True).count()


def test_parses_messages_once_in_jvm_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        filter_accepted(validate_messages(InputReader(spark, sample_dir).messages()))
    )
    assert plan.count("Generate") == 1 and "from_json(" not in plan.split("Generate")[0]
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_repartitions_single_row_group_regardless_of_split_count(spark, tmp_path):
    def is_shuffled():
        with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
            return "Exchange" in get_physical_plan(
                spread(spark.read.parquet(str(tmp_path)))
            )

    add_parquet_file(tmp_path, MESSAGES, [make_message(0, VALID_JSON)])
    assert is_shuffled() == (spark.sparkContext.defaultParallelism > 1)
    for offset in range(1, 2 * spark.sparkContext.defaultParallelism):
        add_parquet_file(tmp_path, MESSAGES, [make_message(offset, VALID_JSON)])
    assert not is_shuffled()


def test_decodes_fields_only_when_document_is_single_json_object(spark):
    def parse_category(text):
        try:
            document = json.loads(text)
        except ValueError:
            return None
        return document.get("productCategory") if isinstance(document, dict) else None

    suffixes = [
        "",
        " \n",
        " x",
        ',{"":0}]',
        ',{"":"0"}]',
        ',{"":1}',
        "]",
        ',{"":[0]}]',
        "}",
    ]
    texts = (
        [VALID_JSON + suffix for suffix in suffixes]
        + ["", "null", "1", f"[{VALID_JSON}]"]
        + make_fuzzed_messages(10_000)
    )
    expected = {
        text: parse_category(text)
        for text in texts
        if isinstance(parse_category(text), str | None)
    }
    assert documents(spark, expected, ["product_category"]) == [
        (value,) for value in expected.values()
    ]


def test_unparseable_document_fields_are_null(spark):
    text = with_member(
        '"totalSales": "20.0", "productQuantity": 2.5, "transactionDate": "2025-01-15T12:00"'
    )
    (row,) = collect_dicts(
        decode_documents(
            make_df(spark, [{"document_id": "a", "document_json": text}], DOCUMENTS)
        )
    )
    assert row == {"document_id": "a"} | transaction(
        total_sales=None, product_quantity=2.5, transaction_date=None
    )
