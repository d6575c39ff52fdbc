"""Decode JSON messages and documents into typed transactions.

Nearly every payload is in the *canonical form* that the producer writes. These take a fast path: a single regex
validates the payload, and ``from_json`` then parses only the requested fields. All other payloads fall back to
member-by-member parsing, which is several times more expensive and gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import json_text
from tillbook.functions.once import evaluate_once
from tillbook.functions.wallclock import (
    DOCUMENT_TIME_PATTERN,
    MESSAGE_TIME_PATTERN,
    parse_time,
)
from tillbook.schema import (
    FIELD_TYPES,
    FIELDS,
    JSON_KEYS,
    MAX_TEXT_LENGTH,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
    to_json_key,
)

_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"

# These patterns match only valid field values, except that they do not check string length.
_UNESCAPED = r'[^"\\\x00-\x1f]*'
_CANONICAL_STRING = (
    rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
)
_CANONICAL_INTEGER = "(?:0|-?[1-9][0-9]{0,8}+)"
_DAY_OF_ANY_YEAR = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_CANONICAL_DATE = f"[12][0-9](?:[0-9]{{2}}-(?:{_DAY_OF_ANY_YEAR})|(?:0[48]|[2468][048]|[13579][26])-02-29)"
_CANONICAL_BY_TYPE = {
    "string": f"(?:{_CANONICAL_STRING}|null)",
    "int": _CANONICAL_INTEGER,
    "double": rf"{_CANONICAL_INTEGER}(?:\.[0-9]{{1,20}}+)?+",
    "timestamp_ntz": rf'"{_CANONICAL_DATE}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{{1,9}}+)?+"',
}
_CANONICAL_VALUES = {
    field: _CANONICAL_BY_TYPE[kind] for field, kind in FIELD_TYPES.items()
} | {
    "transaction_id": f'"{_UUID}"',
    "product_category": _CANONICAL_STRING,
}
_CANONICAL_MEMBERS = ", ?".join(
    f'"{to_json_key(field)}": ?{value}' for field, value in _CANONICAL_VALUES.items()
)
_CANONICAL_FORM = rf"\A\{{{_CANONICAL_MEMBERS}\}}\z"
# Adds the fixed overhead of the keys, UUID and timestamp, so no string in a message this size exceeds MAX_TEXT_LENGTH.
_MAX_CANONICAL_BYTES = (
    MAX_TEXT_LENGTH + sum(len(f'"{key}":,') for key in JSON_KEYS) + 36 + 19
)


def validate_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add the ``fields`` parsed from ``message_value`` and a rejection ``reason``, which is null for valid messages.

    A valid message starts with a strict JSON object that has only the twelve camelCase keys; duplicate
    keys resolve to their last value. It must have a UUID, a category and a valid timestamp. Numbers must be
    finite, may be quoted, and default to 0 if missing or null; the quantity is truncated toward zero and must
    fit an int. Strings must fit the serving tables; numbers and booleans in string fields are kept verbatim.
    ``total_sales`` is the producer's amount and is never recomputed.

    The reason is the first match among empty, malformed, unknown_key, bad_id, bad_date,
    missing_category, bad_number and bad_text. The field values of a rejected message are undefined.
    Supports batch and streaming DataFrames and requires no shuffle.
    """
    return messages.select("*", _validation_columns(tuple(fields)))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_messages``."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows from ``validate_messages``, with their original columns and rejection reason."""
    return validated.where(F.col("reason").isNotNull()).drop(*FIELDS)


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the same rows as ``filter_rejected`` from raw messages, without parsing those in canonical form."""
    return filter_rejected(validate_messages(messages, fields=()))


def fail_on_rejected(validated: DataFrame) -> DataFrame:
    """Pass through the rows from ``validate_messages``, failing the job on any rejected row."""
    error = F.format_string(
        "message %d:%d rejected: %s", "topic_partition", "topic_offset", "reason"
    )
    return validated.where(F.assert_true(F.col("reason").isNull(), error).isNull())


def decode_messages(messages: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return one typed transaction per valid message, with its topic partition and offset.

    Invalid messages are dropped or, if ``strict``, fail the job.
    """
    validated = validate_messages(messages)
    accepted = fail_on_rejected(validated) if strict else filter_accepted(validated)
    return accepted.select("topic_partition", "topic_offset", *FIELDS)


def decode_documents(documents: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return ``document_id`` and the given fields parsed from ``document_json``, with all numbers as doubles.

    Unlike messages, documents are never rejected: missing or unparseable values become null.
    """

    def parse_field(member: Column, field: str) -> Column:
        if field in NUMERIC_FIELDS:
            return json_text.as_number(member)
        text = json_text.as_text(member)
        return text if field in TEXT_FIELDS else parse_time(text, DOCUMENT_TIME_PATTERN)

    def build_struct(last_members: Column) -> Column:
        return F.struct(
            *[
                parse_field(last_members[to_json_key(field)], field).alias(field)
                for field in fields
            ]
        )

    text = F.col("document_json")
    keys = [to_json_key(field) for field in fields]
    fallback = evaluate_once(
        json_text.parse_object_members_strict(text),
        lambda members: evaluate_once(
            json_text.get_last_members(members, keys), build_struct
        ),
    )
    types = {
        field: "double" if field in NUMERIC_FIELDS else FIELD_TYPES[field]
        for field in fields
    }
    decoded = F.when(
        is_canonical_form(text), _parse_canonical_form(text, types)
    ).otherwise(fallback)
    return documents.select("document_id", _unpack(decoded))


def is_canonical_form(text: Column) -> Column:
    """Check whether a payload has exactly the twelve keys, in order, with valid values of the right JSON type or null."""
    return (F.octet_length(text) <= _MAX_CANONICAL_BYTES) & text.rlike(_CANONICAL_FORM)


def is_uuid(text: Column) -> Column:
    """Check whether a string is a UUID (8-4-4-4-12 hex digits, case-insensitive)."""
    return text.rlike(rf"(?i)\A{_UUID}\z")


@cache
def _validation_columns(names: tuple[str, ...]) -> Column:
    """Build the columns that ``validate_messages`` adds. Cached because this is slower than running a small batch."""
    text = F.col("message_value")
    types = {name: FIELD_TYPES[name] for name in names} | {"reason": "string"}
    fast_path = (
        _parse_canonical_form(text, types)
        if names
        else F.struct(F.lit(None).cast("string").alias("reason"))
    )
    return _unpack(
        F.when(is_canonical_form(text), fast_path).otherwise(
            _parse_and_validate(text, names)
        )
    )


def _parse_canonical_form(text: Column, types: Mapping[str, str]) -> Column:
    """Parse a payload in canonical form into a struct with the given field ``types``."""
    json_schema = ", ".join(
        f"{to_json_key(name)} {data_type}" for name, data_type in types.items()
    )
    output_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in types.items()
    )
    return F.from_json(text, json_schema).cast(f"struct<{output_schema}>")


def _unpack(fields: Column) -> Column:
    """Expand a struct into columns. The generator blocks predicate pushdown, so the struct is evaluated once."""
    return F.inline(F.array(fields))


def _parse_and_validate(text: Column, names: Sequence[str]) -> Column:
    """Parse an arbitrary payload into a struct of the named fields and the rejection ``reason``."""

    def validate_members(members: Column, last_members: Column) -> Column:
        def with_reason(fields: Column) -> Column:
            reason = _rejection_reason(text, members, last_members, fields).alias(
                "reason"
            )
            return F.struct(*[fields[name].alias(name) for name in names], reason)

        return evaluate_once(_parse_message_fields(last_members), with_reason)

    return evaluate_once(
        json_text.parse_object_members(text),
        lambda members: evaluate_once(
            json_text.get_last_members(members, JSON_KEYS),
            lambda last_members: validate_members(members, last_members),
        ),
    )


def _parse_message_fields(last_members: Column) -> Column:
    """Parse a message's ``last_members`` into a struct of typed fields. Invalid values become null."""

    def build_struct(text_values: Column) -> Column:
        def parse_numeric_field(key: str) -> Column:
            return F.when(last_members[key].isNull(), 0.0).otherwise(
                json_text.parse_number(text_values[key])
            )

        uuid = text_values["transactionId"]
        values = {field: text_values[to_json_key(field)] for field in FIELDS} | {
            "transaction_id": F.when(
                is_uuid(uuid), F.translate(uuid, "ABCDEF", "abcdef")
            ),
            "product_price": parse_numeric_field("productPrice"),
            "product_quantity": parse_numeric_field("productQuantity").try_cast("int"),
            "total_sales": parse_numeric_field("totalSales"),
            "transaction_date": parse_time(
                text_values["transactionDate"], MESSAGE_TIME_PATTERN
            ),
        }
        return F.struct(*[value.alias(field) for field, value in values.items()])

    return evaluate_once(
        F.transform_values(last_members, lambda _, member: json_text.as_text(member)),
        build_struct,
    )


def _rejection_reason(
    text: Column, members: Column, last_members: Column, fields: Column
) -> Column:
    def is_bad_text(key: Column) -> Column:
        return json_text.is_nested(last_members[key]) | (
            F.length(json_text.as_text(last_members[key])) > MAX_TEXT_LENGTH
        )

    parse_error = F.when(text.isNull() | text.rlike(_BLANK_PATTERN), "empty").otherwise(
        "malformed"
    )
    numbers = F.array(*[fields[field] for field in NUMERIC_FIELDS])
    return (
        F.when(members.isNull(), parse_error)
        .when(
            F.exists(
                F.map_keys(members), lambda key: ~F.map_contains_key(last_members, key)
            ),
            "unknown_key",
        )
        .when(fields["transaction_id"].isNull(), "bad_id")
        .when(fields["transaction_date"].isNull(), "bad_date")
        .when(last_members["productCategory"].isNull(), "missing_category")
        .when(F.exists(numbers, F.isnull), "bad_number")
        .when(
            F.exists(F.lit([to_json_key(field) for field in TEXT_FIELDS]), is_bad_text),
            "bad_text",
        )
    )
