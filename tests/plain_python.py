"""Row-by-row Python reference implementation of decoding and aggregation, used to verify the Spark versions."""

import json
import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import accumulate

from tillbook.schema import (
    FIELDS,
    JSON_KEYS,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    to_json_key,
)

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_TIME = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?Z?", re.ASCII
)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


_JSON_DECODER = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_reject_json_constant
)


def decode(text: str | None) -> dict | str:
    """Decode a message and return its fields, or the rejection reason if it is invalid."""
    if text is None or not text.strip(" \t\r\n"):
        return "empty"
    try:
        payload = _JSON_DECODER.raw_decode(text.lstrip(" \t\r\n"))[0]
    except ValueError:
        return "malformed"
    if not isinstance(payload, dict):
        return "malformed"
    if set(payload) - set(JSON_KEYS):
        return "unknown_key"
    fields = {name: payload.get(to_json_key(name)) for name in FIELDS}
    fields = {
        name: json.dumps(value) if isinstance(value, bool) else value
        for name, value in fields.items()
    }

    if not _matches(_UUID, fields["transaction_id"]):
        return "bad_id"
    fields["transaction_id"] = fields["transaction_id"].lower()
    fields["transaction_date"] = _parse_timestamp(fields["transaction_date"])
    if fields["transaction_date"] is None:
        return "bad_date"
    if fields["product_category"] is None:
        return "missing_category"
    for name in NUMERIC_FIELDS:
        value = "0" if fields[name] is None else fields[name]
        if not _matches(_NUMBER, value) or math.isinf(float(value)):
            return "bad_number"
        fields[name] = float(value)
    fields["product_quantity"] = int(fields["product_quantity"])
    if not -(2**31) <= fields["product_quantity"] < 2**31:
        return "bad_number"
    if any(
        isinstance(fields[name], list | dict) or len(fields[name] or "") > 255
        for name in TEXT_FIELDS
    ):
        return "bad_text"
    return fields


def _matches(pattern: re.Pattern, value: object) -> re.Match | None:
    return pattern.fullmatch(value) if isinstance(value, str) else None


def _parse_timestamp(value: object) -> datetime | None:
    match = _matches(_TIME, value)
    if match is None:
        return None
    *parts, fraction = match.groups("0")
    try:
        return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def get_latest_messages(messages: Iterable[dict]) -> dict[str, dict]:
    """Return the decoded fields of the latest valid message for each transaction ID."""
    sorted_messages = sorted(
        messages, key=lambda row: (row["topic_offset"], row["topic_partition"])
    )
    decoded = [decode(row["message_value"]) for row in sorted_messages]
    return {
        fields["transaction_id"]: fields
        for fields in decoded
        if isinstance(fields, dict)
    }


def to_json_members(fields: dict) -> list[tuple]:
    """Return the ordered key-value pairs of a transaction's JSON representation."""
    timestamp = fields["transaction_date"]
    iso_time = timestamp and (
        timestamp.isoformat().rstrip("0")
        if timestamp.microsecond
        else timestamp.isoformat()
    )
    return [
        (to_json_key(name), iso_time if name == "transaction_date" else fields[name])
        for name in FIELDS
    ]


def get_complete_records(records: Iterable[dict]) -> list[dict]:
    """Return the records with no null required fields, in arrival order."""
    complete_records = [
        row for row in records if all(row[name] is not None for name in REQUIRED_FIELDS)
    ]
    return sorted(complete_records, key=lambda row: row["arrival_seq"])


def get_revenue_keys(fields: dict) -> list[tuple[str, str]]:
    day = fields["transaction_date"].date().isoformat()
    return [
        ("sales_per_category", fields["product_category"]),
        ("sales_per_day", day),
        ("sales_per_month", day[:7]),
    ]


def add_and_round(total: float, amount: float) -> float:
    return float(math.floor((total + amount) * 100 + 0.5)) / 100


def compute_running_totals(amounts: Iterable[float]) -> list[float]:
    """Return the running totals, rounding to cents after every addition."""
    return list(accumulate(amounts, add_and_round))


def iter_changelog(records: Iterable[dict]) -> Iterator[tuple]:
    """Yield the running category, day and month totals after each complete record."""
    totals = {}
    for row in get_complete_records(records):
        for key in get_revenue_keys(row):
            totals[key] = (
                add_and_round(totals[key], row["total_sales"])
                if key in totals
                else row["total_sales"]
            )
            yield row["arrival_seq"], *key, totals[key]
