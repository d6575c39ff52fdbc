"""Recover messages that were rejected only because of formatting errors.

A repair never guesses a value. The following errors are corrected:

* the object is wrapped in a single-element array, or uses single quotes throughout,
* keys use a different case or contain underscores, provided all variants of a key have the same value,
* there are extra keys, provided none of the twelve expected keys is missing,
* the id is truncated to eight or more characters, and the message key is a UUID with that prefix,
* the timestamp has a space instead of ``T`` or is an array such as ``[2025, 1, 31, 23, 59]``.

The normalised message must then pass the same strict decoder as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import json_text
from tillbook.functions.once import evaluate_once
from tillbook.operators.decode import filter_accepted, validate_messages, is_uuid
from tillbook.operators.shaping import with_column_evaluated_once
from tillbook.schema import JSON_KEYS, NUMERIC_FIELDS, to_json_key

# Year, month, day, hour, minute, and optionally second and nanosecond.
_TIME_ARRAY = r"\A\[[0-9]{4}(?:,[0-9]{1,2}){4}(?:,[0-9]{1,2}(?:,[0-9]{1,9})?)?\]\z"
_MIN_ID_CHARACTERS = 8


def recover_messages(quarantined_df: DataFrame) -> DataFrame:
    """Return the quarantined messages that are valid after normalisation, with their repaired text and fields.

    The ``fault`` column holds the original rejection reason.
    """
    repaired_json = evaluate_once(
        _parse_members_leniently(F.col("message_value")),
        lambda members: F.when(
            _is_unambiguous(members),
            evaluate_once(_map_to_canonical_keys(members), _to_canonical_json),
        ),
    )
    repaired_df = with_column_evaluated_once(
        quarantined_df.withColumnRenamed("reason", "fault"),
        "message_value",
        repaired_json,
    )
    return filter_accepted(validate_messages(repaired_df))


def _parse_members_leniently(text: Column) -> Column:
    unwrapped = F.regexp_extract(text, r"(?s)\A\s*+\[(.*)\]\s*+\z", 1)
    double_quoted = F.when(~text.rlike(r'["\\]'), F.translate(text, "'", '"'))
    return F.coalesce(
        json_text.parse_object_members(text),
        json_text.parse_object_members_strict(unwrapped),
        json_text.parse_object_members(double_quoted),
    )


def _normalise_key(key: Column) -> Column:
    return F.lower(F.translate(key, "_", ""))


def _is_unambiguous(members: Column) -> Column:
    """Check that all variants of each key have the same value and no unknown key could be a missing field."""
    input_keys = F.map_keys(members)
    expected_keys = F.lit([key.lower() for key in JSON_KEYS])

    def has_consistent_value(expected_key: Column) -> Column:
        variants = F.filter(input_keys, lambda key: _normalise_key(key) == expected_key)
        return (
            F.size(
                F.array_distinct(
                    F.transform(
                        variants, lambda key: json_text.get_last_member(members, key)
                    )
                )
            )
            <= 1
        )

    normalised_keys = F.transform(input_keys, _normalise_key)
    num_unknown = F.size(F.array_except(normalised_keys, expected_keys))
    num_missing = F.size(F.array_except(expected_keys, normalised_keys))
    return F.forall(expected_keys, has_consistent_value) & (
        (num_unknown == 0) | (num_missing == 0)
    )


def _map_to_canonical_keys(members: Column) -> Column:
    """Map each of the twelve canonical keys to the last member whose normalised key matches it."""

    def get_last_match(key: Column) -> Column:
        matches = F.filter(
            F.map_entries(members),
            lambda entry: _normalise_key(entry.key) == F.lower(key),
        )
        return F.try_element_at(matches, F.lit(-1))["value"]

    keys = F.lit(list(JSON_KEYS))
    return F.map_from_arrays(keys, F.transform(keys, get_last_match))


def _to_canonical_json(members: Column) -> Column:
    values = {key: json_text.as_text(members[key]) for key in JSON_KEYS}
    values["transactionId"] = _recover_transaction_id(
        values["transactionId"], F.col("message_key")
    )
    values["transactionDate"] = _normalise_timestamp(members["transactionDate"])

    # A nested value would silently become null, and a missing number would become 0.
    non_date_values = F.map_values(
        F.map_filter(members, lambda key, _: key != "transactionDate")
    )
    numeric_values = F.array(*[members[to_json_key(field)] for field in NUMERIC_FIELDS])
    would_lose_data = F.exists(
        F.array_compact(non_date_values), json_text.is_nested
    ) | F.exists(numeric_values, F.isnull)
    return F.when(
        ~would_lose_data,
        F.to_json(F.struct(*[value.alias(key) for key, value in values.items()])),
    )


def _recover_transaction_id(payload_id: Column, key: Column) -> Column:
    """Use the message key as the id only if ``payload_id`` is a prefix of it, as it may be another transaction's id."""
    prefix_matches = (F.length(payload_id) >= _MIN_ID_CHARACTERS) & F.startswith(
        F.lower(key), F.lower(payload_id)
    )
    return F.when(prefix_matches & is_uuid(key), key).otherwise(payload_id)


def _normalise_timestamp(member: Column) -> Column:
    numbers = F.from_json(member, "array<int>")
    parts = [F.coalesce(F.get(numbers, index), F.lit(0)) for index in range(7)]
    return F.when(
        member.rlike(_TIME_ARRAY),
        F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%09d", *parts),
    ).otherwise(F.translate(json_text.as_text(member), " ", "T"))
