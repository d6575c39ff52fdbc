"""Strict parsing of a JSON object's top-level members.

``from_json`` alone cannot distinguish ``"4"`` from ``4`` or the string ``"[]"`` from an array, and it normalizes
numbers (``1.50`` becomes ``1.5``). To preserve both type and format, a regular expression tags the values before
Spark parses them. A *member* is such a tagged value, and its first character identifies its type:

    "abc"  ->  :abc        1.50  ->  1.50:        true, false, [...] and {...}  ->  their JSON text

JSON null maps to SQL null. Tagging keeps valid JSON valid and invalid JSON invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.once import evaluate_once

_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# \G anchors each match to the end of the previous one, so a colon inside a string is never treated as a separator.
_VALUE_PREFIX = rf'\G(?:"{_STRING_BODY}"|[^":]++|:(?!\s*+["0-9-]))*+:\s*+'
_STRING_OR_NUMBER_VALUE = rf'({_VALUE_PREFIX})(?:"({_STRING_BODY})"|({_NUMBER}))'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object_members(text: Column | str) -> Column:
    """Parse the leading JSON object in ``text`` into a key-to-member map, or return null if there is none.

    Trailing content is ignored. Duplicate keys are kept in the map, so look them up with ``get_last_member``.
    """
    return F.from_json(
        _tag_scalar_values(text), "map<string, string>", _STRICT_JSON_OPTIONS
    )


def parse_object_members_strict(text: Column | str) -> Column:
    """Parse like ``parse_object_members``, but return null if anything other than whitespace follows the object."""
    # Spark stops parsing after one value, so wrap the object in an array and append a sentinel. The sentinel holds
    # an unquoted number, which tagged input never does, and is the second element only if there is no trailing content.
    parsed = F.from_json(
        F.format_string('[%s,{"":0}]', _tag_scalar_values(text)),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        parsed, lambda objects: F.when(F.get(objects, 1)[""] == "0", F.get(objects, 0))
    )


def get_last_member(members: Column, key: Column) -> Column:
    """Return the last member for ``key``, or null if the key is absent."""
    position_from_end = F.array_position(F.reverse(F.map_keys(members)), key).cast(
        "int"
    )
    return F.get(F.map_values(members), F.size(members) - position_from_end)


def get_last_members(members: Column, keys: Sequence[str]) -> Column:
    """Return a map from each of ``keys`` to its last member (see ``get_last_member``)."""
    key_array = F.lit(list(keys))
    return F.map_from_arrays(
        key_array, F.transform(key_array, lambda key: get_last_member(members, key))
    )


def is_nested(member: Column) -> Column:
    """Return whether a member is an array or an object."""
    return member.startswith("[") | member.startswith("{")


def type_name(member: Column) -> Column:
    """Return a member's JSON type: string, number, boolean, null, array or object."""
    return (
        F.when(member.isNull(), "null")
        .when(member.startswith(":"), "string")
        .when(member.startswith("["), "array")
        .when(member.startswith("{"), "object")
        .when(member.endswith(":"), "number")
        .otherwise("boolean")
    )


def as_text(member: Column) -> Column:
    """Return a string's content or the original text of a number or boolean; null for other types."""
    return F.when(member.startswith(":"), F.substr(member, F.lit(2))).when(
        ~is_nested(member), F.substring_index(member, ":", 1)
    )


def as_number(member: Column) -> Column:
    """Return a JSON number as a double; null for other types, including quoted numbers."""
    return F.when(
        member.endswith(":") & ~member.startswith(":"), as_text(member).cast("double")
    )


def parse_number(text: Column) -> Column:
    """Parse text as a double, or return null if it is not a finite JSON number."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_NUMBER}\z") & (F.abs(number) < float("inf")), number
    )


def _tag_scalar_values(text: Column | str) -> Column:
    return F.regexp_replace(text, _STRING_OR_NUMBER_VALUE, '$1"$3:$2"')
