"""Reference SQL for the ``messages`` jobs.

DuckDB's JSON reader is more lenient than the decoder, so the JSON grammar is defined as a regular expression.
It supports values nested up to two levels deep.
"""

from tillbook.plans.common_sql import CENTS, FIELD_LIST
from tillbook.schema import FIELDS, JSON_KEYS, MAX_TEXT_LENGTH, TEXT_FIELDS, to_json_key

_WHITESPACE = r"[ \t\r\n]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_UUID = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,9})?)?Z?"


def _json_container_pattern(opening: str, element: str, closing: str) -> str:
    return (
        rf"\{opening}{_WHITESPACE}(?:{element}(?:,{_WHITESPACE}{element})*)?\{closing}"
    )


def _json_value_pattern(depth: int) -> str:
    nested = (
        [
            _json_container_pattern("[", _json_value_pattern(depth - 1), "]"),
            _json_object_pattern(depth - 1),
        ]
        if depth
        else []
    )
    return (
        f"(?:{'|'.join([_STRING, _NUMBER, 'true|false|null', *nested])}){_WHITESPACE}"
    )


def _json_object_pattern(depth: int) -> str:
    return _json_container_pattern(
        "{", f"{_STRING}{_WHITESPACE}:{_WHITESPACE}{_json_value_pattern(depth)}", "}"
    )


def _parse_number_sql(field: str) -> str:
    return f"""
        CASE WHEN raw_{field} IS NULL THEN 0
             WHEN regexp_full_match({field}, '{_NUMBER}') AND isfinite(try_cast({field} AS DOUBLE))
             THEN try_cast({field} AS DOUBLE) END
    """


_MEMBER = f"({_STRING}){_WHITESPACE}:{_WHITESPACE}({_json_value_pattern(2)})"

# Reverse the keys and raw values so that looking up a duplicate key returns its last value.
_OBJECTS = f"""
    SELECT *,
        list_reverse([key ->> '$' FOR key IN regexp_extract_all(object, '{_MEMBER}', 1)]) AS keys,
        list_reverse([
            regexp_replace(raw, '{_WHITESPACE}$', '') FOR raw IN regexp_extract_all(object, '{_MEMBER}', 2)
        ]) AS raws
    FROM (
        SELECT *, nullif(regexp_extract(message_value, '^{_WHITESPACE}{_json_object_pattern(2)}'), '') AS object
        FROM transaction_messages
    )
"""
_RAW_FIELDS = ", ".join(
    f"nullif(raws[list_position(keys, '{to_json_key(field)}')], 'null') AS raw_{field}"
    for field in FIELDS
)
_TEXTS = ", ".join(
    f"""CASE WHEN raw_{field}[1] = '"' THEN raw_{field} ->> '$' ELSE raw_{field} END AS {field}"""
    for field in FIELDS
)
_BAD_TEXT = " OR ".join(
    f"raw_{field}[1] IN ('[', '{{') OR length({field}) > {MAX_TEXT_LENGTH}"
    for field in TEXT_FIELDS
)

INSPECTED_MESSAGES = f"""
    SELECT *,
        CASE WHEN coalesce(regexp_full_match(message_value, '{_WHITESPACE}'), true) THEN 'empty'
             WHEN object IS NULL THEN 'malformed'
             WHEN NOT list_has_all({list(JSON_KEYS)}, keys) THEN 'unknown_key'
             WHEN transaction_id IS NULL THEN 'bad_id'
             WHEN transaction_date IS NULL THEN 'bad_date'
             WHEN product_category IS NULL THEN 'missing_category'
             WHEN product_price IS NULL OR product_quantity IS NULL OR total_sales IS NULL THEN 'bad_number'
             WHEN {_BAD_TEXT} THEN 'bad_text' END AS reason
    FROM (
        SELECT * REPLACE (
            CASE WHEN regexp_full_match(transaction_id, '{_UUID}') THEN lower(transaction_id)
                END AS transaction_id,
            CASE WHEN regexp_full_match(transaction_date, '{_TIME}')
                THEN try_cast(rtrim(transaction_date, 'Z') AS TIMESTAMP) END AS transaction_date,
            {_parse_number_sql("product_price")} AS product_price,
            try_cast(trunc({_parse_number_sql("product_quantity")}) AS INT) AS product_quantity,
            {_parse_number_sql("total_sales")} AS total_sales
        )
        FROM (SELECT *, {_TEXTS} FROM (SELECT *, {_RAW_FIELDS} FROM ({_OBJECTS})))
    )
"""
_INSPECTED = f"WITH inspected AS MATERIALIZED ({INSPECTED_MESSAGES})"

DECODE_TRANSACTIONS = f"""
    {_INSPECTED} SELECT topic_partition, topic_offset, {FIELD_LIST} FROM inspected WHERE reason IS NULL
"""

QUARANTINE_MESSAGES = f"""
    {_INSPECTED}
    SELECT topic_partition, topic_offset, message_key, message_value, reason
    FROM inspected WHERE reason IS NOT NULL
"""

STRICT_DECODE_STOP = f"""
    {_INSPECTED}
    SELECT topic_partition,
        min(topic_offset) FILTER (halted) AS stop_offset,
        count(*) FILTER (NOT halted) AS loaded_count,
        count(*) FILTER (halted) AS blocked_count,
        coalesce(sum({CENTS}) FILTER (NOT halted), 0)::DOUBLE / 100 AS loaded_sales
    FROM (
        SELECT *, count(reason) OVER (PARTITION BY topic_partition ORDER BY topic_offset) > 0 AS halted
        FROM inspected
    )
    GROUP BY 1
"""

TOPIC_PARTITION_AUDIT = f"""
    {_INSPECTED}
    SELECT topic_partition,
        min(topic_offset) AS first_offset,
        max(topic_offset) AS last_offset,
        count(*) AS message_count,
        count(*) FILTER (step > 1) AS gap_count,
        count(*) FILTER (copies > 1) AS resent_count,
        count(reason) AS rejected_count,
        count(*) FILTER (reason IS NULL AND message_key IS DISTINCT FROM transaction_id) AS wrong_key_count
    FROM (
        SELECT *,
            topic_offset - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS step,
            count(message_value)
                OVER (PARTITION BY topic_partition, message_value ORDER BY topic_offset) AS copies
        FROM inspected
    )
    GROUP BY 1
"""

MESSAGE_FIELD_PROFILE = f"""
    SELECT json_key,
        CASE raws[list_position(keys, json_key)][1]
            WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
        json_key IN {JSON_KEYS} AS known,
        count(*) AS message_count,
        min(broker_time) AS first_seen,
        max(broker_time) AS last_seen
    FROM (SELECT *, unnest(list_distinct(keys)) AS json_key FROM ({_OBJECTS}))
    GROUP BY ALL
"""

REJECT_RATE_PER_DAY = f"""
    {_INSPECTED},
    reasons AS (SELECT broker_time::DATE AS broker_date, reason, count(*) AS messages FROM inspected GROUP BY ALL),
    days AS (
        SELECT broker_date,
            sum(messages)::BIGINT AS message_count,
            coalesce(sum(messages) FILTER (reason IS NOT NULL), 0)::BIGINT AS rejected_count,
            first(reason ORDER BY messages DESC, reason) FILTER (reason IS NOT NULL) AS main_reason
        FROM reasons
        GROUP BY 1
    )
    SELECT *,
        coalesce(rejected_count > usual_rate * message_count + 3 * sqrt(usual_rate * message_count + 1), false)
            AS is_spike
    FROM (
        SELECT *, rejected_count / message_count AS reject_rate,
            (sum(rejected_count) OVER before)::DOUBLE / (sum(message_count) OVER before)::DOUBLE AS usual_rate
        FROM days
        WINDOW before AS (ORDER BY broker_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    )
"""
