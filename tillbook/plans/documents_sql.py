"""Reference SQL for the ``documents`` jobs."""

from tillbook.plans.common_sql import CENTS
from tillbook.plans.documents import SAVED_SEARCHES
from tillbook.schema import FIELDS, NUMERIC_FIELDS, TEXT_FIELDS, to_json_key

_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def _field_sql(field: str) -> str:
    path = f"'$.{to_json_key(field)}'"
    text = f"(object ->> {path})"
    if field in NUMERIC_FIELDS:
        return f"CASE WHEN json_type(object, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {text}::DOUBLE END"
    if field in TEXT_FIELDS:
        return text
    return f"CASE WHEN regexp_full_match({text}, '{_TIME}') THEN try_cast({text} AS TIMESTAMP) END"


_DOCUMENTS = f"""
    SELECT document_id, {", ".join(f"{_field_sql(field)} AS {field}" for field in FIELDS)}
    FROM (SELECT document_id, try_cast(document_json AS JSON) AS object FROM stored_documents)
"""
_DIFFERENCES = ", ".join(
    f"CASE WHEN stored.{field} IS DISTINCT FROM indexed.{field} THEN '{field}' END"
    for field in FIELDS
)


def _tokenize_sql(text: str) -> str:
    return (
        rf"[lower(word) FOR word IN regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')]"
    )


RECONCILE_INDEX_WITH_TABLE = f"""
    SELECT * FROM (
        SELECT coalesce(stored.transaction_id, document_id) AS transaction_id,
            CASE WHEN document_id IS NULL THEN 'missing_in_index'
                 WHEN stored.transaction_id IS NULL THEN 'missing_in_table'
                 ELSE 'different' END AS status,
            CASE WHEN status = 'different' THEN concat_ws(',', {_DIFFERENCES}) END AS differing_columns
        FROM stored_transactions AS stored
        FULL JOIN ({_DOCUMENTS}) AS indexed ON stored.transaction_id = document_id
    )
    WHERE differing_columns IS DISTINCT FROM ''
"""

HOURLY_SALES_HISTOGRAM = f"""
    WITH dated AS (SELECT *, date_trunc('hour', transaction_date) AS hour_start FROM ({_DOCUMENTS})),
    clock AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM dated
    )
    SELECT hour_start, count(document_id) AS document_count, coalesce(sum({CENTS}), 0)::DOUBLE / 100 AS revenue
    FROM clock LEFT JOIN dated USING (hour_start)
    GROUP BY 1
"""

SEARCH_DOCUMENTS = f"""
    SELECT search_text, document_id, product_name,
        row_number() OVER (
            PARTITION BY search_text ORDER BY transaction_date DESC NULLS LAST, document_id
        ) AS hit_rank
    FROM (SELECT *, unnest({list(SAVED_SEARCHES)}) AS search_text FROM ({_DOCUMENTS}))
    WHERE list_has_all(
        {_tokenize_sql("concat_ws(' ', product_name, product_brand, product_category)")}, {_tokenize_sql("search_text")}
    )
"""
