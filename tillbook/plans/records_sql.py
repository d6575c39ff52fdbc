"""SQL queries that define the expected output of the ``records`` jobs."""

from tillbook.plans.common_sql import (
    CENTS,
    COMPLETE_RECORDS,
    FIELD_LIST,
    LOADABLE_RECORDS,
    latest_per_id_sql,
    per_target_sql,
)
from tillbook.schema import FIELDS, MAX_TEXT_LENGTH, REQUIRED_FIELDS, TEXT_FIELDS

_ARRIVAL_WINDOW = (
    "WINDOW by_arrival AS (PARTITION BY transaction_id ORDER BY arrival_seq)"
)
_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {field} IS DISTINCT FROM lag({field}) OVER by_arrival THEN '{field}' END"
    for field in FIELDS
)
_MISSING_FIELD_QUERIES = [
    f"""SELECT arrival_seq, '{field}' AS column_name, 'missing' AS problem, NULL::INT AS text_length
        FROM transaction_records WHERE {field} IS NULL"""
    for field in REQUIRED_FIELDS
]
_TOO_LONG_FIELD_QUERIES = [
    f"""SELECT arrival_seq, '{field}', 'too_long', length({field})::INT
        FROM transaction_records WHERE length({field}) > {MAX_TEXT_LENGTH}"""
    for field in TEXT_FIELDS
]

VALIDATE_RECORDS = " UNION ALL ".join(_MISSING_FIELD_QUERIES + _TOO_LONG_FIELD_QUERIES)

LINE_TOTAL_AUDIT = f"""
    SELECT arrival_seq, transaction_id, total_sales, product_price * product_quantity AS line_total,
        {CENTS} - floor(line_total * 100 + 0.5)::BIGINT AS difference_cents
    FROM transaction_records
    WHERE difference_cents != 0
"""

TRANSACTIONS_LATEST = (
    f"SELECT {FIELD_LIST}, arrival_seq FROM ({latest_per_id_sql(LOADABLE_RECORDS)})"
)

MERGE_TRANSACTIONS = f"""
    WITH latest AS (SELECT {FIELD_LIST} FROM ({latest_per_id_sql(LOADABLE_RECORDS)})),
    stored AS (SELECT {FIELD_LIST} FROM stored_transactions)
    SELECT *, 'inserted' AS action FROM latest ANTI JOIN stored USING (transaction_id)
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN latest USING (transaction_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM stored)
    UNION ALL SELECT *, 'updated' FROM (FROM latest EXCEPT FROM stored) SEMI JOIN stored USING (transaction_id)
"""

TRANSACTION_CHANGE_FEED = f"""
    SELECT arrival_seq, transaction_id,
        CASE WHEN nth = 1 THEN 'insert' WHEN changes = '' THEN 'repeat' ELSE 'update' END AS change_type,
        CASE WHEN nth = 1 THEN '' ELSE changes END AS changed_columns,
        delta_cents
    FROM (
        SELECT *, row_number() OVER by_arrival AS nth, concat_ws(',', {_CHANGED_FIELDS}) AS changes,
            {CENTS} - lag({CENTS}, 1, 0) OVER by_arrival AS delta_cents
        FROM ({COMPLETE_RECORDS}) {_ARRIVAL_WINDOW}
    )
"""

TRANSACTION_HISTORY = f"""
    WITH marked AS (SELECT *, concat_ws(',', {_CHANGED_FIELDS}) AS changes FROM ({COMPLETE_RECORDS}) {_ARRIVAL_WINDOW}),
    numbered AS (
        SELECT *, (count(nullif(changes, '')) OVER by_arrival)::INT AS version FROM marked {_ARRIVAL_WINDOW}
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version) AS valid_to
    FROM (
        SELECT {FIELD_LIST}, version, count(*) AS delivery_count, arg_min(received_at, arrival_seq) AS valid_from
        FROM numbered
        GROUP BY ALL
    )
"""

MONTH_CLOSE_RESTATEMENT = f"""
    WITH records AS (SELECT *, date_trunc('month', transaction_date) AS dated FROM ({COMPLETE_RECORDS})),
    judged AS (
        SELECT *,
            received_at < dated + INTERVAL 1 MONTH AND NOT EXISTS (
                FROM records AS later
                WHERE later.transaction_id = own.transaction_id AND later.arrival_seq > own.arrival_seq
                    AND later.received_at < own.dated + INTERVAL 1 MONTH
            ) AS is_closed,
            arrival_seq = max(arrival_seq) OVER (PARTITION BY transaction_id) AS is_final
        FROM records AS own
    )
    SELECT year(dated)::INT AS year, month(dated)::INT AS month,
        count(*) FILTER (is_closed) AS closed_count,
        coalesce(sum({CENTS}) FILTER (is_closed), 0)::DOUBLE / 100 AS closed_sales,
        count(*) FILTER (is_final) AS final_count,
        coalesce(sum({CENTS}) FILTER (is_final), 0)::DOUBLE / 100 AS final_sales
    FROM judged
    GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = f"""
    SELECT sold AS transaction_date,
        count(*) AS record_count,
        count(*) FILTER (days_late > 0) AS late_count,
        coalesce(sum({CENTS}) FILTER (days_late > 0), 0)::DOUBLE / 100 AS late_sales,
        count(*) FILTER (is_early) AS early_count,
        greatest(list(days_late ORDER BY days_late)[(99 * count(*) + 99) // 100], 0)::INT AS settled_after_days
    FROM (
        SELECT transaction_date::DATE AS sold, received_at::DATE - sold AS days_late, total_sales,
            received_at < transaction_date AS is_early
        FROM ({COMPLETE_RECORDS})
    )
    GROUP BY sold
"""

_RECORDS_WITH_CURRENT_FLAG = f"""
    SELECT *, arrival_seq = max(arrival_seq) OVER (PARTITION BY transaction_id) AS is_current
    FROM ({COMPLETE_RECORDS})
"""
RECONCILE_TOTALS_WITH_TABLE = f"""
    SELECT target, row_key,
        count(*) AS delivered_count,
        sum({CENTS})::BIGINT AS delivered_cents,
        count(*) FILTER (is_current) AS current_count,
        coalesce(sum({CENTS}) FILTER (is_current), 0)::BIGINT AS current_cents,
        delivered_cents - current_cents AS excess_cents
    FROM ({per_target_sql(_RECORDS_WITH_CURRENT_FLAG)})
    GROUP BY target, row_key
"""
