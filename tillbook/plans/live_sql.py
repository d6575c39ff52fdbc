"""Reference SQL for the ``live`` jobs, excluding the changelog and the approximate frequencies."""

from tillbook.plans.common_sql import (
    COMPLETE_RECORDS,
    FIELD_LIST,
    REVENUE,
    YEAR_AND_MONTH,
    latest_per_id_sql,
)

STREAM_DEDUPLICATED_SALES = f"""
    SELECT transaction_date::DATE AS transaction_date, count(*) AS record_count, {REVENUE} AS revenue
    FROM (SELECT DISTINCT {FIELD_LIST} FROM ({COMPLETE_RECORDS}))
    GROUP BY 1
"""

STREAM_NET_SALES = f"""
    SELECT product_category AS category, {YEAR_AND_MONTH}, count(*) AS transaction_count, {REVENUE} AS revenue
    FROM ({latest_per_id_sql(COMPLETE_RECORDS)})
    GROUP BY ALL
"""

STREAM_SLIDING_SALES = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_category AS category,
        count(*) AS record_count, {REVENUE} AS revenue
    FROM (
        SELECT *,
            time_bucket(INTERVAL 15 MINUTE, transaction_date) - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
        FROM ({COMPLETE_RECORDS})
    )
    GROUP BY ALL
"""

STREAM_TOP_PRODUCTS = f"""
    SELECT transaction_date, (row_number() OVER best_first)::INT AS sales_rank, product_id, revenue
    FROM (
        SELECT transaction_date::DATE AS transaction_date, product_id, {REVENUE} AS revenue
        FROM ({COMPLETE_RECORDS})
        WHERE product_id IS NOT NULL
        GROUP BY 1, 2
    )
    WINDOW best_first AS (PARTITION BY transaction_date ORDER BY revenue DESC, product_id)
    QUALIFY sales_rank <= 10
"""

STREAM_CUSTOMER_SESSIONS = f"""
    WITH paused AS (
        SELECT *, transaction_date - lag(transaction_date) OVER by_time AS pause
        FROM ({COMPLETE_RECORDS})
        WHERE customer_id IS NOT NULL
        WINDOW by_time AS (PARTITION BY customer_id ORDER BY transaction_date, arrival_seq)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER by_time AS visit
        FROM paused
        WINDOW by_time AS (PARTITION BY customer_id ORDER BY transaction_date, arrival_seq)
    )
    SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
        count(*) AS record_count, {REVENUE} AS revenue
    FROM numbered
    GROUP BY customer_id, visit
"""
