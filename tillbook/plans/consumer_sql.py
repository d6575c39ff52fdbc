"""DuckDB reference queries for the ``consumer`` jobs."""

from tillbook.plans.common_sql import (
    FIELD_LIST,
    category_revenue_sql,
    daily_revenue_sql,
    latest_per_id_sql,
    monthly_revenue_sql,
    per_target_sql,
    revenue_tables,
    rounded_fold_sql,
)
from tillbook.plans.messages_sql import DECODE_TRANSACTIONS, QUARANTINE_MESSAGES
from tillbook.plans.revenue_sql import STORED_TOTALS

_WITH_LATEST = f"""
    WITH decoded AS MATERIALIZED ({DECODE_TRANSACTIONS}),
    latest AS ({latest_per_id_sql("FROM decoded", "topic_offset DESC, topic_partition DESC")})
"""
_SERVING_TABLES = f"""
    SELECT 'transactions' AS target, transaction_id AS row_key, total_sales FROM latest
    UNION ALL {revenue_tables("FROM decoded")}
"""

SALES_STREAM_JOB = f"""
    {_WITH_LATEST} {_SERVING_TABLES}
    UNION ALL SELECT 'documents', transaction_id, total_sales FROM latest
"""

SALES_STREAM_RESTART = f"""
    {_WITH_LATEST} {_SERVING_TABLES}
    UNION ALL SELECT 'quarantine', topic_partition || ':' || topic_offset, NULL FROM ({QUARANTINE_MESSAGES})
"""

SALES_REPLAY_JOB = f"""
    {_WITH_LATEST}
    SELECT target, row_key, coalesce(replayed.total_sales, stored.total_sales) AS total_sales,
        CASE WHEN stored.total_sales IS NULL THEN 'inserted'
             WHEN replayed.total_sales IS NULL THEN 'kept'
             ELSE 'overwritten' END AS action
    FROM ({_SERVING_TABLES}) AS replayed
    FULL JOIN (
        {STORED_TOTALS} UNION ALL SELECT 'transactions', transaction_id, total_sales FROM stored_transactions
    ) AS stored USING (target, row_key)
"""

STREAM_TRANSACTIONS_TABLE = f"""
    {_WITH_LATEST}
    SELECT {FIELD_LIST} FROM latest
    UNION ALL SELECT {FIELD_LIST} FROM stored_transactions ANTI JOIN latest USING (transaction_id)
"""

STREAM_SALES_PER_CATEGORY = category_revenue_sql(DECODE_TRANSACTIONS)
STREAM_SALES_PER_DAY = daily_revenue_sql(DECODE_TRANSACTIONS)
STREAM_SALES_PER_MONTH = monthly_revenue_sql(DECODE_TRANSACTIONS)

# Assumes that the topic's batches arrive in offset order.
STREAM_SALES_FOLDED = f"""
    SELECT target, row_key, {rounded_fold_sql("list(total_sales ORDER BY topic_offset, topic_partition)")} AS total_sales
    FROM ({per_target_sql(DECODE_TRANSACTIONS)})
    GROUP BY target, row_key
"""

STREAM_PARTNER_SALES_FOLDED = (
    f"WITH transaction_messages AS (FROM partner_messages) FROM ({STREAM_SALES_FOLDED})"
)
