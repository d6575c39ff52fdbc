"""SQL queries that define the expected output of the ``revenue`` jobs."""

from tillbook.plans.common_sql import (
    CENTS,
    COMPLETE_RECORDS,
    KEY_TOTAL,
    category_revenue_sql,
    daily_revenue_sql,
    monthly_revenue_sql,
    per_target_sql,
    rounded_fold_sql,
)

_STEPWISE_ROUNDED_TOTAL = rounded_fold_sql("list(total_sales ORDER BY arrival_seq)")


def _running_total_sql(partition_key: str) -> str:
    window = f"OVER (PARTITION BY {partition_key} ORDER BY arrival_seq)"
    return f"CASE WHEN count(*) {window} = 1 THEN total_sales ELSE (sum({CENTS}) {window})::DOUBLE / 100 END"


SALES_PER_CATEGORY = category_revenue_sql(COMPLETE_RECORDS)
SALES_PER_DAY = daily_revenue_sql(COMPLETE_RECORDS)
SALES_PER_MONTH = monthly_revenue_sql(COMPLETE_RECORDS)

SALES_ROLLUPS = f"""
    SELECT target, row_key, count(*) AS record_count, sum({CENTS})::BIGINT AS total_cents,
        {KEY_TOTAL} AS total_sales
    FROM ({per_target_sql(COMPLETE_RECORDS)})
    GROUP BY ALL
"""

SALES_FOLD_ORDERED = f"""
    SELECT target, row_key, count(*) AS record_count, {_STEPWISE_ROUNDED_TOTAL} AS total_sales
    FROM ({per_target_sql(COMPLETE_RECORDS)})
    GROUP BY target, row_key
"""

CATEGORY_CHANGELOG = f"""
    SELECT arrival_seq, product_category AS category, {_running_total_sql("product_category")} AS total_sales
    FROM ({COMPLETE_RECORDS})
"""

CALENDAR_CHANGELOG = f"""
    SELECT arrival_seq, transaction_date::DATE AS transaction_date,
        {_running_total_sql("transaction_date::DATE")} AS day_total,
        {_running_total_sql("date_trunc('month', transaction_date)")} AS month_total
    FROM ({COMPLETE_RECORDS})
"""

ROUNDING_DRIFT_PER_DAY = f"""
    SELECT *, floor(folded_sales * 100 + 0.5)::BIGINT - summed_cents AS drift_cents
    FROM (
        SELECT transaction_date::DATE AS transaction_date, {_STEPWISE_ROUNDED_TOTAL} AS folded_sales,
            fsum(total_sales) AS plain_sales, sum({CENTS})::BIGINT AS summed_cents
        FROM ({COMPLETE_RECORDS})
        GROUP BY 1
    )
"""

STORED_TOTALS = """
    SELECT 'sales_per_category' AS target, category AS row_key, total_sales FROM stored_category_totals
    UNION ALL SELECT 'sales_per_day', transaction_date::VARCHAR, total_sales FROM stored_day_totals
    UNION ALL SELECT 'sales_per_month', printf('%04d-%02d', sales_year, sales_month), total_sales
    FROM stored_month_totals
"""

CARRY_FORWARD_SALES_TOTALS = f"""
    SELECT target, row_key, max(total_sales) FILTER (arrival_seq IS NULL) AS opening_sales,
        count(arrival_seq) AS record_count, {KEY_TOTAL} AS total_sales
    FROM (({STORED_TOTALS}) UNION ALL BY NAME ({per_target_sql(COMPLETE_RECORDS)}))
    GROUP BY ALL
"""

AUDIT_STORED_TOTALS = f"""
    SELECT *, coalesce(stored_cents, 0) - table_cents AS excess_cents,
        CASE WHEN stored_cents IS NULL THEN 'missing_total'
             WHEN transaction_count = 0 THEN 'no_transactions'
             WHEN stored_cents = table_cents THEN 'equal'
             ELSE 'different' END AS status
    FROM (
        SELECT target, row_key, max({CENTS}) FILTER (transaction_id IS NULL) AS stored_cents,
            count(transaction_id) AS transaction_count,
            coalesce(sum({CENTS}) FILTER (transaction_id IS NOT NULL), 0)::BIGINT AS table_cents
        FROM (({STORED_TOTALS}) UNION ALL BY NAME ({per_target_sql("FROM stored_transactions")}))
        WHERE row_key IS NOT NULL
        GROUP BY ALL
    )
"""
