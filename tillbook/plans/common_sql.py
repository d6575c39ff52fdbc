"""SQL fragments shared by the DuckDB reference queries."""

from tillbook.schema import FIELDS, MAX_TEXT_LENGTH, TEXT_FIELDS

FIELD_LIST = ", ".join(FIELDS)
CENTS = "floor(total_sales * 100 + 0.5)::BIGINT"
REVENUE = f"sum({CENTS})::DOUBLE / 100"
KEY_TOTAL = f"CASE WHEN count(*) = 1 THEN max(total_sales) ELSE {REVENUE} END"
YEAR_AND_MONTH = (
    "year(transaction_date)::INT AS year, month(transaction_date)::INT AS month"
)

COMPLETE_RECORDS = """
    SELECT * FROM transaction_records
    WHERE transaction_id IS NOT NULL AND product_category IS NOT NULL AND transaction_date IS NOT NULL
"""
LOADABLE_RECORDS = COMPLETE_RECORDS + "".join(
    f" AND coalesce(length({field}), 0) <= {MAX_TEXT_LENGTH}" for field in TEXT_FIELDS
)


def per_target_sql(source_sql: str) -> str:
    """Build a query that emits each row once per revenue table, with ``target`` and ``row_key``."""
    return f"""
        SELECT *,
            unnest(['sales_per_category', 'sales_per_day', 'sales_per_month']) AS target,
            unnest([
                product_category, strftime(transaction_date, '%Y-%m-%d'), strftime(transaction_date, '%Y-%m')
            ]) AS row_key
        FROM ({source_sql})
    """


def revenue_tables(source_sql: str) -> str:
    """Build a query for all three revenue tables as ``target``, ``row_key`` and ``total_sales``."""
    return f"SELECT target, row_key, {KEY_TOTAL} AS total_sales FROM ({per_target_sql(source_sql)}) GROUP BY ALL"


def category_revenue_sql(source_sql: str) -> str:
    """Build a query for revenue per category."""
    return f"SELECT product_category AS category, {KEY_TOTAL} AS total_sales FROM ({source_sql}) GROUP BY 1"


def daily_revenue_sql(source_sql: str) -> str:
    """Build a query for revenue per day."""
    day_expr = "transaction_date::DATE AS transaction_date"
    return (
        f"SELECT {day_expr}, {KEY_TOTAL} AS total_sales FROM ({source_sql}) GROUP BY 1"
    )


def monthly_revenue_sql(source_sql: str) -> str:
    """Build a query for revenue per month."""
    return f"SELECT {YEAR_AND_MONTH}, {KEY_TOTAL} AS total_sales FROM ({source_sql}) GROUP BY 1, 2"


def latest_per_id_sql(source_sql: str, order_by: str = "arrival_seq DESC") -> str:
    """Build a query that deduplicates by transaction id, keeping the latest row."""
    return f"""
        SELECT * FROM ({source_sql})
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) = 1
    """


def rounded_fold_sql(amounts_expr: str) -> str:
    """Build an expression that sums a list of amounts, rounding to cents after every addition."""
    return f"list_reduce({amounts_expr}, lambda total, amount: floor((total + amount) * 100 + 0.5) / 100)"
