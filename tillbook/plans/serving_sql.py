"""SQL queries that define the expected output of the ``serving`` jobs that do not depend on JSON formatting."""

from tillbook.plans.common_sql import (
    FIELD_LIST,
    LOADABLE_RECORDS,
    YEAR_AND_MONTH,
    latest_per_id_sql,
    revenue_tables,
)

DATABASE_SINK_JOB = f"""
    {revenue_tables(LOADABLE_RECORDS)}
    UNION ALL SELECT 'transactions', transaction_id, total_sales FROM ({latest_per_id_sql(LOADABLE_RECORDS)})
"""

EXPORT_TRANSACTIONS_BY_MONTH = (
    f"SELECT {FIELD_LIST}, {YEAR_AND_MONTH} FROM stored_transactions"
)

MIGRATE_TRANSACTIONS_TABLE = f"""
    SELECT * REPLACE (lower(transaction_id) AS transaction_id)
    FROM (
        SELECT {FIELD_LIST} FROM stored_transactions
        WHERE regexp_full_match(transaction_id, '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')
        QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY lower(transaction_id))
    )
"""

ARCHIVE_OLD_TRANSACTIONS = f"""
    SELECT {FIELD_LIST},
        if(transaction_date < TIMESTAMP '2024-04-01', 'archive', 'table') AS row_place,
        CASE WHEN document_json IS NOT NULL THEN if(row_place = 'archive', 'archive', 'index') END AS document_place,
        document_json
    FROM stored_transactions LEFT JOIN stored_documents ON document_id = transaction_id
"""

_LATEST_PRODUCT_ATTRIBUTES = ", ".join(
    f"last({name} ORDER BY transaction_date, transaction_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("product_name", "product_category", "product_brand")
)


def _surrogate_keys_sql(field: str) -> str:
    """Build SQL that assigns surrogate keys in ``field`` order, numbering stored values before new ones."""
    return f"""
        SELECT {field}, row_number() OVER (ORDER BY min(load), {field}) AS key
        FROM (SELECT {field}, 1 AS load FROM stored_transactions UNION ALL SELECT {field}, 2 FROM latest)
        WHERE {field} IS NOT NULL GROUP BY {field}
    """


SALES_WAREHOUSE_JOB = f"""
    WITH latest AS (SELECT {FIELD_LIST} FROM ({latest_per_id_sql(LOADABLE_RECORDS)})),
    kept AS (SELECT {FIELD_LIST} FROM stored_transactions ANTI JOIN latest USING (transaction_id)),
    facts AS (FROM latest UNION ALL FROM kept),
    products AS (SELECT product_id, {_LATEST_PRODUCT_ATTRIBUTES} FROM facts GROUP BY 1),
    customers AS (SELECT customer_id, min(transaction_date) AS customer_since FROM facts GROUP BY 1)
    SELECT transaction_id, transaction_date, product_quantity, total_sales,
        coalesce(product_keys.key, 0) AS product_key, product_id,
        products.product_name, products.product_category, products.product_brand,
        coalesce(customer_keys.key, 0) AS customer_key, customer_id, customer_since
    FROM facts
    LEFT JOIN products USING (product_id) LEFT JOIN ({_surrogate_keys_sql("product_id")}) product_keys USING (product_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN ({_surrogate_keys_sql("customer_id")}) customer_keys USING (customer_id)
"""
