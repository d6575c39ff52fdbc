"""Reference SQL for the ``producer`` jobs whose results do not depend on JSON formatting or randomness."""

from tillbook.plans.common_sql import KEY_TOTAL, per_target_sql
from tillbook.schema import MAX_TEXT_LENGTH, TEXT_FIELDS

_CONSUMABLE_CHECKOUTS = f"""
    SELECT *, product_price * product_quantity AS total_sales
    FROM pending_transactions
    WHERE regexp_full_match(transaction_id, '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')
        AND product_category IS NOT NULL AND transaction_date IS NOT NULL
        AND greatest({", ".join(f"length({field})" for field in TEXT_FIELDS)}) <= {MAX_TEXT_LENGTH}
"""

PUBLISH_AND_CONSUME_FILES = f"""
    SELECT target, row_key, {KEY_TOTAL} AS total_sales, count(*) AS message_count
    FROM ({per_target_sql(_CONSUMABLE_CHECKOUTS)})
    GROUP BY ALL
"""
