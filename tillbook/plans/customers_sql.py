"""DuckDB reference queries for the ``customers`` jobs, except ``approx_distinct_customers``."""

from tillbook.plans.common_sql import CENTS, REVENUE

_PURCHASES = """
    SELECT * FROM stored_transactions
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND product_quantity > 0
"""

CUSTOMER_VALUE_RANKING = f"""
    SELECT * EXCLUDE (cents), cents::DOUBLE / 100 AS revenue, row_number() OVER by_value AS value_rank,
        sum(cents) OVER by_value / nullif(sum(cents) OVER (), 0) AS cumulative_share
    FROM (
        SELECT customer_id, count(*) AS transaction_count, min(transaction_date) AS first_purchase,
            max(transaction_date) AS last_purchase, sum({CENTS}) AS cents
        FROM stored_transactions
        WHERE customer_id IS NOT NULL
        GROUP BY 1
    )
    WINDOW by_value AS (ORDER BY cents DESC, customer_id)
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (
            SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
            FROM stored_transactions
            WHERE customer_id IS NOT NULL
            GROUP BY 1
        )
    )
    SELECT cohort_month, date_diff('month', cohort_month, transaction_date::DATE)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, active_customers / max(cohort_size) AS retention,
        {REVENUE} AS revenue
    FROM stored_transactions JOIN cohorts USING (customer_id)
    GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH items AS (
        SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY product_id) AS buyers
        FROM (SELECT DISTINCT customer_id, transaction_date::DATE AS day, product_id FROM ({_PURCHASES}))
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT customer_id) AS customer_count,
        customer_count / max(a.buyers) AS share_of_a, customer_count / max(b.buyers) AS share_of_b
    FROM items AS a JOIN items AS b USING (customer_id, day)
    WHERE a.product_id < b.product_id
    GROUP BY 1, 2
    HAVING customer_count >= 2
"""

PRODUCT_GROUPS = f"""
    WITH RECURSIVE steps AS (
        SELECT customer_id, product_id, lag(product_id) OVER visit AS previous,
            transaction_date - lag(transaction_date) OVER visit AS pause
        FROM ({_PURCHASES})
        WINDOW visit AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
    ),
    links AS (
        SELECT here, there
        FROM (
            SELECT customer_id, unnest([product_id, previous]) AS here, unnest([previous, product_id]) AS there
            FROM steps
            WHERE pause <= INTERVAL 30 MINUTE
        )
        GROUP BY ALL
        HAVING count(DISTINCT customer_id) >= 3
    ),
    reached AS (
        SELECT DISTINCT product_id, product_id AS here FROM ({_PURCHASES})
        UNION SELECT product_id, there FROM reached JOIN links USING (here)
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT product_id, min(here) AS group_id FROM reached GROUP BY 1)
"""
