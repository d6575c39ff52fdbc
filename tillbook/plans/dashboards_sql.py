"""Reference SQL for the ``dashboards`` jobs, excluding the approximate percentiles."""

from tillbook.plans.common_sql import CENTS, REVENUE, YEAR_AND_MONTH

SALES_CUBE = f"""
    SELECT grouping(product_category, product_brand, currency, payment_method)::INT AS rolled_up,
        product_category, product_brand, currency, payment_method,
        count(*) AS transaction_count, sum(product_quantity)::BIGINT AS units,
        count(DISTINCT customer_id) AS customer_count, {REVENUE} AS revenue
    FROM stored_transactions
    GROUP BY CUBE (product_category, product_brand, currency, payment_method)
    HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT product_category,
        (row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id))::INT AS sales_rank,
        product_id, product_name, units, revenue
    FROM (
        SELECT product_category, product_id, sum(product_quantity)::BIGINT AS units, {REVENUE} AS revenue,
            last(product_name ORDER BY transaction_date, transaction_id)
                FILTER (product_name IS NOT NULL) AS product_name
        FROM stored_transactions
        WHERE product_category IS NOT NULL AND product_id IS NOT NULL
        GROUP BY 1, 2
    )
    QUALIFY sales_rank <= 10
"""

BRAND_SHARE_PER_MONTH = f"""
    WITH brands AS (
        SELECT {YEAR_AND_MONTH}, product_brand, count(*) AS transactions, sum({CENTS}) AS cents
        FROM stored_transactions
        GROUP BY ALL
    ),
    placed AS (
        SELECT *, sum(cents) OVER (PARTITION BY year, month) AS month_cents,
            CASE WHEN product_brand IS NULL THEN 6 ELSE least(6, row_number() OVER (
                PARTITION BY year, month ORDER BY product_brand IS NULL, cents DESC, product_brand
            )) END::INT AS brand_rank
        FROM brands
    )
    SELECT year, month, brand_rank, CASE WHEN brand_rank < 6 THEN min(product_brand) END AS product_brand,
        sum(transactions)::BIGINT AS transaction_count, sum(cents)::DOUBLE / 100 AS revenue,
        sum(cents)::DOUBLE / nullif(month_cents, 0)::DOUBLE AS revenue_share
    FROM placed
    GROUP BY year, month, brand_rank, month_cents
"""

PAYMENT_MIX_PER_WEEK = f"""
    SELECT *, transaction_count / sum(transaction_count) OVER same_week AS transaction_share
    FROM (
        SELECT date_trunc('week', transaction_date)::DATE AS week_start, currency, payment_method,
            count(*) AS transaction_count, count(*) FILTER (total_sales < 0) AS refund_count,
            {REVENUE} AS revenue
        FROM stored_transactions
        GROUP BY ALL
    )
    WINDOW same_week AS (PARTITION BY week_start, currency)
"""

AMOUNT_HISTOGRAM = """
    SELECT *,
        sum(transaction_count) OVER (PARTITION BY currency ORDER BY bucket_start)
            / sum(transaction_count) OVER (PARTITION BY currency) AS cumulative_share
    FROM (
        SELECT currency, (floor(total_sales / 50) * 50)::BIGINT AS bucket_start, count(*) AS transaction_count
        FROM stored_transactions
        GROUP BY ALL
    )
"""

AMOUNT_PERCENTILES = """
    SELECT product_category, currency, count(*) AS transaction_count, min(total_sales) AS min_amount,
        quantile_cont(total_sales, 0.5) AS p50, quantile_cont(total_sales, 0.9) AS p90,
        quantile_cont(total_sales, 0.99) AS p99, max(total_sales) AS max_amount
    FROM stored_transactions
    GROUP BY ALL
"""

DAILY_CENTS = f"""
    WITH sold AS (
        SELECT product_category, transaction_date::DATE AS day, sum({CENTS}) AS cents
        FROM stored_transactions
        WHERE product_category IS NOT NULL
        GROUP BY ALL
    ),
    calendar AS (
        SELECT product_category,
            unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sold))::DATE AS day
        FROM (SELECT DISTINCT product_category FROM sold)
    )
    SELECT product_category, day, coalesce(cents, 0) AS cents
    FROM calendar LEFT JOIN sold USING (product_category, day)
"""

DAILY_SALES_TREND = f"""
    SELECT product_category, day AS transaction_date, cents::DOUBLE / 100 AS revenue,
        avg(cents) OVER (PARTITION BY product_category ORDER BY day ROWS 6 PRECEDING) / 100 AS average_7d,
        (sum(cents) OVER same_month)::DOUBLE / 100 AS month_to_date
    FROM ({DAILY_CENTS})
    WINDOW same_month AS (PARTITION BY product_category, date_trunc('month', day) ORDER BY day)
"""

MONTHLY_SALES_GROWTH = f"""
    WITH months AS (
        SELECT product_category, date_trunc('month', transaction_date) AS start, {REVENUE} AS revenue
        FROM stored_transactions
        WHERE product_category IS NOT NULL
        GROUP BY ALL
    )
    SELECT own.product_category, year(own.start)::INT AS year, month(own.start)::INT AS month, own.revenue,
        (own.revenue - last_month.revenue) / abs(nullif(last_month.revenue, 0)) AS month_growth,
        (own.revenue - last_year.revenue) / abs(nullif(last_year.revenue, 0)) AS year_growth
    FROM months AS own
    LEFT JOIN months AS last_month
        ON last_month.product_category = own.product_category AND last_month.start = own.start - INTERVAL 1 MONTH
    LEFT JOIN months AS last_year
        ON last_year.product_category = own.product_category AND last_year.start = own.start - INTERVAL 1 YEAR
"""

DOUBLE_CHARGE_SUSPECTS = """
    SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, customer_id, total_sales,
        epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike) AS gap_microseconds
    FROM stored_transactions
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND total_sales > 0
    WINDOW alike AS (
        PARTITION BY customer_id, product_id, currency, total_sales ORDER BY transaction_date, transaction_id
    )
    QUALIFY gap_microseconds <= 60000000
"""

UNUSUAL_PRICES = """
    WITH priced AS (SELECT * FROM stored_transactions WHERE product_id IS NOT NULL AND product_price > 0),
    usual AS (
        SELECT product_id, list(product_price ORDER BY product_price)[(count(*) + 1) // 2] AS usual_price
        FROM priced
        GROUP BY 1
    )
    SELECT transaction_id, product_id, product_price, usual_price, product_price / usual_price AS price_ratio
    FROM priced JOIN usual USING (product_id)
    WHERE price_ratio > 4 OR price_ratio < 0.25
"""

REFUND_MATCHING = f"""
    WITH sales AS (SELECT *, {CENTS} AS cents FROM stored_transactions)
    SELECT refund.transaction_id, refund.customer_id, refund.product_id, refund.total_sales,
        purchase.transaction_id AS purchase_id,
        (refund.transaction_date::DATE - purchase.transaction_date::DATE)::INT AS days_since_purchase,
        CASE WHEN purchase.transaction_id IS NULL THEN 'no_purchase'
             WHEN -refund.cents > purchase.cents THEN 'exceeds_purchase'
             ELSE 'matched' END AS status
    FROM (FROM sales WHERE product_quantity < 0) AS refund
    LEFT JOIN (FROM sales WHERE product_quantity > 0) AS purchase
        ON purchase.customer_id = refund.customer_id
        AND purchase.product_id = refund.product_id
        AND purchase.currency IS NOT DISTINCT FROM refund.currency
        AND purchase.transaction_date <= refund.transaction_date
    QUALIFY row_number() OVER (
        PARTITION BY refund.transaction_id ORDER BY purchase.transaction_date DESC, purchase.transaction_id DESC
    ) = 1
"""

PRODUCT_PRICE_PERIODS = f"""
    WITH priced AS (
        SELECT *, transaction_date::DATE AS day,
            count(*) OVER (PARTITION BY product_id, transaction_date::DATE, product_price) AS copies
        FROM stored_transactions
        WHERE product_id IS NOT NULL AND product_price > 0
    ),
    days AS (
        SELECT product_id, day, first(product_price ORDER BY copies DESC, product_price) AS price,
            sum(product_quantity) AS units, sum({CENTS}) AS cents
        FROM priced
        GROUP BY 1, 2
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
        FROM days
    )
    SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY min(day)))::INT AS period,
        price AS product_price, min(day) AS first_day, max(day) AS last_day,
        sum(units)::BIGINT AS units, sum(cents)::DOUBLE / 100 AS revenue
    FROM runs
    GROUP BY product_id, price, run
"""
