"""Reference SQL for the sales forecast. The other models are tested on accuracy instead."""

from tillbook.plans.dashboards_sql import DAILY_CENTS

DAILY_SALES_FORECAST = f"""
    WITH history AS (
        SELECT product_category, day, isodow(day) AS weekday, day - DATE '2000-01-01' AS number,
            cents::DOUBLE / 100 AS revenue
        FROM ({DAILY_CENTS})
    ),
    weekdays AS (
        SELECT product_category, weekday, avg(number) AS mean_number, avg(revenue) AS mean_revenue
        FROM history
        GROUP BY ALL
    ),
    horizon AS (
        SELECT product_category, regr_slope(revenue - mean_revenue, number - mean_number) AS slope,
            max(day) + unnest(range(1, 29))::INT AS forecast_date
        FROM history JOIN weekdays USING (product_category, weekday)
        GROUP BY product_category
        HAVING count(*) >= 14
    )
    SELECT product_category, forecast_date,
        mean_revenue + slope * (forecast_date - DATE '2000-01-01' - mean_number) AS forecast_sales
    FROM horizon JOIN weekdays USING (product_category)
    WHERE weekday = isodow(forecast_date)
"""
