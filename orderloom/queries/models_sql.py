"""DuckDB reference SQL for the deterministic queries in :mod:`orderloom.queries.models`."""

from orderloom.queries.shared_sql import SALES_CTE

SMOOTHED_REVENUE = f"""
WITH RECURSIVE {SALES_CTE},
daily AS (
    SELECT category, sold_at::DATE AS sale_date, sum(revenue) AS revenue,
        row_number() OVER (PARTITION BY category ORDER BY sale_date) AS day_no
    FROM listed GROUP BY category, sale_date),
steps AS (
    SELECT *, revenue AS smoothed, 0::DOUBLE AS trend FROM daily WHERE day_no = 1
    UNION ALL
    SELECT daily.*, 0.3 * daily.revenue + 0.7 * (steps.smoothed + steps.trend) AS level,
        0.1 * (level - steps.smoothed) + 0.9 * steps.trend
    FROM steps JOIN daily
        ON daily.category IS NOT DISTINCT FROM steps.category AND daily.day_no = steps.day_no + 1)
SELECT category, sale_date, revenue, smoothed, smoothed + trend AS next_forecast FROM steps"""

_FITTING_STEPS = ",".join(
    f"""
dates_{step} AS MATERIALIZED (
    SELECT label, sale_date, sum(observed) / sum(hour_factor) AS date_factor
    FROM cells JOIN hours_{step - 1} USING (label, hour_of_day) GROUP BY ALL),
hours_{step} AS MATERIALIZED (
    SELECT label, hour_of_day, sum(observed) / sum(date_factor) AS hour_factor
    FROM cells JOIN dates_{step} USING (label, sale_date) GROUP BY ALL)"""
    for step in range(1, 21)
)

DEMAND_BASELINE = f"""
WITH {SALES_CTE},
cells AS MATERIALIZED (
    SELECT [category] AS label, sold_at::DATE AS sale_date, hour(sold_at)::INT AS hour_of_day,
        count(*) AS observed
    FROM listed GROUP BY ALL),
hours_0 AS (SELECT DISTINCT label, hour_of_day, 1::DOUBLE AS hour_factor FROM cells),
{_FITTING_STEPS}
SELECT label[1] AS category, sale_date, hour_of_day, coalesce(observed, 0) AS sale_count,
    date_factor * hour_factor AS expected_sales
FROM dates_20 JOIN hours_20 USING (label) LEFT JOIN cells USING (label, sale_date, hour_of_day)"""

_CLIPPING_PASSES = ",".join(
    f"""
kept_{step} AS (
    SELECT * FROM kept_{step - 1} WINDOW product AS (PARTITION BY product_id)
    QUALIFY abs(price - avg(price) OVER product) <= 3 * stddev_pop(price) OVER product + 0.005)"""
    for step in range(1, 11)
)

SIGMA_CLIPPED_PRICES = f"""
WITH {SALES_CTE},
kept_0 AS (
    SELECT product_id, price_per_unit::DOUBLE AS price,
        count(*) OVER (PARTITION BY product_id) AS all_sales
    FROM sales),
{_CLIPPING_PASSES}
SELECT product_id, count(*) AS kept_sales, all_sales - count(*) AS dropped_sales,
    avg(price) AS usual_price
FROM kept_10 GROUP BY product_id, all_sales"""

PRICE_ELASTICITY = f"""
WITH {SALES_CTE},
observed AS (
    SELECT category, product_id, ln(sum(revenue) / sum(quantity)) AS x, ln(sum(quantity)) AS y
    FROM listed WHERE quantity > 0 AND price_per_unit > 0
    GROUP BY category, product_id, date_trunc('week', sold_at)),
centred AS (
    SELECT category, product_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM observed WINDOW product AS (PARTITION BY category, product_id))
SELECT category, count(DISTINCT product_id) AS product_count, count(*) AS observations,
    CASE WHEN sum(dx * dx) >= 0.000001 THEN round(sum(dx * dy) / sum(dx * dx), 6) END AS elasticity
FROM centred GROUP BY category"""
