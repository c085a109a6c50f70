"""DuckDB reference SQL for :mod:`orderloom.queries.analysis`, excluding approximate queries."""

from orderloom.queries.shared_sql import SALES_CTE

_MEASURES = (
    "count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue"
)
_MONTH = "date_trunc('month', sold_at)::DATE"

REVENUE_ROLLUP = f"""
WITH {SALES_CTE}
SELECT 'day_category' AS grain, sold_at::DATE AS period_start, category, {_MEASURES}
FROM listed GROUP BY 2, 3
UNION ALL SELECT 'month_category', {_MONTH}, category, {_MEASURES} FROM listed GROUP BY 2, 3
UNION ALL SELECT 'month', {_MONTH}, NULL, {_MEASURES} FROM listed GROUP BY 2
UNION ALL SELECT 'category', NULL, category, {_MEASURES} FROM listed GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM listed HAVING count(*) > 0"""

DAILY_TREND = f"""
WITH {SALES_CTE},
daily AS (
    SELECT category, sold_at::DATE AS sale_date, sum(revenue) AS amount FROM listed GROUP BY ALL)
SELECT today.category, today.sale_date, today.amount AS revenue,
    sum(past.amount) FILTER (past.sale_date >= date_trunc('month', today.sale_date))
        AS month_to_date,
    sum(past.amount) FILTER (today.sale_date - past.sale_date < 7) / 7 AS average_7_days,
    today.amount / nullif(sum(past.amount) FILTER (today.sale_date - past.sale_date = 7), 0)
        AS week_ratio
FROM daily today JOIN daily past
    ON past.category IS NOT DISTINCT FROM today.category AND past.sale_date <= today.sale_date
GROUP BY today.category, today.sale_date, today.amount"""

WEEKLY_PROFILE = f"""
WITH {SALES_CTE},
weekdays AS (
    SELECT isodow(sold_at)::INT AS day_of_week, count(DISTINCT sold_at::DATE) AS dates
    FROM listed GROUP BY 1)
SELECT category, day_of_week, hour(sold_at)::INT AS hour_of_day, count(*) AS sale_count,
    sum(revenue) / dates AS mean_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS sale_share
FROM listed JOIN weekdays ON day_of_week = isodow(sold_at)
GROUP BY category, day_of_week, hour(sold_at), dates"""

REVENUE_BRIDGE = f"""
WITH {SALES_CTE},
monthly AS (
    SELECT [category] AS label, product_id, {_MONTH} AS month_start,
        sum(quantity)::DOUBLE AS u, sum(revenue) AS r
    FROM listed WHERE quantity > 0 GROUP BY ALL),
baseline AS (
    SELECT label, product_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
        u AS u0, r AS r0
    FROM monthly)
SELECT label[1] AS category, month_start,
    coalesce(sum((u - u0) * (r0 / u0)), 0) AS volume_effect,
    coalesce(sum((r / u - r0 / u0) * u), 0) AS price_effect,
    coalesce(sum(r) FILTER (u0 IS NULL), 0) AS new_revenue,
    coalesce(sum(r0) FILTER (u IS NULL), 0) AS lost_revenue
FROM monthly FULL JOIN baseline USING (label, product_id, month_start)
GROUP BY ALL HAVING count(u) > 0 AND count(u0) > 0"""

ANOMALOUS_HOURS = f"""
WITH {SALES_CTE},
hourly AS (
    SELECT category, date_trunc('hour', sold_at) AS hour_start, sum(revenue) AS revenue
    FROM listed GROUP BY ALL),
centred AS (
    SELECT *, median(revenue) OVER (PARTITION BY category, hour(hour_start)) AS median_revenue
    FROM hourly)
SELECT *, median(abs(revenue - median_revenue)) OVER peers AS deviation
FROM centred
WINDOW peers AS (PARTITION BY category, hour(hour_start))
QUALIFY count(*) OVER peers >= 7 AND deviation > 0
    AND abs(revenue - median_revenue) > 5 * deviation"""

WEEKLY_TOP_PRODUCTS = f"""
WITH {SALES_CTE},
weekly AS (
    SELECT date_trunc('week', sold_at)::DATE AS week_start, category, product_id, {_MEASURES}
    FROM listed GROUP BY ALL)
SELECT week_start, category,
    (row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id))::INT
        AS place,
    product_id, units, revenue
FROM weekly QUALIFY place <= 5"""

ABC_CLASSES = f"""
WITH {SALES_CTE},
earners AS (SELECT product_id, sum(revenue) AS amount FROM sales GROUP BY 1 HAVING amount > 0),
ranked AS (
    SELECT product_id, amount AS revenue, row_number() OVER ranking AS place,
        sum(amount) OVER ranking / sum(amount) OVER () AS cumulative_share
    FROM earners WINDOW ranking AS (ORDER BY amount DESC, product_id))
SELECT *, CASE WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY place) < 0.80 THEN 'A'
    WHEN lag(cumulative_share, 1, 0) OVER (ORDER BY place) < 0.95 THEN 'B'
    ELSE 'C' END AS abc_class
FROM ranked"""

IDLE_PRODUCTS = f"""
WITH {SALES_CTE},
earlier AS (SELECT * FROM sales WHERE quantity > 0 AND sold_at < DATE '2024-07-29')
SELECT product_id, max(sold_at) AS last_sold_at,
    (DATE '2024-07-29' - max(sold_at)::DATE)::INT AS idle_days
FROM products LEFT JOIN earlier USING (product_id) WHERE product_id IS NOT NULL
GROUP BY product_id HAVING max(sold_at) IS NULL OR max(sold_at) < DATE '2024-07-01'"""

PEAK_DEMAND = f"""
WITH {SALES_CTE},
rolling AS (
    SELECT product_id,
        (sum(quantity) OVER (PARTITION BY product_id ORDER BY sold_at
            RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW))::BIGINT AS peak_units,
        sold_at AS peak_end,
        (sum(quantity) OVER (PARTITION BY product_id))::BIGINT AS total_units
    FROM sales)
SELECT * FROM rolling
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY peak_units DESC, peak_end) = 1"""
