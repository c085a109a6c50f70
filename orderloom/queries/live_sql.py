"""DuckDB reference SQL for the final results of :mod:`orderloom.queries.live`."""

from orderloom.queries.shared_sql import MESSAGES_CTE, REVENUE_COLUMNS

HOURLY_REVENUE = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', sold_at) AS hour_start, category, count(*) AS sale_count,
    sum(revenue) AS revenue
FROM sent JOIN products USING (product_id) GROUP BY ALL"""

CLOSED_HOURS = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', sold_at) AS hour_start, {REVENUE_COLUMNS}
FROM sent JOIN products USING (product_id)
WHERE arrived_at + INTERVAL 8 HOUR < hour_start + INTERVAL 2 HOUR
    AND hour_start + INTERVAL 2 HOUR <= (SELECT max(arrived_at) + INTERVAL 8 HOUR FROM decoded)
GROUP BY ALL"""

PRODUCT_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
    max(sold_at) AS last_sold_at,
    last(price_per_unit ORDER BY sold_at, price_per_unit) AS last_price
FROM sent GROUP BY product_id"""

TRENDING_PRODUCTS = f"""
WITH {MESSAGES_CTE},
spread AS (
    SELECT product_id, quantity, date_trunc('hour', sold_at)
        + to_minutes(15 * (minute(sold_at) // 15 - unnest([0, 1, 2, 3]))) AS window_start
    FROM sent),
windows AS (
    SELECT window_start, product_id, sum(quantity)::BIGINT AS units
    FROM spread GROUP BY ALL HAVING units > 0)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id))::INT AS place,
    product_id, units
FROM windows QUALIFY place <= 3"""

SALES_SESSIONS = f"""
WITH {MESSAGES_CTE},
pauses AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY product_id ORDER BY sold_at)
        + INTERVAL 1800 SECOND AS after_pause
    FROM sent),
runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY product_id ORDER BY sold_at)
        AS run_no
    FROM pauses)
SELECT product_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units
FROM runs GROUP BY product_id, run_no HAVING count(*) >= 3"""

PRICE_CHANGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset, product_id, arrived_at,
    lag(price_per_unit) OVER (PARTITION BY product_id ORDER BY arrived_at, partition_id, msg_offset)
        AS old_price,
    price_per_unit AS new_price
FROM (SELECT DISTINCT * FROM sent) QUALIFY old_price <> new_price"""

RESENT_MESSAGES = """
SELECT partition_id, msg_offset, arrived_at,
    lag(partition_id) OVER copies AS previous_partition_id,
    lag(msg_offset) OVER copies AS previous_offset
FROM (SELECT DISTINCT * FROM order_messages WHERE octet_length(value) > 0)
WINDOW copies AS (PARTITION BY value ORDER BY arrived_at, partition_id, msg_offset)
QUALIFY arrived_at <= lag(arrived_at) OVER copies + INTERVAL 60 SECOND"""

PARTITION_HEALTH = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', arrived_at) AS arrival_hour, partition_id, count(*) AS message_count,
    count(*) FILTER (
        (partition_id, msg_offset) NOT IN (SELECT (partition_id, msg_offset) FROM sent)
    ) AS bad_messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM order_messages GROUP BY ALL"""
