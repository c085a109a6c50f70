"""DuckDB reference SQL for the queries in :mod:`orderloom.queries.upkeep`."""

from orderloom.queries.shared_sql import MESSAGES_CTE, SALES_CTE, repair_timestamp_sql

TIMESTAMP_REPAIRS = f"""
WITH {SALES_CTE},
unreadable AS (
    SELECT "timestamp" AS raw_text, count(*) AS item_rows
    FROM items WHERE "timestamp" IS NOT NULL AND sold_at IS NULL GROUP BY "timestamp")
SELECT raw_text, item_rows, {repair_timestamp_sql("raw_text")} AS repaired FROM unreadable"""

EXTRACTED_ITEMS = f"""
WITH {SALES_CTE}
SELECT CASE WHEN sold_at < TIMESTAMP '2024-07-15 10:00' THEN 1 ELSE 2 END AS run_no,
    product_id, quantity, price_per_unit, "timestamp"
FROM items
WHERE sold_at >= TIMESTAMP '2024-06-10 18:00' AND sold_at < TIMESTAMP '2024-07-29 00:00'"""

ARCHIVE_SUMMARY = f"""
WITH {SALES_CTE}
SELECT sold_at::DATE AS sale_date, count(*) AS item_rows,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM items GROUP BY ALL"""

MISSING_ITEMS = f"""
WITH {MESSAGES_CTE},
stored AS (
    SELECT product_id, quantity, price_per_unit, "timestamp", count(*) AS copies
    FROM order_items GROUP BY ALL)
SELECT partition_id, msg_offset, product_id, quantity, price_per_unit, "timestamp"
FROM (SELECT DISTINCT * FROM sent)
LEFT JOIN stored USING (product_id, quantity, price_per_unit, "timestamp")
QUALIFY row_number() OVER (
    PARTITION BY product_id, quantity, price_per_unit, "timestamp"
    ORDER BY arrived_at, partition_id, msg_offset) > coalesce(copies, 0)"""
