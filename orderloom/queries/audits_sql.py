"""DuckDB reference SQL for :mod:`orderloom.queries.audits`."""

from orderloom.queries.shared_sql import CATEGORY_LIST, MESSAGES_CTE, SALES_CTE

FIELDS_PER_DAY = f"""
WITH {MESSAGES_CTE},
members AS (
    SELECT partition_id, msg_offset, arrived_at,
        unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS stored_type,
        generate_subscripts(json_keys(body), 1) AS member_no
    FROM (SELECT DISTINCT * FROM objects WHERE body IS NOT NULL)),
last_members AS (
    SELECT * FROM members
    QUALIFY member_no = max(member_no) OVER (PARTITION BY partition_id, msg_offset, field_name))
SELECT arrived_at::DATE AS arrival_date, field_name,
    CASE WHEN stored_type = 'VARCHAR' THEN 'string'
        WHEN stored_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(stored_type) END AS json_type,
    count(*) AS message_count,
    field_name IN ('product_id', 'quantity', 'price_per_unit', 'timestamp') AS declared
FROM last_members GROUP BY ALL"""

OFFSET_GAPS = """
SELECT partition_id, lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER offsets - 1 AS missing_count,
    lag(arrived_at) OVER offsets AS arrived_before, arrived_at AS arrived_after
FROM (SELECT DISTINCT partition_id, msg_offset, arrived_at FROM order_messages)
WINDOW offsets AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0"""

ARRIVAL_DELAYS = f"""
WITH {MESSAGES_CTE},
delays AS (
    SELECT DISTINCT partition_id, msg_offset, arrived_at,
        date_diff('second', sold_at, date_trunc('second', arrived_at) + INTERVAL 8 HOUR) AS delay
    FROM decoded WHERE sold_at IS NOT NULL)
SELECT arrived_at::DATE AS arrival_date, floor(delay / 3600 + 0.5)::BIGINT AS delay_hours,
    count(*) AS message_count, min(delay) AS min_delay_seconds, max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL"""

LATENESS_COSTS = f"""
WITH {MESSAGES_CTE},
allowances AS (SELECT unnest([0, 15, 60, 360, 1440, 4320]) AS allowed_minutes),
sold AS (SELECT DISTINCT * FROM sent)
SELECT allowed_minutes, count(sold_at) AS late_sales,
    count(sold_at) / nullif((SELECT count(*) FROM sold), 0) AS late_share,
    coalesce(sum(revenue), 0) AS late_revenue
FROM allowances LEFT JOIN sold
    ON arrived_at + INTERVAL 8 HOUR
        >= date_trunc('hour', sold_at) + to_minutes(60 + allowed_minutes)
GROUP BY allowed_minutes"""

DAILY_RECONCILIATION = f"""
WITH {SALES_CTE}, {MESSAGES_CTE},
topic AS (
    SELECT product_id, quantity, price_per_unit, sold_at,
        count(DISTINCT (partition_id, msg_offset)) AS messages
    FROM sent GROUP BY ALL),
stored AS (
    SELECT product_id, quantity, price_per_unit, sold_at, count(*) AS copies
    FROM sales GROUP BY ALL),
sides AS (
    SELECT sold_at, coalesce(messages, 0) AS m, coalesce(copies, 0) AS t
    FROM topic FULL JOIN stored USING (product_id, quantity, price_per_unit, sold_at))
SELECT sold_at::DATE AS sale_date, sum(least(m, t))::BIGINT AS matched,
    sum(greatest(m - t, 0))::BIGINT AS only_in_topic,
    sum(greatest(t - m, 0))::BIGINT AS only_in_table
FROM sides GROUP BY ALL"""

FAILED_CHECKS = f"""
WITH {SALES_CTE},
counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (product_id IS NULL) AS null_product_id,
        count(*) FILTER (quantity IS NULL) AS null_quantity,
        count(*) FILTER (price_per_unit IS NULL) AS null_price,
        count(*) FILTER ("timestamp" IS NULL) AS null_timestamp,
        count(*) FILTER (product_id IS NULL AND quantity IS NULL AND price_per_unit IS NULL
            AND "timestamp" IS NULL) AS all_null,
        count(*) FILTER ("timestamp" IS NOT NULL AND sold_at IS NULL) AS bad_timestamp,
        count(*) FILTER (quantity NOT BETWEEN 1 AND 5) AS quantity_out_of_range,
        count(*) FILTER (price_per_unit <= 0 OR NOT isfinite(price_per_unit)) AS bad_price,
        count(*) FILTER (product_id IS NOT NULL AND product_id NOT IN (
            SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS unknown_product
    FROM items)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)"""

DUPLICATE_SALES = f"""
WITH {SALES_CTE}
SELECT product_id, quantity, price_per_unit, "timestamp", count(*) AS copies,
    sum(revenue) - max(revenue) AS excess_revenue
FROM sales GROUP BY ALL HAVING count(*) > 1"""

UNLISTED_SALES = f"""
WITH {SALES_CTE}
SELECT product_id, count(*) AS sale_count, sum(revenue) AS revenue,
    min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
    (SELECT max(loaded_at) FROM product_snapshots known WHERE known.product_id = sales.product_id)
        AS last_loaded_at
FROM sales ANTI JOIN products USING (product_id) GROUP BY product_id"""

ITEM_OUTCOMES = f"""
WITH {SALES_CTE},
fates AS (
    SELECT revenue, CASE
        WHEN sold_at IS NULL THEN 'bad_timestamp'
        WHEN hour(sold_at) = 23 THEN 'hour_23'
        WHEN NOT EXISTS (SELECT 1 FROM products WHERE products.product_id = items.product_id)
            THEN 'unknown_product'
        WHEN NOT EXISTS (SELECT 1 FROM products WHERE products.product_id = items.product_id
            AND category IN ({CATEGORY_LIST})) THEN 'no_report_column'
        WHEN quantity IS NULL OR price_per_unit IS NULL OR NOT isfinite(price_per_unit)
            THEN 'no_amount'
        ELSE 'reportable' END AS fate
    FROM items)
SELECT fate, count(*) AS item_rows, coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS revenue
FROM fates GROUP BY fate"""

OUTAGES = f"""
WITH {SALES_CTE}
SELECT lag(sold_at) OVER (ORDER BY sold_at) AS last_before, sold_at AS first_after,
    date_diff('second', last_before, first_after) AS gap_seconds
FROM (SELECT DISTINCT sold_at FROM items WHERE sold_at IS NOT NULL)
QUALIFY gap_seconds > 1800"""

DUPLICATE_LISTINGS = f"""
WITH {SALES_CTE},
repeated AS (
    SELECT product_id, count(*) AS catalog_rows, count(DISTINCT [category]) AS category_count
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
SELECT product_id, catalog_rows, category_count, count(sold_at) AS sale_count,
    coalesce(sum(sales.revenue), 0) AS revenue,
    coalesce(sum(sales.revenue), 0) * (catalog_rows - 1) AS excess_revenue
FROM repeated LEFT JOIN sales USING (product_id)
GROUP BY product_id, catalog_rows, category_count"""

# DuckDB computes edit distance in bytes, so replace each non-ASCII character with one byte first.
LABEL_SUGGESTIONS = f"""
WITH {SALES_CTE},
labels AS (
    SELECT category, count(*) AS product_rows,
        regexp_replace(lower(trim(category, ' ')), '[^[:ascii:]]', '?', 'g') AS plain
    FROM products WHERE category IS NULL OR category NOT IN ({CATEGORY_LIST}) GROUP BY category)
SELECT category, product_rows,
    list_min([name FOR name IN [{CATEGORY_LIST}] IF levenshtein(plain, lower(name)) <= 1])
        AS suggestion,
    (SELECT coalesce(sum(revenue), 0) FROM listed
        WHERE listed.category IS NOT DISTINCT FROM labels.category) AS revenue
FROM labels"""
