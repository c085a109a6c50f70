"""DuckDB reference SQL for :mod:`orderloom.queries.ingestion`."""

from orderloom.queries.shared_sql import (
    CSV_CTE,
    LOADS_CTE,
    MESSAGES_CTE,
    repair_timestamp_sql,
)

DECODED_ORDER_ITEMS = f"""
WITH {MESSAGES_CTE}
SELECT product_id, quantity, price_per_unit, "timestamp" FROM decoded"""

ITEMS_PER_OFFSET = f"""
WITH {MESSAGES_CTE}
SELECT DISTINCT partition_id, msg_offset, arrived_at, product_id, quantity, price_per_unit,
    "timestamp"
FROM decoded"""

CONTROL_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT product_id, count(*) AS item_rows, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM decoded GROUP BY product_id"""

BAD_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, msg_offset,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_value'
        WHEN body IS NULL THEN 'not_object'
        WHEN product_id IS NULL THEN 'bad_product_id'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN price_per_unit IS NULL OR NOT isfinite(price_per_unit) THEN 'bad_price'
        WHEN sold_at IS NULL THEN 'bad_timestamp' END AS reason,
    octet_length(value)::INT AS value_bytes
FROM decoded WHERE reason IS NOT NULL"""

RECOVERED_SALES = f"""
WITH {MESSAGES_CTE},
bad AS (
    SELECT DISTINCT decoded.*, reason, "timestamp" AS time_text,
        body ->> '$.product_id' AS id_text, body ->> '$.quantity' AS quantity_text,
        body ->> '$.price_per_unit' AS price_text
    FROM decoded JOIN ({BAD_MESSAGES}) USING (partition_id, msg_offset)),
mended AS (
    SELECT partition_id, msg_offset, arrived_at,
        coalesce(product_id, TRY_CAST(regexp_extract(id_text, '^[+-]?[0-9]+$') AS BIGINT))
            AS product_id,
        coalesce(quantity, TRY_CAST(regexp_extract(quantity_text, '^[+-]?[0-9]+$') AS INT))
            AS quantity,
        coalesce(price_per_unit,
            TRY_CAST(regexp_extract(price_text, '^[+-]?[0-9]+([.][0-9]+)?$') AS FLOAT))
            AS price_per_unit,
        {repair_timestamp_sql("time_text")} AS "timestamp", reason
    FROM bad)
SELECT * FROM mended WHERE COLUMNS(*) IS NOT NULL AND isfinite(price_per_unit)"""

ENRICHED_SALES = f"""
WITH {MESSAGES_CTE}, {LOADS_CTE}
SELECT partition_id, msg_offset, sent.product_id, quantity, price_per_unit, sold_at,
    loads.loaded_at AS catalog_loaded_at, category, price AS list_price
FROM sent
ASOF LEFT JOIN loads ON arrived_at >= loads.loaded_at
LEFT JOIN entries ON entries.product_id = sent.product_id AND entries.loaded_at = loads.loaded_at"""

_PRICED_DRAFTS_CTE = f"""{CSV_CTE},
prices AS (
    SELECT product_id, price FROM records WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_id DESC, record_no DESC) = 1),
priced AS (
    SELECT drafts.*, price,
        strftime(created_at + INTERVAL 8 HOUR, '%Y-%m-%d-%H-%M-%S') AS "timestamp",
        CASE WHEN drafts.product_id IS NULL THEN 'no_product_id'
            WHEN prices.product_id IS NULL THEN 'unknown_product'
            WHEN price IS NULL THEN 'no_price'
            WHEN quantity IS NULL THEN 'no_quantity' END AS reason
    FROM order_drafts drafts LEFT JOIN prices ON prices.product_id = drafts.product_id)"""

PUBLISHED_MESSAGES = f"""
WITH {_PRICED_DRAFTS_CTE}
SELECT draft_id,
    printf('{{"product_id": %d, "quantity": %d, "price_per_unit": %s, "timestamp": "%s"}}',
        product_id, quantity, regexp_replace(price::VARCHAR, '0$', ''), "timestamp") AS value
FROM priced WHERE reason IS NULL"""

REJECTED_DRAFTS = f"""
WITH {_PRICED_DRAFTS_CTE}
SELECT draft_id, product_id, reason FROM priced WHERE reason IS NOT NULL"""

DELIVERED_DRAFTS = f"""
WITH {_PRICED_DRAFTS_CTE},
loaded_prices AS (SELECT product_id, max(price) AS loaded_price FROM products GROUP BY product_id),
offered AS (
    SELECT product_id, quantity, "timestamp",
        coalesce(CASE WHEN created_at < TIMESTAMP '2024-08-15' THEN loaded_price END, price)
            AS charged
    FROM priced LEFT JOIN loaded_prices USING (product_id))
SELECT product_id, quantity, charged::VARCHAR::FLOAT AS price_per_unit, "timestamp"
FROM offered WHERE charged IS NOT NULL AND quantity IS NOT NULL"""
