"""DuckDB reference SQL for :mod:`orderloom.queries.catalog`."""

from orderloom.queries.shared_sql import CSV_CTE, LOADS_CTE, SALES_CTE

LOADED_PRODUCTS = f"WITH {CSV_CTE} SELECT * FROM loaded"

UNCHANGED_PRODUCTS = (
    "SELECT product_id, name, description, price, category FROM products"
)

INFERRED_COLUMN_TYPES = f"""
WITH {CSV_CTE},
numbered AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS field_no FROM split),
by_field AS (
    SELECT file_id, field_no,
        CASE WHEN record_no = 1 THEN nullif(cells[field_no], '') END AS header,
        CASE WHEN record_no <> 1 THEN nullif(cells[field_no], '') END AS cell
    FROM numbered)
SELECT file_id, field_no, max(header) AS column_name,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'decimal'
        ELSE 'text' END AS inferred_type,
    count(cell) AS filled_values
FROM by_field GROUP BY file_id, field_no"""

REJECTED_RECORDS = f"""
WITH {CSV_CTE}
SELECT file_id, record_no, reason, record_text, count(*) OVER (PARTITION BY file_id) AS file_records
FROM records QUALIFY reason IS NOT NULL"""

REFRESH_DIFFERENCES = f"""
WITH {CSV_CTE},
differing AS (
    SELECT DISTINCT product_id
    FROM ((FROM loaded EXCEPT FROM products) UNION ALL (FROM products EXCEPT FROM loaded))
    WHERE product_id IS NOT NULL),
before AS (SELECT product_id, max(price) AS old_price, true AS was_listed FROM products GROUP BY 1),
after AS (SELECT product_id, max(price) AS new_price, true AS is_listed FROM loaded GROUP BY 1)
SELECT product_id,
    CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed'
        ELSE 'changed' END AS outcome,
    old_price, new_price
FROM differing LEFT JOIN before USING (product_id) LEFT JOIN after USING (product_id)"""

KEYED_CATALOG = f"""
WITH {LOADS_CTE}
SELECT product_id, price, category,
    min(loaded_at) OVER (PARTITION BY product_id) AS first_loaded_at,
    loaded_at AS last_loaded_at,
    next_load IS NOT NULL AS withdrawn
FROM entries JOIN loads USING (loaded_at)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY product_id)"""

PRODUCT_VERSIONS = f"""
WITH {LOADS_CTE},
islands AS (
    SELECT *, load_no - row_number() OVER (
        PARTITION BY product_id, price, category ORDER BY load_no) AS island
    FROM entries JOIN loads USING (loaded_at))
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY min(loaded_at)))::INT AS version_no,
    price, category, min(loaded_at) AS valid_from, last(next_load ORDER BY loaded_at) AS valid_to
FROM islands GROUP BY product_id, price, category, island"""

_AS_SOLD_CTE = f"""{SALES_CTE}, {LOADS_CTE},
as_sold AS (
    SELECT sales.*, entries.product_id IS NOT NULL AS is_listed, category, price AS list_price
    FROM sales
    ASOF LEFT JOIN loads ON sold_at >= loads.loaded_at + INTERVAL 8 HOUR
    LEFT JOIN entries
        ON entries.product_id = sales.product_id AND entries.loaded_at = loads.loaded_at)"""

REVENUE_AS_SOLD = f"""
WITH {_AS_SOLD_CTE}
SELECT sold_at::DATE AS sale_date, is_listed AS listed, category, count(*) AS sale_count,
    sum(revenue) AS revenue
FROM as_sold GROUP BY ALL"""

MISPRICED_SALES = f"""
WITH {_AS_SOLD_CTE}
SELECT product_id, sold_at, quantity, price_per_unit, list_price,
    CASE WHEN price_per_unit::DOUBLE > list_price::DOUBLE THEN 'over' ELSE 'under' END AS direction
FROM as_sold WHERE abs(price_per_unit::DOUBLE - list_price::DOUBLE) > 0.005::DOUBLE"""

IMPUTED_UNPRICED_ITEMS = f"""
WITH {SALES_CTE}, {LOADS_CTE},
unpriced AS (
    SELECT * FROM items
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND sold_at IS NOT NULL
        AND (price_per_unit IS NULL OR NOT isfinite(price_per_unit)))
SELECT unpriced.product_id, sold_at, quantity, price AS list_price,
    quantity * price::DOUBLE AS estimated_revenue
FROM unpriced
ASOF LEFT JOIN loads ON sold_at >= loads.loaded_at + INTERVAL 8 HOUR
LEFT JOIN entries
    ON entries.product_id = unpriced.product_id AND entries.loaded_at = loads.loaded_at"""

PRICE_CHANGE_IMPACT = f"""
WITH {SALES_CTE}, {LOADS_CTE},
changes AS (
    SELECT new.product_id, new.loaded_at, old.price AS old_price, new.price AS new_price
    FROM entries old JOIN loads USING (loaded_at)
    JOIN entries new ON new.product_id = old.product_id AND new.loaded_at = next_load
    WHERE old.price <> new.price),
around AS (
    SELECT loaded_at, product_id, quantity, revenue,
        sold_at >= loaded_at + INTERVAL 8 HOUR AS is_after
    FROM loads JOIN sales
    ON sold_at >= loaded_at - INTERVAL 160 HOUR AND sold_at < loaded_at + INTERVAL 176 HOUR),
own AS (
    SELECT loaded_at, product_id,
        sum(quantity) FILTER (NOT is_after) AS own_before,
        sum(quantity) FILTER (is_after) AS own_after,
        sum(revenue) FILTER (NOT is_after) AS earned_before,
        sum(revenue) FILTER (is_after) AS earned_after
    FROM around GROUP BY ALL),
shop AS (
    SELECT loaded_at, sum(own_before) AS shop_before, sum(own_after) AS shop_after
    FROM own GROUP BY ALL)
SELECT product_id, loaded_at, old_price, new_price,
    coalesce(own_before, 0)::BIGINT AS units_before, coalesce(own_after, 0)::BIGINT AS units_after,
    coalesce(earned_before, 0) AS revenue_before, coalesce(earned_after, 0) AS revenue_after,
    CASE WHEN units_before > 0 AND shop_before > units_before AND shop_after > units_after
        THEN units_after / units_before
            / ((shop_after - units_after) / (shop_before - units_before))
        END AS uplift
FROM changes LEFT JOIN own USING (product_id, loaded_at) LEFT JOIN shop USING (loaded_at)"""

LAUNCH_COHORTS = f"""
WITH {SALES_CTE},
launches AS (
    SELECT product_id, min(loaded_at) AS launched_at FROM product_snapshots
    WHERE product_id IS NOT NULL GROUP BY product_id
    HAVING launched_at > (SELECT min(loaded_at) FROM product_snapshots)),
sizes AS (SELECT launched_at, count(*) AS cohort_size FROM launches GROUP BY launched_at),
sold AS (
    SELECT *, (epoch_us(sold_at) - epoch_us(launched_at + INTERVAL 8 HOUR)) // 604800000000 AS week
    FROM sales JOIN launches USING (product_id) WHERE sold_at >= launched_at + INTERVAL 8 HOUR),
weeks AS (
    SELECT launched_at, week::INT AS week_no, cohort_size,
        count(DISTINCT product_id) AS selling_products, sum(quantity)::BIGINT AS units,
        sum(revenue) AS revenue
    FROM sold JOIN sizes USING (launched_at) GROUP BY ALL)
SELECT *, (
    SELECT count(DISTINCT product_id) FROM sold
    WHERE sold.launched_at = weeks.launched_at AND week <= week_no) / cohort_size AS sold_share
FROM weeks"""
