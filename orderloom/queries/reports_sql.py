"""DuckDB reference SQL for the queries in :mod:`orderloom.queries.reports`."""

from orderloom.queries.shared_sql import (
    CATEGORY_LIST,
    CSV_CTE,
    MESSAGES_CTE,
    REVENUE_COLUMNS,
    SALES_CTE,
    best_day_report_sql,
    parse_timestamp_sql,
    repair_timestamp_sql,
)

MORNING_REPORT_FROM_CSV = f"""
WITH {SALES_CTE}, {CSV_CTE}, kept AS (SELECT * FROM items WHERE hour(sold_at) = 9)
{best_day_report_sql("kept", catalog="loaded")}"""

EVENING_REPORT_FROM_TOPIC = f"""
WITH {MESSAGES_CTE}, kept AS (SELECT * FROM decoded WHERE hour(sold_at) = 20)
{best_day_report_sql("kept")}"""

EVENING_REPORT = f"""
WITH {SALES_CTE}, kept AS (SELECT * FROM items WHERE hour(sold_at) = 20)
{best_day_report_sql("kept")}"""

_RUNS_CTE = """
runs AS (
    SELECT run_id, started_at + INTERVAL 8 HOUR AS run_at FROM report_runs
    WHERE run_state = 'success' AND started_at IS NOT NULL)"""

REPORT_PER_RUN = f"""
WITH {SALES_CTE}, {_RUNS_CTE},
kept AS (SELECT * FROM runs JOIN items ON hour(sold_at) = hour(run_at) - 1 AND sold_at < run_at)
{best_day_report_sql("kept", keys="run_id, hour_of_day")}"""

REPORTED_AGAINST_ACTUAL = f"""
WITH {SALES_CTE}, {_RUNS_CTE},
figures AS (
    FROM ({REPORT_PER_RUN})
    UNPIVOT INCLUDE NULLS (figure FOR heading IN (COLUMNS(* EXCLUDE (run_id, hour_of_day))))),
reported AS (
    SELECT run_id, date_trunc('hour', run_at) - INTERVAL 1 HOUR AS hour_start, category, figure
    FROM figures JOIN runs USING (run_id)
    JOIN unnest([{CATEGORY_LIST}]) names(category) ON lower(category) = heading),
actual AS (
    SELECT date_trunc('hour', sold_at) AS hour_start, category, sum(revenue) AS earned
    FROM listed GROUP BY ALL)
SELECT run_id, hour_start, category, figure AS reported_revenue,
    coalesce(earned, 0) AS actual_revenue, (figure / nullif(earned, 0))::FLOAT AS overstatement
FROM reported LEFT JOIN actual USING (hour_start, category)"""

ITEMS_OF_PREVIOUS_HOUR = f"""
WITH {SALES_CTE}
SELECT product_id, quantity, price_per_unit,
    day(sold_at)::INT AS day_of_month, hour(sold_at)::INT AS hour_of_day
FROM items WHERE hour(sold_at) = 9"""

CATEGORY_REVENUE = f"""
WITH {SALES_CTE}
SELECT category, sum(revenue)::FLOAT AS total_revenue,
    day(sold_at)::INT AS day_of_month, hour(sold_at)::INT AS hour_of_day
FROM items JOIN products USING (product_id) WHERE sold_at IS NOT NULL GROUP BY ALL"""

REPORT_FOR_EVERY_HOUR = f"""
WITH {SALES_CTE}
{best_day_report_sql("items")}"""

ITEM_DETAILS = f"""
WITH {SALES_CTE}
SELECT product_id, quantity, price_per_unit, sold_at, name, category, price AS list_price,
    revenue AS line_revenue
FROM items JOIN products USING (product_id)"""

REPORTED_CLOCK_HOURS = f"""
WITH {SALES_CTE}
SELECT date_trunc('hour', sold_at) AS hour_start, {REVENUE_COLUMNS}
FROM listed WHERE hour_start IN (TIMESTAMP '2024-07-14 23:00', TIMESTAMP '2024-07-15 09:00')
GROUP BY ALL"""

ALL_CLOCK_HOURS = f"""
WITH {SALES_CTE}
SELECT date_trunc('hour', sold_at) AS hour_start, sold_at::DATE AS sale_date, {REVENUE_COLUMNS}
FROM listed GROUP BY ALL"""

MISSED_CLOCK_HOURS = f"""
WITH {SALES_CTE}, {_RUNS_CTE},
missed AS (
    SELECT hour_start
    FROM generate_series(
        TIMESTAMP '2024-06-14 17:00', TIMESTAMP '2024-07-28 23:00', INTERVAL 1 HOUR) due(hour_start)
    WHERE NOT EXISTS (
        SELECT 1 FROM runs
        WHERE date_trunc('hour', run_at) = hour_start + INTERVAL 1 HOUR
            AND run_at::DATE = hour_start::DATE))
SELECT hour_start, {REVENUE_COLUMNS}
FROM missed LEFT JOIN listed ON date_trunc('hour', sold_at) = hour_start GROUP BY hour_start"""

MERGED_HOURLY_REVENUE = f"""
WITH {MESSAGES_CTE},
arrivals AS (SELECT *, arrived_at < TIMESTAMP '2024-08-05 12:30' AS early FROM sent)
SELECT date_trunc('hour', sold_at) AS hour_start, category, count(*) AS sale_count,
    sum(arrivals.revenue) AS revenue, sum(arrivals.revenue) FILTER (early) AS earlier_revenue,
    CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END
        AS outcome
FROM arrivals JOIN products USING (product_id) GROUP BY ALL"""

UNPARSEABLE_ITEMS = f"""
WITH {SALES_CTE}
SELECT product_id, quantity, price_per_unit, "timestamp"
FROM items WHERE "timestamp" IS NOT NULL AND sold_at IS NULL"""

RESTATED_HOURS = f"""
WITH {SALES_CTE},
rewritten AS (SELECT *, {repair_timestamp_sql('"timestamp"')} AS exact_text FROM items),
counted AS (
    SELECT date_trunc('hour', {parse_timestamp_sql("exact_text")}) AS hour_start, category, revenue, sold_at
    FROM rewritten JOIN products USING (product_id)
    WHERE exact_text IS NOT NULL AND quantity IS NOT NULL AND isfinite(price_per_unit))
SELECT hour_start, count(*) FILTER (sold_at IS NULL) AS repaired_sales, {REVENUE_COLUMNS}
FROM counted GROUP BY hour_start HAVING repaired_sales > 0"""
