"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The SQL favours obvious correctness over speed: it joins row by row and sorts whole groups, so it
shares none of the Spark jobs' optimisations. Each input table is exposed as a view of the same
name. Constants ending in ``_CTE`` belong in a ``WITH`` clause.
"""

from orderloom.schemas import REPORT_CATEGORIES

CATEGORY_LIST = ", ".join(f"'{name}'" for name in REPORT_CATEGORIES)
_TIMESTAMP_PATTERN = "[0-9]{4}(-[0-9]{2}){2}-([01][0-9]|2[0-3])(-[0-5][0-9]){2}"
# Extract objects and arrays by regex, because DuckDB's JSON extraction strips their whitespace.
_NON_SCALAR_TIMESTAMP_PATTERN = r'"timestamp"\s*:\s*([{\[][^{}\[\]]*[}\]])'


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as an order timestamp, yielding null if invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') AND NOT starts_with({expr}, '0000')
        THEN try_strptime({expr}, '%Y-%m-%d-%H-%M-%S') END"""


def repair_timestamp_sql(expr: str) -> str:
    """Return SQL that normalizes ``expr`` to an order timestamp string, or null if unrepairable."""
    parts = f"list_resize(regexp_extract_all({expr}, '[0-9]+')::INT[], 6, 0)"
    format_args = ", ".join(f"{parts}[{index}]" for index in range(1, 7))
    normalized = f"printf('%04d-%02d-%02d-%02d-%02d-%02d', {format_args})"
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[0-9]{{4}}([-/:. T][0-9]{{1,2}}){{2,5}} *')
        THEN CASE WHEN {parse_timestamp_sql(normalized)} IS NOT NULL THEN {normalized} END END"""


def best_day_report_sql(
    source: str, catalog: str = "products", keys: str = "hour_of_day"
) -> str:
    """Return SQL for the hour-of-day report. ``source`` must have ``sold_at`` and ``revenue``."""
    columns = ", ".join(
        f"max(CASE WHEN category = '{name}' THEN total ELSE 0 END)::FLOAT AS {name.lower()}"
        for name in REPORT_CATEGORIES
    )
    return f"""
    SELECT {keys}, {columns}
    FROM (
        SELECT {keys}, category, sum(revenue) AS total
        FROM (SELECT *, hour(sold_at)::INT AS hour_of_day FROM {source} WHERE sold_at IS NOT NULL)
        JOIN {catalog} USING (product_id)
        GROUP BY {keys}, category, day(sold_at))
    GROUP BY {keys}"""


def _json_number_sql(field: str, sql_type: str, json_types: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{field}') IN ({json_types})
        THEN TRY_CAST(json_extract_string(body, '$.{field}') AS {sql_type}) END AS {field}"""


REVENUE_COLUMNS = ", ".join(
    f"coalesce(sum(revenue) FILTER (category = '{name}'), 0)::FLOAT AS {name.lower()}"
    for name in REPORT_CATEGORIES
)

_TIME_AND_REVENUE = f"""{parse_timestamp_sql('"timestamp"')} AS sold_at,
    quantity::DOUBLE * price_per_unit::DOUBLE AS revenue"""
_IS_SALE = """product_id IS NOT NULL AND quantity IS NOT NULL
    AND isfinite(price_per_unit) AND sold_at IS NOT NULL"""

# items: all order items with parsed timestamps. sales: valid items. listed: sales with category.
SALES_CTE = f"""
items AS (SELECT *, {_TIME_AND_REVENUE} FROM order_items),
sales AS (SELECT * FROM items WHERE {_IS_SALE}),
listed AS (SELECT sales.*, category FROM sales JOIN products USING (product_id))"""

# decoded: every delivered message with its parsed fields. sent: messages that are valid sales.
MESSAGES_CTE = f"""
texts AS (SELECT *, try(decode(value)) AS text FROM order_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN
        CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM texts),
fields AS (
    SELECT partition_id, msg_offset, arrived_at, value, body,
        {_json_number_sql("product_id", "BIGINT", "'BIGINT', 'UBIGINT'")},
        {_json_number_sql("quantity", "INT", "'BIGINT', 'UBIGINT'")},
        {_json_number_sql("price_per_unit", "FLOAT", "'BIGINT', 'UBIGINT', 'DOUBLE'")},
        CASE WHEN json_type(body, '$.timestamp') IN ('OBJECT', 'ARRAY')
            THEN regexp_extract(body, '{_NON_SCALAR_TIMESTAMP_PATTERN}', 1)
            ELSE json_extract_string(body, '$.timestamp') END AS "timestamp"
    FROM objects),
decoded AS (SELECT *, {_TIME_AND_REVENUE} FROM fields),
sent AS (SELECT * FROM decoded WHERE {_IS_SALE})"""

_CSV_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 5)
_RAW_CELLS = ", ".join(
    f"regexp_extract(record_text, '^{_CSV_RECORD_PATTERN}$', {n})" for n in range(1, 6)
)

# split: every record with its fields, null if malformed. records: typed rows after the header.
# loaded: records from files that contain no invalid record.
CSV_CTE = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(record_text, '{_CSV_RECORD_PATTERN}') THEN [
        CASE WHEN starts_with(raw, '"') THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
            ELSE nullif(raw, '') END
        FOR raw IN [{_RAW_CELLS}]
    ] END AS cells
    FROM product_csv),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(cells[1], '[+-]?[0-9]+')
            THEN TRY_CAST(cells[1] AS BIGINT) END AS product_id,
        cells[2] AS name,
        cells[3] AS description,
        CASE WHEN regexp_full_match(cells[4], '[+-]?[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(cells[4] AS DECIMAL(10, 2)) END AS price,
        cells[5] AS category
    FROM split WHERE record_no > 1),
records AS (
    SELECT *, CASE
        WHEN cells IS NULL THEN 'bad_shape'
        WHEN cells[1] IS NOT NULL AND product_id IS NULL THEN 'bad_id'
        WHEN cells[4] IS NOT NULL AND price IS NULL THEN 'bad_price' END AS reason
    FROM typed),
loaded AS (
    SELECT product_id, name, description, price, category FROM records
    WHERE file_id NOT IN (SELECT file_id FROM records WHERE reason IS NOT NULL))"""

# loads: each load with the next load's time. entries: snapshots deduplicated by product and load.
LOADS_CTE = """
loads AS (
    SELECT loaded_at, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_load,
        row_number() OVER (ORDER BY loaded_at) AS load_no
    FROM (SELECT DISTINCT loaded_at FROM product_snapshots)),
entries AS (
    SELECT * FROM product_snapshots WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, loaded_at
        ORDER BY price DESC NULLS LAST, category DESC NULLS LAST) = 1)"""
