"""Schemas for the shop's tables and column definitions for its wide reports."""

from collections.abc import Sequence

ORDER_ITEMS = "product_id BIGINT, quantity INT, price_per_unit FLOAT, timestamp STRING"
ARRIVAL = "partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP_NTZ"
ORDER_MESSAGES = f"{ARRIVAL}, key BINARY, value BINARY"
QUARANTINED_MESSAGES = f"{ORDER_MESSAGES}, reason STRING"
POSITIONED_ITEMS = f"{ARRIVAL}, {ORDER_ITEMS}"
ORDER_DRAFTS = (
    "draft_id BIGINT, product_id BIGINT, quantity INT, created_at TIMESTAMP_NTZ"
)
PRODUCTS = "product_id BIGINT, name STRING, description STRING, price DECIMAL(10,2), category STRING"
# Column names in the stored products table match the catalogue's CSV header.
STORED_PRODUCTS = "ProductID BIGINT, Name STRING, Description STRING, Price DECIMAL(10,2), Category STRING"
PRODUCT_CSV = "file_id BIGINT, record_no BIGINT, record_text STRING"
PRODUCT_SNAPSHOTS = (
    "product_id BIGINT, price DECIMAL(10,2), category STRING, loaded_at TIMESTAMP_NTZ"
)
REPORT_RUNS = "run_id BIGINT, scheduled_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, run_state STRING"
HOURLY_REVENUE = (
    "hour_start TIMESTAMP_NTZ, category STRING, sale_count BIGINT, revenue DOUBLE"
)

ORDER_ITEM_COLUMNS = ("product_id", "quantity", "price_per_unit", "timestamp")
PRODUCT_COLUMNS = ("product_id", "name", "description", "price", "category")

# The unique key of a topic message, and the sort key that defines arrival order.
POSITION = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION)

# The categories that have a column in the wide reports, in column order.
REPORT_CATEGORIES = (
    "Kitchen",
    "Sports",
    "Tools",
    "Fashion",
    "Widgets",
    "Electronics",
    "Gadgets",
    "Home",
    "Office",
)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def wide_report_schema(leading_columns: str, revenue_columns: Sequence[str]) -> str:
    """Build a wide report's DDL schema: the leading columns, then one FLOAT per revenue column."""
    return ", ".join(
        [
            leading_columns,
            *(f"{quote_identifier(name)} FLOAT" for name in revenue_columns),
        ]
    )
