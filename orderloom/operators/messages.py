"""Parse raw order topic messages into typed order items. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from orderloom import schemas
from orderloom.functions import csv_fields, json_values, order_time
from orderloom.functions.amounts import is_finite
from orderloom.functions.evaluation import expand_struct_once, eval_once
from orderloom.operators.sales import is_sale, extract_sales


def decode_messages(messages: DataFrame, keep_overflow: bool = False) -> DataFrame:
    """Add ``is_object`` and the four order item columns to every message.

    A missing, quoted, wrongly typed or out-of-range field becomes null without affecting the
    others. All four are null if the payload is not a single complete UTF-8 JSON object. The
    timestamp remains an unvalidated string.

    With ``keep_overflow``, a price that overflows a float becomes infinity, so the overflow stays
    visible in the output. Otherwise it becomes null, so it cannot corrupt a sum.
    """
    value = col("value")
    is_canonical = col("_is_usual")
    framed = json_values.parse_framed(value, f"STRUCT<{schemas.ORDER_ITEMS}>")
    parsed = json_values.extract_framed_object(col("_framed"), value)
    ambiguous_fields = json_values.extract_ambiguous_fields(parsed, "value")
    order = when(is_canonical, json_values.parse_canonical_order(value)).otherwise(
        json_values.restore_raw_fields(parsed, col("_written"), keep_overflow)
    )
    return (
        messages.withColumn("_is_usual", json_values.is_canonical_format(value))
        .withColumn("_framed", when(~is_canonical, framed))
        .withColumn("is_object", is_canonical | parsed.isNotNull())
        .withColumn("_written", when(parsed.isNotNull(), ambiguous_fields))
        .select("*", expand_struct_once(order))
        .drop("_is_usual", "_framed", "_written")
    )


def decode_order_items(messages: DataFrame, keep_overflow: bool = False) -> DataFrame:
    """Decode each message into one order item."""
    return decode_messages(messages, keep_overflow).select(*schemas.ORDER_ITEM_COLUMNS)


def message_sales(messages: DataFrame) -> DataFrame:
    """Return the messages that are valid sales, with both message and sale columns."""
    return extract_sales(decode_messages(messages))


def judge_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add the first validation failure as ``reason`` (null for valid sales)."""
    reason = (
        when(coalesce(length("value"), lit(0)) == 0, "no_value")
        .when(~col("is_object"), "not_object")
        .when(col("product_id").isNull(), "bad_product_id")
        .when(col("quantity").isNull(), "bad_quantity")
        .when(~coalesce(is_finite(col("price_per_unit")), lit(False)), "bad_price")
        .when(~order_time.is_valid(), "bad_timestamp")
    )
    return decode_messages(messages).withColumn("reason", reason)


def recover_quarantined_sales(quarantined: DataFrame) -> DataFrame:
    """Return the quarantined messages that are valid sales after simple formatting repairs.

    Quoted numbers are cast to numeric types, and timestamps with other separators or a shorter
    format are normalized. No values are inferred: messages with any other error are excluded.
    """
    string_schema = "STRUCT<product_id STRING, quantity STRING, price_per_unit STRING>"
    fields = json_values.extract_framed_object(col("_texts"), col("value"))

    def coerce_number(name: str, pattern: str, data_type: str) -> Column:
        return coalesce(
            name, when(fields[name].rlike(pattern), fields[name].try_cast(data_type))
        )

    repaired_columns = {
        "product_id": coerce_number("product_id", csv_fields.INTEGER, "bigint"),
        "quantity": coerce_number("quantity", csv_fields.INTEGER, "int"),
        "price_per_unit": coerce_number(
            "price_per_unit", csv_fields.DECIMAL_PATTERN, "float"
        ),
        "timestamp": order_time.repair_timestamp(),
    }
    return (
        decode_messages(quarantined)
        .withColumn(
            "_texts", eval_once(json_values.parse_framed(col("value"), string_schema))
        )
        .withColumns(repaired_columns)
        .filter(is_sale())
        .select(*quarantined.columns, *repaired_columns)
    )
