"""Price pending orders from the catalogue and serialize them as messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from orderloom.functions import clock, order_time
from orderloom.functions.json_values import order_json
from orderloom.operators.catalog_csv import parse_records
from orderloom.operators.joins import join_dimension, materialize_and_measure

UNKNOWN_PRODUCT = "unknown_product"


def get_latest_prices(records: DataFrame) -> DataFrame:
    """Return the price in each product's last parseable CSV record, or null if it is not valid.

    Unlike the catalogue load, pricing uses valid records from files that also contain invalid ones.
    """
    parsed = parse_records(records).filter(col("product_id").isNotNull())
    latest_price = max_by("price", struct("file_id", "record_no"))
    return parsed.groupBy("product_id").agg(latest_price.alias("price"))


def get_max_prices(products: DataFrame) -> DataFrame:
    """Return each product's highest price in a loaded catalogue, or null if it has no price."""
    return (
        products.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.max("price").alias("price"))
    )


def price_drafts(drafts: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each draft's ``price`` and the ``reason`` it cannot be published, if any."""
    reason = (
        when(col("product_id").isNull(), "no_product_id")
        .when(col("_known").isNull(), UNKNOWN_PRODUCT)
        .when(col("price").isNull(), "no_price")
        .when(col("quantity").isNull(), "no_quantity")
    )
    price_lookup = materialize_and_measure(prices.withColumn("_known", lit(True)))
    priced_drafts = join_dimension(drafts, price_lookup, ["product_id"], "left")
    return priced_drafts.select(*drafts.columns, "price", reason.alias("reason"))


def held_back(priced_drafts: DataFrame) -> DataFrame:
    """Return the drafts that cannot be published."""
    return priced_drafts.filter(col("reason").isNotNull()).drop("price")


def order_messages(priced_drafts: DataFrame) -> DataFrame:
    """Build a message with a null key for each publishable draft.

    The draft id is used as the offset, so consumers of a file-based topic can detect a draft that
    is published twice.
    """
    timestamp_str = order_time.format_timestamp(clock.to_shop_time(col("created_at")))
    value = order_json(col("product_id"), col("quantity"), col("price"), timestamp_str)
    return priced_drafts.filter(col("reason").isNull()).select(
        lit(0).cast("bigint").alias("partition_id"),
        col("draft_id").alias("msg_offset"),
        col("created_at").alias("arrived_at"),
        lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
