"""Data quality queries for the order topic, the order items table and the catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import quality, topic_audit
from orderloom.sources.shop import ShopReader


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and their JSON types by day to detect schema drift."""
    return topic_audit.profile_schema_drift(
        ShopReader(spark, data_dir).order_messages()
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing offset ranges with the arrival times before and after each gap."""
    return topic_audit.detect_offset_gaps(ShopReader(spark, data_dir).order_messages())


def message_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by hours of delay to identify late producers and misconfigured time zones."""
    return topic_audit.compute_arrival_delays(
        ShopReader(spark, data_dir).order_messages()
    )


def allowed_lateness_costs(
    spark: SparkSession,
    data_dir: str,
    allowances_in_minutes: Sequence[int] = (0, 15, 60, 360, 1440, 4320),
) -> DataFrame:
    """Compute the sales and revenue a closed-hour report would drop at each allowed lateness."""
    return topic_audit.compute_lateness_costs(
        ShopReader(spark, data_dir).order_messages(), allowances_in_minutes
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the order items table by day to count missing and duplicate rows."""
    reader = ShopReader(spark, data_dir)
    return topic_audit.reconcile(reader.order_messages(), reader.order_items())


def order_items_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items that fail schema, producer value range or catalogue referential checks."""
    reader = ShopReader(spark, data_dir)
    return quality.quality_checks(reader.order_items(), reader.products())


def repeated_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sales and the amount by which they may overstate revenue."""
    return quality.repeated_items(ShopReader(spark, data_dir).order_items())


def unknown_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold products missing from the catalogue, with their last snapshot time, if any."""
    reader = ShopReader(spark, data_dir)
    return quality.unlisted_sales(
        reader.order_items(), reader.products(), reader.product_snapshots()
    )


def report_revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the items eligible for the hour-of-day report and those dropped at each step."""
    reader = ShopReader(spark, data_dir)
    return quality.item_fates(reader.order_items(), reader.products())


def sales_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 30 minutes between stored orders."""
    return quality.outages(ShopReader(spark, data_dir).order_items())


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate product IDs in the catalogue and the revenue overcounted in reports."""
    reader = ShopReader(spark, data_dir)
    return quality.duplicate_listings(reader.products(), reader.order_items())


def suggest_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with no report column, their unreported revenue and a suggested match."""
    reader = ShopReader(spark, data_dir)
    return quality.label_suggestions(reader.products(), reader.order_items())
