"""Streaming queries that incrementally update results from the order topic's retained messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.shop import ShopReader
from orderloom.streaming import alerts, health, products, revenue
from orderloom.streaming.replay import replay_by_arrival
from orderloom.streaming.runner import Progress
from orderloom.workspace import new_scratch_path


def stream_hourly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue by hourly window and category, including late-arriving sales."""
    reader = ShopReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "live-revenue")
    return revenue.maintain_hourly_revenue(
        reader.message_stream(),
        reader.products,
        f"{output_dir}/revenue",
        Progress(f"{output_dir}/progress"),
    )


def stream_closed_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each hourly window's final pivoted row after one hour of allowed lateness."""
    reader = ShopReader(spark, data_dir)

    def run_report(
        messages_df: DataFrame, output_dir: str, config: Progress
    ) -> DataFrame:
        return revenue.report_closed_hours(
            messages_df, reader.products, output_dir, config
        )

    return _run_in_arrival_order(reader, run_report, "closed-hours")


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's running totals and latest price as orders arrive."""
    messages_df = ShopReader(spark, data_dir).message_stream()
    output_dir = new_scratch_path(spark, "product-totals")
    config = Progress(f"{output_dir}/progress")
    return products.keep_product_totals(messages_df, f"{output_dir}/totals", config)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by units sold in each one-hour sliding window."""
    messages_df = ShopReader(spark, data_dir).message_stream()
    output_dir = new_scratch_path(spark, "trending")
    return products.keep_trending_products(
        messages_df, output_dir, Progress(f"{output_dir}/progress")
    )


def stream_selling_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product session windows with at least three sales, using a 30-minute gap."""
    messages_df = ShopReader(spark, data_dir).message_stream()
    output_dir = new_scratch_path(spark, "bursts")
    return products.keep_selling_bursts(
        messages_df, output_dir, Progress(f"{output_dir}/progress")
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an order's price differs from the previous order for the same product."""
    return _run_in_arrival_order(
        ShopReader(spark, data_dir), alerts.alert_price_changes, "price-changes"
    )


def stream_flag_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate messages that a producer retry published at a new offset."""
    return _run_in_arrival_order(
        ShopReader(spark, data_dir), alerts.flag_resends, "resends"
    )


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and invalid messages by topic partition and arrival hour."""
    messages_df = ShopReader(spark, data_dir).message_stream()
    output_dir = new_scratch_path(spark, "topic-health")
    return health.maintain_topic_health(
        messages_df, f"{output_dir}/hours", Progress(f"{output_dir}/progress")
    )


def _run_in_arrival_order(
    reader: ShopReader,
    job: Callable[[DataFrame, str, Progress], DataFrame],
    job_name: str,
) -> DataFrame:
    """Replay retained messages in two batches by arrival time, resuming ``job`` for the second."""
    scratch_dir = new_scratch_path(reader.spark, job_name)

    def run_job(messages_df: DataFrame) -> DataFrame:
        return job(
            messages_df, f"{scratch_dir}/result", Progress(f"{scratch_dir}/progress")
        )

    return replay_by_arrival(
        reader.order_messages(), run_job, f"{scratch_dir}/topic", batches=2
    )
