"""Hourly revenue aggregated directly from the order message stream.

Running totals are stored in a table instead of executor state. No watermark is needed to bound
them, so late sales are never silently dropped, and the catalogue join can pre-aggregate before the
shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom import schemas
from orderloom.functions import clock, order_time
from orderloom.functions.amounts import line_revenue
from orderloom.operators.clock_hours import (
    HOURLY_AGGREGATE_COLUMNS,
    add_hourly_revenue,
    hourly_revenue,
    pivot_hourly_revenue,
)
from orderloom.operators.hour_of_day import product_totals, with_day_and_hour
from orderloom.operators.messages import decode_order_items, message_sales
from orderloom.operators.sales import hour_start
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.report_tables import (
    hourly_revenue_table,
    product_hours_table,
    wide_hours_table,
)
from orderloom.sources.tables import Table
from orderloom.streaming.runner import Progress, run_batches
from orderloom.workspace import materialize


def maintain_hourly_revenue(
    messages: DataFrame,
    read_products: Callable[[], DataFrame],
    path: str,
    progress: Progress,
) -> DataFrame:
    """Incrementally update sales and revenue per clock hour and category; return the table.

    ``read_products`` is called for every batch, so a reloaded catalogue is used without a restart.
    """
    table = hourly_revenue_table(messages.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        increment_df = hourly_revenue(batch_df, read_products(), is_increment=True)
        table.merge(increment_df, add_hourly_revenue, batch_name)

    run_batches(
        message_sales(messages).select("product_id", *HOURLY_AGGREGATE_COLUMNS),
        write_batch,
        progress,
    )
    return table.read()


def keep_product_hours(messages: DataFrame, path: str, progress: Progress) -> DataFrame:
    """Incrementally update the hour-of-day report's totals in a :func:`product_hours_table`.

    Totals are stored per product so that reports can join against the catalogue at query time.
    Returns all items quarantined so far because of a malformed timestamp.
    """
    table = product_hours_table(messages.sparkSession, path)
    quarantine = BatchLog(
        messages.sparkSession, f"{path}/_unreadable", schemas.ORDER_ITEMS
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        items_df = materialize(batch_df)
        quarantine.append_once(items_df.filter(order_time.is_malformed()), batch_name)
        enriched_df = with_day_and_hour(items_df).withColumn("revenue", line_revenue())
        table.append_once(product_totals(enriched_df), batch_name)

    run_batches(decode_order_items(messages), write_batch, progress)
    return quarantine.read()


def report_closed_hours(
    messages: DataFrame,
    read_products: Callable[[], DataFrame],
    output_dir: str,
    progress: Progress,
    allowed_lateness: timedelta = clock.HOUR,
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
) -> DataFrame:
    """Append each hour's final pivoted row after ``allowed_lateness``; return the report.

    Windows close on broker arrival time, so producer clock skew cannot close one early. Writes the
    tables ``report``, ``running_totals`` and ``late_sales`` under ``output_dir``. Sales that arrive
    after their hour has closed or been reported go to ``late_sales``.
    """
    spark = messages.sparkSession
    report = wide_hours_table(spark, f"{output_dir}/report", categories)
    running_totals = hourly_revenue_table(spark, f"{output_dir}/running_totals")
    late_sales = Table(spark, f"{output_dir}/late_sales", schemas.POSITIONED_ITEMS)
    closes_at = clock.to_utc(
        col("hour_start") + clock.interval(clock.HOUR + allowed_lateness)
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        max_arrived_at = batch_df.agg(F.max("arrived_at")).first()[0]
        if max_arrived_at is None:
            return
        is_reported = lit(False)
        if (
            last_reported := report.read().agg(F.max("hour_start")).first()[0]
        ) is not None:
            is_reported = col("hour_start") <= clock.time_literal(last_reported)
        is_late = is_reported | (col("arrived_at") >= closes_at)

        columns = [*late_sales.schema.names, *HOURLY_AGGREGATE_COLUMNS, hour_start()]
        sales_df = materialize(message_sales(batch_df).select(columns))
        # Write the report last so a retried batch classifies late sales as the first attempt did.
        late_sales.append_once(sales_df.filter(is_late), batch_name)
        on_time_df = hourly_revenue(
            sales_df.filter(~is_late), read_products(), is_increment=True
        )
        running_totals.merge(on_time_df, add_hourly_revenue, batch_name)
        closed_hours_df = running_totals.read().filter(
            ~is_reported & (closes_at <= clock.time_literal(max_arrived_at))
        )
        report.append_new(
            pivot_hourly_revenue(closed_hours_df, categories), ["hour_start"]
        )

    run_batches(messages, write_batch, progress)
    return report.read()
