"""Queries for the hourly category revenue reports and their intermediate steps.

Naive run times are interpreted in the shop's time zone.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom import schemas
from orderloom.functions.clock import SHOP_ZONE, time_literal
from orderloom.operators import clock_hours, hour_of_day, sales
from orderloom.plans import clock_reports, database_report, hourly_report
from orderloom.sources.embedded import embedded_database
from orderloom.sources.report_tables import wide_hours_table
from orderloom.sources.shop import ShopReader
from orderloom.workspace import materialize, new_scratch_path


def hourly_sales_report(
    spark: SparkSession, data_dir: str, run_at: datetime = datetime(2024, 7, 15, 10, 30)
) -> DataFrame:
    """Run the hourly job: reload the catalogue from CSV and report the previous hour of day."""
    shop = ShopReader(spark, data_dir)
    warehouse = new_scratch_path(spark, "hourly-report")
    run = hourly_report.run_hourly_job(
        shop.order_items(), shop.product_csv(), warehouse, run_at
    )
    return _lower_case_columns(run.report)


def topic_to_hourly_report(
    spark: SparkSession, data_dir: str, run_at: datetime = datetime(2024, 8, 12, 21, 5)
) -> DataFrame:
    """Ingest the topic into a table, then build the hourly report from that table."""
    shop = ShopReader(spark, data_dir)
    warehouse = new_scratch_path(spark, "topic-report")
    run = hourly_report.ingest_and_report(
        shop.message_stream(),
        shop.products(),
        warehouse,
        f"{warehouse}/progress",
        run_at,
    )
    return _lower_case_columns(run.report)


def hourly_report_from_totals(
    spark: SparkSession, data_dir: str, run_at: datetime = datetime(2024, 8, 12, 21, 5)
) -> DataFrame:
    """Build the hourly report from the topic's running totals, without rescanning orders."""
    shop = ShopReader(spark, data_dir)
    warehouse = new_scratch_path(spark, "totals-report")
    run = hourly_report.total_and_report(
        shop.message_stream(),
        shop.products(),
        warehouse,
        f"{warehouse}/progress",
        run_at,
    )
    return _lower_case_columns(run.report)


def hourly_report_in_database(
    spark: SparkSession, data_dir: str, run_at: datetime = datetime(2024, 7, 15, 21, 5)
) -> DataFrame:
    """Build the hourly report with both inputs and the report table in an embedded database."""
    shop = ShopReader(spark, data_dir)
    tables = database_report.DatabaseTables()
    with embedded_database(spark) as database:
        database_report.store_order_items(
            shop.order_items(), database, tables.order_items
        )
        database_report.store_products(shop.products(), database, tables.products)
        database_report.create_report_table(spark, database, tables.report)
        report = database_report.report_in_database(spark, database, run_at, tables)
        return materialize(_lower_case_columns(report))


def screen_database_timestamps(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Validate timestamps in an embedded database ``runs`` times and return quarantined items."""
    items = ShopReader(spark, data_dir).order_items()
    tables = database_report.DatabaseTables()
    with embedded_database(spark) as database:
        database_report.store_order_items(items, database, tables.order_items)
        for _ in range(runs):
            quarantined = database_report.screen_timestamps(spark, database, tables)
        return materialize(quarantined)


def hourly_report_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report table from the run log, reproducing its delays, reruns and gaps."""
    shop = ShopReader(spark, data_dir)
    report = hourly_report.rebuild_scheduled_reports(
        shop.report_runs(),
        shop.order_items(),
        shop.products(),
        new_scratch_path(spark, "scheduled-runs"),
    )
    return _lower_case_columns(report)


def hourly_report_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged run's reported category revenue with the actuals for that clock hour."""
    shop = ShopReader(spark, data_dir)
    return clock_hours.compare_report_to_actuals(
        shop.report_runs(), shop.order_items(), shop.products()
    )


def latest_order_items(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = datetime(2024, 7, 15, 2, 30, tzinfo=timezone.utc),
    zone: str = SHOP_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Return items for the previous hour of day, replacing the timestamp with day and hour."""
    items = ShopReader(spark, data_dir).order_items()
    return hour_of_day.latest_order_items(items, run_at, zone, strict)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category, day of month and hour of day over all stored order items."""
    shop = ShopReader(spark, data_dir)
    dated_items = hour_of_day.with_day_and_hour(shop.order_items())
    return hour_of_day.category_revenue(dated_items, shop.products())


def hourly_sales_pivot(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
) -> DataFrame:
    """Pivot revenue by category for all 24 hours of day, taking the maximum across days."""
    return hour_of_day.best_day_pivot(category_revenue(spark, data_dir), categories)


def order_items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to the catalogue to produce a typed detail table."""
    shop = ShopReader(spark, data_dir)
    return sales.join_items_to_products(shop.order_items(), shop.products())


def previous_hour_report(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (
        datetime(2024, 7, 15, 0, 30),
        datetime(2024, 7, 15, 10, 30),
        datetime(2024, 7, 15, 10, 45),
    ),
) -> DataFrame:
    """Return the clock-hour report after all runs. The defaults cover midnight and a rerun."""
    shop = ShopReader(spark, data_dir)
    path = new_scratch_path(spark, "previous-hour")
    for run_at in run_times:
        clock_reports.report_previous_hour(
            shop.order_items(), shop.products(), path, run_at
        )
    return wide_hours_table(spark, path).read()


def backfill_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide report for every clock hour in the history, partitioned by sale date."""
    shop = ShopReader(spark, data_dir)
    path = new_scratch_path(spark, "backfill")
    return clock_reports.backfill(shop.order_items(), shop.products(), path)


def catch_up_missed_hours(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = datetime(2024, 6, 14, 17),
    last_hour: datetime = datetime(2024, 7, 28, 23),
) -> DataFrame:
    """Backfill hours missed because of downtime, failures, delays or the midnight rollover."""
    shop = ShopReader(spark, data_dir)
    path = new_scratch_path(spark, "catch-up")
    return clock_reports.backfill_missed_hours(
        shop.report_runs(),
        shop.order_items(),
        shop.products(),
        path,
        first_hour,
        last_hour,
    )


def upsert_late_hourly_revenue(
    spark: SparkSession, data_dir: str, cut_utc: datetime = datetime(2024, 8, 5, 12, 30)
) -> DataFrame:
    """Store hourly revenue as of ``cut_utc``, upsert later arrivals and describe the changes."""
    shop = ShopReader(spark, data_dir)
    path = new_scratch_path(spark, "late-revenue")
    messages = shop.order_messages()
    products = shop.products()
    is_before_cutoff = col("arrived_at") < time_literal(cut_utc)
    before = materialize(
        clock_reports.merge_arrivals(messages.filter(is_before_cutoff), products, path)
    )
    after = clock_reports.merge_arrivals(
        messages.filter(~is_before_cutoff), products, path
    )
    return clock_hours.describe_merge(before, after)


def restate_report_after_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every clock hour, then restate the hours that gain sales from repaired timestamps."""
    shop = ShopReader(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "restated")
    items = shop.order_items()
    products = shop.products()
    path = f"{scratch_dir}/report"
    baseline = clock_hours.pivot_hourly_revenue(
        clock_hours.hourly_revenue(sales.extract_sales(items), products)
    )
    wide_hours_table(spark, path).upsert(baseline, ["hour_start"])
    return clock_reports.restate_repaired_hours(
        items, products, path, f"{scratch_dir}/unrepairable"
    )


def hourly_sales_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide report for every clock hour, with one column per catalogue category."""
    shop = ShopReader(spark, data_dir)
    path = new_scratch_path(spark, "all-categories")
    return clock_reports.report_all_categories(
        shop.order_items(), shop.products(), path
    )


def _lower_case_columns(report: DataFrame) -> DataFrame:
    return report.toDF(*(name.lower() for name in report.columns))
