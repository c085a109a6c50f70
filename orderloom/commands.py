"""Job entry points that run against a deployment's configured warehouse, topic and database.

Each public method of :class:`Commands` is a CLI subcommand, and its parameters are that command's
options. Streaming jobs checkpoint to ``_progress`` under their output path, so jobs that write to
the same table also share topic offsets.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.errors import SettingsError
from orderloom.functions.clock import wall_clock
from orderloom.operators import hour_of_day, pricing
from orderloom.plans import (
    catalog,
    clock_reports,
    database_report,
    hourly_report,
    order_items,
    publishing,
)
from orderloom.queries import all_queries
from orderloom.settings import Settings
from orderloom.sources.csv_files import read_csv_records
from orderloom.sources.database import Database
from orderloom.sources.shop import ShopReader
from orderloom.sources.tables import Table
from orderloom.streaming import alerts, health, ingest, products, revenue
from orderloom.streaming.runner import Progress

# Consumer-facing tables stored as logs, which hold superseded row versions alongside current ones.
LOGGED_TABLES = {
    "product_totals": products.product_totals_table,
    "selling/bursts": products.selling_runs_table,
}


class Commands:
    """The library's jobs, bound to a Spark session and a deployment's settings."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self._report = settings.report
        self._shop = ShopReader(spark, settings.warehouse)
        self._topic = settings.topic or self._shop.topic()

    def publish(self) -> None:
        """Price unsent order_drafts from the catalog CSV and publish them to the topic."""
        drafts = self._shop.order_drafts()
        prices = pricing.get_latest_prices(self._csv())
        warehouse = self._settings.warehouse
        publishing.publish_orders(
            drafts, prices, self._topic, warehouse, self._report.strict
        )

    def ingest(self, target: str | None = None, interval: str | None = None) -> None:
        """Append one typed row per delivered message to order_items."""
        ingest.ingest_order_items(
            self._messages(), *self._sink("order_items", target, interval)
        )

    def ingest_exactly_once(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Ingest messages into positioned_order_items exactly once per partition and offset."""
        sink = self._sink("positioned_order_items", target, interval)
        ingest.ingest_exactly_once(self._messages(), *sink)

    def ingest_with_quarantine(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Append valid messages to order_items and invalid ones to quarantined_messages."""
        items_path, stream_config = self._sink("order_items", target, interval)
        quarantine_path = self._shop.path("quarantined_messages")
        ingest.ingest_with_quarantine(
            self._messages(), items_path, quarantine_path, stream_config
        )

    def ingest_enriched(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Append each sale with its category and list price to enriched_sales."""
        sink = self._sink("enriched_sales", target, interval)
        ingest.ingest_enriched(self._messages(), self._shop.product_snapshots, *sink)

    def ingest_to_database(self, interval: str | None = None) -> None:
        """Append one typed row per delivered message to the database's order items table."""
        table = self._settings.database_tables.order_items
        stream_config = Progress(
            self._shop.path(f"_database_progress/{table}"), interval
        )
        ingest.ingest_to_database(
            self._messages(), self._database(), table, stream_config
        )

    def load_catalog(self, keep: bool = False) -> None:
        """Overwrite products with the catalog CSV, rejecting files that contain a bad record."""
        products_df = self._load_catalog()
        if keep:
            catalog.save_catalog_snapshot(
                products_df, self._shop.path("product_snapshots")
            )

    def check_catalog(self) -> None:
        """Write the CSV records that would abort their file's load to rejected_csv_records."""
        catalog.quarantine_bad_records(
            self._csv(), self._shop.path("rejected_csv_records")
        )

    def merge_catalog(self) -> None:
        """Merge catalog snapshots into keyed_products, retaining discontinued products."""
        snapshots = self._shop.product_snapshots()
        catalog.merge_catalog_snapshots(snapshots, self._shop.path("keyed_products"))

    def export_catalog(self, target: str) -> None:
        """Export products as CSV files to a new directory."""
        catalog.export_catalog(self._shop.products(), target)

    def hourly_report(self, run_at: datetime | None = None) -> None:
        """Reload the catalog and append the previous hour of day to hourly_sales_data."""
        run_at = wall_clock(run_at, self._report.zone)
        warehouse = self._settings.warehouse
        items = self._shop.order_items(for_hour=hour_of_day.reported_hour(run_at))
        hourly_report.run_hourly_job(
            items, self._csv(), warehouse, run_at, self._report
        )

    def ingest_and_report(self, run_at: datetime | None = None) -> None:
        """Ingest pending messages into order_items, then append to hourly_sales_data."""
        self._report_from_topic(hourly_report.ingest_and_report, "order_items", run_at)

    def total_and_report(self, run_at: datetime | None = None) -> None:
        """Aggregate pending messages into product_hours, then append to hourly_sales_data."""
        self._report_from_topic(hourly_report.total_and_report, "product_hours", run_at)

    def report_in_database(
        self, run_at: datetime | None = None, reload: bool = False
    ) -> None:
        """Append the previous hour of day to the report table in the database."""
        database = self._database()
        tables = self._settings.database_tables
        if reload:
            database_report.store_products(
                self._load_catalog(), database, tables.products
            )
        database_report.report_in_database(
            self._spark, database, run_at, tables, self._report
        )

    def screen_database(self) -> None:
        """Quarantine and count the database's order items with unparseable timestamps."""
        database = self._database()
        tables = self._settings.database_tables
        database_report.screen_timestamps(
            self._spark, database, tables, self._report.strict
        )

    def create_report_table(self) -> None:
        """Create the report table in the database if it does not exist."""
        table = self._settings.database_tables.report
        database_report.create_report_table(
            self._spark, self._database(), table, self._report
        )

    def import_order_items(self, target: str | None = None) -> None:
        """Import the database's order items into order_items so that every job can read them."""
        table = self._settings.database_tables.order_items
        path = target or self._shop.path("order_items")
        database_report.import_order_items(self._spark, self._database(), table, path)

    def rebuild_scheduled_reports(self) -> None:
        """Add a report row to hourly_sales_by_run for each run in report_runs."""
        runs = self._shop.report_runs()
        inputs = self._sales_into("hourly_sales_by_run")
        hourly_report.rebuild_scheduled_reports(runs, *inputs, self._report.categories)

    def report_previous_hour(self, run_at: datetime | None = None) -> None:
        """Upsert the previous clock hour into clock_hour_sales."""
        inputs = self._sales_into("clock_hour_sales")
        report = self._report
        clock_reports.report_previous_hour(
            *inputs, run_at, report.zone, report.categories
        )

    def catch_up(self, first_hour: datetime, last_hour: datetime) -> None:
        """Backfill clock_hour_sales with the hours not covered by any run in report_runs."""
        runs = self._shop.report_runs()
        inputs = self._sales_into("clock_hour_sales")
        clock_reports.backfill_missed_hours(
            runs, *inputs, first_hour, last_hour, self._report.categories
        )

    def restate(self) -> None:
        """Recompute the hours in clock_hour_sales that gain sales from repaired timestamps."""
        inputs = (self._shop.order_items(), self._shop.products())
        report = self._report
        paths = map(self._shop.path, ["clock_hour_sales", "unrepairable_order_items"])
        clock_reports.restate_repaired_hours(
            *inputs, *paths, report.categories, report.strict
        )

    def backfill(self, dates: Sequence[date] = ()) -> None:
        """Backfill hourly_sales_history with every clock hour of the stored history."""
        inputs = self._sales_into("hourly_sales_history")
        clock_reports.backfill(*inputs, dates, self._report.categories)

    def report_all_categories(self) -> None:
        """Upsert every clock hour into all_category_sales, with a column for each category."""
        clock_reports.report_all_categories(*self._sales_into("all_category_sales"))

    def keep_hourly_revenue(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Incrementally update hourly_revenue from the topic, by clock hour and category."""
        sink = self._sink("hourly_revenue", target, interval)
        revenue.maintain_hourly_revenue(self._messages(), self._shop.products, *sink)

    def report_closed_hours(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Append each hour's final row to closed_hours/report once it has closed."""
        sink = self._sink("closed_hours", target, interval)
        categories = self._report.categories
        messages = self._messages()
        read_products = self._shop.products
        revenue.report_closed_hours(
            messages, read_products, *sink, categories=categories
        )

    def keep_product_totals(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Maintain each product's running totals and latest price in product_totals."""
        sink = self._sink("product_totals", target, interval)
        products.keep_product_totals(self._messages(), *sink)

    def keep_trending_products(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Keep the best sellers of every sliding hour in trending/ranking."""
        products.keep_trending_products(
            self._messages(), *self._sink("trending", target, interval)
        )

    def keep_selling_bursts(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Keep each product's bursts of closely spaced sales in selling/bursts."""
        products.keep_selling_bursts(
            self._messages(), *self._sink("selling", target, interval)
        )

    def snapshot(self, table: str, target: str) -> None:
        """Export the current rows of a streaming job's log-structured table to a new directory."""
        LOGGED_TABLES[table](self._spark, self._shop.path(table)).read().write.parquet(
            target
        )

    def alert_price_changes(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Append each change in a product's charged price to price_changes/alerts."""
        alerts.alert_price_changes(
            self._messages(), *self._sink("price_changes", target, interval)
        )

    def flag_resends(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Append each message that a sender's retry repeated to retries/resends."""
        alerts.flag_resends(self._messages(), *self._sink("retries", target, interval))

    def keep_topic_health(
        self, target: str | None = None, interval: str | None = None
    ) -> None:
        """Maintain hourly volume and invalid-message metrics per partition in topic_health."""
        health.maintain_topic_health(
            self._messages(), *self._sink("topic_health", target, interval)
        )

    def extract(self, first_mark: datetime, run_at: datetime | None = None) -> None:
        """Append the items sold since the last extraction to extracted_order_items."""
        items = self._shop.order_items()
        path = self._shop.path("extracted_order_items")
        order_items.extract_incremental(
            items, path, first_mark, run_at, self._report.zone
        )

    def archive(self) -> None:
        """Rewrite order_items into archived_order_items, partitioned by sale date."""
        paths = map(self._shop.path, ["archived_order_items", "undated_order_items"])
        order_items.archive(self._shop.order_items(), *paths)

    def repair_timestamps(self) -> None:
        """Copy order_items with repaired timestamps to repaired_order_items."""
        paths = map(
            self._shop.path, ["repaired_order_items", "unrepairable_order_items"]
        )
        order_items.repair_timestamps(self._shop.order_items(), *paths)

    def recover_lost(self) -> None:
        """Append sales that are retained on the topic but missing from order_items."""
        order_items.recover_missing_items(
            self._topic.read(self._spark), self._shop.path("order_items")
        )

    def rescue_quarantined(self) -> None:
        """Reprocess quarantined messages and add the repairable ones to rescued_order_items."""
        path = self._shop.path("quarantined_messages")
        quarantined_df = Table(self._spark, path, schemas.QUARANTINED_MESSAGES).read()
        order_items.reprocess_quarantined(
            quarantined_df, self._shop.path("rescued_order_items")
        )

    def query(self, name: str, target: str | None = None) -> None:
        """Run a predefined query on the warehouse; preview the result or write it in full."""
        result = all_queries()[name](self._spark, self._settings.warehouse)
        if target is None:
            result.show(truncate=False)
        else:
            result.write.parquet(target)

    def _messages(self) -> DataFrame:
        return self._topic.stream(self._spark)

    def _csv(self) -> DataFrame:
        if self._settings.catalog_csv is None:
            return self._shop.product_csv()
        return read_csv_records(self._spark, self._settings.catalog_csv)

    def _database(self) -> Database:
        if self._settings.database is None:
            raise SettingsError("This job needs a [database] section in the settings.")
        return self._settings.database

    def _sink(
        self, name: str, target: str | None, interval: str | None
    ) -> tuple[str, Progress]:
        path = target or self._shop.path(name)
        return path, Progress(f"{path}/_progress", interval)

    def _sales_into(self, name: str) -> tuple[DataFrame, DataFrame, str]:
        stored_items = self._shop.order_items()
        warehouse = self._settings.warehouse
        items = hourly_report.reported_items(stored_items, warehouse, self._report)
        return items, self._shop.products(), self._shop.path(name)

    def _load_catalog(self) -> DataFrame:
        paths = map(self._shop.path, ["products", "refused_catalog_files"])
        return catalog.load_catalog(self._csv(), *paths, self._report.strict).products

    def _report_from_topic(self, job, sink_table: str, run_at: datetime | None) -> None:
        warehouse = self._settings.warehouse
        checkpoint = f"{warehouse}/{sink_table}/_progress"
        job(
            self._messages(),
            self._shop.products(),
            warehouse,
            checkpoint,
            run_at,
            self._report,
        )
