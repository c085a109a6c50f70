"""Maintenance queries that repair, extract, archive and recover order items."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.plans import order_items
from orderloom.sources.shop import ShopReader
from orderloom.sources.tables import Table
from orderloom.workspace import new_scratch_path


def normalize_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the items with repaired timestamps and return the outcome for each unparseable value."""
    items = ShopReader(spark, data_dir).order_items()
    scratch_dir = new_scratch_path(spark, "repair")
    return order_items.repair_timestamps(
        items, f"{scratch_dir}/order_items", f"{scratch_dir}/unrepairable"
    )


def extract_new_order_items(
    spark: SparkSession,
    data_dir: str,
    first_mark: datetime = datetime(2024, 6, 10, 18),
    run_times: Sequence[datetime] = (
        datetime(2024, 7, 15, 10, 30),
        datetime(2024, 7, 29, 0, 30),
    ),
) -> DataFrame:
    """Return the extract after incremental runs, each resuming from the last high-water mark."""
    items = ShopReader(spark, data_dir).order_items()
    path = new_scratch_path(spark, "extract")
    extracts = [
        order_items.extract_incremental(items, path, first_mark, run_at)
        for run_at in run_times
    ]
    return extracts[-1]


def archive_order_items_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the items with parsed timestamps, partitioned by sale date, and return a summary."""
    items = ShopReader(spark, data_dir).order_items()
    scratch_dir = new_scratch_path(spark, "archive")
    return order_items.archive(
        items, f"{scratch_dir}/archive", f"{scratch_dir}/quarantine"
    )


def recover_lost_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the order items from the retained topic and return the recovered items."""
    shop = ShopReader(spark, data_dir)
    scratch_table = Table(
        spark, new_scratch_path(spark, "recover"), schemas.ORDER_ITEMS
    )
    scratch_table.append(shop.order_items())
    return order_items.recover_missing_items(shop.order_messages(), scratch_table.path)
