"""Jobs that repair, extract, archive and recover stored order items."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderloom import schemas
from orderloom.functions import clock, order_time
from orderloom.operators.messages import recover_quarantined_sales
from orderloom.operators.quality import timestamp_repairs
from orderloom.operators.topic_audit import find_missing_order_items
from orderloom.sources.order_table import OrderTable
from orderloom.sources.tables import PartitionedTable, Table, partition_by_date
from orderloom.workspace import materialize

log = logging.getLogger(__name__)


def repair_timestamps(
    items: DataFrame, repaired_path: str, unrepairable_path: str
) -> DataFrame:
    """Write a copy of the items with valid or repaired timestamps, and quarantine the rest.

    Each item goes to exactly one of the two tables; items with a null timestamp are quarantined.
    Returns each unparseable timestamp string with its row count and repaired value.
    """
    spark = items.sparkSession
    repaired_timestamp = order_time.repair_timestamp()
    invalid_items = materialize(items.filter(~order_time.is_valid()))
    repaired_items = invalid_items.withColumn("timestamp", repaired_timestamp).dropna(
        subset="timestamp"
    )
    valid_items = items.filter(order_time.is_valid())
    Table(spark, repaired_path, schemas.ORDER_ITEMS).replace(
        valid_items.union(repaired_items)
    )
    Table(spark, unrepairable_path, schemas.ORDER_ITEMS).replace(
        invalid_items.filter(repaired_timestamp.isNull())
    )
    return timestamp_repairs(invalid_items)


def extract_incremental(
    items: DataFrame,
    path: str,
    initial_watermark: datetime,
    run_at: datetime | None = None,
    zone: str = clock.SHOP_ZONE,
) -> DataFrame:
    """Append items sold from the stored watermark up to the hour of ``run_at``; return the extract.

    The watermark, in ``_marks/log`` under the table path, advances only after the rows are written.
    If a run fails before that, the retry reuses its run number and overwrites its output.
    """
    spark = items.sparkSession
    extract = Table(spark, path, f"run_no INT, {schemas.ORDER_ITEMS}")
    watermarks = Table(spark, f"{path}/_marks/log", "run_no INT, mark TIMESTAMP_NTZ")
    last_run, last_watermark = (
        watermarks.read().agg(F.max("run_no"), F.max("mark")).first()
    )
    run_no = (last_run or 0) + 1
    start = last_watermark or clock.wall_clock(initial_watermark, zone)
    end = clock.start_of_hour(clock.wall_clock(run_at, zone))

    if start < end:
        new_items = items.filter(
            order_time.is_between(start, end) & order_time.is_valid()
        )
        extract.put_batch(new_items.withColumn("run_no", lit(run_no)), str(run_no))
        new_watermark = {"run_no": lit(run_no), "mark": clock.time_literal(end)}
        watermarks.append(spark.range(1, numPartitions=1).withColumns(new_watermark))
        log.info("Run %d extracted the items from %s until %s", run_no, start, end)
    return extract.read()


def archive(items: DataFrame, archive_path: str, quarantine_path: str) -> DataFrame:
    """Archive items by sale date with a parsed timestamp; quarantine those without a valid one.

    Date partitions present in ``items`` are overwritten. The quarantine keeps its existing rows and
    only missing occurrences are appended. Returns a per-date summary of the stored data, with
    quarantined rows under a null date.
    """
    spark = items.sparkSession
    schema = f"{schemas.ORDER_ITEMS}, sold_at TIMESTAMP_NTZ"
    archive_table = PartitionedTable(
        spark, archive_path, schema, partition_by_date("sold_at", "sale_date")
    )
    sold_at = clock.from_epoch(order_time.epoch_seconds())
    archive_table.replace_partitions(
        items.filter(order_time.is_valid()).withColumn("sold_at", sold_at)
    )
    quarantine = Table(spark, quarantine_path, schemas.ORDER_ITEMS)
    invalid_items = items.filter(~order_time.is_valid()).select(
        *schemas.ORDER_ITEM_COLUMNS
    )
    quarantine.append(invalid_items.exceptAll(quarantine.read()))

    stored_items = archive_table.read().unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    return stored_items.groupBy(col("sold_at").cast("date").alias("sale_date")).agg(
        count("*").alias("item_rows"),
        coalesce(F.sum("quantity"), lit(0)).alias("units"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )


def recover_missing_items(messages: DataFrame, path: str) -> DataFrame:
    """Append and return the retained topic's sales that are missing from the table at ``path``."""
    spark = messages.sparkSession
    missing_items = materialize(
        find_missing_order_items(messages, OrderTable(spark, path).read())
    )
    Table(spark, path, schemas.ORDER_ITEMS).append(missing_items)
    return missing_items


def reprocess_quarantined(quarantine: DataFrame, path: str) -> DataFrame:
    """Append recoverable quarantined messages to the table at ``path`` and return the table.

    Each partition and offset is stored once, with its quarantine ``reason``, so the job is safe to
    rerun as the quarantine grows.
    """
    table = Table(
        quarantine.sparkSession, path, f"{schemas.POSITIONED_ITEMS}, reason STRING"
    )
    recovered = (
        recover_quarantined_sales(quarantine).select(table.schema.names).distinct()
    )
    table.append(recovered.join(table.read(), list(schemas.POSITION), "left_anti"))
    return table.read()
