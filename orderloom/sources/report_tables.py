"""Report and aggregate tables shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom import schemas
from orderloom.operators.hour_of_day import product_totals
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.tables import PartitionedTable, partition_by_month


def wide_hours_table(
    spark: SparkSession,
    path: str,
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
) -> PartitionedTable:
    """Return the table keyed by ``hour_start``, with a lower-case revenue column per category."""
    schema = schemas.wide_report_schema(
        "hour_start TIMESTAMP_NTZ", [name.lower() for name in categories]
    )
    return PartitionedTable(spark, path, schema, partition_by_month("hour_start"))


def hourly_revenue_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the revenue table keyed by ``hour_start`` and category."""
    return PartitionedTable(
        spark, path, schemas.HOURLY_REVENUE, partition_by_month("hour_start")
    )


def product_hours_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the revenue table keyed by product, day of month and hour of day."""
    schema = "product_id BIGINT, day_of_month INT, hour_of_day INT, revenue DOUBLE"
    return BatchLog(
        spark, path, schema, product_totals, ordered_by=["hour_of_day", "product_id"]
    )
