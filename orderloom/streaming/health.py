"""Streaming throughput and data quality metrics of the order topic, for dashboards and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, length, lit

from orderloom.functions import clock
from orderloom.operators.messages import judge_messages
from orderloom.operators.sales import sum_columns
from orderloom.sources.tables import PartitionedTable, partition_by_date
from orderloom.streaming.runner import Progress, run_batches

PARTITION_HEALTH_SCHEMA = (
    "arrival_hour TIMESTAMP_NTZ, partition_id BIGINT, message_count BIGINT, bad_messages BIGINT, "
    "value_bytes BIGINT, first_offset BIGINT, last_offset BIGINT"
)


def maintain_topic_health(
    messages: DataFrame, path: str, config: Progress
) -> DataFrame:
    """Count messages, bytes and invalid messages per partition and UTC hour; return the table.

    Each batch is merged into the stored hourly totals, so counts are unaffected by consumer lag.
    """
    partitioning = partition_by_date("arrival_hour", "arrival_date", is_small=True)
    table = PartitionedTable(
        messages.sparkSession, path, PARTITION_HEALTH_SCHEMA, partitioning
    )
    arrived_at = col("arrived_at")
    message_metrics_df = judge_messages(messages).select(
        clock.hour_to_timestamp(arrived_at.cast("date"), hour(arrived_at)).alias(
            "arrival_hour"
        ),
        "partition_id",
        lit(1).alias("message_count"),
        col("reason").isNotNull().cast("int").alias("bad_messages"),
        coalesce(length("value"), lit(0)).alias("value_bytes"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.merge(
            _aggregate_health_metrics(batch_df),
            lambda existing_df, new_df: _aggregate_health_metrics(
                existing_df.union(new_df)
            ),
            batch_name,
        )

    run_batches(message_metrics_df, write_batch, config)
    return table.read()


def _aggregate_health_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("arrival_hour", "partition_id").agg(
        *sum_columns("message_count", "bad_messages", "value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
