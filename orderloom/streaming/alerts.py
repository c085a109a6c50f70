"""Alerts that compare consecutive messages per key. The stream must be in arrival order.

A per-key stateful function would send all messages for a hot key (a best seller or a heavily
duplicated value) through a single task. To avoid that skew, these jobs compare consecutive rows in
range buckets and persist only the latest message per key in a state table between batches.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, max_by, sha2, struct, unhex

from orderloom.functions import clock
from orderloom.operators.joins import join_dimension, prune_dimension
from orderloom.operators.messages import message_sales
from orderloom.operators.ordering import assign_range_buckets, filter_with_previous_row
from orderloom.schemas import ARRIVAL, ARRIVAL_ORDER, POSITION
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.tables import (
    PartitionedTable,
    Table,
    partition_by_date,
    partition_by_hash,
)
from orderloom.streaming.runner import Progress, run_batches
from orderloom.workspace import materialize

PRICE_CHANGES_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, product_id BIGINT, arrived_at TIMESTAMP_NTZ, "
    "old_price FLOAT, new_price FLOAT"
)
PRICED_ARRIVALS_SCHEMA = f"product_id BIGINT, {ARRIVAL}, price_per_unit FLOAT"
RESENDS_SCHEMA = f"{ARRIVAL}, previous_partition_id BIGINT, previous_offset BIGINT"


def alert_price_changes(
    messages: DataFrame, folder: str, progress: Progress
) -> DataFrame:
    """Append an alert for each sale whose price differs from its product's previous sale.

    Writes the tables ``alerts`` (returned), ``last_sales`` and ``out_of_order`` under ``folder``.
    Sales that arrived before their product's last recorded sale cannot be compared and go to
    ``out_of_order``. These come from lagging partitions or redelivery of old messages.
    """
    spark = messages.sparkSession
    alerts = Table(spark, f"{folder}/alerts", PRICE_CHANGES_SCHEMA)
    out_of_order = Table(spark, f"{folder}/out_of_order", PRICED_ARRIVALS_SCHEMA)
    get_latest = partial(_get_latest_arrivals, keys=["product_id"])
    last_sales = BatchLog(
        spark,
        f"{folder}/last_sales",
        PRICED_ARRIVALS_SCHEMA,
        get_latest,
        ["product_id"],
    )
    arrival = struct(*ARRIVAL_ORDER)
    price = col("price_per_unit")
    last_arrival = struct(*(col(f"last_{name}").alias(name) for name in ARRIVAL_ORDER))
    old_price = coalesce("previous.price_per_unit", "last_price_per_unit")
    rename_map = {
        column: f"last_{column}" for column in [*ARRIVAL_ORDER, "price_per_unit"]
    }

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        sales_df = materialize(batch_df.distinct())
        state_df = materialize(
            get_latest(prune_dimension(last_sales.changes(), sales_df, "product_id"))
        )
        joined_df = join_dimension(
            sales_df, state_df.withColumnsRenamed(rename_map), ["product_id"], "left"
        )
        new_sales_df = joined_df.filter(arrival > last_arrival)
        changes_df = _filter_with_previous_arrival(
            new_sales_df, "product_id", where=price != old_price
        )
        alerts.append_once(
            changes_df.withColumns({"old_price": old_price, "new_price": price}),
            batch_name,
        )
        out_of_order.append_once(joined_df.filter(arrival < last_arrival), batch_name)
        last_sales.append_once(get_latest(sales_df), batch_name)

    run_batches(
        message_sales(messages).select(last_sales.schema.names), write_batch, progress
    )
    return alerts.read()


def flag_resends(
    messages: DataFrame,
    folder: str,
    progress: Progress,
    within: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Flag payloads already seen at a different partition or offset at most ``within`` earlier.

    Writes the tables ``resends`` (returned) and ``recent`` under ``folder``. ``recent`` retains only
    the last ``within`` of history. Payloads are compared by SHA-256 digest.
    """
    spark = messages.sparkSession
    resends = PartitionedTable(
        spark,
        f"{folder}/resends",
        RESENDS_SCHEMA,
        partition_by_date("arrived_at", "arrival_date"),
    )
    recent_digests = PartitionedTable(
        spark,
        f"{folder}/recent",
        f"digest BINARY, {ARRIVAL}",
        partition_by_hash("digest", 1),
    )
    arrived_at = col("arrived_at")
    lookback = clock.interval(within)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        combined_df = materialize(batch_df.union(recent_digests.read()).distinct())
        is_resend = arrived_at <= col("previous.arrived_at") + lookback
        resends_df = _filter_with_previous_arrival(
            combined_df, "digest", where=is_resend
        ).withColumns(
            {
                "previous_partition_id": col("previous.partition_id"),
                "previous_offset": col("previous.msg_offset"),
            }
        )
        resends.append_new(resends_df, POSITION)
        if (
            max_arrived_at := combined_df.agg(F.max(arrived_at)).first()[0]
        ) is not None:
            unexpired_df = combined_df.filter(
                arrived_at >= clock.time_literal(max_arrived_at) - lookback
            )
            recent_digests.replace_partitions(
                _get_latest_arrivals(unexpired_df, ["digest"])
            )

    digests_df = messages.filter(length("value") > 0).withColumn(
        "digest", unhex(sha2("value", 256))
    )
    run_batches(digests_df.select(recent_digests.schema.names), write_batch, progress)
    return resends.read()


def _filter_with_previous_arrival(
    rows: DataFrame, key: str, where: Column
) -> DataFrame:
    """Filter by ``where``, which can reference the key's previous row in arrival order."""
    return filter_with_previous_row(
        assign_range_buckets(rows, key, *ARRIVAL_ORDER), [key], ARRIVAL_ORDER, where
    )


def _get_latest_arrivals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by arrival order."""
    latest_row = max_by(struct(*rows.columns), struct(*ARRIVAL_ORDER))
    return rows.groupBy(*keys).agg(latest_row.alias("last")).select("last.*")
