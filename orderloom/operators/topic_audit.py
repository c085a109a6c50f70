"""Audits of the retained order topic: schema drift, offset gaps, lateness and reconciliation.

All audits deduplicate redelivered messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sha2,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
)

from orderloom.functions import clock, json_values, order_time
from orderloom.functions.evaluation import expand_struct_once
from orderloom.operators.joins import join_dimension
from orderloom.operators.messages import decode_messages, message_sales
from orderloom.operators.ordering import (
    assign_range_buckets,
    filter_with_previous_row,
    with_running_totals,
)
from orderloom.operators.sales import extract_sales
from orderloom.schemas import ARRIVAL_ORDER, ORDER_ITEM_COLUMNS, POSITION
from orderloom.workspace import materialize

# Each topic partition is scanned for gaps in blocks of 65,536 offsets.
_OFFSET_BLOCK_BITS = 16


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level field and JSON type.

    Messages are grouped by JSON skeleton first, so each skeleton is parsed once per date. If a
    message has duplicate field names, the last occurrence is used.
    """
    skeleton = json_values.json_skeleton(col("value"))
    skeleton_counts = (
        messages.select(*POSITION, _arrival_date(), skeleton.alias("text"))
        .distinct()
        .groupBy("arrival_date", "text")
        .count()
    )
    framed = json_values.parse_framed(col("text"), "MAP<STRING, STRING>")
    members = json_values.extract_framed_object(col("framed"), col("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    fields = posexplode(members).alias("index", "field_name", "field")
    return (
        skeleton_counts.select(
            "*", expand_struct_once(struct(framed.alias("framed"), digest))
        )
        .select("arrival_date", "digest", "count", fields)
        .groupBy("arrival_date", "digest", "count", "field_name")
        .agg(max_by(json_values.json_type(col("field")), "index").alias("json_type"))
        .groupBy("arrival_date", "field_name", "json_type")
        .agg(F.sum("count").alias("message_count"))
        .withColumn("declared", col("field_name").isin(*ORDER_ITEM_COLUMNS))
    )


def detect_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive delivered messages in each partition."""
    offset = col("msg_offset")
    previous_offset = col("previous.msg_offset")
    block = struct("partition_id", shiftright(offset, _OFFSET_BLOCK_BITS))
    delivered = messages.select(*ARRIVAL_ORDER).distinct().withColumn("piece", block)
    gaps = filter_with_previous_row(
        delivered, ["partition_id"], ["msg_offset"], offset > previous_offset + 1
    )
    return gaps.select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        col("previous.arrived_at").alias("arrived_before"),
        col("arrived_at").alias("arrived_after"),
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date and delay since event time, rounded to the nearest hour."""
    arrival_seconds = clock.epoch_seconds(clock.to_shop_time(col("arrived_at")))
    delays = (
        decode_messages(messages)
        .filter(order_time.is_valid())
        .select(
            *POSITION,
            _arrival_date(),
            (arrival_seconds - order_time.epoch_seconds()).alias("delay"),
        )
        .distinct()
    )
    half_hour = clock.SECONDS_PER_HOUR // 2
    delay_hours = floor((col("delay") + half_hour) / clock.SECONDS_PER_HOUR)
    return delays.groupBy("arrival_date", delay_hours.alias("delay_hours")).agg(
        count("*").alias("message_count"),
        F.min("delay").alias("min_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def compute_lateness_costs(
    messages: DataFrame, thresholds_minutes: Sequence[int]
) -> DataFrame:
    """Return the sales and revenue an hourly report would miss at each allowed-lateness threshold.

    A sale is late if it arrives at least that many minutes after its clock hour ends. All
    thresholds are evaluated in one pass.
    """
    hour = clock.SECONDS_PER_HOUR
    hour_end = clock.floor_to_interval(col("sold_second"), hour) + hour
    arrival_seconds = clock.epoch_seconds(clock.to_shop_time(col("arrived_at")))
    sales = message_sales(messages).select(
        *POSITION, "revenue", (arrival_seconds - hour_end).alias("wait")
    )

    def build_cost_struct(minutes: int) -> Column:
        is_late = col("wait") >= minutes * 60
        return struct(
            lit(minutes).alias("allowed_minutes"),
            count_if(is_late).alias("late_sales"),
            try_divide(count_if(is_late), count("*")).alias("late_share"),
            coalesce(F.sum(when(is_late, col("revenue"))), lit(0.0)).alias(
                "late_revenue"
            ),
        )

    costs = array(*map(build_cost_struct, thresholds_minutes))
    return sales.distinct().agg(costs.alias("costs")).select(inline("costs"))


def reconcile(messages: DataFrame, items: DataFrame) -> DataFrame:
    """Count sales per day that are in both sources, only in the topic and only in the table.

    Order items have no id, so sales are matched on all four order item columns.
    """
    topic_count = col("in_topic")
    table_count = col("in_table")
    matched = least(topic_count, table_count)
    return (
        _count_sale_occurrences(materialize(_distinct_sales(messages)), items)
        .groupBy("sale_date")
        .agg(
            F.sum(matched).alias("matched"),
            F.sum(topic_count - matched).alias("only_in_topic"),
            F.sum(table_count - matched).alias("only_in_table"),
        )
    )


def find_missing_order_items(messages: DataFrame, items: DataFrame) -> DataFrame:
    """Return the topic's sales that are missing from ``items``, with their partition and offset.

    Most sales have a single message, so comparing counts is enough. When several messages have the
    same values, stored rows match the earliest ones, so sorting is needed only if any are stored.
    """
    topic_sales = materialize(_distinct_sales(messages))
    topic_count = col("in_topic")
    table_count = col("in_table")
    shortfalls = materialize(
        _count_sale_occurrences(topic_sales, items).filter(topic_count > table_count)
    )

    duplicate_keys = shortfalls.filter(topic_count > 1).select(
        *ORDER_ITEM_COLUMNS, table_count
    )
    duplicates = materialize(
        join_dimension(topic_sales, duplicate_keys, ORDER_ITEM_COLUMNS, "inner")
    )
    numbered = with_running_totals(
        assign_range_buckets(
            duplicates.filter(table_count > 0), *ORDER_ITEM_COLUMNS, *ARRIVAL_ORDER
        ),
        keys=ORDER_ITEM_COLUMNS,
        order=ARRIVAL_ORDER,
        amounts={"copy_no": lit(1)},
    )
    columns = [*POSITION, *ORDER_ITEM_COLUMNS]
    return (
        shortfalls.filter(topic_count == 1)
        .select(columns)
        .union(duplicates.filter(table_count == 0).select(columns))
        .union(numbered.filter(col("copy_no") > table_count).select(columns))
    )


def _count_sale_occurrences(topic_sales: DataFrame, items: DataFrame) -> DataFrame:
    """Count occurrences per date and sale as ``in_topic`` and ``in_table``.

    The returned partition and offset are meaningful only for sales with a single message.

    The table has much more history than the topic. Sales on dates absent from the topic cannot
    match, so their values are set to null and they are shuffled as one count per date.
    """
    topic_sales = topic_sales.withColumn("sale_date", order_time.date())
    topic_dates = materialize(
        topic_sales.select("sale_date", lit(True).alias("can_match")).distinct()
    )
    table_sales = join_dimension(
        extract_sales(items), topic_dates, ["sale_date"], "left"
    ).select(
        "sale_date",
        *(when(col("can_match"), col(name)).alias(name) for name in ORDER_ITEM_COLUMNS),
    )
    return (
        topic_sales.unionByName(table_sales, allowMissingColumns=True)
        .groupBy("sale_date", *ORDER_ITEM_COLUMNS)
        .agg(
            count("msg_offset").alias("in_topic"),
            count_if(col("msg_offset").isNull()).alias("in_table"),
            *(F.min(name).alias(name) for name in POSITION),
        )
    )


def _distinct_sales(messages: DataFrame) -> DataFrame:
    return (
        message_sales(messages).select(*ARRIVAL_ORDER, *ORDER_ITEM_COLUMNS).distinct()
    )


def _arrival_date() -> Column:
    return col("arrived_at").cast("date").alias("arrival_date")
