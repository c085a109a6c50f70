"""Per-product aggregates from the order message stream. Late-arriving sales are never dropped.

Data that scales with the catalogue is stored in batch logs, so each batch writes rows only for the
products it contains.
"""

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    struct,
    unix_date,
)

from orderloom.functions import clock
from orderloom.operators.joins import join_dimension, prune_dimension
from orderloom.operators.messages import message_sales
from orderloom.operators.ordering import top_n_per_group
from orderloom.operators.sales import first_and_last_sale_aggs, sum_columns
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.tables import PartitionedTable, partition_by_date
from orderloom.streaming.runner import Progress, run_batches
from orderloom.workspace import materialize

PRODUCT_TOTALS_SCHEMA = (
    "product_id BIGINT, sale_count BIGINT, units BIGINT, revenue DOUBLE, "
    "last_sold_at TIMESTAMP_NTZ, last_price FLOAT"
)
QUARTER_HOUR_UNITS_SCHEMA = (
    "quarter_start TIMESTAMP_NTZ, product_id BIGINT, units BIGINT"
)
RANKING_SCHEMA = (
    "window_start TIMESTAMP_NTZ, place INT, product_id BIGINT, units BIGINT"
)
SALES_SESSIONS_SCHEMA = (
    "product_id BIGINT, first_sold_at TIMESTAMP_NTZ, last_sold_at TIMESTAMP_NTZ, "
    "sale_count BIGINT, units BIGINT"
)

_SLIDE_INTERVAL = timedelta(minutes=15)
_SLIDES_PER_WINDOW = 4
_MAX_DATE_RANGES = 8


def product_totals_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the product totals log, deduplicated per product by highest sale count."""

    def get_latest_totals(versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions_df.columns), "sale_count")
        return (
            versions_df.groupBy("product_id")
            .agg(latest_row.alias("totals"))
            .select("totals.*")
        )

    return BatchLog(
        spark, path, PRODUCT_TOTALS_SCHEMA, get_latest_totals, ordered_by=["product_id"]
    )


def selling_runs_table(spark: SparkSession, path: str) -> BatchLog:
    """Return a batch log with one row per sales session.

    Sessions only grow, so a version whose time range is contained in another is superseded.
    """

    def drop_superseded(versions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("product_id").orderBy(
            "first_sold_at", desc("sale_count")
        )
        max_previous_end = F.max("last_sold_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_contained = (col("first_sold_at") <= max_previous_end).eqNullSafe(True)
        return (
            versions_df.withColumn("is_inside", is_contained)
            .filter("NOT is_inside")
            .drop("is_inside")
        )

    return BatchLog(
        spark,
        path,
        SALES_SESSIONS_SCHEMA,
        drop_superseded,
        ordered_by=["first_sold_at"],
    )


def keep_product_totals(
    messages: DataFrame, path: str, progress: Progress
) -> DataFrame:
    """Upsert each product's running totals and the price of its latest sale; return the table.

    Spark keeps one row of totals per product in its state store and emits only updated rows.
    """
    table = product_totals_table(messages.sparkSession, path)
    latest_sale = F.max(struct("sold_second", "price_per_unit"))
    totals_df = (
        message_sales(messages)
        .groupBy("product_id")
        .agg(
            *sum_columns("sale_count", "units", "revenue"),
            clock.from_epoch(latest_sale["sold_second"]).alias("last_sold_at"),
            latest_sale["price_per_unit"].alias("last_price"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Spark commits state only if the batch is consumed, so materialize even if already written.
        table.append_once(materialize(batch_df), batch_name)

    run_batches(totals_df, write_batch, progress, output_mode="update")
    return table.read()


def keep_trending_products(
    messages: DataFrame, folder: str, progress: Progress, places: int = 3
) -> DataFrame:
    """Rank products with positive net units in one-hour windows that slide every 15 minutes.

    A late sale or a return can move any product into the top N, so ``quarter_units`` under
    ``folder`` retains totals for all products. Windows affected by a batch are re-ranked and fully
    overwritten in the plain Parquet table ``ranking``, which is returned.
    """

    def sum_quarter_hour_units(df: DataFrame) -> DataFrame:
        return df.groupBy("quarter_start", "product_id").agg(*sum_columns("units"))

    spark = messages.sparkSession
    quarter_start = col("quarter_start")
    units_log = BatchLog(
        spark,
        f"{folder}/quarter_units",
        QUARTER_HOUR_UNITS_SCHEMA,
        sum_quarter_hour_units,
        ["quarter_start"],
    )
    partitioning = partition_by_date("window_start", "window_date", is_small=True)
    ranking = PartitionedTable(spark, f"{folder}/ranking", RANKING_SCHEMA, partitioning)
    start_exprs = (
        quarter_start - clock.interval(n * _SLIDE_INTERVAL)
        for n in range(_SLIDES_PER_WINDOW)
    )
    window_starts = explode(array(*start_exprs)).alias("window_start")

    def replace_windows(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(changes_df, "window_start", "left_anti")
        return unchanged_df.unionByName(changes_df.dropna(subset="place"))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        increment_df = materialize(sum_quarter_hour_units(batch_df))
        units_log.append_once(increment_df, batch_name)

        affected_windows_df = materialize(increment_df.select(window_starts).distinct())
        candidates_df = units_log.changes().filter(
            _build_date_range_filter(
                increment_df, quarter_start, quarter_start, clock.HOUR
            )
        )
        exploded_df = candidates_df.select(window_starts, "product_id", "units")
        window_units_df = (
            join_dimension(
                exploded_df, affected_windows_df, ["window_start"], "left_semi"
            )
            .groupBy("window_start", "product_id")
            .agg(*sum_columns("units"))
            .filter("units > 0")
        )
        top_products_df = top_n_per_group(
            window_units_df, ["window_start"], [desc("units"), "product_id"], places
        )
        # Add a placeholder row (null place) per affected window, since returns may have emptied it.
        changes_df = top_products_df.unionByName(
            affected_windows_df, allowMissingColumns=True
        )
        ranking.merge(changes_df, replace_windows, batch_name, may_empty=True)

    quarter_start_epoch = clock.floor_to_interval(
        col("sold_second"), int(_SLIDE_INTERVAL.total_seconds())
    )
    sales_df = message_sales(messages).withColumn(
        "quarter_start", clock.from_epoch(quarter_start_epoch)
    )
    run_batches(sales_df.select(units_log.schema.names), write_batch, progress)
    return ranking.read()


def keep_selling_bursts(
    messages: DataFrame,
    folder: str,
    progress: Progress,
    longest_pause: timedelta = timedelta(minutes=30),
    least_sales: int = 3,
) -> DataFrame:
    """Sessionize sales per product and return the sessions with at least ``least_sales`` sales.

    Writes two :func:`selling_runs_table` logs under ``folder``: ``runs`` (all sessions) and
    ``bursts`` (those meeting the threshold). Sales in the same ``longest_pause``-wide time bucket
    always share a session, so they are pre-aggregated. This reduces even a best seller to a few
    dozen rows per day.
    """
    sessions = selling_runs_table(messages.sparkSession, f"{folder}/runs")
    bursts = selling_runs_table(messages.sparkSession, f"{folder}/bursts")
    time_bucket = clock.floor_to_interval(
        col("sold_second"), int(longest_pause.total_seconds())
    )
    bounds = (col("first_sold_at"), col("last_sold_at"))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        agg_exprs = (*first_and_last_sale_aggs(), *sum_columns("sale_count", "units"))
        buckets_df = batch_df.groupBy("product_id", "sale_date", time_bucket).agg(
            *agg_exprs
        )
        buckets_df = materialize(buckets_df.select(sessions.schema.names))
        candidates_df = sessions.changes().filter(
            _build_date_range_filter(buckets_df, *bounds, longest_pause)
        )
        existing_df = sessions.resolve(
            prune_dimension(candidates_df, buckets_df, "product_id")
        )
        merged_df = materialize(_merge_sessions(existing_df, buckets_df, longest_pause))
        # Write sessions last: a batch retried after this write would double-count its sales.
        bursts.append_once(
            merged_df.filter(col("sale_count") >= least_sales), batch_name
        )
        sessions.append_once(merged_df, batch_name)

    columns = ["product_id", "sale_date", "sold_second", "sale_count", "units"]
    run_batches(message_sales(messages).select(columns), write_batch, progress)
    return bursts.read()


def _merge_sessions(
    existing_df: DataFrame, new_df: DataFrame, longest_pause: timedelta
) -> DataFrame:
    """Merge sessions that overlap or are within ``longest_pause``; return those with new sales."""
    window = Window.partitionBy("product_id").orderBy("first_sold_at", "last_sold_at")
    max_previous_end = F.max("last_sold_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        existing_df.unionByName(
            new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .withColumn(
            "is_apart",
            col("first_sold_at") > max_previous_end + clock.interval(longest_pause),
        )
        .withColumn("run_no", count_if("is_apart").over(window))
        .groupBy("product_id", "run_no")
        .agg(
            F.min("first_sold_at").alias("first_sold_at"),
            F.max("last_sold_at").alias("last_sold_at"),
            *sum_columns("sale_count", "units"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(new_df.columns)
    )


def _build_date_range_filter(
    batch_df: DataFrame, start: Column, end: Column, margin: timedelta
) -> Column:
    """Build a pushdown predicate covering at least ``margin`` around every date in ``batch_df``.

    Dates are grouped into a few ranges, split at the largest gaps (e.g. those caused by clock skew).
    """
    days = sorted(batch_df.agg(collect_set(unix_date(start.cast("date")))).first()[0])
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_DATE_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    )

    def get_day_start(epoch_day: int) -> Column:
        return clock.from_epoch(lit(epoch_day * clock.SECONDS_PER_DAY))

    margin_interval = clock.interval(margin)
    range_predicates = (
        (end >= get_day_start(lower) - margin_interval)
        & (start <= get_day_start(upper + 1) + margin_interval)
        for lower, upper in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_predicates, lit(False))
