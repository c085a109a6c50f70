"""Idempotent jobs that maintain the hourly reports."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, xxhash64

from orderloom import schemas
from orderloom.functions import clock, order_time
from orderloom.operators import clock_hours
from orderloom.operators.messages import message_sales
from orderloom.operators.quality import with_mended_times
from orderloom.operators.sales import extract_sales
from orderloom.plans.findings import UNREADABLE_ITEMS, set_aside
from orderloom.sources.report_tables import hourly_revenue_table, wide_hours_table
from orderloom.sources.tables import PartitionedTable, Table, partition_by_date
from orderloom.workspace import materialize


def report_previous_hour(
    items: DataFrame,
    products: DataFrame,
    path: str,
    run_at: datetime | None = None,
    zone: str = clock.SHOP_ZONE,
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
) -> DataFrame:
    """Upsert the row for the clock hour before ``run_at`` (default: now) and return the table."""
    end = clock.start_of_hour(clock.wall_clock(run_at, zone))
    sales = clock_hours.filter_sales_between(items, end - clock.HOUR, end)
    revenue = clock_hours.hourly_revenue(sales, products, is_increment=True)
    table = wide_hours_table(items.sparkSession, path, categories)
    table.upsert(clock_hours.pivot_hourly_revenue(revenue, categories), ["hour_start"])
    return table.read()


def backfill(
    items: DataFrame,
    products: DataFrame,
    path: str,
    dates: Collection[date] = (),
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
) -> DataFrame:
    """Backfill the report for ``dates`` (default: all dates with sales) and return the table.

    The table is partitioned by ``sale_date``; other partitions are left unchanged.
    """
    if dates:
        start, end = (datetime.combine(day, time()) for day in (min(dates), max(dates)))
        sales_in_range = clock_hours.filter_sales_between(
            items, start, end + timedelta(days=1)
        )
        sales = sales_in_range.filter(col("sale_date").isin(*dates))
    else:
        sales = extract_sales(items)
    pivoted = clock_hours.pivot_hourly_revenue(
        clock_hours.hourly_revenue(sales, products), categories
    )

    columns = [name.lower() for name in categories]
    schema = schemas.wide_report_schema(
        "hour_start TIMESTAMP_NTZ, sale_date DATE", columns
    )
    partitioning = partition_by_date("hour_start", "sale_date", is_small=True)
    table = PartitionedTable(items.sparkSession, path, schema, partitioning)
    report = pivoted.withColumn("sale_date", table.partitioning.value)
    table.replace_partitions(report, covering=[day.isoformat() for day in dates])
    return table.read()


def backfill_missed_hours(
    runs: DataFrame,
    items: DataFrame,
    products: DataFrame,
    path: str,
    first_hour: datetime,
    last_hour: datetime,
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
) -> DataFrame:
    """Append the hours missing from both the run log and the table, and return the table.

    The range is ``first_hour`` to ``last_hour`` inclusive, both truncated to the hour. Hours with
    no sales get a row of zeros so they no longer count as missing.
    """
    first_hour, last_hour = map(
        clock.start_of_hour, map(clock.wall_clock, (first_hour, last_hour))
    )
    missed_hours = clock_hours.find_missed_hours(runs, first_hour, last_hour)
    sales = clock_hours.filter_sales_between(items, first_hour, last_hour + clock.HOUR)
    pivoted = clock_hours.pivot_hourly_revenue(
        clock_hours.hourly_revenue(sales, products), categories
    )
    table = wide_hours_table(items.sparkSession, path, categories)
    table.append_new(
        missed_hours.join(pivoted, "hour_start", "left").fillna(0.0), ["hour_start"]
    )
    return table.read()


def merge_arrivals(messages: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Merge the sales in ``messages``, however late, into the hourly revenue table and return it.

    Messages merged by an earlier call are skipped regardless of batch boundaries. Duplicates within
    one call are all counted. Each partition and offset is written ahead to ``_merged/positions``
    under the table path with its merge id, so it counts as merged exactly when that merge commits.
    """
    spark = messages.sparkSession
    table = hourly_revenue_table(spark, path)
    log_schema = f"{schemas.ARRIVAL}, merge STRING"
    partitioning = partition_by_date("arrived_at", "arrival_date")
    position_log = PartitionedTable(
        spark, f"{path}/_merged/positions", log_schema, partitioning
    )
    logged_positions = position_log.stored_within(messages)
    committed_ids = filter(
        table.has_merged, logged_positions.agg(collect_set("merge")).first()[0]
    )
    merged_positions = logged_positions.filter(col("merge").isin(*committed_ids))
    columns = [
        *schemas.ARRIVAL_ORDER,
        "product_id",
        *clock_hours.HOURLY_AGGREGATE_COLUMNS,
    ]
    sales = message_sales(messages).select(columns)
    new_sales = materialize(
        sales.join(merged_positions, list(schemas.POSITION), "left_anti")
    )

    position_hash = xxhash64(*schemas.POSITION).cast("decimal(20,0)")
    merge_id = "arrivals-{}-{}".format(
        *new_sales.agg(count("*"), F.sum(position_hash)).first()
    )
    position_log.append(new_sales.withColumn("merge", lit(merge_id)))
    new_revenue = clock_hours.hourly_revenue(new_sales, products, is_increment=True)
    table.merge(new_revenue, clock_hours.add_hourly_revenue, merge_id)
    return table.read()


def restate_repaired_hours(
    items: DataFrame,
    products: DataFrame,
    path: str,
    unrepairable_path: str,
    categories: Sequence[str] = schemas.REPORT_CATEGORIES,
    strict: bool = False,
) -> DataFrame:
    """Recompute and upsert the hours that gain sales after malformed timestamps are repaired.

    Returns those rows with their ``repaired_sales``. Each hour is recomputed from all its items, so
    reruns are idempotent. Items whose timestamp is still unparseable are quarantined and counted.
    """
    repaired = materialize(with_mended_times(items.filter(order_time.is_malformed())))
    set_aside(
        repaired.filter(order_time.is_malformed()),
        unrepairable_path,
        UNREADABLE_ITEMS,
        strict,
    )
    restated = materialize(
        clock_hours.restate_hours(items, repaired, products, categories)
    )
    wide_hours_table(items.sparkSession, path, categories).upsert(
        restated, ["hour_start"]
    )
    return restated


def report_all_categories(
    items: DataFrame, products: DataFrame, path: str
) -> DataFrame:
    """Upsert hourly revenue for ``items`` with one column per category, and return the table.

    ``_columns/revenue`` under the table path holds the long-format data (one row per hour and
    category) from which the wide rows are pivoted. ``_columns/labels`` maps columns to categories.
    A new category adds a column, which reads as 0 for previously written hours without rewriting
    old files. A category removed from the catalogue keeps its column.
    """
    spark = items.sparkSession
    labels = Table(
        spark, f"{path}/_columns/labels", "column_name STRING, category STRING"
    )
    known_categories = labels.read().select("category", lit(True).alias("is_known"))
    all_categories = (
        known_categories.unionByName(
            products.select("category"), allowMissingColumns=True
        )
        .groupBy("category")
        .agg(bool_or("is_known"))
        .collect()
    )
    columns = clock_hours.build_category_column_map(
        [category for category, _ in all_categories]
    )
    new_columns = clock_hours.build_category_column_map(
        [category for category, is_known in all_categories if not is_known]
    )
    if new_columns:
        labels.append(
            spark.createDataFrame(list(new_columns.items()), labels.schema).coalesce(1)
        )

    revenue = materialize(clock_hours.hourly_revenue(extract_sales(items), products))
    hourly_revenue_table(spark, f"{path}/_columns/revenue").upsert(
        revenue, ["hour_start"]
    )
    table = wide_hours_table(spark, path, list(columns))
    table.upsert(clock_hours.pivot_categories(revenue, columns), ["hour_start"])
    return table.read().fillna(0.0)
