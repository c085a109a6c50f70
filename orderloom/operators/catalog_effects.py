"""Sales impact of catalogue price changes and product launches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from orderloom.functions import clock
from orderloom.operators.catalog_history import get_load_periods
from orderloom.operators.joins import join_dimension, materialize_and_measure
from orderloom.operators.sales import extract_sales, sum_columns
from orderloom.workspace import materialize

_WEEK_MICROS = 7 * clock.SECONDS_PER_DAY * clock.MICROS
_BEFORE_AFTER_COLUMNS = (
    "units_before",
    "units_after",
    "revenue_before",
    "revenue_after",
)


def price_change_impact(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return price changes between consecutive loads, with sales in the week before and after.

    ``uplift`` is the product's after/before unit ratio divided by that of all other products. It
    is null unless the product had positive units before and the others did in both weeks.
    """
    periods = materialize_and_measure(get_load_periods(snapshots))
    weekly_sales = materialize(_sales_before_after_loads(items, periods))
    shop_units = (
        F.sum(f"units_{suffix}").alias(f"shop_{suffix}")
        for suffix in ("before", "after")
    )
    shop_totals = materialize_and_measure(
        weekly_sales.groupBy("loaded_at").agg(*shop_units)
    )
    changes = _price_changes(snapshots, periods).join(
        weekly_sales, ["product_id", "loaded_at"], "left"
    )

    before = col("units_before")
    after = col("units_after")
    control_before = col("shop_before") - before
    control_after = col("shop_after") - after
    is_defined = (before > 0) & (control_before > 0) & (control_after > 0)
    uplift = when(is_defined, after / before / (control_after / control_before))
    joined = join_dimension(
        changes.fillna(0, _BEFORE_AFTER_COLUMNS), shop_totals, ["loaded_at"], "left"
    )
    return joined.select(*changes.columns, uplift.alias("uplift"))


def launch_cohorts(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate weekly sales since launch, grouping products by the load that first listed them.

    Products in the initial load are excluded. ``sold_share`` is the cumulative fraction of the
    cohort with at least one sale.
    """
    first_load = snapshots.agg(F.min("loaded_at").cast("string")).first()[0]
    launches = materialize_and_measure(
        snapshots.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.min("loaded_at").alias("launched_at"))
        .filter(col("launched_at") > lit(first_load).cast("timestamp_ntz"))
    )
    cohort_sizes = launches.groupBy("launched_at").agg(count("*").alias("cohort_size"))
    age = col("sold_second") * clock.MICROS - _shop_micros("launched_at")
    is_first_week = col("week_no") == F.min("week_no").over(
        Window.partitionBy("product_id")
    )
    weekly_sales = (
        join_dimension(
            extract_sales(items),
            launches,
            ["product_id"],
            "inner",
            items.select("product_id"),
        )
        .filter(age >= 0)
        .groupBy(
            "launched_at",
            "product_id",
            _micros_to_weeks(age).cast("int").alias("week_no"),
        )
        .agg(*sum_columns("units", "revenue"))
        .withColumn("starters", is_first_week.cast("int"))
        .groupBy("launched_at", "week_no")
        .agg(
            count("*").alias("selling_products"),
            *sum_columns("units", "revenue", "starters"),
        )
    )
    cumulative_sold = F.sum("starters").over(
        Window.partitionBy("launched_at").orderBy("week_no")
    )
    return weekly_sales.join(cohort_sizes, "launched_at").select(
        *(
            "launched_at",
            "week_no",
            "cohort_size",
            "selling_products",
            "units",
            "revenue",
        ),
        (cumulative_sold / col("cohort_size")).alias("sold_share"),
    )


def _price_changes(snapshots: DataFrame, periods: DataFrame) -> DataFrame:
    prices = snapshots.groupBy("product_id", "loaded_at").agg(
        F.max("price").alias("new_price")
    )
    product_window = Window.partitionBy("product_id").orderBy("loaded_at")
    is_consecutive = lag("replaced_at").over(product_window) == col("loaded_at")
    return (
        join_dimension(prices.dropna(), periods, ["loaded_at"], "inner")
        .withColumn(
            "old_price", when(is_consecutive, lag("new_price").over(product_window))
        )
        .filter("old_price != new_price")
        .select("product_id", "loaded_at", "old_price", "new_price")
    )


def _sales_before_after_loads(items: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum units and revenue per product for the week before each load and the week starting at it.

    Each load is exploded into the three week buckets its range can overlap, allowing an equi-join.
    """
    load_micros = _shop_micros("loaded_at")
    week_bucket = explode(
        sequence(_micros_to_weeks(load_micros) - 1, _micros_to_weeks(load_micros) + 1)
    )
    load_weeks = periods.select(
        "loaded_at", load_micros.alias("moment"), week_bucket.alias("week")
    )
    sold_micros = col("sold_second") * clock.MICROS
    sales = extract_sales(items).withColumn("week", _micros_to_weeks(sold_micros))
    offset_micros = sold_micros - col("moment")
    aggregations = (
        F.sum(when(condition, col(measure))).alias(f"{measure}_{suffix}")
        for measure in ("units", "revenue")
        for suffix, condition in (
            ("before", offset_micros < 0),
            ("after", offset_micros >= 0),
        )
    )
    return (
        join_dimension(sales, load_weeks, ["week"], "inner")
        .filter((offset_micros >= -_WEEK_MICROS) & (offset_micros < _WEEK_MICROS))
        .groupBy("product_id", "loaded_at")
        .agg(*aggregations)
    )


def _shop_micros(utc_column: str) -> Column:
    return clock.epoch_micros(clock.to_shop_time(col(utc_column)))


def _micros_to_weeks(micros: Column) -> Column:
    return call_function("div", micros, lit(_WEEK_MICROS))
