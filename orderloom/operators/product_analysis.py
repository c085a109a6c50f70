"""Product analytics: revenue rankings, ABC classification, idle products and peak demand."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from orderloom.functions import clock
from orderloom.operators.ordering import (
    assign_range_buckets,
    top_n_per_group,
    with_running_totals,
)
from orderloom.operators.sales import (
    get_catalog_ids,
    count_category_listings,
    extract_sales,
    sum_columns,
)
from orderloom.workspace import materialize, get_shuffle_partitions

_TIME_BUCKET_DAYS = 5
_SAMPLE_ROWS_PER_TASK = 200
_HOT_KEY_MIN_SAMPLES = 40


def rank_weekly_top_products(
    items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per week and category, breaking ties by lowest id."""
    weekly = (
        extract_sales(items)
        .groupBy("product_id", "week_start")
        .agg(*sum_columns("units", "revenue"))
    )
    weighted = weekly.join(count_category_listings(products), "product_id").withColumns(
        {name: col(name) * col("listings") for name in ("units", "revenue")}
    )
    top_products = top_n_per_group(
        weighted, ["week_start", "category"], [desc("revenue"), "product_id"], top_n
    )
    return top_products.select(
        "week_start", "category", "place", "product_id", "units", "revenue"
    )


def assign_abc_classes(
    items: DataFrame, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above it.

    The ranking is computed over range buckets in parallel, so no single task sorts all products.
    """
    # Floating-point sums can differ in the last digit when a task is retried. Materializing them
    # first keeps every product in the same range bucket.
    product_revenue = materialize(
        extract_sales(items)
        .groupBy("product_id")
        .agg(*sum_columns("revenue"))
        .filter(col("revenue") > 0)
    )
    total_revenue = product_revenue.agg(F.sum("revenue")).first()[0]
    order = [desc("revenue"), asc("product_id")]
    amounts = {"place": lit(1), "earned": col("revenue")}
    ranked = with_running_totals(
        assign_range_buckets(product_revenue, *order), [], order, amounts
    )
    preceding_share = (col("earned") - col("revenue")) / total_revenue
    abc_class = (
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        (col("earned") / total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_idle_products(
    products: DataFrame,
    items: DataFrame,
    report_date: date,
    idle_threshold: timedelta = timedelta(28),
) -> DataFrame:
    """Return catalogue products with no sales within ``idle_threshold`` before ``report_date``.

    Returned items do not count as sales. ``last_sold_at`` and ``idle_days`` are null for products
    that never sold.
    """
    prior_items = items.filter(
        (col("quantity") > 0) & (col("timestamp") < report_date.isoformat())
    )
    last_sold_at = clock.from_epoch(F.max("sold_second")).alias("last_sold_at")
    last_sales = extract_sales(prior_items).groupBy("product_id").agg(last_sold_at)
    return (
        get_catalog_ids(products)
        .join(last_sales, "product_id", "left")
        .withColumn(
            "idle_days", datediff(lit(report_date), col("last_sold_at").cast("date"))
        )
        .filter(col("idle_days").isNull() | (col("idle_days") > idle_threshold.days))
    )


def compute_peak_demand(items: DataFrame) -> DataFrame:
    """Return each product's peak units over rolling 24-hour windows ending at one of its sales.

    The rolling total is the running sum minus its value a day earlier, which avoids recomputing
    each window frame. Most sales are shuffled once, into one window partition per product. A hot
    product would overload a task, so its sales are pre-aggregated per second and split into
    multi-day buckets, each with a copy of the preceding day.
    """
    second = col("sold_second")
    day = clock.SECONDS_PER_DAY

    def get_time_bucket(epoch_seconds: Column) -> Column:
        return floor(epoch_seconds / (_TIME_BUCKET_DAYS * day))

    def sum_rolling_units(*keys: str) -> Column:
        running_window = Window.partitionBy(*keys).orderBy(second)
        lagged_window = running_window.rangeBetween(Window.unboundedPreceding, -day)
        units = F.sum("units")
        return units.over(running_window) - coalesce(units.over(lagged_window), lit(0))

    def aggregate_peaks(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            F.max("rolling").alias("peak_units"),
            clock.from_epoch(max_by(second, struct("rolling", -second))).alias(
                "peak_end"
            ),
            F.sum("units").alias("total_units"),
        )

    is_hot = col("product_id").isin(_find_hot_products(items))
    regular_sales = extract_sales(items.filter(~is_hot)).withColumn(
        "rolling", sum_rolling_units("product_id")
    )
    hot_key_sales = (
        extract_sales(items.filter(is_hot))
        .groupBy("product_id", "sold_second")
        .agg(*sum_columns("units"))
        .withColumn(
            "stretch",
            explode(sequence(get_time_bucket(second), get_time_bucket(second + day))),
        )
        .withColumn("rolling", sum_rolling_units("product_id", "stretch"))
        .filter(col("stretch") == get_time_bucket(second))
    )
    return aggregate_peaks(regular_sales).unionByName(aggregate_peaks(hot_key_sales))


def _find_hot_products(items: DataFrame) -> list[int]:
    """Return ids of products estimated to fill at least a fifth of a shuffle partition.

    Sampling errors affect only performance. The number of hot keys is bounded by the partition
    count, not the table size.
    """
    sample_size = _SAMPLE_ROWS_PER_TASK * get_shuffle_partitions(items.sparkSession)
    sample = items.select("product_id").sample(
        sample_size / max(items.count(), sample_size), seed=0
    )
    hot_keys = (
        sample.dropna()
        .groupBy("product_id")
        .count()
        .filter(col("count") >= _HOT_KEY_MIN_SAMPLES)
    )
    return [row.product_id for row in hot_keys.collect()]
