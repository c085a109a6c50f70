"""Revenue breakdowns and trends by category.

Sales are first aggregated by category and period. Subsequent windows hold one row per day or
hour, so their size depends on the date range rather than the number of orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    covar_pop,
    explode,
    grouping,
    lit,
    ln,
    median,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from orderloom.operators.sales import (
    count_category_listings,
    hour_start,
    extract_sales,
    sum_columns,
    sum_by_category,
)
from orderloom.workspace import materialize

# Minimum variation in log prices needed to estimate a category's elasticity.
_MIN_PRICE_VARIATION = 0.000001


def rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales, units and revenue by day and category, with subtotals and a grand total."""
    measures = ("sale_count", "units", "revenue")
    daily = sum_by_category(extract_sales(items), products, ["sale_date"], measures)
    day = col("sale_date")
    month = col("month_start")
    category = col("category")
    by_day, by_month, by_category = (
        grouping(column) == 0 for column in (day, month, category)
    )
    grain = (
        when(by_day, "day_category")
        .when(by_month & by_category, "month_category")
        .when(by_month, "month")
        .when(by_category, "category")
        .otherwise("total")
    )
    grouping_sets = [[day, category], [month, category], [month], [category], []]
    return (
        daily.withColumn("month_start", trunc(day, "month"))
        .groupingSets(grouping_sets, day, month, category)
        .agg(grain.alias("grain"), *sum_columns(*measures))
        .filter(col("sale_count") > 0)
        .select(
            "grain", coalesce(day, month).alias("period_start"), "category", *measures
        )
    )


def daily_trend(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily revenue with its month-to-date total, 7-day average and week-over-week ratio."""
    epoch_day = unix_date("sale_date")
    category_window = Window.partitionBy("category").orderBy(epoch_day)
    month_window = Window.partitionBy("category", trunc("sale_date", "month")).orderBy(
        epoch_day
    )
    revenue = F.sum("revenue")
    return sum_by_category(extract_sales(items), products, ["sale_date"]).withColumns(
        {
            "month_to_date": revenue.over(month_window),
            "average_7_days": revenue.over(category_window.rangeBetween(-6, 0)) / 7,
            "week_ratio": try_divide(
                "revenue", revenue.over(category_window.rangeBetween(-7, -7))
            ),
        }
    )


def weekly_profile(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's mean revenue and sales share by weekday (Monday is 1) and hour."""
    measures = ("sale_count", "revenue")
    hourly = materialize(
        sum_by_category(
            extract_sales(items), products, ["sale_date", "hour_of_day"], measures
        ).withColumn("day_of_week", weekday("sale_date") + 1)
    )
    trading_days = hourly.groupBy("day_of_week").agg(
        countDistinct("sale_date").alias("days")
    )
    category_sales = F.sum("sale_count").over(Window.partitionBy("category"))
    return (
        hourly.groupBy("category", "day_of_week", "hour_of_day")
        .agg(*sum_columns(*measures))
        .join(broadcast(trading_days), "day_of_week")  # Seven rows at most.
        .select(
            "category",
            "day_of_week",
            "hour_of_day",
            "sale_count",
            (col("revenue") / col("days")).alias("mean_revenue"),
            (col("sale_count") / category_sales).alias("sale_share"),
        )
    )


def revenue_bridge(items: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's monthly revenue change into volume, price, new and lost products.

    Returned items are excluded, since a month of returns has no meaningful price.
    """
    monthly = (
        extract_sales(items.filter(col("quantity") > 0))
        .groupBy("product_id", "month_start")
        .agg(*sum_columns("units", "revenue"))
    )
    # Each month's totals are used twice: for that month and as the next month's baseline.
    is_baseline = col("months_back") == 1
    with_baseline = (
        monthly.withColumn("months_back", explode(lit([0, 1])))
        .groupBy(
            "product_id", add_months("month_start", "months_back").alias("month_start")
        )
        .agg(
            *(F.sum(when(~is_baseline, col(c))).alias(c) for c in ("units", "revenue")),
            *(
                F.sum(when(is_baseline, col(c))).alias(f"old_{c}")
                for c in ("units", "revenue")
            ),
        )
    )
    units = col("units")
    old_units = col("old_units")
    price = col("revenue") / units
    old_price = col("old_revenue") / old_units
    effects = {
        "volume_effect": (units - old_units) * old_price,
        "price_effect": (price - old_price) * units,
        "new_revenue": when(old_units.isNull(), col("revenue")),
        "lost_revenue": when(units.isNull(), col("old_revenue")),
    }
    totals = sum_by_category(
        with_baseline.withColumns(effects),
        products,
        ["month_start"],
        ["units", "old_units", *effects],
    )
    comparable = totals.filter(units.isNotNull() & old_units.isNotNull())
    return comparable.select("category", "month_start", *effects).fillna(
        0.0, list(effects)
    )


def detect_outlier_hours(
    items: DataFrame,
    products: DataFrame,
    mad_threshold: float = 5,
    min_samples: int = 7,
) -> DataFrame:
    """Return the hours whose category revenue is far from the median for that hour of day.

    Distance is measured in median absolute deviations (MAD), which are robust to outliers.
    """
    window = Window.partitionBy("category", "hour_of_day")
    abs_deviation = F.abs(col("revenue") - col("median_revenue"))
    mad = col("deviation")
    return (
        sum_by_category(extract_sales(items), products, ["sale_date", "hour_of_day"])
        .withColumns(
            {
                "peers": count("*").over(window),
                "median_revenue": median("revenue").over(window),
            }
        )
        .filter(col("peers") >= min_samples)
        .withColumn("deviation", median(abs_deviation).over(window))
        .filter((mad > 0) & (abs_deviation > mad_threshold * mad))
        .select("category", hour_start(), "revenue", "median_revenue", mad)
    )


def price_elasticity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each category's within-product slope of log weekly units on log weekly price.

    Product fixed effects prevent cheap best sellers from being mistaken for price cuts. Duplicate
    listings scale a product's units uniformly, so they do not affect its contribution to the slope.
    """
    weekly = (
        extract_sales(items.filter((col("quantity") > 0) & (col("price_per_unit") > 0)))
        .groupBy("product_id", "week_start")
        .agg(*sum_columns("units", "revenue"))
    )
    log_price = ln(col("revenue") / col("units"))
    log_units = ln("units")
    week_count = count("*")
    product_stats = weekly.groupBy("product_id").agg(
        week_count.alias("observations"),
        (week_count * var_pop(log_price)).alias("variation"),
        (week_count * covar_pop(log_price, log_units)).alias("covariation"),
    )
    variation = F.sum("variation")
    slope = when(variation >= _MIN_PRICE_VARIATION, F.sum("covariation") / variation)
    return (
        product_stats.join(count_category_listings(products), "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            *sum_columns("observations"),
            F.round(slope, 6).alias("elasticity"),
        )
    )
