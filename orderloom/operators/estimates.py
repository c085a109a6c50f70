"""Single-pass approximate aggregations using mergeable sketches. Only sketches are shuffled."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
)

from orderloom.operators.joins import join_dimension
from orderloom.operators.sales import (
    count_category_listings,
    extract_sales,
    sum_columns,
)

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
# The sketch's rank error is at most 0.02 percent; sampling it at 500 quantiles adds 0.1 percent.
_RANK_ACCURACY = 5000
_QUANTILE_GRID_SIZE = 500
# Tracking this many products keeps the count error below 0.04 percent of the week's sales.
_MAX_TRACKED_PRODUCTS = 10_000

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the number of distinct products sold per category by day, by month and overall.

    Daily HyperLogLog sketches are merged for the longer periods.
    """
    daily = (
        _join_sales_to_categories(items, products)
        .groupBy("category", "sale_date")
        .agg(
            F.sum("listings").alias("sale_count"),
            hll_sketch_agg("product_id", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    day = col("sale_date")
    month = col("month_start")
    category = col("category")
    grain = (
        when(day.isNotNull(), "day").when(month.isNotNull(), "month").otherwise("all")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        daily.withColumn("month_start", trunc(day, "month"))
        .groupingSets(
            [[category, day], [category, month], [category]], category, day, month
        )
        .agg(*sum_columns("sale_count"), estimate.alias("product_estimate"))
        .select(
            grain.alias("grain"),
            coalesce(day, month).alias("period_start"),
            "category",
            "sale_count",
            "product_estimate",
        )
    )


def estimate_value_percentiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category and hour of day.

    A sale counts once per listing of its product, but sketches do not support weights. To avoid
    duplicating sales, one sketch is built per listing count and sampled at evenly spaced quantiles.
    Percentiles are computed over those values, weighted by the number of sales they represent.
    """
    keys = ["category", "hour_of_day"]
    ranks = ", ".join(
        f"{(i + 0.5) / _QUANTILE_GRID_SIZE}D" for i in range(_QUANTILE_GRID_SIZE)
    )
    quantiles = percentile_approx("revenue", expr(f"array({ranks})"), _RANK_ACCURACY)
    weighted = (
        _join_sales_to_categories(items, products)
        .groupBy(*keys, "listings")
        .agg(F.sum("listings").alias("weight"), quantiles.alias("marks"))
        .withColumn("value", explode("marks"))
        .groupBy(*keys, "value")
        .agg(*sum_columns("weight"))
    )
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("value")) / F.sum("weight").over(window)
    percentiles = (
        F.min(when(col("reached") >= rank, col("value"))).alias(name)
        for name, rank in _PERCENTILES.items()
    )
    sale_count = call_function("div", F.sum("weight"), lit(_QUANTILE_GRID_SIZE)).alias(
        "sale_count"
    )
    return (
        weighted.withColumn("reached", cdf).groupBy(*keys).agg(sale_count, *percentiles)
    )


def estimate_best_sellers(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return products with more than ``min_share`` of each week's sales, with estimated counts.

    Products less than ``tolerance`` below that share may also be included.
    """
    threshold = min_share - tolerance / 2
    top_k = call_function(
        "approx_top_k",
        col("product_id"),
        lit(math.ceil(1 / (min_share - tolerance))),
        lit(_MAX_TRACKED_PRODUCTS),
    )
    return (
        extract_sales(items)
        .groupBy("week_start")
        .agg(count("*").alias("week_sales"), top_k.alias("frequent"))
        .select(
            "week_start",
            "week_sales",
            inline("frequent").alias("product_id", "estimate"),
        )
        .filter(col("estimate") >= threshold * col("week_sales"))
        .select(
            "week_start",
            "product_id",
            "week_sales",
            col("estimate").alias("sales_estimate"),
        )
    )


def _join_sales_to_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per sale and category of its product, with the ``listings`` count."""
    listings = count_category_listings(products)
    return join_dimension(
        extract_sales(items),
        listings,
        ["product_id"],
        "inner",
        items.select("product_id"),
    )
