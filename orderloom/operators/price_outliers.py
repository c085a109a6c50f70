"""Typical selling price per product, computed with iterative sigma clipping.

Sales are aggregated once to one row per product and price, with its ``sale_count`` and the number
of those sales still ``kept``. Nearly every product has few distinct prices, which are collected
into an array and clipped in one task. Prices of high-cardinality products stay distributed and are
clipped with joins, with the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from orderloom.operators.joins import join_dimension
from orderloom.operators.sales import extract_sales, sum_columns
from orderloom.workspace import materialize

# Half a cent, so floating-point error doesn't turn a constant price into an outlier.
_PRICE_TOLERANCE = 0.005


def sigma_clip_prices(
    items: DataFrame,
    num_stddevs: float = 3,
    passes: int = 10,
    longest_list: int = 10_000,
) -> DataFrame:
    """Return kept and dropped sale counts and the mean inlier price for each product.

    Clipping runs for at most ``passes`` iterations.
    """
    price = col("price_per_unit").cast("double").alias("price")
    kept = col("kept")
    price_counts = (
        extract_sales(items)
        .groupBy("product_id", price)
        .agg(*sum_columns("sale_count"))
    )
    prices = materialize(price_counts.withColumn("kept", col("sale_count")))

    cardinalities = prices.groupBy("product_id").count()
    high_cardinality_ids = materialize(
        cardinalities.filter(col("count") > longest_list).select("product_id")
    )
    if high_cardinality_ids.isEmpty():
        clipped = _clip_with_arrays(prices, num_stddevs, passes)
    else:
        low_cardinality = join_dimension(
            prices, high_cardinality_ids, ["product_id"], "left_anti"
        )
        high_cardinality = join_dimension(
            prices, high_cardinality_ids, ["product_id"], "left_semi"
        )
        clipped = _clip_with_arrays(low_cardinality, num_stddevs, passes).unionByName(
            _clip_with_joins(materialize(high_cardinality), num_stddevs, passes)
        )
    return clipped.groupBy("product_id").agg(
        F.sum(kept).alias("kept_sales"),
        F.sum(col("sale_count") - kept).alias("dropped_sales"),
        _inlier_mean(col("price")).alias("usual_price"),
    )


def _clip_with_arrays(prices: DataFrame, num_stddevs: float, passes: int) -> DataFrame:
    def with_mean(entries: Column, value_fn: Callable, finish: Callable) -> Column:
        """Compute the mean of ``value_fn(price)`` over kept sales once; return ``finish(mean)``."""
        return aggregate(
            entries,
            array(lit(0.0), lit(0.0)),
            lambda acc, entry: array(
                acc[0] + entry["kept"] * value_fn(entry["price"]),
                acc[1] + entry["kept"],
            ),
            lambda acc: finish(acc[0] / acc[1]),
        )

    def clip(entries: Column, _pass_no: Column) -> Column:
        def mask_outliers(mean: Column, variance: Column) -> Column:
            def mask_entry(entry: Column) -> Column:
                is_inlier = _is_inlier(entry["price"], mean, variance, num_stddevs)
                return when(is_inlier, entry).otherwise(entry.withField("kept", lit(0)))

            return transform(entries, mask_entry)

        def clip_around_mean(mean: Column) -> Column:
            return with_mean(
                entries,
                lambda price: (price - mean) ** 2,
                lambda variance: mask_outliers(mean, variance),
            )

        return with_mean(entries, lambda price: price, clip_around_mean)

    entries = collect_list(struct("price", "sale_count", "kept"))
    clipped = aggregate(array_repeat(lit(0), passes), col("entries"), clip)
    price_arrays = prices.groupBy("product_id").agg(entries.alias("entries"))
    return price_arrays.select("product_id", inline(clipped))


def _clip_with_joins(prices: DataFrame, num_stddevs: float, passes: int) -> DataFrame:
    def with_mean(df: DataFrame, value: Column, name: str) -> DataFrame:
        means = df.groupBy("product_id").agg(_inlier_mean(value).alias(name))
        return join_dimension(df, materialize(means), ["product_id"], "inner")

    price = col("price")
    mean = col("mean")
    kept = col("kept")
    is_inlier = _is_inlier(price, mean, col("variance"), num_stddevs)
    for _ in range(passes):
        with_stats = with_mean(
            with_mean(prices, price, "mean"), (price - mean) ** 2, "variance"
        )
        if with_stats.filter((kept > 0) & ~is_inlier).isEmpty():
            break
        clipped = with_stats.withColumn("kept", when(is_inlier, kept).otherwise(0))
        prices = materialize(clipped.select(prices.columns))
    return prices


def _is_inlier(
    price: Column, mean: Column, variance: Column, num_stddevs: float
) -> Column:
    return F.abs(price - mean) <= num_stddevs * sqrt(variance) + _PRICE_TOLERANCE


def _inlier_mean(value: Column) -> Column:
    return F.sum(value * col("kept")) / F.sum("kept")
