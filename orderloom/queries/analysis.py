"""Queries that analyse sales by category and by product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import category_analysis, estimates, product_analysis
from orderloom.sources.shop import ShopReader


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units by day, month and category, with subtotals and a grand total."""
    reader = ShopReader(spark, data_dir)
    return category_analysis.rollup(reader.order_items(), reader.products())


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category revenue with month-to-date, 7-day average and week-over-week ratio."""
    reader = ShopReader(spark, data_dir)
    return category_analysis.daily_trend(reader.order_items(), reader.products())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean revenue by weekday and hour of day."""
    reader = ShopReader(spark, data_dir)
    return category_analysis.weekly_profile(reader.order_items(), reader.products())


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly category revenue changes into volume, price, new and lost products."""
    reader = ShopReader(spark, data_dir)
    return category_analysis.revenue_bridge(reader.order_items(), reader.products())


def hourly_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in hourly category revenue relative to the median for that hour of day."""
    reader = ShopReader(spark, data_dir)
    return category_analysis.detect_outlier_hours(
        reader.order_items(), reader.products()
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and week."""
    reader = ShopReader(spark, data_dir)
    return product_analysis.rank_weekly_top_products(
        reader.order_items(), reader.products()
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return product_analysis.assign_abc_classes(
        ShopReader(spark, data_dir).order_items()
    )


def dormant_products(
    spark: SparkSession, data_dir: str, report_date: date = date(2024, 7, 29)
) -> DataFrame:
    """Return catalogue products with no sales in the last four weeks, including any never sold."""
    reader = ShopReader(spark, data_dir)
    return product_analysis.find_idle_products(
        reader.products(), reader.order_items(), report_date
    )


def product_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's peak demand over a rolling 24-hour window, for inventory planning."""
    return product_analysis.compute_peak_demand(
        ShopReader(spark, data_dir).order_items()
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct count of products sold per day, per month and overall."""
    reader = ShopReader(spark, data_dir)
    return estimates.estimate_distinct_products(reader.order_items(), reader.products())


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category and hour of day."""
    reader = ShopReader(spark, data_dir)
    return estimates.estimate_value_percentiles(reader.order_items(), reader.products())


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more than 0.5% of a week's sales, with approximate counts."""
    return estimates.estimate_best_sellers(ShopReader(spark, data_dir).order_items())
