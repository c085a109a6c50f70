"""Queries that fit a model to the sales or the catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import (
    categorizer,
    category_analysis,
    demand_models,
    price_outliers,
    segments,
)
from orderloom.sources.shop import ShopReader


def smooth_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level and trend of daily category revenue with double exponential smoothing."""
    reader = ShopReader(spark, data_dir)
    return demand_models.smooth_daily_revenue(reader.order_items(), reader.products())


def fit_hourly_demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected hourly sales per category, including hours missing due to outages."""
    reader = ShopReader(spark, data_dir)
    return demand_models.fit_demand_baseline(reader.order_items(), reader.products())


def forecast_hourly_revenue(
    spark: SparkSession, data_dir: str, week_start: datetime = datetime(2024, 7, 22)
) -> DataFrame:
    """Forecast a week of hourly revenue per report category from prior sales, alongside actuals."""
    reader = ShopReader(spark, data_dir)
    return demand_models.forecast_week(
        reader.order_items(), reader.products(), week_start
    )


def clip_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's typical selling price with iterative sigma clipping."""
    return price_outliers.sigma_clip_prices(ShopReader(spark, data_dir).order_items())


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from weekly product price changes."""
    reader = ShopReader(spark, data_dir)
    return category_analysis.price_elasticity(reader.order_items(), reader.products())


def cluster_products_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by their hour-of-day sales profiles."""
    return segments.cluster_hourly_profiles(
        segments.build_hourly_profiles(ShopReader(spark, data_dir).order_items())
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's report category from its name and description."""
    return categorizer.predict_categories(ShopReader(spark, data_dir).products())
