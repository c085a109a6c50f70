"""Time series models of demand by category.

Spark aggregates sales by category and day or hour. Each model then runs on one category's totals,
so its input size depends on the date range rather than the number of orders.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    median,
    percentile,
    weekday,
    when,
)

from orderloom.functions import clock
from orderloom.operators.clock_hours import (
    hourly_revenue,
    generate_hour_range,
    filter_sales_between,
)
from orderloom.operators.sales import (
    hour_start,
    extract_sales,
    sum_columns,
    sum_by_category,
)
from orderloom.schemas import REPORT_CATEGORIES
from orderloom.workspace import materialize

# The weighted median requires integer weights. This is a day's weight before any decay.
_WEIGHT_SCALE = 1_000_000
# Cap compounded growth, which would overflow for an erroneous timestamp decades in the past.
_MAX_GROWTH_FACTOR = 1e6


def smooth_daily_revenue(
    items: DataFrame,
    products: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Add a level and one-step forecast to daily revenue by Holt's double exponential smoothing."""

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sale_date")
        first, *rest = pdf["revenue"]
        levels, trends = [first], [0.0]
        for revenue in rest:
            level = level_weight * revenue + (1 - level_weight) * (
                levels[-1] + trends[-1]
            )
            trends.append(
                trend_weight * (level - levels[-1]) + (1 - trend_weight) * trends[-1]
            )
            levels.append(level)
        return pdf.assign(smoothed=levels, next_forecast=np.add(levels, trends))

    daily = sum_by_category(extract_sales(items), products, ["sale_date"])
    schema = f"{daily.schema.toDDL()}, smoothed DOUBLE, next_forecast DOUBLE"
    return daily.groupBy("category").applyInPandas(smooth, schema)


def fit_demand_baseline(
    items: DataFrame, products: DataFrame, iterations: int = 20
) -> DataFrame:
    """Model expected sales per category, date and hour as a date factor times an hour factor.

    The factors come from iterative proportional fitting on hours with sales only. An outage thus
    does not bias them downward, and its expected sales estimate the sales that were lost.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pivoted = pdf.pivot(
            index="sale_date", columns="hour_of_day", values="sale_count"
        )
        observed_mask = pivoted.notna().to_numpy(dtype=float)
        counts = pivoted.fillna(0).to_numpy(dtype="int64")
        hour_factors = np.ones(len(pivoted.columns))
        for _ in range(iterations):
            date_factors = counts.sum(axis=1) / (observed_mask @ hour_factors)
            hour_factors = counts.sum(axis=0) / (date_factors @ observed_mask)
        grid = pd.MultiIndex.from_product([pivoted.index, pivoted.columns]).to_frame(
            index=False
        )
        return grid.assign(
            category=pdf["category"].iloc[0],
            sale_count=counts.ravel(),
            expected_sales=np.outer(date_factors, hour_factors).ravel(),
        )

    group_cols = ["sale_date", "hour_of_day"]
    hourly = sum_by_category(extract_sales(items), products, group_cols, ["sale_count"])
    schema = f"{hourly.schema.toDDL()}, expected_sales DOUBLE"
    return hourly.groupBy("category").applyInPandas(fit, schema)


def forecast_week(
    items: DataFrame,
    products: DataFrame,
    week_start: datetime,
    half_life_weeks: float = 8,
    categories: Sequence[str] = REPORT_CATEGORIES,
) -> DataFrame:
    """Return forecast and actual revenue per category for the 168 hours from ``week_start``.

    Historical revenue is first adjusted for the shop's growth. The forecast is then the shop's
    median revenue for that weekday times the category's median share of daily revenue at that hour.
    Medians are robust to flash sales, outages and mistyped prices, and minimise absolute error.
    Training uses all sales before the forecast week and none within it. A day's weight in the
    medians halves every ``half_life_weeks`` but never reaches zero.
    """
    day = col("hour_start").cast("date")
    weeks_back = ceil(datediff(lit(week_start.date()), day) / 7)
    hourly = materialize(
        _build_hourly_revenue_grid(items, products, week_start, categories).withColumns(
            {"weeks_back": weeks_back, "weekday": weekday(day)}
        )
    )
    is_past = col("hour_start") < clock.time_literal(week_start)
    growth = F.pow(
        _estimate_weekly_growth(hourly.where(is_past), weeks_apart=4), "weeks_back"
    )
    scaled_revenue = when(
        is_past, col("revenue") * least(growth, lit(_MAX_GROWTH_FACTOR))
    )
    weight = floor(_WEIGHT_SCALE * F.pow(0.5, col("weeks_back") / half_life_weeks)) + 1

    # Exclude days with no sales, such as those before the shop opened, from training.
    day_revenue = F.sum(scaled_revenue).over(
        Window.partitionBy("weeks_back", "weekday")
    )
    is_training_day = col("day_revenue") > 0
    weekday_window = Window.partitionBy("weekday")
    hour_window = Window.partitionBy("category", hour("hour_start"))
    daily_median = percentile(when(is_training_day, col("day_revenue")), 0.5, weight)
    daily_baseline = coalesce(
        daily_median.over(weekday_window), daily_median.over(hour_window)
    )
    share = when(is_training_day, scaled_revenue / col("usual_day"))
    median_share = percentile(share, 0.5, weight).over(hour_window)
    forecast = greatest(median_share * col("usual_day"), lit(0.0))
    return (
        hourly.withColumn("day_revenue", day_revenue)
        .withColumn("usual_day", daily_baseline)
        .withColumns({"actual_revenue": col("revenue"), "forecast_revenue": forecast})
        .where(~is_past)
        .select("category", "hour_start", "actual_revenue", "forecast_revenue")
    )


def _build_hourly_revenue_grid(
    items: DataFrame,
    products: DataFrame,
    week_start: datetime,
    categories: Sequence[str],
) -> DataFrame:
    """Return zero-filled hourly category revenue for the week and all earlier dates with sales."""
    end = week_start + timedelta(weeks=1)
    report_products = products.where(col("category").isin(*categories))
    hourly = hourly_revenue(
        filter_sales_between(items, datetime.min, end), report_products
    ).drop("sale_count")
    hourly = materialize(hourly)
    dates = hourly.select(col("hour_start").cast("date").alias("sale_date")).distinct()
    date_hours = dates.withColumn("hour_of_day", explode(lit(list(range(24)))))
    week_hours = generate_hour_range(items.sparkSession, week_start, end - clock.HOUR)
    zeros = week_hours.union(date_hours.select(hour_start())).select(
        explode(lit(list(categories))).alias("category"),
        "hour_start",
        lit(0.0).alias("revenue"),
    )
    return (
        hourly.unionByName(zeros)
        .groupBy("category", "hour_start")
        .agg(*sum_columns("revenue"))
    )


def _estimate_weekly_growth(hourly: DataFrame, weeks_apart: int) -> float:
    """Estimate the weekly growth factor from the median daily ratio at a ``weeks_apart`` lag."""
    daily = (
        hourly.groupBy("weeks_back", "weekday")
        .agg(*sum_columns("revenue"))
        .where("revenue > 0")
    )
    weekday_window = Window.partitionBy("weekday").orderBy("weeks_back")
    lagged_revenue = F.sum("revenue").over(
        weekday_window.rangeBetween(weeks_apart, weeks_apart)
    )
    ratios = daily.select((col("revenue") / lagged_revenue).alias("ratio"))
    return (ratios.agg(median("ratio")).first()[0] or 1.0) ** (1 / weeks_apart)
