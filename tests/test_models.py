"""Evaluate models on held-out data or against a reference calculation."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from orderloom.operators import categorizer, demand_models, price_outliers, segments
from orderloom.queries import models, models_sql
from orderloom.schemas import REPORT_CATEGORIES
from tests.helpers import (
    assert_matches_sql,
    make_catalog,
    frame,
    collect_multiset,
    fetch_sql_rows,
)

WEEK_START = datetime(2024, 7, 22)
HOURS_PER_WEEK = 168


def hourly_revenue(shop) -> dict:
    query = "SELECT category, date_trunc('hour', sold_at), sum(revenue) FROM listed GROUP BY ALL"
    return defaultdict(
        float, {(row[0], row[1]): row[2] for row in fetch_sql_rows(shop, query)}
    )


@pytest.fixture
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("shop", ["sample", "large_sample"], indirect=True)
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, shop):
    revenue = hourly_revenue(shop)
    recent_hours = [
        WEEK_START - timedelta(hours=n + 1) for n in range(4 * HOURS_PER_WEEK)
    ]
    means = {
        category: np.mean([revenue[category, hour] for hour in recent_hours])
        for category in REPORT_CATEGORIES
    }
    rows = models.forecast_hourly_revenue(spark, shop.folder, WEEK_START).collect()

    def sum_absolute_errors(predict) -> float:
        return sum(
            abs(predict(row) - revenue[row.category, row.hour_start]) for row in rows
        )

    model_error = sum_absolute_errors(lambda row: row.forecast_revenue)
    assert model_error < sum_absolute_errors(
        lambda row: revenue[row.category, row.hour_start - timedelta(weeks=1)]
    )
    assert model_error < sum_absolute_errors(lambda row: means[row.category])


def test_forecast_follows_trend_and_ignores_flash_sale(spark):
    sale_times = (WEEK_START + timedelta(days=day, hours=12) for day in range(-56, 7))
    sales = [
        (1, 1, 100 * 1.1 ** (day // 7), f"{sold_at:%Y-%m-%d-%H-%M-%S}")
        for day, sold_at in enumerate(sale_times)
    ]
    items_df = frame(
        spark, "order_items", [*sales, (1, 500, 100.0, "2024-07-20-12-30-00")]
    )
    rows = demand_models.forecast_week(
        items_df, make_catalog(spark, (1, "Home")), WEEK_START
    ).collect()
    actual_revenue = [row.actual_revenue for row in rows]
    assert [row.forecast_revenue for row in rows] == pytest.approx(
        actual_revenue, rel=1e-4
    )


def test_forecast_trains_on_full_sales_history(spark):
    items_df = frame(spark, "order_items", [(1, 1, 10.0, "1970-01-05-12-00-00")])
    forecast_df = demand_models.forecast_week(
        items_df, make_catalog(spark, (1, "Home")), WEEK_START
    )
    assert forecast_df.agg(F.sum("forecast_revenue")).first()[0] == pytest.approx(70)


@pytest.mark.parametrize("shop", ["awkward", "empty"], indirect=True)
def test_forecast_covers_every_hour_without_data_leakage(shop):
    items_df = shop.order_items()
    revenue = hourly_revenue(shop)
    rows = demand_models.forecast_week(items_df, shop.products(), WEEK_START).collect()
    history_df = items_df.filter(col("timestamp") < f"{WEEK_START:%Y-%m-%d}")
    history_only_rows = demand_models.forecast_week(
        history_df, shop.products(), WEEK_START
    ).collect()

    assert len({row[:2] for row in rows}) == len(rows) == 9 * HOURS_PER_WEEK
    for row, history_only_row in zip(sorted(rows), sorted(history_only_rows)):
        assert row.actual_revenue == pytest.approx(
            revenue[row.category, row.hour_start]
        )
        assert row.forecast_revenue == pytest.approx(history_only_row.forecast_revenue)
        assert 0 <= row.forecast_revenue < math.inf


@pytest.mark.parametrize("shop", ["sample", "awkward"], indirect=True)
def test_products_are_assigned_to_nearest_centroid(spark, shop):
    counts = defaultdict(lambda: np.zeros(24))
    for product_id, hour, count in fetch_sql_rows(
        shop, "SELECT product_id, hour(sold_at), count(*) FROM sales GROUP BY ALL"
    ):
        counts[product_id][hour] = count
    rows = sorted(models.cluster_products_by_hour(spark, shop.folder).collect())
    assert [row[:3] for row in rows] == [
        (product_id, hourly_counts.sum(), hourly_counts.argmax())
        for product_id, hourly_counts in sorted(counts.items())
        if hourly_counts.sum() >= 20
    ]

    profiles = np.array([counts[row.product_id] / row.sale_count for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[range(len(rows)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("different_profiles", [0, 1, 4])
def test_rare_profiles_populate_otherwise_empty_clusters(spark, different_profiles):
    hours = [0] * 200 + [1, 2, 3]
    sales = [
        (product_id, 1, 1.0, f"2024-07-15-{hour:02d}-00-00")
        for product_id, hour in enumerate(hours)
        if hour < different_profiles
    ]
    profiles_df = segments.build_hourly_profiles(
        frame(spark, "order_items", sales), least_sales=1
    )
    clusters = collect_multiset(
        segments.cluster_hourly_profiles(profiles_df), "segment", "distance"
    )
    assert sorted(distance for _, distance in clusters) == [0.0] * different_profiles


@pytest.mark.parametrize(
    ("shop", "least_accuracy"),
    [("sample", 0.5), ("large_sample", 0.75)],
    indirect=["shop"],
)
def test_category_predictions_meet_minimum_holdout_accuracy(shop, least_accuracy):
    holdout_rows = (
        categorizer.predict_categories(shop.products()).filter("held_out").collect()
    )
    is_correct = [row.predicted_category == row.known_category for row in holdout_rows]
    assert np.mean(is_correct) >= least_accuracy


def test_predictions_ignore_holdout_labels_and_name_case(sample):
    products_df = sample.products()
    category = when(col("product_id") % 5 == 0, "Office").otherwise(col("category"))
    modified_df = products_df.withColumns({"category": category, "name": lower("name")})
    before, after = (
        collect_multiset(
            categorizer.predict_categories(df), "product_id", "predicted_category"
        )
        for df in (products_df, modified_df)
    )
    assert before == after


@pytest.mark.parametrize("shop", ["awkward", "empty"], indirect=True)
def test_every_product_gets_a_report_category(shop):
    expected = fetch_sql_rows(
        shop,
        f"""SELECT product_id, min(category) FILTER (category IN {REPORT_CATEGORIES}) AS known,
            known IS NOT NULL AND product_id % 5 = 0
        FROM products WHERE product_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    rows = sorted(categorizer.predict_categories(shop.products()).collect())
    assert [row[:3] for row in rows] == expected
    assert {row.predicted_category for row in rows} <= set(REPORT_CATEGORIES)


def test_sigma_clipping_of_long_price_lists_matches_reference_sql(awkward):
    clipped_df = price_outliers.sigma_clip_prices(awkward.order_items(), longest_list=6)
    assert_matches_sql(clipped_df, models_sql.SIGMA_CLIPPED_PRICES, awkward.folder)


@pytest.mark.parametrize("longest_list", [1, 100])
def test_sigma_clipping_stops_after_max_passes(spark, longest_list):
    prices = [1.0] * 100 + [1e2, 1e4, 1e6]
    items_df = frame(
        spark, "order_items", [(1, 1, price, "2024-07-15-09-00-00") for price in prices]
    )
    row = price_outliers.sigma_clip_prices(
        items_df, passes=2, longest_list=longest_list
    ).first()
    assert tuple(row) == (1, 101, 2, pytest.approx(200 / 101))
