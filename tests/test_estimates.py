"""Approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from orderloom.operators import estimates
from tests.helpers import make_catalog, frame, fetch_sql_rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_distinct_product_estimates_are_within_five_percent(shop):
    period_exprs = {
        "day": "sold_at",
        "month": "date_trunc('month', sold_at)",
        "all": "NULL",
    }
    exact_counts = {
        (grain, period, category): counts
        for grain, period_expr in period_exprs.items()
        for period, category, *counts in fetch_sql_rows(
            shop,
            f"""SELECT {period_expr}::DATE, category, count(*), count(DISTINCT product_id)
            FROM listed GROUP BY 1, 2""",
        )
    }
    rows = estimates.estimate_distinct_products(
        shop.order_items(), shop.products()
    ).collect()

    assert len(rows) == len(exact_counts)
    for row in rows:
        sale_count, distinct_count = exact_counts.pop(
            (row.grain, row.period_start, row.category)
        )
        assert row.sale_count == sale_count
        assert abs(row.product_estimate - distinct_count) <= max(
            3, 0.05 * distinct_count
        )


def test_percentiles_are_observed_values_within_rank_error_bound(shop):
    query = "SELECT category, hour(sold_at), list(revenue) FROM listed GROUP BY ALL"
    values_by_group = {
        (category, hour): sorted(values)
        for category, hour, values in fetch_sql_rows(shop, query)
    }
    rows = estimates.estimate_value_percentiles(
        shop.order_items(), shop.products()
    ).collect()

    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group.pop((row.category, row.hour_of_day))
        assert row.sale_count == len(values)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(values) + 1
            assert upper_rank >= (quantile - 0.002) * len(values) - 1


def test_percentiles_are_weighted_by_duplicate_catalog_rows(spark):
    sales = [(1, 1, 1.0, "2024-07-15-09-00-00")] * 30_000 + [
        (2, 1, 5.0, "2024-07-15-09-00-00")
    ] * 10
    products_df = make_catalog(spark, *[(1, "Home")] * 30_000, (2, "Home"))
    row = estimates.estimate_value_percentiles(
        frame(spark, "order_items", sales), products_df
    ).first()
    assert tuple(row) == ("Home", 9, 900_000_010, 1.0, 1.0, 1.0)


def test_best_seller_estimates_are_complete_and_within_error_bound(shop):
    exact_counts = fetch_sql_rows(
        shop,
        """SELECT date_trunc('week', sold_at)::DATE AS week, product_id, count(*),
            sum(count(*)) OVER (PARTITION BY week)
        FROM sales GROUP BY 1, 2""",
    )
    rows = estimates.estimate_best_sellers(shop.order_items()).collect()
    rows_by_key = {(row.week_start, row.product_id): row for row in rows}

    assert len(rows_by_key) == len(rows)
    for week, product_id, sale_count, week_sales in exact_counts:
        if row := rows_by_key.pop((week, product_id), None):
            assert row.week_sales == week_sales
            assert sale_count >= 0.004 * week_sales
            assert abs(row.sales_estimate - sale_count) <= 0.001 * week_sales
        else:
            assert sale_count <= 0.005 * week_sales
    assert not rows_by_key
