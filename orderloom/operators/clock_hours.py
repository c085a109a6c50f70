"""Revenue per clock hour, with a separate, complete total for each date and hour."""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from orderloom.functions import clock, order_time
from orderloom.operators.hour_of_day import (
    dated_totals,
    reporting_runs,
    scheduled_reports,
)
from orderloom.operators.sales import (
    hour_start,
    extract_sales,
    sum_columns,
    sum_by_category,
    with_category_index,
)
from orderloom.schemas import REPORT_CATEGORIES, quote_identifier
from orderloom.workspace import materialize

# Sales columns that :func:`hourly_revenue` requires in addition to the product id.
HOURLY_AGGREGATE_COLUMNS = ("sale_date", "hour_of_day", "sale_count", "revenue")


def filter_sales_between(items: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the sales in ``[start, end)``. The range filter is pushed down to the scan."""
    return extract_sales(items.filter(order_time.is_between(start, end)))


def hourly_revenue(
    sales: DataFrame, products: DataFrame, *, is_increment: bool = False
) -> DataFrame:
    """Aggregate sale count and revenue by clock hour and category.

    ``is_increment`` affects only the query plan; see :func:`sum_by_category`.
    """
    group_cols = ["sale_date", "hour_of_day"]
    measures = ["sale_count", "revenue"]
    totals = sum_by_category(
        sales, products, group_cols, measures, is_increment=is_increment
    )
    return totals.select(hour_start(), "category", *measures)


def add_hourly_revenue(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sum two :func:`hourly_revenue` results by hour and category."""
    combined = stored.unionByName(arrived)
    return combined.groupBy("hour_start", "category").agg(
        *sum_columns("sale_count", "revenue")
    )


def describe_merge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return merged hourly revenue with each row's ``earlier_revenue`` and merge ``outcome``."""
    old, new = before.alias("old"), after.alias("new")
    same_hour = col("old.hour_start") == col("new.hour_start")
    same_category = col("old.category").eqNullSafe(col("new.category"))
    outcome = (
        when(col("old.sale_count").isNull(), "inserted")
        .when(col("old.sale_count") < col("new.sale_count"), "updated")
        .otherwise("kept")
    )
    return new.join(old, same_hour & same_category, "left").select(
        "new.*", col("old.revenue").alias("earlier_revenue"), outcome.alias("outcome")
    )


def pivot_hourly_revenue(
    revenue: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES
) -> DataFrame:
    """Pivot to one row per hour with sales and one revenue column for each of ``categories``."""
    return pivot_categories(revenue, {name.lower(): name for name in categories})


def restate_hours(
    items: DataFrame,
    repaired_items: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = REPORT_CATEGORIES,
) -> DataFrame:
    """Recompute the full pivoted row and ``repaired_sales`` count for each hour with repairs."""
    increment = materialize(
        hourly_revenue(extract_sales(repaired_items), products, is_increment=True)
    )
    counts = increment.groupBy("hour_start").agg(
        F.sum("sale_count").alias("repaired_sales")
    )
    revenue = add_hourly_revenue(
        hourly_revenue(extract_sales(items), products), increment
    )
    return counts.join(pivot_hourly_revenue(revenue, categories), "hour_start")


def pivot_categories(
    revenue: DataFrame, column_map: Mapping[str, str | None]
) -> DataFrame:
    """Like :func:`pivot_hourly_revenue`, with ``column_map`` mapping column names to categories.

    ``revenue`` must have one row per hour and category. Each row is processed once, regardless of
    the number of output columns.
    """
    entry = when(col("column_no") > 0, struct("column_no", "revenue"))
    by_hour = with_category_index(revenue, list(column_map.values())).groupBy(
        "hour_start"
    )
    revenue_exprs = (
        f"float(nvl(cells[{index}], 0)) AS {quote_identifier(name)}"
        for index, name in enumerate(column_map, start=1)
    )
    revenue_map = map_from_entries(collect_list(entry)).alias("cells")
    return by_hour.agg(revenue_map).selectExpr("hour_start", *revenue_exprs)


def build_category_column_map(
    categories: Iterable[str | None],
) -> dict[str, str | None]:
    """Map column names to ``categories``: standard report columns first, then the rest by name."""
    columns = {category_to_column_name(category): category for category in categories}
    standard = [name.lower() for name in REPORT_CATEGORIES if name.lower() in columns]
    return {
        name: columns[name] for name in [*standard, *sorted(columns.keys() - standard)]
    }


def category_to_column_name(category: str | None) -> str:
    """Return a unique, stable column name for ``category``, independent of other categories.

    A single capitalised word is lowercased. Any other label is sanitized and suffixed with a hash
    of its exact text, so that ``HOME``, for example, does not collide with ``Home``.
    """
    if category is None:
        return "no_category"
    if re.fullmatch("[A-Z][a-z]*", category):
        return category.lower()
    slug = "_".join(re.findall("[a-z]+", category.lower())) or "category"
    return f"{slug}_{hashlib.sha256(category.encode()).hexdigest()[:10]}"


def generate_hour_range(
    spark: SparkSession, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Generate every ``hour_start`` from ``first_hour`` to ``last_hour``, inclusive."""
    start = clock.time_literal(first_hour) + col("id") * clock.interval(clock.HOUR)
    num_hours = (last_hour - first_hour) // clock.HOUR + 1
    return spark.range(num_hours).select(start.alias("hour_start"))


def find_missed_hours(
    runs: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Return the hours in ``[first_hour, last_hour]`` that no logged run reported."""
    expected_hours = generate_hour_range(runs.sparkSession, first_hour, last_hour)
    return expected_hours.join(_get_reported_hours(runs), "hour_start", "left_anti")


def compare_report_to_actuals(
    runs: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: Sequence[str] = REPORT_CATEGORIES,
) -> DataFrame:
    """Compare each value in the hour-of-day report with the actual revenue of its clock hour.

    That report shows the best day's value rather than the most recent hour's. ``overstatement``
    is the ratio of reported to actual revenue, and is null when there were no sales.
    """
    reported_structs = (
        struct(
            lit(name).alias("category"),
            col(quote_identifier(name.lower())).alias("reported"),
        )
        for name in categories
    )
    totals = materialize(dated_totals(items, products, categories))
    actuals = totals.select(
        hour_start(), "category", col("sale_revenue").alias("revenue")
    )
    return (
        scheduled_reports(runs, totals, categories)
        .select("run_id", inline(array(*reported_structs)))
        .join(_get_reported_hours(runs), "run_id")
        .join(actuals, ["hour_start", "category"], "left")
        .select(
            "run_id",
            "hour_start",
            "category",
            col("reported").alias("reported_revenue"),
            coalesce("revenue", lit(0.0)).alias("actual_revenue"),
            try_divide("reported", "revenue").cast("float").alias("overstatement"),
        )
    )


def _get_reported_hours(runs: DataFrame) -> DataFrame:
    start = clock.hour_to_timestamp(col("run_date"), col("hour_of_day"))
    return reporting_runs(runs).select("run_id", start.alias("hour_start"))
