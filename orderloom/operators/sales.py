"""Extract sales (complete, valid order items) and aggregate them by category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    trunc,
)

from orderloom.functions import clock, order_time
from orderloom.functions.amounts import is_finite, line_revenue
from orderloom.operators.joins import can_broadcast, join_dimension, prune_dimension
from orderloom.workspace import materialize


def is_sale() -> Column:
    """Check that an order item has a product, a quantity, a finite price and a valid timestamp."""
    is_complete = expr("product_id IS NOT NULL AND quantity IS NOT NULL")
    return is_complete & is_finite(col("price_per_unit")) & order_time.is_valid()


def extract_sales(items: DataFrame) -> DataFrame:
    """Filter ``items`` to sales, keeping duplicates and negative amounts.

    Adds date and time columns and the measures ``sale_count``, ``units`` and ``revenue``. Spark
    prunes any that a query does not use. ``sold_second`` is in epoch seconds and is much cheaper
    to compute than ``sold_at``, so aggregates use it and convert afterwards.
    """
    sale_date = order_time.date()
    epoch_seconds = order_time.epoch_seconds()
    return items.filter(is_sale()).withColumns(
        {
            "sale_date": sale_date,
            "hour_of_day": order_time.hour(),
            "sold_second": epoch_seconds,
            "sold_at": clock.from_epoch(epoch_seconds),
            "week_start": trunc(sale_date, "week"),
            "month_start": trunc(sale_date, "month"),
            "sale_count": expr("bigint(1)"),
            "units": expr("bigint(quantity)"),
            "revenue": line_revenue(),
        }
    )


def hour_start() -> Column:
    """Build the ``hour_start`` timestamp from ``sale_date`` and ``hour_of_day``."""
    return clock.hour_to_timestamp(col("sale_date"), col("hour_of_day")).alias(
        "hour_start"
    )


def first_and_last_sale_aggs() -> list[Column]:
    """Return the aggregate expressions for ``first_sold_at`` and ``last_sold_at``."""
    return [
        clock.from_epoch(F.min("sold_second")).alias("first_sold_at"),
        clock.from_epoch(F.max("sold_second")).alias("last_sold_at"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def get_catalog_ids(products: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids in the catalogue."""
    return products.select("product_id").dropna().distinct()


def count_category_listings(products: DataFrame) -> DataFrame:
    """Count catalogue rows per product id and category as ``listings``."""
    products_with_id = products.filter("product_id IS NOT NULL")
    return products_with_id.groupBy("product_id", "category").agg(
        count("*").alias("listings")
    )


def sum_by_category(
    df: DataFrame,
    products: DataFrame,
    by: Sequence[str],
    measures: Sequence[str] = ("revenue",),
    *,
    is_increment: bool = False,
) -> DataFrame:
    """Sum the ``measures`` columns, grouped by category and ``by``.

    As in an inner join, a row counts once per catalogue row with its ``product_id``, and unmatched
    rows are dropped. Duplicate listings are applied as a weight to avoid join fan-out.

    If the catalogue is too large to broadcast, rows are pre-aggregated, reducing a hot product to
    one row per value of ``by``. An increment, such as one hour or one micro-batch, references few
    products, so the catalogue is pruned to those before the shuffle.
    """
    catalog = products.select("product_id", "category")
    if can_broadcast(catalog, part_of=products):
        joined = df.join(broadcast(count_category_listings(catalog)), "product_id")
    else:
        totals = df.groupBy("product_id", *by).agg(*sum_columns(*measures))
        if is_increment:
            totals = materialize(totals)
            catalog = prune_dimension(catalog, totals, "product_id")
        joined = totals.join(count_category_listings(catalog), "product_id")
    weighted_sums = (expr(f"sum({name} * listings) AS {name}") for name in measures)
    return joined.groupBy("category", *by).agg(*weighted_sums)


def with_category_index(df: DataFrame, categories: Sequence[str | None]) -> DataFrame:
    """Add ``column_no``: the category's 1-based index in ``categories``, or 0 if absent."""
    labels = lit(list(categories)).cast("array<string>")
    null_index = categories.index(None) + 1 if None in categories else 0
    index = coalesce(array_position(labels, col("category")), lit(null_index))
    return df.withColumn("column_no", index)


def join_items_to_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join order items to the catalogue, returning one detail row per matching pair."""
    details = items.filter(col("product_id").isNotNull()).select(
        "product_id",
        "quantity",
        "price_per_unit",
        order_time.parse_timestamp().alias("sold_at"),
    )
    catalog = products.filter(col("product_id").isNotNull()).select(
        "product_id", "name", "category", col("price").alias("list_price")
    )
    joined = join_dimension(details, catalog, ["product_id"], "inner")
    return joined.withColumn("line_revenue", line_revenue())
