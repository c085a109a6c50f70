"""Catalogue history built from retained loads. Each distinct ``loaded_at`` is a full snapshot."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from orderloom.functions import clock, order_time
from orderloom.functions.amounts import is_finite
from orderloom.functions.evaluation import eval_once
from orderloom.operators.joins import (
    join_dimension,
    join_dimension_preaggregated,
    prune_dimension,
)
from orderloom.operators.sales import extract_sales, sum_columns
from orderloom.workspace import materialize

KEYED_CATALOG_SCHEMA = (
    "product_id BIGINT, price DECIMAL(10,2), category STRING, first_loaded_at TIMESTAMP_NTZ, "
    "last_loaded_at TIMESTAMP_NTZ, withdrawn BOOLEAN, as_of TIMESTAMP_NTZ"
)

PRICE_TOLERANCE = 0.005
_ENTRY_KEY = ("product_id", "loaded_at")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one row per product and load, choosing the highest price, then the greatest category."""
    return (
        snapshots.filter(col("product_id").isNotNull())
        .groupBy(*_ENTRY_KEY)
        .agg(F.max(struct("price", "category")).alias("entry"))
        .select(*_ENTRY_KEY, "entry.price", "entry.category")
    )


def get_load_periods(snapshots: DataFrame) -> DataFrame:
    """Return each load with ``replaced_at``, the timestamp of the next load.

    The window is unpartitioned, but holds only one row per load.
    """
    replaced_at = lead("loaded_at").over(Window.orderBy("loaded_at"))
    return (
        snapshots.select("loaded_at").distinct().withColumn("replaced_at", replaced_at)
    )


def with_effective_load(
    df: DataFrame, snapshots: DataFrame, utc_micros: Column
) -> DataFrame:
    """Add ``loaded_at`` by as-of join: the latest load at or before each row's time, or null.

    ``utc_micros`` is the row's time in epoch microseconds. Time is bucketed by day, or more finely
    if loads are more frequent, so an equi-join matches each row to the few loads in its bucket.
    Rows later than the last load are assigned to that load's bucket.
    """
    periods = materialize(
        get_load_periods(snapshots).select(
            "loaded_at",
            clock.epoch_micros(col("loaded_at")).alias("_start"),
            clock.epoch_micros(col("replaced_at")).alias("_end"),
        )
    )
    min_start, max_start, n_loads = periods.agg(
        F.min("_start"), F.max("_start"), count("*")
    ).first()
    mean_gap = (max_start - min_start) // n_loads if n_loads else 0
    bucket_micros = min(mean_gap + 1, clock.SECONDS_PER_DAY * clock.MICROS)
    start = col("_start")
    end = col("_end")
    event_time = col("_time")

    def to_bucket(micros: Column) -> Column:
        return call_function("div", micros, lit(bucket_micros))

    buckets = sequence(to_bucket(start), to_bucket(coalesce(end, start)))
    load_buckets = periods.withColumn("_slot", explode(buckets))
    clamped = greatest(least(event_time, lit(max_start)), lit(min_start))
    bucketed = df.withColumn("_time", eval_once(utc_micros)).withColumn(
        "_slot", to_bucket(clamped)
    )
    out_of_range = (clamped < start) | (clamped >= end)
    matched = join_dimension(bucketed, load_buckets, ["_slot"], "left").filter(
        ~out_of_range.eqNullSafe(True)
    )
    effective_load = when(start <= event_time, col("loaded_at"))
    return matched.select(*df.columns, effective_load.alias("loaded_at"))


def with_effective_entry(
    df: DataFrame, snapshots: DataFrame, utc_time: Column
) -> DataFrame:
    """Add ``loaded_at`` and the product's ``category`` and ``list_price`` as of ``utc_time``.

    ``df`` is read more than once, so it should be materialized.
    """
    pruned = prune_dimension(snapshots, df, "product_id")
    entries = materialize(
        deduplicate_snapshots(pruned).withColumnRenamed("price", "list_price")
    )
    with_load = with_effective_load(df, snapshots, clock.epoch_micros(utc_time))
    return join_dimension(with_load, entries, _ENTRY_KEY, "left")


def filter_loads_since(snapshots: DataFrame, utc_time: datetime) -> DataFrame:
    """Keep the load effective at ``utc_time`` and all later loads. The scan skips older ones."""
    loaded_at = col("loaded_at")
    prior_loads = snapshots.filter(loaded_at <= clock.time_literal(utc_time))
    effective_load = prior_loads.agg(F.max(loaded_at)).first()[0]
    if effective_load is None:
        return snapshots
    return snapshots.filter(loaded_at >= clock.time_literal(effective_load))


def upsert_snapshots(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert ``snapshots`` into the keyed catalogue. Idempotent and independent of load order.

    Products are soft-deleted: those missing from the latest load (``as_of``) are kept and marked
    ``withdrawn``.
    """
    load_times = catalog.select("as_of").union(snapshots.select("loaded_at"))
    latest_load = load_times.agg(F.max("as_of").cast("string")).first()[0]
    as_of = lit(latest_load).cast("timestamp_ntz")
    updates = snapshots.filter(col("product_id").isNotNull()).select(
        "product_id",
        "price",
        "category",
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("last_loaded_at"),
    )
    return (
        catalog.select(*updates.columns)
        .union(updates)
        .groupBy("product_id")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max(struct("last_loaded_at", "price", "category")).alias("last"),
        )
        .select(
            "product_id",
            "last.price",
            "last.category",
            "first_loaded_at",
            "last.last_loaded_at",
            (col("last.last_loaded_at") < as_of).alias("withdrawn"),
            as_of.alias("as_of"),
        )
    )


def version_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one version per continuous listing at one price and category.

    Window partitions hold at most one row per load, even if a load has duplicate product IDs.
    """
    periods = materialize(get_load_periods(snapshots))
    entries = join_dimension(
        deduplicate_snapshots(snapshots), periods, ["loaded_at"], "inner"
    )
    product_window = Window.partitionBy("product_id").orderBy("loaded_at")
    prev_entry = lag(struct(col("replaced_at").alias("loaded_at"), "price", "category"))
    is_same_version = prev_entry.over(product_window).eqNullSafe(
        struct("loaded_at", "price", "category")
    )
    return (
        entries.withColumn("starts", (~is_same_version).cast("int"))
        .withColumn("version_no", F.sum("starts").over(product_window).cast("int"))
        .groupBy("product_id", "version_no", "price", "category")
        .agg(
            F.min("loaded_at").alias("valid_from"),
            max_by("replaced_at", "loaded_at").alias("valid_to"),
        )
    )


def revenue_by_effective_category(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate daily revenue by each product's category at the time of sale."""
    measures = ("sale_count", "revenue")
    sales = _sales_with_load(items, snapshots)
    entries = materialize(deduplicate_snapshots(snapshots).drop("price")).withColumn(
        "listed", lit(True)
    )
    joined = join_dimension_preaggregated(
        sales, entries, _ENTRY_KEY, "left", ["sale_date"], measures
    )
    is_listed = coalesce("listed", lit(False)).alias("listed")
    return joined.groupBy("sale_date", is_listed, "category").agg(
        *sum_columns(*measures)
    )


def mispriced_sales(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return sales priced ``over`` or ``under`` the list price effective at the time of sale."""
    list_prices = (
        snapshots.groupBy(*_ENTRY_KEY).agg(F.max("price").alias("list_price")).dropna()
    )
    sales = _sales_with_load(items, snapshots)
    joined = join_dimension(
        sales, materialize(list_prices), _ENTRY_KEY, "inner", items.select("product_id")
    )
    price_diff = col("price_per_unit").cast("double") - col("list_price").cast("double")
    return joined.filter(F.abs(price_diff) > PRICE_TOLERANCE).select(
        "product_id",
        clock.from_epoch(col("sold_second")).alias("sold_at"),
        "quantity",
        "price_per_unit",
        "list_price",
        when(price_diff > 0, "over").otherwise("under").alias("direction"),
    )


def unpriced_items(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return items excluded from sales only because their price is null or non-finite.

    ``list_price`` is the price effective at the item's timestamp, and ``estimated_revenue`` is the
    revenue missing from reports at that price. Both are null if the effective load has no price
    for the product.
    """
    price = col("price_per_unit")
    unpriced = (
        items.dropna(subset=["product_id", "quantity"])
        .filter((price.isNull() | ~is_finite(price)) & order_time.is_valid())
        .select("product_id", order_time.parse_timestamp().alias("sold_at"), "quantity")
    )
    enriched = with_effective_entry(
        materialize(unpriced), snapshots, clock.to_utc(col("sold_at"))
    )
    estimate = col("quantity") * col("list_price").cast("double")
    return enriched.select(
        *unpriced.columns, "list_price", estimate.alias("estimated_revenue")
    )


def _sales_with_load(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    utc_second = col("sold_second") - int(clock.SHOP_UTC_OFFSET.total_seconds())
    return with_effective_load(
        extract_sales(items), snapshots, utc_second * clock.MICROS
    )
