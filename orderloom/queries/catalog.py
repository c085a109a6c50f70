"""Queries on the product catalogue: its CSV export, its loads and its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.operators import catalog_csv, catalog_effects, catalog_history
from orderloom.plans import catalog
from orderloom.sources.shop import ShopReader
from orderloom.workspace import new_scratch_path


def load_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products table from CSV, skipping files that contain an invalid record."""
    records_df = ShopReader(spark, data_dir).product_csv()
    output_dir = new_scratch_path(spark, "catalog")
    catalog.load_catalog(
        records_df, f"{output_dir}/products", f"{output_dir}/refused_files"
    )
    return ShopReader(spark, output_dir).products()


def export_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products to CSV, reload them in strict mode and return the loaded table."""
    export_reader = ShopReader(spark, new_scratch_path(spark, "catalog-export"))
    catalog.export_catalog(
        ShopReader(spark, data_dir).products(), export_reader.path("product_csv")
    )
    records_df = export_reader.product_csv()
    catalog.load_catalog(
        records_df,
        export_reader.path("products"),
        export_reader.path("refused_files"),
        strict=True,
    )
    return export_reader.products()


def infer_product_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types for comparison with the declared schema."""
    return catalog_csv.infer_column_types(ShopReader(spark, data_dir).product_csv())


def product_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every CSV record that would abort its file's load, with the rejection reason."""
    records_df = ShopReader(spark, data_dir).product_csv()
    return catalog.quarantine_bad_records(
        records_df, new_scratch_path(spark, "csv-rejects")
    )


def catalog_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the products that a full refresh from the CSV export would add, remove or change."""
    reader = ShopReader(spark, data_dir)
    return catalog.preview_load(reader.product_csv(), reader.products())


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert older snapshots, then the latest, into a catalogue that retains withdrawn products."""
    snapshots_df = ShopReader(spark, data_dir).product_snapshots()
    path = new_scratch_path(spark, "keyed-catalog")
    latest_loaded_at = snapshots_df.agg(F.max("loaded_at").cast("string")).first()[0]
    is_latest = col("loaded_at") == lit(latest_loaded_at).cast("timestamp_ntz")
    catalog.merge_catalog_snapshots(snapshots_df.filter(~is_latest), path)
    return catalog.merge_catalog_snapshots(snapshots_df.filter(is_latest), path).drop(
        "as_of"
    )


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's price and category."""
    return catalog_history.version_history(
        ShopReader(spark, data_dir).product_snapshots()
    )


def category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by each product's category as of the time of sale."""
    reader = ShopReader(spark, data_dir)
    return catalog_history.revenue_by_effective_category(
        reader.order_items(), reader.product_snapshots()
    )


def audit_charged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose charged price differs from the list price as of the time of sale."""
    reader = ShopReader(spark, data_dir)
    return catalog_history.mispriced_sales(
        reader.order_items(), reader.product_snapshots()
    )


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items missing only a valid price, imputed from the list price at the time of sale."""
    reader = ShopReader(spark, data_dir)
    return catalog_history.unpriced_items(
        reader.order_items(), reader.product_snapshots()
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales uplift of each list price change relative to all other products."""
    reader = ShopReader(spark, data_dir)
    return catalog_effects.price_change_impact(
        reader.order_items(), reader.product_snapshots()
    )


def product_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales for the cohort of products introduced by each catalogue load."""
    reader = ShopReader(spark, data_dir)
    return catalog_effects.launch_cohorts(
        reader.order_items(), reader.product_snapshots()
    )
