"""Jobs that maintain the product catalogue tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.functions import clock
from orderloom.operators import catalog_csv, catalog_history
from orderloom.operators.joins import materialize_and_measure, inherit_size_bound
from orderloom.plans.findings import set_aside
from orderloom.sources.csv_files import write_csv
from orderloom.sources.tables import PartitionedTable, Table, partition_by_hash
from orderloom.workspace import materialize


@dataclass(frozen=True)
class CatalogLoadResult:
    """The products written and the files rejected by a catalogue load.

    Both are backed by data materialized for this load, so later or concurrent loads do not
    affect them.
    """

    products: DataFrame
    refused_files: DataFrame


def products_table(spark: SparkSession, path: str) -> Table:
    """Return the products table at ``path``."""
    return Table(spark, path, schemas.STORED_PRODUCTS)


def load_catalog(
    records: DataFrame, products_path: str, rejected_path: str, strict: bool = False
) -> CatalogLoadResult:
    """Overwrite the products table from the CSV files that contain no invalid records.

    Rejected files are listed at ``rejected_path``. With ``strict``, any rejected file fails the
    load and the products table is left unchanged.
    """
    parsed = materialize_and_measure(catalog_csv.parse_records(records))
    rejected_files = materialize_and_measure(catalog_csv.refused_files(parsed))
    set_aside(rejected_files, rejected_path, "catalogue files with bad records", strict)
    products = inherit_size_bound(
        catalog_csv.get_loadable_products(parsed, rejected_files), parsed
    )
    table = products_table(records.sparkSession, products_path)
    table.replace(table.by_position(products))
    return CatalogLoadResult(products, rejected_files)


def save_catalog_snapshot(
    products: DataFrame, snapshots_path: str, loaded_at: datetime | None = None
) -> None:
    """Append a snapshot of ``products`` as of ``loaded_at`` (default: now; UTC if naive).

    Price and category history is built from these snapshots. Only one is stored per timestamp.
    """
    loaded_at = clock.wall_clock(loaded_at, "UTC")
    snapshot = products.withColumn("loaded_at", clock.time_literal(loaded_at))
    snapshots = Table(products.sparkSession, snapshots_path, schemas.PRODUCT_SNAPSHOTS)
    snapshots.append_once(snapshot, f"{loaded_at:%Y%m%dT%H%M%S%f}")


def export_catalog(products: DataFrame, path: str) -> None:
    """Export the catalogue to the new directory ``path`` as CSV files that round-trip unchanged."""
    table = products_table(products.sparkSession, path)
    write_csv(table.by_position(products.select(*schemas.PRODUCT_COLUMNS)), path)


def quarantine_bad_records(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the invalid CSV records and return it."""
    rejected = catalog_csv.get_rejected_records(
        materialize(catalog_csv.parse_records(records))
    )
    quarantine = Table(records.sparkSession, path, rejected.schema.toDDL())
    quarantine.replace(rejected)
    return quarantine.read()


def preview_load(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates :func:`load_catalog` would apply to ``products``."""
    parsed = materialize(catalog_csv.parse_records(records))
    loadable = catalog_csv.get_loadable_products(
        parsed, catalog_csv.refused_files(parsed)
    )
    return catalog_csv.catalog_diff(products, loadable)


def merge_catalog_snapshots(
    snapshots: DataFrame, path: str, num_buckets: int = 8
) -> DataFrame:
    """Upsert full snapshots into the keyed catalogue at ``path`` and return it.

    New ids are inserted, existing ones updated and missing ones marked as withdrawn.
    """
    table = PartitionedTable(
        snapshots.sparkSession,
        path,
        catalog_history.KEYED_CATALOG_SCHEMA,
        partition_by_hash("product_id", num_buckets),
    )
    table.replace_partitions(
        catalog_history.upsert_snapshots(materialize(table.read()), snapshots)
    )
    return table.read()
