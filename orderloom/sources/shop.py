"""Read the shop's input tables from a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.errors import TableStateError
from orderloom.sources import filesystem
from orderloom.sources.csv_files import read_csv_records
from orderloom.sources.order_table import OrderTable
from orderloom.sources.topic import ParquetTopic

_PARQUET_SUFFIX = ".parquet"


@dataclass(frozen=True)
class ShopReader:
    """Reads the input tables with their declared schemas.

    A table is either delivered as a ``<name>.parquet`` file or directory, or stored in a
    ``<name>`` directory managed by this library's jobs. Supporting both layouts lets every
    query also run against a warehouse populated by those jobs.
    """

    spark: SparkSession
    folder: str

    def order_items(self, for_hour: int | None = None) -> DataFrame:
        """Read the order items table, which is append-only and has no primary key.

        With ``for_hour``, partitions not needed to report that hour of day may be pruned.
        """
        path = self._plain_path("order_items")
        if self._is_delivered("order_items") or not filesystem.exists(self.spark, path):
            return self._read("order_items", schemas.ORDER_ITEMS)
        table = OrderTable(self.spark, path)
        return table.read() if for_hour is None else table.read_for_report(for_hour)

    def order_messages(self) -> DataFrame:
        """Read the retained messages of the order topic."""
        return self.topic().read(self.spark)

    def order_drafts(self) -> DataFrame:
        """Read the draft orders awaiting pricing and publishing."""
        return self._read("order_drafts", schemas.ORDER_DRAFTS)

    def products(self) -> DataFrame:
        """Read the current catalogue, which may contain duplicate product IDs.

        Raises ``TableStateError`` on an incomplete load, since a join would silently drop sales.
        """
        if self._is_delivered("products"):
            return self._read("products", schemas.PRODUCTS)
        path = self.path("products")
        if filesystem.exists(self.spark, f"{path}/_SUCCESS"):
            stored_products = self._read("products", schemas.STORED_PRODUCTS)
            if stored_products.inputFiles():
                return stored_products.toDF(*schemas.PRODUCT_COLUMNS)
        raise TableStateError(f"{path} holds no complete load of the catalogue.")

    def product_csv(self) -> DataFrame:
        """Read the catalogue export as raw records, from delivered Parquet or a CSV directory."""
        if self._is_delivered("product_csv"):
            return self._read("product_csv", schemas.PRODUCT_CSV)
        return read_csv_records(self.spark, self.path("product_csv"))

    def product_snapshots(self) -> DataFrame:
        """Read the retained full snapshots of the catalogue."""
        return self._read("product_snapshots", schemas.PRODUCT_SNAPSHOTS)

    def report_runs(self) -> DataFrame:
        """Read the scheduler's run log for the hourly report, one row per attempt."""
        return self._read("report_runs", schemas.REPORT_RUNS)

    def topic(self) -> ParquetTopic:
        """Return a Parquet-backed topic over the retained messages."""
        return ParquetTopic(self.path("order_messages"))

    def message_stream(self) -> DataFrame:
        """Read the retained messages as a streaming DataFrame."""
        return self.topic().stream(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``, which may not exist yet."""
        return self._plain_path(name) + (
            _PARQUET_SUFFIX if self._is_delivered(name) else ""
        )

    def _plain_path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}"

    def _is_delivered(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._plain_path(name) + _PARQUET_SUFFIX)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self.path(name), recursiveFileLookup=True
        )
