"""The order items table, partitioned so an hourly report scans only the hour it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from orderloom import schemas
from orderloom.functions import order_time
from orderloom.sources import filesystem
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.tables import Partitioning

_INGESTED = "origin=topic"
_UNREADABLE, _NO_TIME = "unreadable", "none"
# About four hours of 30-second batches. A single compaction tier copies each order only once.
_BATCHES_PER_COPY = 512


class OrderTable:
    """Topic batches partitioned by hour of day, plus any other files in the table directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        sale_hour = (
            when(order_time.is_valid(), order_time.hour().cast("string"))
            .when(col("timestamp").isNotNull(), _UNREADABLE)
            .otherwise(_NO_TIME)
        )
        self.ingested = BatchLog(
            spark,
            f"{path}/{_INGESTED}",
            schemas.ORDER_ITEMS,
            divided_by=Partitioning("sale_hour", StringType(), "timestamp", sale_hour),
            spans=[_BATCHES_PER_COPY],
        )

    def read(self) -> DataFrame:
        """Read all order items."""
        return self._with_other_files(self.ingested.changes())

    def read_for_report(self, hour_of_day: int) -> DataFrame:
        """Read at least the items for that hour on any date, and any with invalid timestamps."""
        return self._with_other_files(self.ingested.changes([hour_of_day, _UNREADABLE]))

    def _with_other_files(self, ingested: DataFrame) -> DataFrame:
        """Union ``ingested`` with the unpartitioned imported, recovered and delivered items."""
        names = filesystem.list_visible_names(self.spark, self.path)
        other_paths = [f"{self.path}/{name}" for name in names if name != _INGESTED]
        if not other_paths:
            return ingested
        reader = self.spark.read.schema(schemas.ORDER_ITEMS)
        return ingested.union(reader.parquet(*other_paths, recursiveFileLookup=True))
