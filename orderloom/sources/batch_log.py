"""Append-only tables that a stream updates incrementally, one micro-batch at a time.

Each batch is written to its own directory and merged on read. Ranges of batches are periodically
compacted into a copy that readers use instead of the originals. Directories are located by
sequence number rather than by listing, so reads and writes avoid listing costs that grow with age.

Committed data is never rewritten or deleted, so readers always see complete batches. A directory
``batch=<start>-<end>`` may be expired once a completed compaction in ``_combined`` covers it.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources import filesystem
from orderloom.sources.tables import (
    Partitioning,
    Table,
    conform_to_schema,
    empty_dataframe,
)

# With tiers of 8, 64, 512 ... batches, a row is copied once per 8x growth in the batch count.
_COMPACTION_TIERS = tuple(8**power for power in range(1, 11))


class BatchLog:
    """A merge-on-read table that applies ``resolve`` to all appended rows.

    ``resolve`` must give the same result if part of its input is already resolved. ``spans`` are
    the compaction tier sizes in batches, each a multiple of the previous one. Compacted data is
    sorted by ``ordered_by`` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
        ordered_by: Sequence[str] = (),
        divided_by: Partitioning | None = None,
        spans: Sequence[int] = _COMPACTION_TIERS,
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema)
        self.resolve = resolve
        self._ordered_by = ordered_by
        self._divided_by = divided_by
        self._spans = spans
        self._batches = Table(spark, path, schema, divided_by)
        self._copies = Table(spark, f"{path}/_combined", schema, divided_by)
        self._exists = partial(filesystem.exists, spark)

    def append_once(self, df: DataFrame, batch_name: str) -> None:
        """Append a micro-batch. Replaying the most recent batch is idempotent."""
        count = self._count()
        if not self._exists(f"{self.path}/_names/{count}-{batch_name}"):
            count += 1
            self._batches.put_batch(df, f"{count - 1}-{count}")
            filesystem.touch(self.spark, f"{self.path}/_names/{count}-{batch_name}")
            filesystem.touch(self.spark, f"{self.path}/_counts/{count}")
        for span in self._spans:
            if count % span == 0 and not self._has_copy(count - span, count):
                self._combine(count - span, count)

    def read(self) -> DataFrame:
        """Return the current resolved snapshot of the table."""
        return conform_to_schema(self.resolve(self.changes()), self.schema)

    def changes(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Return unresolved rows, optionally pruned to ``partitions``, for filtering first."""
        paths = list(self._folders(0, self._count()))
        if partitions is not None:
            column = self._divided_by.column
            partition_paths = (
                f"{path}/{column}={value}" for path in paths for value in partitions
            )
            paths = list(filter(self._exists, partition_paths))
        return self._rows_in(paths)

    def _combine(self, start: int, end: int) -> None:
        df = self.resolve(self._rows_in(list(self._folders(start, end))))
        if self._ordered_by:
            df = df.sort(*self._ordered_by)
        self._copies.put_batch(df, f"{start}-{end}")

    def _folders(self, start: int, end: int) -> Iterator[str]:
        """Yield the fewest directories that cover the batch range ``[start, end)``."""
        while start < end:
            candidates = (
                n for n in reversed(self._spans) if start % n == 0 and start + n <= end
            )
            span = next((n for n in candidates if self._has_copy(start, start + n)), 1)
            yield f"{self._copies.path if span > 1 else self.path}/batch={start}-{start + span}"
            start += span

    def _has_copy(self, start: int, end: int) -> bool:
        return self._exists(f"{self._copies.path}/batch={start}-{end}/_SUCCESS")

    def _rows_in(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _count(self) -> int:
        """Count committed batches using an exponential search over their marker files."""
        count, step = 0, 1
        while step:
            if self._exists(f"{self.path}/_counts/{count + step}"):
                count, step = count + step, 2 * step
            else:
                step //= 2
        return count
