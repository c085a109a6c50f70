"""Parquet tables with an explicit schema, and their append, overwrite and merge operations.

A table consists of all plain Parquet files under a directory. Each table has a single writer at a
time and is modified only through Spark's built-in append and overwrite modes.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, trunc, xxhash64
from pyspark.sql.types import DataType, DateType, IntegerType, StructField, StructType

from orderloom.errors import TableStateError
from orderloom.schemas import quote_identifier
from orderloom.sources import filesystem
from orderloom.workspace import materialize

_UPSERT_PREFIX = "upsert-"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [f"NULL AS {quote_identifier(name)}" for name in schema.names]
    return spark.range(1).selectExpr(*null_exprs).to(schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in schema order, matching names case-insensitively."""
    input_columns = {name.lower() for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in input_columns]
    if missing:
        raise ValueError(f"The rows lack the columns {missing}.")
    return df.to(schema)


class Table:
    """A Parquet table that is read in full and created on first write.

    ``divided_by`` sets the partitioning within each named batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        divided_by: "Partitioning | None" = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._divided_by = divided_by

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        if not filesystem.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        conform_to_schema(df, self.schema).write.mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``.

        Raises ``TableStateError`` if the path contains anything other than this table, so a
        misconfigured path cannot destroy unrelated data.
        """
        if not self._is_empty_or_this_table():
            raise TableStateError(
                f"{self.path} holds other data and will not be replaced."
            )
        self._overwrite(df, self.path)

    def by_position(self, df: DataFrame) -> DataFrame:
        """Rename the columns of ``df`` by position to match the table schema."""
        return df.toDF(*self.schema.names)

    def put_batch(self, df: DataFrame, batch_name: str) -> None:
        """Write a named batch, overwriting the output of any previous attempt."""
        self._overwrite(df, f"{self.path}/batch={batch_name}")

    def append_once(self, df: DataFrame, batch_name: str) -> None:
        """Append a named batch idempotently, skipping it if it is already committed."""
        if not filesystem.exists(
            self.spark, f"{self.path}/batch={batch_name}/_SUCCESS"
        ):
            self.put_batch(df, batch_name)

    def _overwrite(self, df: DataFrame, path: str) -> None:
        """Overwrite ``path``. Spark adds a ``_SUCCESS`` marker once all rows are written."""
        df = conform_to_schema(df, self.schema)
        writer = (
            df.write if self._divided_by is None else self._divided_by.writer_of(df)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )

    def _is_empty_or_this_table(self) -> bool:
        names = filesystem.list_visible_names(self.spark, self.path)
        if not all(
            name.startswith("part-") and name.endswith(".parquet") for name in names
        ):
            return False
        return (
            not names or self.spark.read.parquet(self.path).columns == self.schema.names
        )


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column and the expression deriving it from ``source``.

    ``is_small`` indicates that partition size is bounded, e.g. a report with 24 rows per day.
    """

    column: str
    data_type: DataType
    source: str
    value: Column
    is_small: bool = False

    def writer_of(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions ``df`` according to this spec."""
        partitioned_df = df.withColumn(self.column, self.value)
        if self.is_small:
            # Spark would otherwise coalesce these small partitions into one task and write serially.
            n_tasks = df.sparkSession.sparkContext.defaultParallelism
            partitioned_df = partitioned_df.repartition(n_tasks, self.column)
        else:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", self.column)
        return partitioned_df.write.partitionBy(self.column)


def partition_by_date(
    time_column: str, name: str, is_small: bool = False
) -> Partitioning:
    """Partition by the date of ``time_column``."""
    return Partitioning(
        name, DateType(), time_column, col(time_column).cast("date"), is_small
    )


def partition_by_month(time_column: str) -> Partitioning:
    """Partition by month, for tables with few rows per day."""
    month = trunc(col(time_column).cast("date"), "month")
    return Partitioning("month_start", DateType(), time_column, month)


def partition_by_integer(column: str) -> Partitioning:
    """Partition by a low-cardinality integer column."""
    return Partitioning(column, IntegerType(), column, col(column))


def partition_by_hash(key_column: str, n_buckets: int) -> Partitioning:
    """Hash-partition by ``key_column`` into a fixed number of buckets."""
    bucket = pmod(xxhash64(key_column), lit(n_buckets)).cast("int")
    return Partitioning(f"bucket_of_{n_buckets}", IntegerType(), key_column, bucket)


class PartitionedTable:
    """A partitioned Parquet table whose updates read and rewrite only the affected partitions.

    Partitions are identified by their value as a string. Rows with the same key must have the same
    value in the partitioning source column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning
        self._saved_path = f"{path}/_merges/before"
        self._started_marks = f"{self._saved_path}/_for"
        self._done_marks = f"{path}/_merges/done"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        existing = self._stored_partitions()
        selected = existing if partitions is None else existing & set(partitions)
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        partition_field = StructField(
            self.partitioning.column, self.partitioning.data_type
        )
        fields = [field for field in self.schema if field.name != partition_field.name]
        reader = self.spark.read.schema(StructType([*fields, partition_field])).option(
            "basePath", self.path
        )
        paths = (
            [self.path] if selected == existing else map(self._folder, sorted(selected))
        )
        return reader.parquet(*paths).to(self.schema)

    def stored_within(self, df: DataFrame) -> DataFrame:
        """Read rows in the partitions and source-column range of ``df``, skipping other files."""
        source_field = self.schema[self.partitioning.source]
        partitions, *bounds = df.agg(
            collect_set(self.partitioning.value).cast("array<string>"),
            F.min(source_field.name).cast("string"),
            F.max(source_field.name).cast("string"),
        ).first()
        lower, upper = (lit(bound).cast(source_field.dataType) for bound in bounds)
        return self.read(partitions).filter(
            col(source_field.name).between(lower, upper)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        values_df = df.select(self.partitioning.value.alias("value")).distinct()
        return {
            row[0] for row in values_df.select(col("value").cast("string")).collect()
        }

    def replace_partitions(self, df: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``covering``."""
        stale_partitions = self._stored_partitions() & set(covering)
        if stale_partitions:
            df = materialize(df)
            empty_df = empty_dataframe(self.spark, self.schema).drop(
                self.partitioning.column
            )
            for partition in stale_partitions - self.partitions_of(df):
                empty_df.write.mode("overwrite").parquet(self._folder(partition))
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, "append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows whose keys are not yet in the table."""
        if self._stored_partitions():
            df = materialize(df)
            df = df.join(self.stored_within(df).select(*keys), list(keys), "left_anti")
        self.append(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with matching keys. Keys must be non-null.

        Upserts are idempotent, so an interrupted one does not have to be completed first.
        The partitions it was rewriting are restored from the backup instead.
        """

        def apply_upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return existing_df.join(changes_df, list(keys), "left_anti").unionByName(
                changes_df
            )

        pending_merge = self._unfinished_merge()
        if pending_merge is not None and pending_merge.startswith(_UPSERT_PREFIX):
            self._write(self._saved_rows(), "overwrite")
            self._mark(self._done_marks, pending_merge)
        self.merge(df, apply_upsert, f"{_UPSERT_PREFIX}{uuid.uuid4().hex}")

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        merge_id: str,
        may_empty: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Each ``merge_id`` is applied exactly once. Existing rows are backed up alongside the table
        first, so an interrupted merge is retried from the same snapshot. A commit marker is written
        on completion, making further retries a no-op. Set ``may_empty`` if the merge can delete
        every row in a partition.
        """
        if self.has_merged(merge_id):
            return
        pending_merge = self._unfinished_merge()
        if pending_merge not in (None, merge_id):
            raise TableStateError(
                f"Repeat the unfinished merge {pending_merge} of {self.path} first."
            )

        changes_df = conform_to_schema(changes_df, self.schema)
        if pending_merge is not None:
            existing_df = self._saved_rows()
        elif self._stored_partitions():
            changes_df = materialize(changes_df)
            existing_df = self._save(self.read(self.partitions_of(changes_df)))
        else:
            existing_df = empty_dataframe(self.spark, self.schema)

        self._mark(self._started_marks, merge_id)
        affected_partitions = self.partitions_of(existing_df) if may_empty else ()
        self.replace_partitions(
            merge_fn(existing_df, changes_df), covering=affected_partitions
        )
        self._mark(self._done_marks, merge_id)

    def has_merged(self, merge_id: str) -> bool:
        """Return whether the :meth:`merge` with this ID has been committed."""
        return filesystem.exists(self.spark, f"{self._done_marks}/{merge_id}")

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partitioning.column}={partition}"

    def _stored_partitions(self) -> set[str]:
        prefix = f"{self.partitioning.column}="
        names = filesystem.list_visible_names(self.spark, self.path)
        if not all(name.startswith(prefix) for name in names):
            raise TableStateError(
                f"{self.path} is not divided by {self.partitioning.column}."
            )
        return {name.removeprefix(prefix) for name in names}

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = self.partitioning.writer_of(conform_to_schema(df, self.schema)).mode(
            mode
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _save(self, existing_df: DataFrame) -> DataFrame:
        existing_df.write.mode("overwrite").parquet(self._saved_path)
        return self._saved_rows()

    def _saved_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._saved_path)

    def _mark(self, marker_dir: str, merge_id: str) -> None:
        filesystem.touch(self.spark, f"{marker_dir}/{merge_id}")

    def _unfinished_merge(self) -> str | None:
        started_ids = filesystem.list_visible_names(self.spark, self._started_marks)
        return next(
            (merge_id for merge_id in started_ids if not self.has_merged(merge_id)),
            None,
        )
