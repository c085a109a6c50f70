"""Helpers for running NumPy code in Spark tasks, on chunks sized independently of the table."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import orderloom
from orderloom.sources import filesystem
from orderloom.workspace import new_scratch_path, get_shuffle_partitions

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_SIZE = 1 << 20
_ROWS_PER_BATCH = 10_000
_prepared_contexts = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so they don't need it installed.

    Also caps Arrow batches at 8 MiB unless the session sets its own limit. With Spark's default,
    a batch of documents and its results use hundreds of megabytes per worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    package = Path(orderloom.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'orderloom')}.zip"
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about 1M bytes or items, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_SIZE
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        values[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each input slice from :func:`iter_slices`."""
    prepare_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices(values)])

    return arrow_udf(apply, from_arrow_type(return_type))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches with ``schema``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``. It must return one array per column of ``schema``.

    The caller must bound group sizes and ensure keys are non-null. Unlike ``applyInArrow``, this
    packs many small groups into one Arrow batch.
    """

    def to_batch(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=schema
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for group in iter_sorted_groups(batches, keys):
            columns = func(group)
            if len(columns[0]):
                results.append(columns)
                n_rows += len(columns[0])
            if n_rows >= _ROWS_PER_BATCH:
                yield to_batch(results)
                results, n_rows = [], 0
        if results:
            yield to_batch(results)

    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_batches(repartitioned.sortWithinPartitions(*keys), apply, schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``keys``, merging groups that span batches."""
    current_key, pending_chunks = None, []
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        key_changed = np.logical_or.reduce(
            [values[1:] != values[:-1] for values in key_columns]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            key = [values[start] for values in key_columns]
            if pending_chunks and key != current_key:
                yield _concat_batches(pending_chunks)
                pending_chunks = []
            current_key = key
            pending_chunks.append(batch[start:end])
    if pending_chunks:
        yield _concat_batches(pending_chunks)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
