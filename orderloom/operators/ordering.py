"""Ordered window calculations over groups that are too large for one task.

A plain window sends a whole group to one task. These operators take rows split into buckets,
process the buckets in parallel, and pass only their boundary rows or totals through a window over
the group.

The bucket column ``piece`` must be non-decreasing in each group's sort order.
:func:`assign_range_buckets` computes such buckets for any data. Callers that already have a
bounded bucket, such as a block of offsets, can supply it instead to avoid a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegerType

from orderloom.workspace import materialize, get_shuffle_partitions


def assign_range_buckets(df: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition by ``order`` (group keys first) into similar-sized ``piece`` buckets."""
    return df.repartitionByRange(*order).withColumn("piece", spark_partition_id())


def filter_with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], condition: Column
) -> DataFrame:
    """Return rows matching ``condition``, each with its group's preceding row as ``previous``.

    ``condition`` may reference ``previous``, which is null for the first row of a group. ``order``
    must be unique within a group, and each bucket must be contiguous when sorted by keys and order.
    """
    columns = [name for name in df.columns if name != "piece"]
    row = struct(*(name for name in columns if name not in keys))
    group_key = struct(*keys)
    bucket_window = Window.partitionBy("piece").orderBy(*keys, *order)
    prev_key = lag(group_key).over(bucket_window)
    next_key = lead(group_key).over(bucket_window)
    window_cols = {
        "previous": when(prev_key == group_key, lag(row).over(bucket_window)),
        "_is_end": prev_key.isNull() | next_key.isNull(),
    }
    candidates = (
        _repartition_by_bucket(df)
        .withColumns(window_cols)
        .filter(col("_is_end") | condition)
    )

    # A group's boundary rows share a window partition. Other rows are resolved and stay bucketed.
    boundary_window = Window.partitionBy(*keys, when(~col("_is_end"), col("piece")))
    previous = coalesce("previous", lag(row).over(boundary_window.orderBy(*order)))
    return candidates.select(*columns, previous.alias("previous")).filter(condition)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``amounts``.

    Each bucket is seeded with an extra row holding the total of all preceding buckets.
    """
    df = materialize(df).withColumns(dict(amounts))
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        df.groupBy(*keys, "piece")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns({name: F.sum(name).over(prior_buckets_window) for name in amounts})
        .dropna(how="all", subset=list(amounts))
        .withColumn("_opens", lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "piece")
        .orderBy(desc_nulls_last("_opens"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _repartition_by_bucket(df.unionByName(seed_rows, allowMissingColumns=True))
        .withColumns({name: F.sum(name).over(running_window) for name in amounts})
        .filter(col("_opens").isNull())
        .drop("_opens")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark limits each group to ``n`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Partition :func:`assign_range_buckets` output by bucket id; hashing few ids causes skew."""
    if df.schema["piece"].dataType != IntegerType():
        return df
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "piece")
