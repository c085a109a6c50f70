"""Join large, skewed fact tables to a dimension whose size is not known in advance.

The catalogue grows with the shop, and one product may account for a third of all orders, so the
dimension is measured first. A small dimension is broadcast, which avoids shuffling the facts.
Otherwise the facts are pre-aggregated or salted so that no key overloads a task. When the fact side
is small, such as one hour or one micro-batch, its keys prune the dimension before the shuffle.

Measured DataFrames are evaluated twice, so callers should materialize expensive ones first.
"""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from orderloom.schemas import quote_identifier
from orderloom.workspace import materialize, get_shuffle_partitions

BROADCAST_SETTING = "spark.orderloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8
_SHARES_PER_TASK = 8

# Sizes are cached only for materialized DataFrames, which cannot change after being measured.
_size_cache: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Defaults to -1 if auto-broadcast is disabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    default = -1 if is_disabled else DEFAULT_BROADCAST_BYTES
    return int(spark.conf.get(BROADCAST_SETTING, str(default)))


def can_broadcast(df: DataFrame, part_of: DataFrame | None = None) -> bool:
    """Return whether the measured size of ``df`` is within :func:`broadcast_limit`.

    The scan is skipped if ``df``, or its parent table ``part_of``, is known to be small enough.
    """
    threshold = broadcast_limit(df.sparkSession)
    if threshold < 0 or not all(
        isinstance(field.dataType, AtomicType) for field in df.schema
    ):
        return False
    if _size_cache.get(df if part_of is None else part_of, math.inf) <= threshold:
        return True
    return df.agg(_size_in_bytes(df)).first()[0] <= threshold


def materialize_and_measure(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and cache its size in the same pass, so joins need not measure it."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, _size_in_bytes(df).alias("size"))
    )
    _size_cache[materialized] = observation.get.get("size", math.inf)
    return materialized


def inherit_size_bound(subset: DataFrame, parent: DataFrame) -> DataFrame:
    """Record the size of ``parent`` as the upper bound for a ``subset`` of its rows or columns."""
    _size_cache[subset] = _size_cache.get(parent, math.inf)
    return subset


def prune_dimension(dimension: DataFrame, facts: DataFrame, join_key: str) -> DataFrame:
    """Drop ``dimension`` rows with no matching fact, if the fact keys can be broadcast."""
    fact_keys = facts.select(join_key)
    if can_broadcast(fact_keys):
        return dimension.join(broadcast(fact_keys.distinct()), join_key, "left_semi")
    return dimension


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    key_spread: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` with a broadcast join if possible, else a salted join.

    ``how`` must be inner or any left join type. See :func:`salted_join` for ``key_spread``.
    """
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    return salted_join(facts, dimension, on, how, key_spread)


def join_dimension_preaggregated(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Like :func:`join_dimension`, for callers that sum the ``measures`` columns afterwards.

    Only the fact columns in ``on``, ``group_cols`` and ``measures`` are kept. Before a shuffle,
    facts are pre-aggregated by ``on`` and ``group_cols``, reducing a hot key to one row per group.
    """
    if can_broadcast(dimension):
        return facts.select(*on, *group_cols, *measures).join(
            broadcast(dimension), list(on), how
        )
    totals = facts.groupBy(*on, *group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.join(dimension, list(on), how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    key_spread: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key to spread its facts over several tasks.

    Only dimension rows with hot keys are replicated, once per salt. Other keys join unsalted.
    Hot keys are detected by counting the facts, or ``key_spread`` if given: a subset of the ``on``
    columns from a source that is cheaper to read, such as the facts before validation.
    """
    keys = facts.select(*on) if key_spread is None else key_spread
    key_hash = xxhash64(*keys.columns)
    hot_keys = _compute_hot_key_salts(keys.select(key_hash.alias("_hot_key")))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined.fillna({"_salts": 1}).drop("_hot_key")

    # Salt by input partition id: unlike a random number it is stable across task retries, and
    # unlike a row hash it also separates duplicate rows.
    salted = with_salt_count(facts).withColumn(
        "_salt", spark_partition_id() % col("_salts")
    )
    salt_values = explode(sequence(lit(0), col("_salts") - 1))
    replicated = with_salt_count(dimension).withColumn("_salt", salt_values)
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _size_in_bytes(df: DataFrame) -> Column:
    varlen_fields = (
        field
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    )
    varlen_bytes = (
        f"nvl(octet_length({quote_identifier(field.name)}), 0)"
        for field in varlen_fields
    )
    row_bytes = " + ".join(
        [f"bigint({_WORD_BYTES * (len(df.columns) + 1)})", *varlen_bytes]
    )
    return expr(f"nvl(sum({row_bytes}), 0)")


def _compute_hot_key_salts(keys: DataFrame) -> DataFrame:
    """Return the top ``n`` keys by count, with enough ``_salts`` to reduce each to their mean.

    That mean is at most ``1/n`` of all rows, and no other key exceeds it. ``n`` depends on the
    shuffle partition count rather than the data, so the result can always be broadcast.
    """
    n = _SHARES_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    most_frequent = materialize(
        keys.groupBy("_hot_key").count().orderBy(desc("count")).limit(n)
    )
    mean_count = most_frequent.agg(avg("count")).first()[0] or 1
    salt_count = ceil(col("count") / mean_count).cast("int")
    return most_frequent.select("_hot_key", salt_count.alias("_salts"))
