"""Salted aggregations and joins for skewed data, where one group may hold a third of all rows.

Each group's rows are spread over 64 salts. Group aggregates are combined map-side and replicated
only to the salts in use, so small groups add no overhead. Both sides of the join are plain
shuffles, so Spark's skew join handling can split them further if salting is not enough.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.evaluation import eval_once
from orderloom.llm.columns import with_struct_fields
from orderloom.workspace import new_scratch_path

_NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    aggregates: dict[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without forcing a group into one task.

    ``id_col`` distinguishes rows within a group, and the keys must not be null. Groups whose
    ``aggregates`` do not satisfy ``having`` are dropped. ``df`` is read twice.
    """
    salted_df = df.withColumn("salt", _salt(col(id_col)))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted_df.groupBy(*keys).agg(
        _salt_bitmask(col("salt")).alias("salts"), *agg_exprs
    )
    if having is not None:
        groups = groups.filter(having)
    replicated_df = groups.select(
        *keys, _explode_salts(col("salts")).alias("salt"), *aggregates
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Return one row per ``digest``. ``df`` must also have an ``id`` column.

    The result has ``first_id``, the row count ``copies``, and the ``salts`` bitmask used by
    :func:`join_content_results`. Other columns are retained and must be determined by the digest.
    """
    other_cols = (name for name in df.columns if name not in ("id", "digest"))
    return df.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
        _salt_bitmask(_salt(col("id"))).alias("salts"),
        *(any_value(name).alias(name) for name in other_cols),
    )


def join_content_results(
    df: DataFrame,
    row_id: Column,
    digest: Column,
    deduplicated_df: DataFrame,
    build_results: Callable[[Column], Column],
) -> DataFrame:
    """Join per-digest results back to ``df`` using a salted join.

    ``build_results`` maps the matching row of ``deduplicated_df`` to a struct of columns to add.
    """
    content_col, salt_col, key_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("content", "salt", "key")
    )
    replicated_df = deduplicated_df.select(
        struct("*").alias(content_col), _explode_salts(col("salts")).alias(salt_col)
    )
    # Project the digest as a column so that unselected content can be pruned before the shuffle.
    join_condition = [
        col(key_col) == col(content_col)["digest"],
        _salt(row_id) == col(salt_col),
    ]
    joined_df = df.withColumn(key_col, eval_once(digest)).join(
        replicated_df, join_condition
    )
    return with_struct_fields(joined_df, build_results(col(content_col))).drop(
        content_col, salt_col, key_col
    )


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id and write the result to Parquet so task retries cannot change it.

    Unlike a checkpoint, Parquet allows column pruning on each read.
    """
    spark = df.sparkSession
    nodes = df.withColumn("node", monotonically_increasing_id())
    path = new_scratch_path(spark, "nodes")
    nodes.write.parquet(path)
    return spark.read.schema(nodes.schema).parquet(path)


def build_tiles(
    postings: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    is_settled: Column | None = None,
) -> DataFrame:
    """Partition ``node`` posting lists into tiles of bounded size for all-pairs comparison.

    Each list is split into blocks of about ``block_rows`` rows, and a tile is a pair of blocks,
    ``low`` and ``high``. Each row is replicated to every tile that includes its ``block``. Pairs
    where both rows satisfy ``is_settled`` need no comparison, and lists with nothing to compare are
    dropped. ``postings`` is read twice.
    """
    is_settled = lit(False) if is_settled is None else is_settled
    counts = {"n_open": count_if(~is_settled), "n_settled": count_if(is_settled)}
    has_pairs = (col("n_open") > 0) & (col("n_open") + col("n_settled") > 1)
    n_open_blocks, n_settled_blocks = (ceil(col(name) / block_rows) for name in counts)
    node_hash = xxhash64("node", *keys)
    block = when(is_settled, n_open_blocks + pmod(node_hash, n_settled_blocks))
    n_tiles = when(is_settled, n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    return (
        with_group_aggregates(postings, keys, "node", counts, has_pairs)
        .withColumn("block", block.otherwise(pmod(node_hash, n_open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", *counts)
    )


def _salt(row_id: Column) -> Column:
    return pmod(xxhash64(row_id), lit(_NUM_SALTS)).cast("int")


def _salt_bitmask(salt: Column) -> Column:
    return bit_or(call_function("shiftleft", lit(1).cast("long"), salt))


def _explode_salts(mask: Column) -> Column:
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    single_salt = when(bit_count(mask) == 1, array(length(F.bin(mask)) - 1))
    return explode(
        single_salt.otherwise(F.filter(all_salts, lambda s: getbit(mask, s) == 1))
    )
