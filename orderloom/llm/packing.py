"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

A document is split into chunks only if it is longer than a sequence. Two documents conflict if they
have the same source or belong to the same duplicate cluster, and conflicting documents never share
a sequence. The source constraint keeps sequences diverse, and the cluster constraint keeps a model
from learning to copy.

Documents are hash-partitioned into shards, so that each shard is representative of the corpus and a
hot source or cluster is spread across all shards. Each shard is packed independently: first its
largest source or cluster, then the rest, both in descending order of chunk length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from orderloom.functions.evaluation import eval_once
from orderloom.llm.columns import WHITE_SPACE, quoted_col
from orderloom.llm.groups import assign_node_ids, with_group_aggregates
from orderloom.llm.minhash_dedup import MinHashJoin, mark_near_duplicates
from orderloom.llm.tasks import prepare_session
from orderloom.workspace import get_shuffle_partitions

_METADATA_COLUMNS = ("doc_id", "source", "cluster")
_PLACEMENT_COLUMNS = ("sequence_id", "position", "start", "length")
_SEQUENCE_BITS = 32


class _Bin(NamedTuple):
    """A sequence with unused capacity. Bins sort by residual capacity, then by creation order."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_sequences(
    documents: DataFrame,
    capacity: int = 2048,
    doc_id: str = "doc_id",
    length: str = "n_tokens",
    source: str | None = "source",
    cluster: str | None = "cluster",
    max_per_source: int = 1,
    shard_rows: int = 4096,
) -> DataFrame:
    """Pack documents into sequences and return one placement row per chunk.

    Each row has a ``sequence_id``, the chunk's ``position`` in that sequence, its ``start`` offset
    in the document and its ``length``, followed by ``doc_id``, ``source`` and ``cluster``. Other
    columns are dropped.

    There are at least as many sequences as documents in the largest source. If that wastes too much
    capacity, ``max_per_source`` splits every source into that many non-conflicting buckets.

    Every token of every row is placed exactly once, so duplicate rows are each packed. A row whose
    length is null, zero or negative produces no chunks. A null source or cluster never conflicts,
    and passing None for either column disables that constraint. Ties in length are broken by id.
    Unless there are duplicate rows, the result does not depend on input partitioning.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError(
            "A sequence holds at least one token and one document of a source."
        )
    metadata_cols = [
        quoted_col(name) if name else expr("string(NULL)")
        for name in (doc_id, source, cluster)
    ]
    size = eval_once(quoted_col(length).cast("long"))
    projected = documents.select(*metadata_cols, size).toDF(*_METADATA_COLUMNS, "size")
    items = assign_node_ids(
        projected.filter("size > 0").withColumn("row_hash", xxhash64("*"))
    )
    n_shards = max(ceil(items.count() / shard_rows), 1)

    with_counts = with_group_aggregates(
        items, ["row_hash"], "node", {"copies": F.count("*")}
    )
    shard_hash = xxhash64("row_hash", when(col("copies") > 1, col("node")))
    sharded = with_counts.select(
        *_METADATA_COLUMNS, "size", pmod(shard_hash, lit(n_shards)).alias("shard")
    )
    placement_fields = [StructField(name, LongType()) for name in _PLACEMENT_COLUMNS]
    schema = StructType([*placement_fields, *items.select(*_METADATA_COLUMNS).schema])
    prepare_session(documents.sparkSession)
    return (
        sharded.repartition(
            min(n_shards, get_shuffle_partitions(documents.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, max_per_source), schema
        )
    )


def pack_by_words(
    documents: DataFrame, capacity: int = 1024, near_copies: MinHashJoin | None = None
) -> DataFrame:
    """Pack documents with ``doc_id``, ``source`` and ``text`` columns by word count.

    If ``near_copies`` is given, clusters are the near-duplicate groups it finds. Otherwise they are
    groups of exact duplicates, which is sufficient once near duplicates have been removed.

    No tokenizer is required. A null or empty text produces no chunks.
    """
    texts = documents.select("doc_id", "source", "text")
    if near_copies is None:
        with_word_counts = texts.withColumn(
            "n_words", regexp_count("text", lit(f"[^{WHITE_SPACE}]+"))
        )
        cluster = xxhash64("text")
    else:
        # A cluster is identified by its smallest id, so one with only null ids needs a fallback.
        member_id = coalesce("doc_id", F.hash("text").cast(texts.schema[0].dataType))
        with_word_counts = mark_near_duplicates(
            texts.withColumn("member", member_id),
            doc_id="member",
            join=near_copies,
            count_words=True,
        )
        cluster = col("component_id")
    return pack_sequences(
        with_word_counts.withColumn("cluster", cluster), capacity, length="n_words"
    )


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Place items in order into the tightest conflict-free bin and return each (bin, position)."""
    open_bins: list[_Bin] = []
    placements, n_bins = [], 0
    for length, source_mask, cluster_mask in zip(
        lengths, _assign_bitmasks(sources), _assign_bitmasks(clusters)
    ):
        start_index = bisect_left(open_bins, (length,))
        for index, candidate in enumerate(
            islice(open_bins, start_index, None), start_index
        ):
            if not (
                candidate.sources & source_mask or candidate.clusters & cluster_mask
            ):
                best_bin = open_bins.pop(index)
                break
        else:
            best_bin = _Bin(capacity, n_bins)
            n_bins = n_bins + 1
        placements.append((best_bin.number, capacity - best_bin.residual))
        if residual := best_bin.residual - length:
            bitmaps = (best_bin.sources | source_mask, best_bin.clusters | cluster_mask)
            insort(open_bins, _Bin(residual, best_bin.number, *bitmaps))
    return placements


def _assign_bitmasks(values: Sequence[Hashable]) -> list[int]:
    """Return each value's bitmask. Nulls and values that occur once cannot conflict and get 0."""
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    mask_by_value = {value: 1 << index for index, value in enumerate(repeated)}
    return [mask_by_value.get(value, 0) for value in values]


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in (*_METADATA_COLUMNS, "size")]
    )
    sizes = shard["size"].to_numpy()
    rows = np.repeat(np.arange(len(shard)), -(-sizes // capacity))
    starts = (np.arange(len(rows)) - np.searchsorted(rows, rows)) * capacity
    lengths = np.minimum(sizes[rows] - starts, capacity)

    order = np.lexsort((-lengths, ~_in_largest_conflict(shard)[rows]))
    starts, lengths = starts[order], lengths[order]
    chunks = shard.select(_METADATA_COLUMNS).take(rows[order])
    source_buckets = [
        None if source is None else (source, index % max_per_source)
        for index, source in enumerate(chunks["source"].to_pylist())
    ]
    placements = best_fit(
        lengths.tolist(), source_buckets, chunks["cluster"].to_pylist(), capacity
    )
    bins, positions = np.array(placements).T
    sequence_ids = bins + (shard["shard"][0].as_py() << _SEQUENCE_BITS)
    columns = [sequence_ids, positions, starts, lengths, *chunks.columns]
    return pa.table(columns, names=[*_PLACEMENT_COLUMNS, *_METADATA_COLUMNS])


def _in_largest_conflict(shard: pa.Table) -> np.ndarray:
    """Flag rows in the largest source or cluster. Each needs its own bin, so they pack first."""
    largest_mask = np.zeros(len(shard), dtype=bool)
    for name in ("source", "cluster"):
        values = shard[name].to_pylist()
        for most_common, count in Counter(
            shard[name].drop_null().to_pylist()
        ).most_common(1):
            if count > largest_mask.sum():
                largest_mask = np.array([value == most_common for value in values])
    return largest_mask
