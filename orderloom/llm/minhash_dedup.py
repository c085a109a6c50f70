"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Exact duplicates collapse into one node, indexed under each (coordinate, value) of its signature.
2. Two nodes match if they collide in at least t of the k coordinates. They must then share one of
   their k - t + 1 shortest posting lists, their prefix. Only those lists are merged. Long lists,
   such as those caused by boilerplate, are skipped, and collisions in them are looked up in the
   signature (the divide-and-skip merge of Li, Lu and Lu 2008).
3. A match becomes an edge once it is verified against the full shingle sets.

The lists are merged in two passes, so that the cost of a large near-duplicate cluster is roughly
linear rather than quadratic. The first pass compares each node only with its home block of
neighbours and the most central node of its lists. The second counts collisions for all remaining
pairs that are not yet connected. Tasks process blocks of bounded size and emit spanning edges
rather than all pairs.

Texts are tokenized on spaces and U+0009 to U+000D, with A-Z lowercased. A shingle is represented
by a 64-bit hash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.evaluation import expand_struct_once, eval_once
from orderloom.llm import groups
from orderloom.llm.columns import text_digest, has_word, quoted_col, sanitized_text_col
from orderloom.llm.links import (
    label_components,
    intersection_sizes,
    with_connected_components,
)
from orderloom.llm.tasks import make_batch_udf, map_batches, map_groups, iter_slices
from orderloom.llm.words import hash_words
from orderloom.operators.joins import prune_dimension
from orderloom.workspace import materialize, get_shuffle_partitions

_SHINGLES_AT_ONCE = 1024
_COORDINATES_AT_ONCE = 8
_POSTINGS_PER_SHARD = 1 << 20
_SHARDS_PER_TASK = 4

_LONGS = pa.list_(pa.int64())
_SKETCH = pa.struct(
    {"n_words": pa.int64(), "n_shingles": pa.int64(), "signature": _LONGS}
)
_PARCELS = pa.schema({"shard": pa.int64(), "nodes": _LONGS, "lists": _LONGS})
_POSTINGS = pa.schema({"node": pa.int64(), "list": pa.int64()})
_VISITS = pa.schema({"low": pa.int64(), "high": pa.int64(), "node": pa.int64()})
_LINKS = pa.schema({"node": pa.int64(), "parent": pa.int64()})


@dataclass(frozen=True)
class MinHashJoin:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_chance`` bounds the false negative probability for a pair with exactly ``min_percent``
    Jaccard similarity; it is lower for more similar pairs. A task compares two blocks at a time,
    each limited to roughly ``block_rows`` texts and ``block_bytes`` bytes.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_coordinates: int = 64
    miss_chance: float = 1e-6
    block_rows: int = 1000
    block_bytes: int = 4 << 20
    seed: int = 1

    @cached_property
    def min_collisions(self) -> int:
        """The match threshold, from the binomial distribution of collisions at ``min_percent``."""
        k, p = self.n_coordinates, self.min_percent / 100
        cdf = accumulate(comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    @cached_property
    def _multipliers(self) -> list[np.ndarray]:
        """Odd hash multipliers: one per shingle position, and one per coordinate's permutation."""
        random_values = np.random.PCG64(self.seed).random_raw(
            self.shingle_words + self.n_coordinates
        )
        return np.split(random_values | 1, [self.shingle_words])

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted distinct shingles. A text with too few words gets one short shingle."""
        return self.shingle_sets([text])[0][0]

    def shingle_sets(
        self, texts: Sequence[bytes]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the :meth:`shingles` and word count of each text."""
        word_hashes, offsets = hash_words(texts)
        weights = self._multipliers[0]
        window_hashes = np.zeros(
            max(len(word_hashes) - self.shingle_words + 1, 0), dtype=np.uint64
        )
        for position, weight in enumerate(weights):
            window_hashes += (
                word_hashes[position : position + len(window_hashes)] * weight
            )

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                return np.cumsum(word_hashes[start:end] * weights[: end - start])[-1:]
            shingles = window_hashes[start : end - self.shingle_words + 1]
            shingles.sort()
            duplicate_indices = (shingles[1:] == shingles[:-1]).nonzero()[0]
            return (
                np.delete(shingles, duplicate_indices)
                if len(duplicate_indices)
                else shingles
            )

        return [
            get_distinct_shingles(*span) for span in pairwise(offsets.tolist())
        ], np.diff(offsets)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a hash of each coordinate and its minimum shingle; empty for an empty set.

        Each permutation ranks shingles by a cheap 32-bit product, breaking ties by input order.
        The hash covers the full shingle, so that unrelated texts still do not collide.
        """
        if not len(shingles):
            return shingles.view(np.int64)
        if len(shingles) > _SHINGLES_AT_ONCE:
            starts = range(0, len(shingles), _SHINGLES_AT_ONCE)
            chunk_minima = [
                self._least(shingles[start : start + _SHINGLES_AT_ONCE])
                for start in starts
            ]
            shingles = np.concatenate(chunk_minima)
        return (self._least(shingles) * self._multipliers[1]).view(np.int64)

    def _least(self, shingles: np.ndarray) -> np.ndarray:
        # Odd factors prevent a zero product, which would be the minimum under every permutation.
        ranks = self._multipliers[1].astype(np.uint32)[:, None] * (
            shingles.astype(np.uint32) | 1
        )
        return shingles[ranks.argmin(axis=1)]

    def matches(self, signatures: np.ndarray, candidate_mask: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs with enough collisions. Exits early if none remain."""
        # Comparing 16 bits preserves all true collisions, with a 1 in 65,536 false positive rate.
        values = np.ascontiguousarray(signatures.T >> 8, dtype=np.uint16)
        max_mismatches = self.n_coordinates - self.min_collisions
        mismatches = np.zeros(
            candidate_mask.shape, dtype=np.min_scalar_type(self.n_coordinates)
        )
        for start in range(0, self.n_coordinates, _COORDINATES_AT_ONCE):
            if not candidate_mask.any():
                break
            chunk = values[start : start + _COORDINATES_AT_ONCE]
            mismatches += (chunk[:, :, None] != chunk[:, None, :]).sum(
                axis=0, dtype=np.uint8
            )
            candidate_mask = candidate_mask & (mismatches <= max_mismatches)
        return candidate_mask


def mark_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    join: MinHashJoin = MinHashJoin(),
    count_words: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it
    equals the row's id. A text that is null or has no words matches nothing, not even its exact
    duplicates. Matching uses only the text, so duplicate rows get the same result, and rows that
    share only an id are separate documents. Null ids sort last.

    ``count_words`` also adds ``n_words``, without an extra scan of the texts.
    """
    count_cols = ("n_words", "n_shingles") if count_words else ("n_shingles",)

    def build_result(content: Column) -> Column:
        component_if_nonempty = when(content["n_shingles"] > 0, content["component_id"])
        component_id = component_if_nonempty.otherwise(quoted_col(doc_id))
        return struct(
            *(content[name].alias(name) for name in count_cols),
            component_id.alias("component_id"),
            component_id.eqNullSafe(quoted_col(doc_id)).alias("kept"),
        )

    clustered = _cluster_texts(documents, doc_id, text, join)
    digest = text_digest(sanitized_text_col(text))
    return groups.join_content_results(
        documents, quoted_col(doc_id), digest, clustered, build_result
    )


def drop_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    join: MinHashJoin = MinHashJoin(),
) -> DataFrame:
    """Return the documents that :func:`mark_near_duplicates` keeps, with their columns unchanged.

    Exactly one row is kept per cluster, even if several share its smallest id. A text without words
    is kept once per id.
    """
    representatives = _cluster_texts(documents, doc_id, text, join).filter("is_first")
    keyed = documents.select(
        text_digest(sanitized_text_col(text)).alias("digest"),
        has_word(sanitized_text_col(text)).alias("has_word"),
        xxhash64(quoted_col(doc_id)).alias("id_hash"),
        struct("*").alias("row"),
    )
    deduplicated = keyed.groupBy("digest", "id_hash").agg(
        any_value("row").alias("row"), F.max("has_word").alias("has_word")
    )
    representative_keys = representatives.select(
        "digest", xxhash64("first_id").alias("id_hash"), "is_first"
    )
    marked = deduplicated.join(representative_keys, ["digest", "id_hash"], "left")
    return marked.filter("is_first OR NOT has_word").select("row.*")


def _cluster_texts(
    documents: DataFrame, doc_id: str, text: str, join: MinHashJoin
) -> DataFrame:
    """Return the digest, size and connected component of each distinct text."""
    texts = documents.select(
        quoted_col(doc_id).alias("id"), quoted_col(text).alias("text")
    )
    sketch_udf = make_batch_udf(
        documents.sparkSession, lambda batch: _compute_sketches(join, batch), _SKETCH
    )
    sketches = _with_digests(texts).select(
        "id",
        "digest",
        octet_length("text").alias("n_bytes"),
        expand_struct_once(sketch_udf("text")),
    )
    nodes = groups.assign_node_ids(groups.deduplicate_by_digest(sketches))

    candidates = materialize(
        _with_home_blocks(materialize(_apply_prefix_filter(nodes, join)), join)
    )
    candidate_texts = materialize(_get_candidate_texts(candidates, nodes, texts))

    def find_verified_edges(assignments: DataFrame) -> DataFrame:
        with_texts = assignments.distinct().join(candidate_texts, "node")
        return map_groups(
            with_texts,
            ["low", "high"],
            lambda tile: _verify_candidate_pairs(join, tile),
            _LINKS,
        )

    home_assignments = candidates.selectExpr(
        "home AS low", "home AS high", "explode(array(node, head)) AS node"
    )
    within_block_edges = materialize(find_verified_edges(home_assignments))
    cross_block_edges = find_verified_edges(
        _find_cross_block_candidates(candidates, within_block_edges, nodes, join)
    )
    return with_connected_components(
        nodes.drop("signature"), within_block_edges.union(cross_block_edges)
    )


def _with_digests(texts: DataFrame) -> DataFrame:
    sanitized = texts.select("id", eval_once(sanitized_text_col("text")).alias("text"))
    return sanitized.withColumn("digest", eval_once(text_digest(col("text"))))


def _get_candidate_texts(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up each candidate's text by digest. Ids may repeat, so they are only a prefilter."""
    node_keys = nodes.select("node", "digest", xxhash64("first_id").alias("id_hash"))
    candidate_keys = materialize(
        candidates.select("node", "centrality").join(node_keys, "node")
    )
    pruned = prune_dimension(
        texts.withColumn("id_hash", xxhash64("id")), candidate_keys, "id_hash"
    )
    distinct_texts = _with_digests(pruned).drop("id").dropDuplicates(["digest"])
    return distinct_texts.join(candidate_keys, "digest").select(
        "node", "centrality", "text"
    )


def _apply_prefix_filter(nodes: DataFrame, join: MinHashJoin) -> DataFrame:
    """Return nodes that share enough posting lists to match, with the shared lists in their prefix.

    ``centrality`` is the total length of a node's shared lists. It is highest for the original
    among its near duplicates.
    """
    postings = materialize(_shared_postings(nodes, join))
    shared_postings = groups.with_group_aggregates(
        postings, ["list"], "node", {"length": count("*")}, having=col("length") > 1
    )
    per_node = shared_postings.groupBy("node").agg(
        sort_array(collect_list(struct("length", "list")))["list"].alias("lists"),
        F.sum("length").alias("centrality"),
    )
    # A node's singleton lists are its shortest, so they count towards its prefix length.
    prefix_length = size("lists") - join.min_collisions + 1
    return (
        per_node.filter(prefix_length > 0)
        .select(
            "node", "centrality", F.slice("lists", 1, prefix_length).alias("prefix")
        )
        .join(nodes.select("node", "n_bytes"), "node")
    )


def _shared_postings(nodes: DataFrame, join: MinHashJoin) -> DataFrame:
    """Return the ``node`` and ``list`` of each posting whose list has more than one entry.

    Most postings are singletons, and one row per posting is expensive. They are therefore shuffled
    as arrays, with a shard count that scales with the table, and only shared postings become rows.
    """
    n_shards_by_size = ceil(nodes.count() * join.n_coordinates / _POSTINGS_PER_SHARD)
    n_shards = max(
        n_shards_by_size, _SHARDS_PER_TASK * get_shuffle_partitions(nodes.sparkSession)
    )
    signatures = nodes.select("node", "signature").filter("n_shingles > 0")
    sharded_postings = map_batches(
        signatures, lambda batches: _shard_postings(batches, n_shards), _PARCELS
    )
    return map_groups(sharded_postings, ["shard"], _drop_singleton_postings, _POSTINGS)


def _with_home_blocks(candidates: DataFrame, join: MinHashJoin) -> DataFrame:
    """Add ``head``, the most central node in the prefix lists, and ``home``, a salted block key."""
    postings = candidates.select("node", "centrality", explode("prefix").alias("list"))
    most_central = {"best": F.max(struct("centrality", "node"))}
    heads = (
        groups.with_group_aggregates(postings, ["list"], "node", most_central)
        .groupBy("node")
        .agg(F.max("best")["node"].alias("head"))
    )
    load_factor = greatest(
        count("*") / join.block_rows, F.sum("n_bytes") / join.block_bytes
    )
    with_heads = materialize(candidates.join(heads, "node"))
    with_block_counts = groups.with_group_aggregates(
        with_heads, ["head"], "node", {"n_blocks": F.ceil(load_factor)}
    )
    home_block = xxhash64("head", pmod(xxhash64("node", "head"), col("n_blocks")))
    return with_block_counts.select(
        "node", "centrality", "prefix", "head", home_block.alias("home")
    )


def _find_cross_block_candidates(
    candidates: DataFrame, links: DataFrame, nodes: DataFrame, join: MinHashJoin
) -> DataFrame:
    """Merge the posting lists that still contain unconnected nodes from different home blocks."""
    with_roots = candidates.join(links, "node", "left").withColumn(
        "root", coalesce("parent", "node")
    )
    postings = materialize(with_roots).select(
        "node", "centrality", "home", "root", explode("prefix").alias("list")
    )
    aggregates = {
        "is_mixed": (F.min("root") != F.max("root")) & (F.min("home") != F.max("home")),
        "main_root": F.max(struct("centrality", "node", "root"))["root"],
    }
    mixed_postings = groups.with_group_aggregates(
        postings, ["list"], "node", aggregates, col("is_mixed")
    )
    in_main_component = col("root") == col("main_root")
    tiles = groups.build_tiles(
        materialize(mixed_postings), ["list"], join.block_rows, in_main_component
    )
    with_signatures = tiles.join(nodes.select("node", "signature"), "node")
    return map_groups(
        with_signatures,
        ["list", "low", "high"],
        lambda tile: _route_candidates(join, tile),
        _VISITS,
    )


def _compute_sketches(join: MinHashJoin, texts: pa.Array) -> pa.Array:
    shingle_sets, n_words = join.shingle_sets(_as_bytes(texts))
    signatures = pa.array(map(join.signature, shingle_sets), _LONGS)
    sizes = (
        pa.array(counts, pa.int64()) for counts in (n_words, map(len, shingle_sets))
    )
    return pa.StructArray.from_arrays([*sizes, signatures], fields=list(_SKETCH))


def _shard_postings(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Group each batch's postings into one row per shard.

    Two postings are enough to show that a list is shared. If a batch has at least two more, they
    are salted to another shard together, so that a long list does not skew a single shard.
    """
    for batch in filter(len, batches):
        list_ids = batch["signature"].flatten().to_numpy()
        order = np.argsort(list_ids)
        list_ids, nodes = (
            list_ids[order],
            batch["node"].to_numpy()[order // (len(list_ids) // len(batch))],
        )
        starts = np.flatnonzero(np.append(True, list_ids[1:] != list_ids[:-1]))
        lengths = np.diff(starts, append=len(list_ids))
        first_indices = np.repeat(starts, lengths)
        should_salt = (np.arange(len(list_ids)) - first_indices >= 2) & np.repeat(
            lengths >= 4, lengths
        )
        shards = (list_ids + should_salt * (nodes[first_indices] + 1)) % n_shards

        order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
        sizes = np.bincount(shards)
        nonempty_shards = np.flatnonzero(sizes)
        offsets = np.append(0, np.cumsum(sizes[nonempty_shards]))
        columns = (
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (nodes, list_ids)
        )
        yield pa.record_batch([nonempty_shards, *columns], schema=_PARCELS)


def _drop_singleton_postings(shard: pa.RecordBatch) -> list[np.ndarray]:
    nodes, list_ids = (shard[name].flatten().to_numpy() for name in ("nodes", "lists"))
    _, inverse, lengths = np.unique(list_ids, return_inverse=True, return_counts=True)
    is_shared = lengths[inverse] > 1
    return [nodes[is_shared], list_ids[is_shared]]


def _route_candidates(join: MinHashJoin, tile: pa.RecordBatch) -> list[np.ndarray]:
    """Route each node with a new match to the pair of home blocks containing that match."""
    nodes, home_blocks, roots, blocks = (
        tile[name].to_numpy() for name in ("node", "home", "root", "block")
    )
    candidate_mask = (home_blocks[:, None] != home_blocks) & (roots[:, None] != roots)
    if tile["low"][0] != tile["high"][0]:
        candidate_mask &= blocks[:, None] != blocks
    match_mask = join.matches(
        tile["signature"].flatten().to_numpy().reshape(len(tile), -1), candidate_mask
    )
    order = np.argsort(home_blocks)
    unique_home_blocks, starts = np.unique(home_blocks[order], return_index=True)
    rows, block_indices = np.nonzero(
        np.logical_or.reduceat(match_mask[:, order], starts, axis=1)
    )
    return [
        *np.sort([home_blocks[rows], unique_home_blocks[block_indices]], axis=0),
        nodes[rows],
    ]


def _verify_candidate_pairs(
    join: MinHashJoin, tile: pa.RecordBatch
) -> list[np.ndarray]:
    """Verify matches by exact Jaccard and link each node to its component's most central node."""
    tile = tile.sort_by([("centrality", "descending"), ("node", "descending")])
    shingle_sets = [
        shingles
        for chunk in iter_slices(tile["text"])
        for shingles in join.shingle_sets(_as_bytes(chunk))[0]
    ]
    adjacency = join.matches(
        np.array(list(map(join.signature, shingle_sets))),
        ~np.eye(len(tile), dtype=bool),
    )
    if adjacency.any():
        intersections = intersection_sizes(shingle_sets).astype(np.int64)
        sizes = intersections.diagonal()
        adjacency &= 100 * intersections >= join.min_percent * (
            sizes[:, None] + sizes - intersections
        )
    nodes = tile["node"].to_numpy()
    parents = nodes[label_components(adjacency)]
    return [nodes[nodes != parents], parents[nodes != parents]]


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
