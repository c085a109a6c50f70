"""Embedding deduplication using spherical-cap filters (Becker, Ducas, Gama and Laarhoven 2016).

A filter is a direction, and a vector matches it if it lies in the cap around that direction. With a
billion filters, unrelated vectors rarely share one, while similar vectors share many. The
directions form a random product code, so a vector's matching filters can be listed without testing
them all. Candidate pairs are found by joining on filters and verified by cosine similarity.

Exact duplicates are collapsed into one node. Nodes that share a filter are compared in tiles of
bounded size, which emit link counts and spanning edges instead of all pairs. Counting every link
among n mutual near-duplicates takes O(n^2) dot products, but the work is distributed across tiles.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    when,
)

from orderloom.llm import groups
from orderloom.llm.columns import text_digest, quoted_col
from orderloom.llm.links import (
    label_components,
    intersection_sizes,
    with_connected_components,
)
from orderloom.llm.tasks import make_batch_udf, map_groups
from orderloom.workspace import materialize

_MIN_BLOCK_WIDTH = 8
_VECTOR_BATCH_SIZE = 256

_FILTERS_TYPE = pa.list_(pa.int64())
_EDGES_SCHEMA = pa.schema(
    {"node": pa.int64(), "parent": pa.int64(), "n_links": pa.int64()}
)


@dataclass(frozen=True)
class CapFilters:
    """Settings for a product code of ``words_per_block ** n_blocks`` filters and for tiling.

    The cap height is set so that half of all directions match at least one filter. A product code
    covers the sphere unevenly, so caps are widened as needed until a vector matches every filter
    within ``margin`` of its nearest one. ``margin`` is measured in standard deviations of the
    cosine similarity between random directions.
    """

    n_blocks: int = 3
    words_per_block: int = 1024
    margin: float = 0.25
    block_rows: int = 1000
    seed: int = 1


class ProductCode:
    """Filters for a given vector dimension: one codeword per block, after a random rotation."""

    def __init__(self, filters: CapFilters, dimension: int):
        rng = np.random.default_rng([filters.seed, dimension])
        width = max(-(-dimension // filters.n_blocks), _MIN_BLOCK_WIDTH)
        self.margin = filters.margin / np.sqrt(filters.n_blocks * width)
        self._rotation = np.linalg.qr(
            rng.normal(size=(filters.n_blocks * width, dimension))
        )[0]
        codewords = rng.normal(size=(filters.n_blocks, filters.words_per_block, width))
        self._words = _l2_normalise(codewords) / np.sqrt(filters.n_blocks)
        sample_scores = self.block_scores(
            _l2_normalise(rng.normal(size=(_VECTOR_BATCH_SIZE, dimension)))
        )
        self.cap_height = np.median(sample_scores.max(axis=2).sum(axis=0))

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return scores indexed by block, vector and codeword.

        Summing one codeword's score per block gives the cosine similarity to that filter.
        """
        blocks = (unit_vectors @ self._rotation.T).reshape(
            len(unit_vectors), len(self._words), -1
        )
        return blocks.transpose(1, 0, 2) @ self._words.transpose(0, 2, 1)

    def list_decode(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return the ids of all filters that each unit vector matches.

        Partial filters are extended one block at a time. A branch is pruned if it cannot reach the
        cap even with the best remaining codewords, so every explored branch yields a match.
        """
        scores = self.block_scores(unit_vectors)
        best_scores = scores.max(axis=2)
        losses = best_scores[:, :, None] - scores
        slack = np.maximum(best_scores.sum(axis=0) - self.cap_height, self.margin)
        n_candidates = (losses <= slack[:, None]).sum(axis=2).max()
        word_ids = np.argpartition(losses, n_candidates - 1)[:, :, :n_candidates]
        row_indices = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), dtype=np.int64)
        for block_word_ids, block_losses in zip(
            word_ids, np.take_along_axis(losses, word_ids, axis=2)
        ):
            branches, choices = np.nonzero(block_losses[row_indices] <= slack[:, None])
            row_indices = row_indices[branches]
            slack = slack[branches] - block_losses[row_indices, choices]
            filter_ids = (
                filter_ids[branches] * scores.shape[2]
                + block_word_ids[row_indices, choices]
            )
        return np.split(
            filter_ids, np.searchsorted(row_indices, np.arange(1, len(unit_vectors)))
        )


_get_product_code = lru_cache(maxsize=8)(ProductCode)


def mark_similar_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    within: str | None = "label",
    min_cosine: float = 0.98,
    filters: CapFilters = CapFilters(),
) -> DataFrame:
    """Mark near-duplicates among vectors with the same ``within`` value and dimension.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest id in
    the connected component; and ``kept``, whether that is the row's own id. There are no false
    positives. The default filters have over 99.9% recall at a similarity of 0.98; lower thresholds
    need a wider ``margin``.

    A row is never linked if its ``within`` is null, or its vector is null, empty, zero or contains
    a null, NaN or infinity. Duplicate rows link to each other and all get the same result. Null ids
    sort last. With ``within=None`` all rows are compared.
    """
    vector = quoted_col(embedding)
    scope = lit("") if within is None else quoted_col(within).cast("string")
    is_valid = (
        scope.isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    blocking_key = when(is_valid, concat_ws(":", size(vector), scope))
    digest = text_digest(concat_ws(":", vector.cast("string"), blocking_key))
    deduplicated_df = groups.deduplicate_by_digest(
        vectors.select(
            quoted_col(vec_id).alias("id"),
            digest.alias("digest"),
            blocking_key.alias("space"),
            when(is_valid, vector).alias("vector"),
        )
    )
    filters_udf = make_batch_udf(
        vectors.sparkSession,
        lambda batch: _assign_filters(filters, batch),
        _FILTERS_TYPE,
    )
    nodes = groups.assign_node_ids(
        deduplicated_df.withColumn("filters", filters_udf("vector"))
    )

    # Shuffle postings without their vectors, then join vectors only for filters with several nodes.
    postings = nodes.select("node", "space", explode("filters").alias("filter"))
    tiles = groups.build_tiles(postings, ["space", "filter"], filters.block_rows)
    candidates = tiles.join(nodes.select("node", "copies", "vector", "filters"), "node")
    tile_keys = ["space", "filter", "low", "high"]
    edges = materialize(
        map_groups(
            candidates,
            tile_keys,
            lambda tile: _verify_candidate_pairs(min_cosine, tile),
            _EDGES_SCHEMA,
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_with_counts = (
        nodes.drop("vector", "filters")
        .join(link_counts, "node", "left")
        .fillna({"n_links": 0})
    )

    def build_results(content: Column) -> Column:
        can_link = content["space"].isNotNull()
        n_links = when(can_link, content["n_links"] + content["copies"] - 1).otherwise(
            0
        )
        component_id = when(can_link, content["component_id"]).otherwise(
            quoted_col(vec_id)
        )
        return struct(
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(quoted_col(vec_id)).alias("kept"),
        )

    components = with_connected_components(nodes_with_counts, edges)
    return groups.join_content_results(
        vectors, quoted_col(vec_id), digest, components, build_results
    )


def _assign_filters(filters: CapFilters, vectors: pa.Array) -> pa.Array:
    filter_lists = [None] * len(vectors)
    dimensions = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dimension in np.unique(dimensions[dimensions > 0]):
        code = _get_product_code(filters, int(dimension))
        indices = np.flatnonzero(dimensions == dimension)
        for batch in np.split(
            indices, range(_VECTOR_BATCH_SIZE, len(indices), _VECTOR_BATCH_SIZE)
        ):
            for index, filter_ids in zip(
                batch, code.list_decode(_to_normalised_matrix(vectors.take(batch)))
            ):
                filter_lists[index] = filter_ids
    return pa.array(filter_lists, _FILTERS_TYPE)


def _verify_candidate_pairs(
    min_cosine: float, tile: pa.RecordBatch
) -> list[np.ndarray]:
    """Return spanning edges and link counts for the pairs in ``tile`` that meet ``min_cosine``.

    Each pair is counted only under its lowest shared filter id, to avoid double counting.
    """
    nodes, row_counts, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = _to_normalised_matrix(tile["vector"])
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    adjacency |= adjacency.T
    if tile["low"][0] != tile["high"][0]:
        adjacency &= blocks[:, None] != blocks
    if adjacency.any():
        tile_filter_id = tile["filter"][0].as_py()
        filter_lists = tile["filters"].to_numpy(zero_copy_only=False)
        adjacency &= (
            intersection_sizes([ids[ids < tile_filter_id] for ids in filter_lists]) == 0
        )
    n_links = adjacency @ row_counts
    has_links = n_links > 0
    return [
        nodes[has_links],
        nodes[label_components(adjacency)][has_links],
        n_links[has_links],
    ]


def _to_normalised_matrix(vectors: pa.Array) -> np.ndarray:
    return _l2_normalise(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
