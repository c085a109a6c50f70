"""Connected components of the near-duplicate graph, computed within a task or distributed."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    posexplode,
    struct,
    when,
)

from orderloom.llm.groups import with_group_aggregates
from orderloom.workspace import materialize

_ITEM_BATCH_SIZE = 2048


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets`` as a square matrix."""
    sizes = [len(items) for items in sets]
    items = np.concatenate(sets)
    order = np.argsort(items)
    items, set_ids = items[order], np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.zeros(len(items), dtype=bool)
    equals_previous[1:] = items[1:] == items[:-1]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), dtype=np.int32)
    for start in range(0, columns.max(initial=-1) + 1, _ITEM_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _ITEM_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), columns[batch][-1] + 1 - start), dtype=np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, sizes)
    return intersections


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(is_unvisited):
        frontier = [start] if is_unvisited[start] else []
        while len(frontier):
            labels[frontier], is_unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return labels


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``is_first`` marks exactly one node with that id per component. Each edge is a ``node`` and its
    ``parent``. Large-star and small-star steps alternate (Kiveris et al. 2014), so even a long
    chain converges in a few iterations. Each iteration is checkpointed.
    """
    edges = materialize(
        edges.select("node", "parent").filter("node != parent").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)))
    with_roots = nodes.join(edges, "node", "left").withColumn(
        "parent", coalesce("parent", "node")
    )
    representative = F.min(struct(col("first_id").isNull(), "first_id", "node"))
    return (
        with_group_aggregates(
            materialize(with_roots), ["parent"], "node", {"first": representative}
        )
        .withColumn("component_id", col("first.first_id"))
        .withColumn("is_first", col("first.node") == col("node"))
        .drop("parent", "first")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("n_links"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND n_links > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.toDF("centre", "other").union(edges.select("parent", "node"))
    neighbours = with_group_aggregates(
        bidirectional, ["centre"], "other", {"least": F.min("other")}
    )
    return neighbours.filter("other > centre").select(
        col("other").alias("node"), least("least", "centre").alias("parent")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its parents to the smallest of those parents."""
    neighbours = with_group_aggregates(
        edges, ["node"], "parent", {"least": F.min("parent")}
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return neighbours.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()
