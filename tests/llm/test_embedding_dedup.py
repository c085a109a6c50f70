"""Test that spherical cap filters find the same links as a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from orderloom.llm.embedding_dedup import CapFilters, ProductCode, mark_similar_vectors
from tests.helpers import multiset, collect_multiset
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
    )


@pytest.mark.parametrize("block_rows", [1000, 8])
def test_links_match_brute_force_comparison(spark, block_rows):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(60, 64)))
    chain = [base_vectors[0]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    cluster = make_vectors_at_cosine(rng, np.tile(base_vectors[1], (50, 1)), 0.99)
    near_threshold = [
        make_vectors_at_cosine(rng, base_vectors[2:12], 0.98001),
        make_vectors_at_cosine(rng, base_vectors[12:22], 0.97999),
    ]
    vectors = np.vstack(
        [base_vectors, chain, cluster, cluster[:9], 3 * cluster[:3], *near_threshold]
    ).astype("float32")
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1) * 1

    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = (
        (i, n, components[i], components[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1).tolist())
    )

    input_df = make_embeddings(spark, list(zip(ids, vectors.tolist(), labels.tolist())))
    result_df = mark_similar_vectors(
        input_df, filters=CapFilters(block_rows=block_rows)
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == multiset(*expected)


def test_list_decoding_matches_exhaustive_search():
    code = ProductCode(CapFilters(words_per_block=20), dimension=30)
    unit_vectors = l2_normalize(np.random.default_rng(1).normal(size=(40, 30)))
    for (a, b, c), filter_ids in zip(
        code.block_scores(unit_vectors).swapaxes(0, 1), code.list_decode(unit_vectors)
    ):
        cosines = np.add.outer(np.add.outer(a, b), c).ravel()
        meets_threshold = cosines >= min(code.cap_height, cosines.max() - code.margin)
        assert sorted(filter_ids) == np.flatnonzero(meets_threshold).tolist()


@pytest.mark.parametrize("dimension", [3, 64, 384])
def test_pairs_at_the_threshold_share_a_filter(dimension):
    rng = np.random.default_rng(2)
    code = ProductCode(CapFilters(), dimension)
    left = l2_normalize(rng.normal(size=(1000, dimension)))
    paired_filter_ids = zip(
        code.list_decode(left),
        code.list_decode(make_vectors_at_cosine(rng, left, 0.98)),
    )
    assert (
        np.mean([len(np.intersect1d(a, b)) > 0 for a, b in paired_filter_ids]) >= 0.999
    )


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    isolated_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1.0], 1),
        (None, [1e-40, 0.0], 1),
    ]
    input_df = with_conflicting_columns(
        make_embeddings(spark, isolated_rows + linked_rows), "node", "vector", "n_links"
    )
    assert collect_multiset(
        mark_similar_vectors(input_df), *RESULT_COLUMNS
    ) == multiset(
        *((vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows),
        *((vec_id, 3, 30, vec_id == 30) for vec_id, *_ in linked_rows),
    )


def test_empty_input_produces_empty_output(spark):
    assert mark_similar_vectors(make_embeddings(spark, []), within=None).isEmpty()
