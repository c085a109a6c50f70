"""Tests that the MinHash inverted-index join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import minhash_dedup
from orderloom.llm.minhash_dedup import (
    MinHashJoin,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.helpers import multiset, collect_multiset
from tests.llm.corpus import (
    make_documents,
    prose,
    reference_connected_components,
    documents_from_texts,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows: list[tuple], min_percent: int):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= min_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(list(shingle_sets), edges)
    return multiset(
        *(
            (
                doc_id,
                len(shingle_sets[doc_id]),
                component_ids[doc_id],
                component_ids[doc_id] == doc_id,
            )
            for doc_id in shingle_sets
        )
    )


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def make_overlapping_corpus() -> list[tuple]:
    rng, passage = random.Random(0), prose(2, 150)

    def replace_words(text: str, n_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [
        *(
            None,
            None,
            "",
            "",
            " \n",
            "a b",
            "A\tB ",
            "a b c",
            "É",
            "é",
            "a a a a a",
            "a a a a a a",
        ),
        *[prose(1, 200)] * 20,
        *(replace_words(prose(1, 200), rng.randint(1, 5)) for _ in range(60)),
        *(replace_words(prose(3, 240), rng.randint(1, 3)) for _ in range(30)),
        *(f"{passage} {prose(100 + n, rng.randint(5, 40))}" for n in range(30)),
        *(make_numbered_words(7 * step, 7 * step + 104) for step in range(25)),
        *(
            make_numbered_words(1000, 1104),
            make_numbered_words(1000, 1089),
            make_numbered_words(2000, 2104),
            make_numbered_words(2000, 2088),
        ),
        *(
            prose(4, 30_000),
            replace_words(prose(4, 30_000), 400),
            prose(4, 15_000) + prose(5, 15_000),
        ),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "join", [MinHashJoin(85), MinHashJoin(80, block_rows=4)], ids=["whole", "tiled"]
)
def test_components_match_brute_force(spark, without_broadcasts, join):
    rows = make_overlapping_corpus()
    marked_df = mark_near_duplicates(make_documents(spark, rows), join=join)
    actual = collect_multiset(marked_df, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == brute_force_dedup(rows, join.min_percent)


def test_collision_counts_are_binomial_and_meet_threshold():
    join, collisions = MinHashJoin(85), []
    for start in range(0, 200_000, 200):
        pair = (
            make_numbered_words(start, start + length).encode() for length in (104, 89)
        )
        left, right = (join.signature(join.shingles(text)) for text in pair)
        collisions.append((left == right).sum())
    assert np.mean(collisions) == pytest.approx(64 * 0.85, abs=0.3)
    assert np.var(collisions) == pytest.approx(64 * 0.85 * 0.15, rel=0.15)
    assert min(collisions) >= join.min_collisions


def test_batched_shingles_do_not_cross_document_boundaries():
    join = MinHashJoin()
    texts = [(text or "").encode() for _, text in make_overlapping_corpus()]
    shingle_sets, n_words = join.shingle_sets(texts)
    assert n_words.tolist() == [len(text.split()) for text in texts]
    for text, actual in zip(texts, shingle_sets, strict=True):
        assert len(actual) == len(shingles(text.decode()))
        assert np.array_equal(actual, join.shingles(text))


def test_chunked_signature_matches_unchunked_signature(monkeypatch):
    join = MinHashJoin()
    shingle_set = join.shingles(make_numbered_words(0, 5000).encode())
    chunked_signature = join.signature(shingle_set)
    monkeypatch.setattr(minhash_dedup, "_SHINGLES_AT_ONCE", len(shingle_set))
    assert np.array_equal(chunked_signature, join.signature(shingle_set))


@pytest.mark.parametrize("n_tasks", [1, 7])
def test_shared_postings_exclude_only_singleton_lists(spark, n_tasks):
    sizes = (1, 2, 3, 4, 5, 120)
    rows = [
        (node, 9, [node // size - 1000 * size for size in sizes]) for node in range(120)
    ]
    nodes_df = spark.createDataFrame(
        [*rows, (120, 0, [])], "node BIGINT, n_shingles BIGINT, signature ARRAY<BIGINT>"
    )
    join = MinHashJoin(n_coordinates=len(sizes))
    postings_df = minhash_dedup._shared_postings(nodes_df.repartition(n_tasks), join)
    assert collect_multiset(postings_df) == Counter(
        (node, key) for node, _, signature in rows for key in signature[1:]
    )


def test_long_posting_list_is_spread_across_shards():
    nodes = pa.table({"node": range(5000), "signature": [[7]] * 5000})
    shard_sizes = Counter()
    for batch in minhash_dedup._shard_postings(nodes.to_batches(100), n_shards=101):
        shard_sizes.update(
            {row["shard"]: len(row["nodes"]) for row in batch.to_pylist()}
        )
    assert shard_sizes.total() == 5000 and max(shard_sizes.values()) < 500


EDGE_CASE_ID_ROWS = [
    (5, "a"),
    (5, "a"),
    (5, "A"),
    (5, "b"),
    (4, "b"),
    (None, "b"),
    (None, "c"),
    (7, ""),
    (8, ""),
]


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    input_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ID_ROWS), "node", "digest", "salt", "kept"
    )
    marked_df = mark_near_duplicates(input_df)
    assert collect_multiset(marked_df, "doc_id", "component_id", "kept") == multiset(
        *[(5, 5, True)] * 3,
        *[(5, 4, False), (4, 4, True), (None, 4, False), (None, None, True)],
        *[(7, 7, True), (8, 8, True)],
    )
    assert marked_df.first().digest == "given"


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    input_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ID_ROWS), "row", "digest", "is_first"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == multiset(
        (5,), (4,), (None,), (7,), (8,)
    )


def test_empty_input_returns_no_components(spark):
    assert mark_near_duplicates(documents_from_texts(spark, [])).isEmpty()
