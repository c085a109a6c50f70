"""Tests that packing places each token exactly once, in the best-fit conflict-free sequence."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.minhash_dedup import MinHashJoin
from orderloom.llm.packing import best_fit, pack_by_words, pack_sequences
from tests.helpers import multiset, get_physical_plan, collect_multiset
from tests.llm.corpus import (
    make_documents,
    prose,
    documents_from_texts,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "doc_id BIGINT, n_tokens INT, source STRING, cluster INT"


def reference_best_fit(items: list[tuple], capacity: int) -> list[tuple[int, int]]:
    def has_conflict(a: tuple, b: tuple) -> bool:
        return any(x is not None and x == y for x, y in zip(a[1:], b[1:]))

    bins, placements = [[] for _ in items], []
    for item in items:
        used = [sum(other[0] for other in members) for members in bins]
        candidate_bins = [
            index
            for index, members in enumerate(bins)
            if used[index] + item[0] <= capacity
            and not any(has_conflict(item, m) for m in members)
        ]
        best_bin = max(candidate_bins, key=used.__getitem__)
        bins[best_bin].append(item)
        placements.append((best_bin, used[best_bin]))
    return placements


def group_by_sequence(chunks: list) -> list[list]:
    grouped = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        grouped[chunk.sequence_id].append(chunk)
    return list(grouped.values())


@given(
    st.lists(
        st.tuples(st.integers(1, 10), *[st.none() | st.integers(0, 5)] * 2), min_size=1
    )
)
def test_best_fit_matches_brute_force(items):
    assert best_fit(*zip(*items), capacity=10) == reference_best_fit(items, 10)


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, *"abcdefghi"]
    clusters = [0] * 30 + [None, *range(1, 70)]
    return [
        (n, int(rng.expovariate(1 / 70)) + 1, rng.choice(sources), rng.choice(clusters))
        for n in range(3000)
    ]


def test_sequences_are_dense_conflict_free_and_cover_all_tokens(spark, skewed):
    chunks = pack_sequences(
        spark.createDataFrame(skewed, ITEMS_SCHEMA), 100, shard_rows=500
    ).collect()
    assert Counter((c.doc_id, c.start, c.length) for c in chunks) == Counter(
        (doc_id, start, min(size - start, 100))
        for doc_id, size, *_ in skewed
        for start in range(0, size, 100)
    )
    sequences = group_by_sequence(chunks)
    for sequence in sequences:
        *positions, used = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.position for chunk in sequence] == positions and used <= 100
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in sequence if chunk[column] is not None]
            assert len(values) == len(set(values))
    assert sum(chunk.length for chunk in chunks) > 0.9 * 100 * len(sequences)


def test_short_documents_from_hot_source_need_no_extra_sequences(spark):
    rows = [(n, 2, "hot", None) for n in range(10)] + [
        (n, 4, None, None) for n in range(10, 30)
    ]
    assert (
        len(
            group_by_sequence(
                pack_sequences(spark.createDataFrame(rows, ITEMS_SCHEMA), 12).collect()
            )
        )
        == 10
    )


def test_utilization_exceeds_99_percent_without_conflicts(spark, skewed):
    items_df = spark.createDataFrame(skewed, ITEMS_SCHEMA)
    chunks = pack_sequences(
        items_df, 100, source=None, cluster=None, shard_rows=500
    ).collect()
    assert sum(chunk.length for chunk in chunks) > 0.99 * 100 * len(
        group_by_sequence(chunks)
    )


def test_tie_breaking_is_independent_of_partitioning(spark, skewed):
    items_df = spark.createDataFrame(skewed, ITEMS_SCHEMA)
    first_df, second_df = (
        pack_sequences(items_df.repartition(n), 100, shard_rows=500) for n in (1, 5)
    )
    assert collect_multiset(first_df) == collect_multiset(second_df)


def test_duplicate_rows_are_all_packed_and_spread_across_shards(spark):
    items_df = with_conflicting_columns(
        spark.createDataFrame([(None, 5, None, None)] * 600, ITEMS_SCHEMA),
        "size",
        "node",
    )
    chunks = pack_sequences(items_df, 10, shard_rows=100).collect()
    assert len(chunks) == 600
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 200


@pytest.mark.parametrize(
    ("options", "n"), [({}, 12), ({"max_per_source": 3}, 4), ({"source": None}, 1)]
)
def test_source_constraint_can_be_relaxed(spark, options, n):
    items_df = spark.createDataFrame(
        [(doc_id, 1, "only", doc_id) for doc_id in range(12)], ITEMS_SCHEMA
    )
    assert (
        len(group_by_sequence(pack_sequences(items_df, 100, **options).collect())) == n
    )


def test_near_duplicates_from_different_sources_are_packed_separately(spark, tmp_path):
    first, second = prose(1, 200), prose(2, 100)
    rows = [(1, first), (2, f"{first} more"), (None, second), (None, f"{second} more")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = queries.packed_sequences(spark, str(tmp_path)).collect()
    sequence_by_length = {chunk.length: chunk.sequence_id for chunk in chunks}
    assert len(chunks) == 4 and len(group_by_sequence(chunks)) == 2
    assert (
        sequence_by_length[200] != sequence_by_length[201]
        and sequence_by_length[100] != sequence_by_length[101]
    )


def test_near_duplicate_search_provides_word_counts(spark):
    input_df = documents_from_texts(
        spark,
        [None, " \n", "a\tb\x0bc\x0cd\re ", "a\xa0b\x1cc\x00 d", *["a " * 30] * 2],
    )
    chunks_df = pack_by_words(input_df, near_copies=MinHashJoin())
    assert collect_multiset(chunks_df, "doc_id", "length") == multiset(
        (2, 5), (3, 2), (4, 30), (5, 30)
    )


def test_texts_are_not_retokenized_after_near_duplicate_search(spark, monkeypatch):
    monkeypatch.setattr(
        "orderloom.llm.packing.pack_sequences", lambda items, *_, **__: items
    )
    items_df = pack_by_words(
        documents_from_texts(spark, ["a b c"]), near_copies=MinHashJoin()
    )
    assert "regexp" not in get_physical_plan(items_df)
    assert collect_multiset(items_df, "n_words") == multiset((3,))


def test_skips_blank_texts_and_chunks_long_texts(spark):
    chunks_df = pack_by_words(
        documents_from_texts(spark, [None, "", " \n", "word " * 200_001]), 100_000
    )
    expected = multiset((3, 0, 100_000), (3, 100_000, 100_000), (3, 200_000, 1))
    assert collect_multiset(chunks_df, "doc_id", "start", "length") == expected
    assert pack_by_words(documents_from_texts(spark, [])).isEmpty()
