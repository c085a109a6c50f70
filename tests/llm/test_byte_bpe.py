"""Test that the BPE transducer matches tiktoken's token IDs and that decoding restores the text."""

import hashlib
import pickle

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.errors import BadDataError
from orderloom.llm import byte_bpe, queries
from orderloom.llm.byte_bpe import SPLIT_PATTERN, Tokenizer, Transducer
from tests.llm.corpus import (
    make_documents,
    collect_sorted,
    prose,
    documents_from_texts,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "a  \n\n b\t",
        "I'LL don't 's",
        "<|endoftext|>",
        "😀👩‍👩‍👧 杂货 ٣ Ⅷ",
        "\x00\x1c\x85\xa0 ﻿",
    ),
    *("a" * 5000, "-" * 3000, " " * 3000, prose(1, 20_000, "ru")),
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return Tokenizer(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("the '\n.1é")
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == expected_ids(text)
    assert tokenizer.decode(ids) == text


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.text("ab", max_size=40),
)
def test_custom_vocabulary_matches_tiktoken_even_with_unreachable_tokens(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    assert Tokenizer(ranks).encode(text).tolist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_lookahead_is_bounded_and_state_eviction_preserves_output(ranks, expected_ids):
    word = "".join(filter(str.isalpha, prose(2, 2000)))
    state, max_lookahead = Transducer(ranks).start, 0
    for byte in word.encode():
        state, _ = state[byte]
        max_lookahead = max(max_lookahead, len(state.pending))
    assert max_lookahead < 30
    packed_ids = Transducer(ranks, max_states=50).run(word.encode())
    assert np.frombuffer(packed_ids, "<i4").tolist() == expected_ids(word)


def test_decode_stream_buffers_incomplete_utf8_sequences(tokenizer, ranks):
    ids = [[ranks[bytes([byte])]] for byte in "a€é".encode()[:-1]]
    assert list(tokenizer.decode_stream(ids)) == ["a", "", "", "€", "", "�"]


def test_pickles_only_vocabulary_and_rejects_incomplete_vocabulary(tokenizer, ranks):
    tokenizer.encode(prose(3))
    assert len(pickle.dumps(tokenizer)) < len(pickle.dumps(ranks)) + 200
    with pytest.raises(BadDataError, match="every byte"):
        Tokenizer({b"a": 0})


def test_edge_case_and_long_texts_round_trip_through_dataframe(
    spark, tokenizer, expected_ids
):
    texts = [None, *EDGE_CASE_TEXTS]
    encoded_df = byte_bpe.encode_texts(documents_from_texts(spark, texts), tokenizer)
    rows = collect_sorted(
        byte_bpe.decode_ids(byte_bpe.count_tokens(encoded_df, tokenizer), tokenizer)
    )
    for row, text in zip(rows, texts, strict=True):
        assert (row.token_ids, row.decoded) == (expected_ids(text or ""), text or "")
        assert row.n_tokens == len(row.token_ids)


def test_null_and_unknown_ids_are_replaced(spark, tokenizer, ranks):
    id_lists = [None, [], [ranks[b"a"], None, -7, 10**9]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id INT, token_ids ARRAY<INT>"
    )
    decoded = [
        row.decoded for row in collect_sorted(byte_bpe.decode_ids(ids_df, tokenizer))
    ]
    assert decoded == ["", "", "a" + "�" * 3]


def test_round_trip_handles_duplicates_conflicting_columns_and_empty_input(
    spark, tokenizer
):
    word = "ab" * 500_000
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, word)] * 2), "decoded"
    )
    assert [
        row.decoded for row in byte_bpe.round_trip(input_df, tokenizer).collect()
    ] == [word] * 2
    assert byte_bpe.round_trip(documents_from_texts(spark, []), tokenizer).isEmpty()


def test_sample_token_counts_and_digests_match_reference(spark, sample, expected_ids):
    rows = collect_sorted(queries.token_round_trip(spark, sample.folder))
    for row, document in zip(
        rows, collect_sorted(queries.read_table(spark, sample.folder, "documents"))
    ):
        ids = np.array(expected_ids(document.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, document.text.encode())
        ]
        assert list(row) == [document.doc_id, len(ids), *digests]
