"""Tests that word hashes match if and only if the words do. Malformed texts are synthetic."""

from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.words import hash_words


def assert_hashes_match_words(texts: list[bytes]) -> None:
    hashes, offsets = hash_words(texts)
    words = [word for text in texts for word in text.lower().split()]
    assert offsets.tolist() == list(
        accumulate((len(text.split()) for text in texts), initial=0)
    )
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(st.lists(st.binary(max_size=60)))
def test_word_hash_is_independent_of_position_and_case(texts):
    assert_hashes_match_words([*texts, *(text.upper() for text in reversed(texts))])


def test_word_hash_depends_on_every_byte():
    assert_hashes_match_words(
        [
            bytes(position) + bytes([byte]) + bytes(length - position - 1)
            for length in range(1, 21)
            for position in range(length)
            for byte in range(256)
        ]
    )
