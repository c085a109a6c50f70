"""Hashing the words of a batch of texts inside a task, without an object for each word."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# A word shorter than this fits into two 64-bit numbers, with one byte left for its length.
_PACKED_BYTES = 16
_HEAD_MASKS = np.array(
    [256 ** min(n, 8) - 1 for n in range(_PACKED_BYTES + 1)], np.uint64
)
_TAIL_MASKS = np.array(
    [256 ** max(n - 8, 0) - 1 for n in range(_PACKED_BYTES + 1)], np.uint64
)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each whole word, and the offsets between which each text's hashes lie.

    A-Z is read in lower case, and words lie between spaces and U+0009 to U+000D.
    """
    joined = b" ".join([b"", *texts, b" " * _PACKED_BYTES]).lower()
    content = np.frombuffer(joined, np.uint8)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]

    from_each_byte = np.ndarray(
        len(joined) - _PACKED_BYTES, f"V{_PACKED_BYTES}", joined, strides=1
    )
    heads, tails = from_each_byte[starts].view("<u8").reshape(-1, 2).T
    hashes = _splitmix64_inplace(heads & _HEAD_MASKS.take(lengths, mode="clip"))
    hashes ^= (tails & _TAIL_MASKS.take(lengths, mode="clip")) << 8 | lengths.astype(
        np.uint64
    )
    hashes = _splitmix64_inplace(hashes)

    longer = np.flatnonzero(lengths >= _PACKED_BYTES)
    spans = zip(starts[longer].tolist(), lengths[longer].tolist())
    longer_words = (joined[start : start + length] for start, length in spans)
    hashes[longer] = np.fromiter(
        map(xxh3_64_intdigest, longer_words), np.uint64, len(longer)
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _splitmix64_inplace(values: np.ndarray) -> np.ndarray:
    """``values``, changed in place by the one-to-one mixing function of SplitMix64."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values
