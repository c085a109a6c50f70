"""Byte-level BPE with a finite-state transducer for encoding and a streaming decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes. The merges therefore define a nondeterministic transducer that reads a
token's bytes, guesses the token boundary, and validates the token against the previous one. This
module determinises that transducer lazily, one transition at a time. Each state represents the
remaining candidate tokenizations, and a token is emitted once all candidates agree on it. The
lookahead depends only on the vocabulary, so encoding takes linear time even for very long words.
"""

import base64
import codecs
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Sized
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import BadDataError
from orderloom.llm.columns import quoted_col, sanitized_text_col, with_struct_fields
from orderloom.llm.tasks import make_batch_udf

# Pre-tokenization pattern that the public rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_BYTES = [bytes([byte]) for byte in range(256)]
_MAX_CACHED_PIECES = 170_000
_MAX_CACHE_KEY_LENGTH = 256
_ID_BATCH_SIZE = 8192
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()

_pack_id = struct.Struct("<i").pack


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class _BoundedCache(dict):
    """A cache that computes missing entries on access and is cleared when it reaches capacity."""

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(self) >= self._capacity:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class State(dict):
    """A transducer state that maps an input byte to the next state and the packed ids to emit.

    Input before a confirmed token boundary cannot affect later tokens, so the candidate
    tokenizations depend only on ``pending``, the bytes not yet emitted. ``at_end`` holds the packed
    ids to emit for those bytes if the piece ends in this state.
    """

    __slots__ = ("pending", "at_end", "_determinise")

    def __init__(
        self, pending: bytes, at_end: bytes, determinise: Callable[[bytes], tuple]
    ):
        self.pending = pending
        self.at_end = at_end
        self._determinise = determinise

    def __missing__(self, byte: int) -> tuple["State", bytes]:
        transition = self[byte] = self._determinise(self.pending + _BYTES[byte])
        return transition


class Transducer:
    """Encodes the bytes of one piece into token ids in a single pass.

    Ids are packed as little-endian 32-bit integers. The state cache is cleared when it reaches
    ``max_states``, which affects performance but not results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 250_000):
        self._ranks, self._max_states = ranks, max_states
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._last_token_length = _BoundedCache(
            self._measure_last_token, 2 * max_states
        )
        self._may_follow = _BoundedCache(self._merges_keep_apart, max_states)
        self._new_state = partial(State, determinise=self._determinise)
        self.start = self._new_state(b"", b"")
        self._states = {b"": self.start}

    def run(self, data: bytes) -> bytes:
        """Encode ``data`` as packed token ids."""
        state, output = self.start, []
        for byte in data:
            state, emitted = state[byte]
            if emitted:
                output.append(emitted)
        output.append(state.at_end)
        return b"".join(output)

    def _determinise(self, pending: bytes) -> tuple[State, bytes]:
        """Build a transition by backtracking all candidate tokenizations to a common boundary."""
        boundaries = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(boundaries) > 1:
            boundaries.remove(rightmost := max(boundaries))
            boundaries.add(rightmost - self._last_token_length[pending[:rightmost]])
        boundary = boundaries.pop()
        return self._state_for(pending[boundary:]), self._packed_encoding(
            pending[:boundary]
        )

    def _state_for(self, pending: bytes) -> State:
        if pending not in self._states:
            if len(self._states) >= self._max_states:
                for state in self._states.values():
                    state.clear()
                self._states = {b"": self.start}
            self._states[pending] = self._new_state(
                pending, self._packed_encoding(pending)
            )
        return self._states[pending]

    def _packed_encoding(self, data: bytes) -> bytes:
        packed = b""
        while data:
            length = self._last_token_length[data]
            data, packed = (
                data[:-length],
                _pack_id(self._ranks[data[-length:]]) + packed,
            )
        return packed

    def _measure_last_token(self, data: bytes) -> int:
        """Return the length of the last token in the encoding of ``data``.

        Exactly one suffix is a token that can follow the encoding of the preceding bytes.
        """
        for start in range(len(data) - 1):
            if (suffix := data[start:]) in self._ranks:
                prev_length = self._last_token_length[data[:start]] if start else 0
                if self._may_follow[data[start - prev_length : start], suffix]:
                    return len(suffix)
        return 1

    def _merges_keep_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, reproduces the pair."""
        parts = [_BYTES[byte] for byte in b"".join(pair)]
        while True:
            ranks = map(self._ranks.get, map(bytes.__add__, parts, parts[1:]))
            merges = [
                (rank, index) for index, rank in enumerate(ranks) if rank is not None
            ]
            if not merges:
                return parts == list(filter(None, pair))
            index = min(merges)[1]
            parts[index] += parts.pop(index + 1)


class Tokenizer:
    """A BPE tokenizer defined by a vocabulary and a pre-tokenization pattern.

    A token's id is its rank. Special tokens are not supported and are encoded as ordinary text.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(byte in ranks for byte in _BYTES):
            raise BadDataError("A byte-level vocabulary needs a token for every byte.")
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._pieces = _BoundedCache(self._packed_ids, _MAX_CACHED_PIECES)

    def __reduce__(self):
        """Pickle only the vocabulary and pattern; each worker builds its own states lazily."""
        return type(self), (self._ranks, self._pattern.pattern)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids."""
        packed = b"".join(map(self._pieces.__getitem__, self._pattern.findall(text)))
        return np.frombuffer(packed, "<i4")

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` to text."""
        offsets = range(0, len(ids), _ID_BATCH_SIZE)
        return "".join(
            self.decode_stream(ids[start : start + _ID_BATCH_SIZE] for start in offsets)
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush any buffered bytes.

        A token may end mid-character, so an incremental UTF-8 decoder buffers partial characters
        between chunks. Unknown ids and invalid UTF-8 are replaced with U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for chunk in chunks:
            clipped_ids = np.clip(
                np.asarray(chunk, dtype=np.int64), -1, len(self._tokens) - 1
            )
            yield decoder.decode(b"".join(self._tokens[clipped_ids].tolist()))
        yield decoder.decode(b"", final=True)

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks)

    @cached_property
    def _tokens(self) -> np.ndarray:
        """Token bytes indexed by id. The last entry is the fallback for out-of-range ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        tokens = [
            tokens_by_id.get(rank, _UNKNOWN_TOKEN)
            for rank in range(max(tokens_by_id) + 2)
        ]
        return np.array(tokens, dtype=object)

    def _packed_ids(self, piece: str) -> bytes:
        data = piece.encode()
        return (
            _pack_id(self._ranks[data])
            if data in self._ranks
            else self._transducer.run(data)
        )


def encode_texts(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Encode the full text into a ``token_ids`` column. Null or empty text gives an empty array."""

    def encode_batch(worker_tokenizer: Tokenizer, texts: pa.Array) -> list:
        return [worker_tokenizer.encode(content) for content in texts.to_pylist()]

    encode_udf = _make_tokenizer_udf(
        documents.sparkSession, tokenizer, encode_batch, pa.list_(pa.int32())
    )
    return with_struct_fields(
        documents, F.struct(encode_udf(sanitized_text_col(text)).alias("token_ids"))
    )


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` without returning the ids from the UDF. Null or empty text counts as 0."""

    def count_batch(worker_tokenizer: Tokenizer, texts: pa.Array) -> list:
        return [len(worker_tokenizer.encode(content)) for content in texts.to_pylist()]

    count_udf = _make_tokenizer_udf(
        documents.sparkSession, tokenizer, count_batch, pa.int64()
    )
    return with_struct_fields(
        documents, F.struct(count_udf(sanitized_text_col(text)).alias("n_tokens"))
    )


def decode_ids(
    encoded_df: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column.

    A null array decodes to an empty string, and a null or unknown id decodes to U+FFFD.
    """

    def decode_batch(worker_tokenizer: Tokenizer, id_lists: pa.Array) -> list:
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        rows = np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[:-1]
        return [worker_tokenizer.decode(ids) for ids in rows]

    decode_udf = _make_tokenizer_udf(
        encoded_df.sparkSession, tokenizer, decode_batch, pa.string()
    )
    return with_struct_fields(
        encoded_df, F.struct(decode_udf(quoted_col(token_ids)).alias("decoded"))
    )


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, to verify that a corpus is tokenized losslessly.

    Adds ``packed_ids``, the ids as little-endian 32-bit integers, and ``decoded``, the text decoded
    from them. Both are empty for null or empty text.
    """

    def round_trip_batch(worker_tokenizer: Tokenizer, texts: pa.Array) -> list:
        return [
            (ids.tobytes(), worker_tokenizer.decode(ids))
            for ids in map(worker_tokenizer.encode, texts.to_pylist())
        ]

    return_type = pa.struct({"packed_ids": pa.binary(), "decoded": pa.string()})
    round_trip_udf = _make_tokenizer_udf(
        documents.sparkSession, tokenizer, round_trip_batch, return_type
    )
    return with_struct_fields(documents, round_trip_udf(sanitized_text_col(text)))


def _make_tokenizer_udf(
    spark: SparkSession,
    tokenizer: Tokenizer,
    batch_fn: Callable[[Tokenizer, pa.Array], list],
    return_type: pa.DataType,
) -> Callable[[Column], Column]:
    """Build a batch UDF that calls ``batch_fn`` with a broadcast tokenizer.

    Workers cache broadcast values, so transducer states are reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast(tokenizer)
    return make_batch_udf(
        spark,
        lambda batch: pa.array(batch_fn(broadcast.value, batch), return_type),
        return_type,
    )
