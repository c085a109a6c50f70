"""Language identification using prediction by partial matching (PPM).

Each language is modeled as a tree of byte contexts with next-byte counts. A text is assigned to
the language whose tree would compress it best. Escapes follow method C with exclusion (Cleary and
Witten 1984, Moffat 1990), and the counts are not updated during scoring.

Texts are lowercased and every run of non-letter ASCII characters is collapsed to a single space,
so that digits and markup do not affect the prediction.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    log2,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from orderloom.errors import BadDataError
from orderloom.llm.columns import (
    quoted_col,
    sanitized_text_col,
    total,
    with_struct_fields,
)
from orderloom.llm.groups import assign_node_ids
from orderloom.llm.tasks import make_batch_udf, map_batches, iter_slices
from orderloom.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BYTE_VALUES = 256
_SPACE = ord(" ")
# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_PADDING_BYTE = 0xFF
_LETTER_OR_SPACE = bytes(
    b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(_BYTE_VALUES)
)

_LANGUAGE_NGRAM_SCHEMA = pa.schema(
    {"language": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)
_TEXT_NGRAM_SCHEMA = pa.schema(
    {"node": pa.int64(), "gram": pa.int64(), "uses": pa.int64()}
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "bits_per_byte": pa.float64(),
        "kept": pa.bool_(),
    }
)


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one order. An n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: the total count, the number of distinct next bytes, and the total count of those
    # bytes in the parent context, where they are excluded after an escape.
    summaries: np.ndarray


class ContextTree:
    """PPM context tree for one language, from order 0 up to the maximum order."""

    def __init__(self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self._levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            rows = np.flatnonzero(orders == order)
            rows = rows[np.argsort(ngrams[rows])]
            parent_counts = np.zeros(len(rows))
            if order:
                parent = self._levels[-1]
                parent_counts = _lookup_sorted(
                    parent.grams, parent.counts, _last_bytes(ngrams[rows], order)
                )
            contexts, starts = np.unique(ngrams[rows] >> 8, return_index=True)
            ngram_stats = np.column_stack(
                [counts[rows], np.ones(len(rows)), parent_counts]
            )
            summaries = np.add.reduceat(ngram_stats, starts)
            self._levels.append(
                _ContextLevel(ngrams[rows], counts[rows], contexts, summaries)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(ngrams))
        is_pending = np.ones(len(ngrams), dtype=bool)
        excluded_count = excluded_bytes = np.zeros(len(ngrams))
        for order, level in reversed(list(enumerate(self._levels))):
            suffix = _last_bytes(ngrams, order + 1)
            count = _lookup_sorted(level.grams, level.counts, suffix)
            total_count, n_bytes, parent_count = _lookup_sorted(
                level.contexts, level.summaries, suffix >> 8
            ).T
            escape_count = n_bytes - excluded_bytes
            should_update = is_pending & (escape_count > 0)
            denominator = total_count - excluded_count + escape_count
            probability[should_update] *= (
                np.where(count > 0, count, escape_count)[should_update]
                / denominator[should_update]
            )
            is_pending &= count == 0
            excluded_count = parent_count
            excluded_bytes = n_bytes
        probability[is_pending] /= _BYTE_VALUES - excluded_bytes[is_pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """Broadcastable model with one context tree per language, sorted by language name."""

    max_order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and its number of encoded bytes."""
        ngrams, n_bytes = _extract_ngrams(texts, self.max_order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        starts = (np.cumsum(n_bytes) - n_bytes)[n_bytes > 0]
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[n_bytes > 0, column] = np.add.reduceat(
                tree.bits(unique_ngrams)[indices], starts
            )
        return bits, n_bytes


@dataclass(frozen=True)
class NgramTable:
    """Model too large to broadcast, as rows of ``language``, ``order``, ``gram`` and ``count``."""

    max_order: int
    counts: DataFrame

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute :meth:`ContextTree.bits` for each ``gram`` and ``language`` using joins."""

        def get_level_counts(order: int, count_col: str) -> DataFrame:
            rows = self.counts.where(col("order") == order)
            return rows.select("language", "gram", "count").toDF(
                "language", "suffix", count_col
            )

        context = shiftright("suffix", 8).alias("context")
        initial_state = {
            "probability": 1.0,
            "is_pending": True,
            "excluded_count": 0,
            "excluded_bytes": 0,
        }
        scored = ngrams.crossJoin(
            broadcast(get_level_counts(0, "count").select("language").distinct())
        )
        scored = scored.withColumns(
            {name: lit(value) for name, value in initial_state.items()}
        )
        escape_count = col("n_bytes") - col("excluded_bytes")
        denominator = col("all_count") - col("excluded_count") + escape_count
        level_probability = when(
            col("is_pending") & (escape_count > 0),
            coalesce("count", escape_count) / denominator,
        )
        for order in reversed(range(self.max_order + 1)):
            summaries = (
                get_level_counts(order, "count")
                .select("language", "count", context, _suffix("suffix", order))
                .join(
                    get_level_counts(order - 1, "in_parent"),
                    ["language", "suffix"],
                    "left",
                )
                .groupBy("language", "context")
                .agg(F.sum("count"), F.count("*"), F.sum("in_parent"))
                .toDF("language", "context", "all_count", "n_bytes", "in_parent")
            )
            if not order:
                summaries = broadcast(summaries)
            scored = materialize(
                scored.select("*", _suffix("gram", order + 1))
                .join(get_level_counts(order, "count"), ["language", "suffix"], "left")
                .select("*", context)
                .join(summaries, ["language", "context"], "left")
                .select(
                    "language",
                    "gram",
                    (col("probability") * level_probability.otherwise(1.0)).alias(
                        "probability"
                    ),
                    (col("is_pending") & isnull("count")).alias("is_pending"),
                    zeroifnull("in_parent").alias("excluded_count"),
                    zeroifnull("n_bytes").alias("excluded_bytes"),
                )
            )
        n_unseen = when(
            col("is_pending"), _BYTE_VALUES - col("excluded_bytes")
        ).otherwise(1)
        bits = -log2(col("probability") / n_unseen)
        return scored.select("language", "gram", bits.alias("bits"))


def fit_language_model(
    examples: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_order: int = 3,
    max_grams_per_order: int | None = None,
    max_broadcast_grams: int = 3_000_000,
) -> LanguageModel | NgramTable:
    """Fit a PPM model on the full text of every labelled row, including duplicate rows.

    By default, no n-grams are pruned. A model with more than ``max_broadcast_grams`` n-grams is
    returned as an :class:`NgramTable`, which computes the same code lengths using joins.

    Set ``max_grams_per_order`` for a smaller, approximate model. The budget is split evenly across
    languages: with a budget of n, a tree keeps all unigrams and the n-grams whose count is at least
    1/n of the language's byte count. Pruned n-grams are treated as unseen.

    Rows with a null language or a null or empty text are ignored. Raises :class:`BadDataError` if
    the language column has more than :data:`MAX_LANGUAGES` distinct values.
    """
    if not 0 <= max_order <= 6:
        raise ValueError("A context has 0 to 6 bytes.")
    labelled = examples.select(
        quoted_col(language).cast("string").alias("language"),
        sanitized_text_col(text).alias("text"),
    ).dropna()
    partial_counts = map_batches(
        labelled, partial(_count_ngrams_per_language, max_order), _LANGUAGE_NGRAM_SCHEMA
    )
    max_order_counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    language_sizes = max_order_counts.groupBy("language").agg(
        F.sum("count").alias("size")
    )
    n_languages = language_sizes.count()
    if n_languages > MAX_LANGUAGES:
        raise BadDataError(
            f"Column {language} has {n_languages} values, too many for languages."
        )

    exploded = max_order_counts.withColumn(
        "order", explode(sequence(lit(0), lit(max_order)))
    )
    suffix = expr("gram & (shiftleft(1L, 8 * (`order` + 1)) - 1)").alias("gram")
    counts = exploded.groupBy("language", "order", suffix).agg(
        F.sum("count").alias("count")
    )
    if max_grams_per_order is not None:
        language_budget = max_grams_per_order / max(n_languages, 1)
        counts = (
            counts.join(broadcast(language_sizes), "language")
            .where(
                (col("order") == 0) | (col("count") * language_budget >= col("size"))
            )
            .drop("size")
        )
    counts = materialize(counts)
    if counts.count() > max_broadcast_grams:
        return NgramTable(max_order, counts)

    arrow_counts = counts.toArrow()
    trees = {}
    for name in sorted(arrow_counts["language"].unique().to_pylist()):
        language_counts = arrow_counts.filter(pc.equal(arrow_counts["language"], name))
        trees[name] = ContextTree(
            *(
                language_counts[column].to_numpy()
                for column in ("order", "gram", "count")
            )
        )
    return LanguageModel(max_order, trees)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel | NgramTable,
    text: str = "text",
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Add a language prediction for each full text. Only an :class:`NgramTable` needs a shuffle.

    - ``lang_pred``: the language with the shortest code length, with ties broken by name.
    - ``score``: its posterior probability under a uniform prior.
    - ``bits_per_byte``: its code length per encoded byte.
    - ``kept``: whether both ``min_score`` and ``max_bits_per_byte`` are met. By default, a text
      that no tree compresses is rejected.

    A text that is null or has no letters is ``und``, with score 0 and null bits, and is rejected.
    If the model has no languages, every text is ``und``, and those containing a letter are kept.
    """
    if isinstance(model, NgramTable):
        return _identify_by_join(documents, model, text, min_score, max_bits_per_byte)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        trees = broadcast_model.value.trees
        keep_mask = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if trees and keep_mask.any():
            bits, n_bytes = broadcast_model.value.code_lengths(texts.filter(keep_mask))
            min_bits = bits.min(axis=1)
            languages[keep_mask] = np.array(list(trees), dtype=object)[
                bits.argmin(axis=1)
            ]
            score[keep_mask] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[keep_mask] = min_bits / n_bytes
            keep_mask = (score >= min_score) & (bits_per_byte <= max_bits_per_byte)
        fields = [
            pa.array(languages, pa.string()),
            score,
            pa.array(bits_per_byte, from_pandas=True),
            keep_mask,
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))

    predict_udf = make_batch_udf(
        documents.sparkSession, predict_batch, _PREDICTION_TYPE
    )
    return with_struct_fields(documents, predict_udf(sanitized_text_col(text)))


def _identify_by_join(
    documents: DataFrame,
    model: NgramTable,
    text: str,
    min_score: float,
    max_bits_per_byte: float,
) -> DataFrame:
    rows = assign_node_ids(
        documents.select(
            struct("*").alias("row"), sanitized_text_col(text).alias("text")
        )
    )
    texts = rows.select("node", "text")
    ngram_counts = materialize(
        map_batches(
            texts, partial(_count_ngrams_per_text, model.max_order), _TEXT_NGRAM_SCHEMA
        )
    )
    # Decimal sums do not depend on row order, so tied code lengths stay tied.
    total_bits = F.sum((col("uses") * col("bits")).cast("decimal(28,12)")).cast(
        "double"
    )
    code_lengths = (
        ngram_counts.join(model.bits(ngram_counts.select("gram").distinct()), "gram")
        .groupBy("node", "language")
        .agg(total_bits.alias("bits"), F.sum("uses").alias("n_bytes"))
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("bits", "language", "n_bytes"))).alias(
                "codes"
            )
        )
    )
    best = col("codes")[0]
    score = 1 / total(
        transform("codes", lambda code: F.pow(2.0, best["bits"] - code["bits"]))
    )
    bits_per_byte = best["bits"] / best["n_bytes"]
    prediction = struct(
        coalesce(best["language"], lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(score, lit(0.0)).alias("score"),
        bits_per_byte.alias("bits_per_byte"),
        ((score >= min_score) & (bits_per_byte <= max_bits_per_byte))
        .eqNullSafe(True)
        .alias("kept"),
    )
    temp_col = f"verdict_{uuid.uuid4().hex}"
    predictions = rows.join(code_lengths, "node", "left").select(
        "row.*", prediction.alias(temp_col)
    )
    return with_struct_fields(predictions, col(temp_col)).drop(temp_col)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes, and the n-gram count per text."""
    # One extra padding byte keeps the texts separated even at order 0.
    padding = bytes([_PADDING_BYTE]) * (order + 1)
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        padding.join([b"", *lowercased, b""]).translate(_LETTER_OR_SPACE), np.uint8
    )
    is_space = data == _SPACE
    data = data[~(is_space & np.roll(is_space, 1))]

    ngrams = np.zeros(len(data) - order, dtype=np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    is_padding = data == _PADDING_BYTE
    n_bytes = np.diff(np.flatnonzero(is_padding)[:: len(padding)]) - len(padding)
    return ngrams[~is_padding[order:]], n_bytes


def _count_ngrams_per_language(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts, order)[0]
                ).flatten()
                languages = pa.repeat(language.cast(pa.string()), len(ngrams))
                yield pa.record_batch(
                    [languages, ngrams, counts], schema=_LANGUAGE_NGRAM_SCHEMA
                )


def _count_ngrams_per_text(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_with_letters = batch.filter(
            pc.match_substring_regex(batch["text"], r"\pL")
        )
        nodes = rows_with_letters["node"].to_numpy()
        for texts in filter(len, iter_slices(rows_with_letters["text"])):
            ngrams, n_bytes = _extract_ngrams(texts, order)
            slice_nodes, nodes = np.split(nodes, [len(texts)])
            pairs = pa.table({"node": np.repeat(slice_nodes, n_bytes), "gram": ngrams})
            grouped = pairs.group_by(["node", "gram"], use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "uses"}).cast(
                _TEXT_NGRAM_SCHEMA
            ).to_batches()


def _suffix(name: str, n_bytes: int) -> Column:
    return col(name).bitwiseAND((1 << 8 * n_bytes) - 1).alias("suffix")


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n) - 1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or zero if missing."""
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    result = values[indices]
    result[keys[indices] != query_keys] = 0
    return result
