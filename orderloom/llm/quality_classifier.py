"""Text quality classifier trained with positive-unlabelled (PU) learning.

Unlabelled data is a mixture of positives (high-quality texts) and negatives, and the class prior is
its fraction of positives. The risk on the mixture minus the prior-weighted risk on the positives is
therefore an unbiased estimate of the risk on the negatives. Training minimises the total risk while
keeping that estimate non-negative to prevent overfitting (Kiryo et al. 2017). The prior comes from
best bin estimation on a preliminary positive-versus-unlabelled classifier (Garg et al. 2021).

The three steps are :func:`with_text_features`, :func:`fit_quality_model` and :func:`score_quality`.
Only the first reads the raw text.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, struct

from orderloom.llm.columns import sanitized_text_col, with_struct_fields
from orderloom.llm.descent import minimise_adam
from orderloom.llm.sampling import bounded_sample
from orderloom.llm.tasks import make_batch_udf
from orderloom.workspace import materialize

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"aeiouAEIOU",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)
_FEATURES_TYPE = pa.list_(pa.float64())

_SCORE_BINS = 1000
_CONFIDENCE = 0.9
_WEIGHT_DECAY = 1e-3
_MIN_FEATURE_SCALE = 0.01

# Maps a feature matrix to one score per row.
_Scorer = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation from its typical value among positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    class_prior: float = 0.5

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: log-scaled positive and negative deviations and an intercept."""
        deviations = (features - self.centre) / self.spread
        one_sided = np.log1p(np.hstack([deviations, -deviations]).clip(min=0))
        return np.hstack([one_sided, np.ones((len(features), 1))])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(self.inputs(features) @ self.weights)


def with_text_features(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``features`` with character, word length and repetition statistics for the full text.

    Null text is treated as empty.
    """

    def featurise(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_features, texts.cast(pa.large_binary()).to_pylist()),
            _FEATURES_TYPE,
        )

    features_udf = make_batch_udf(documents.sparkSession, featurise, _FEATURES_TYPE)
    return with_struct_fields(
        documents, struct(features_udf(sanitized_text_col(text)).alias("features"))
    )


def fit_quality_model(
    positives: DataFrame, unlabelled: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a quality model on the ``features`` of trusted positive and unlabelled examples.

    Weights are fitted on at most ``max_examples`` rows of each input, sampled by feature hash; the
    class prior is estimated from all rows. Duplicates count once. If either input is empty, the
    model scores every text 0.5. ``positives``, often a join with labels, is materialized once;
    ``unlabelled`` is scanned several times.
    """
    positives = materialize(positives.select("features"))
    x_positive = _sample_features(positives, max_examples)
    x_unlabelled = _sample_features(unlabelled, max_examples)
    zero_weights = np.zeros(2 * _N_FEATURES + 1)
    if not len(x_positive) or not len(x_unlabelled):
        return QualityModel(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), zero_weights)

    p05, median, p95 = np.quantile(x_positive, [0.05, 0.5, 0.95], axis=0)
    model = QualityModel(
        median, np.maximum(p95 - p05, _MIN_FEATURE_SCALE), zero_weights
    )
    prior = estimate_class_prior(
        *_compute_score_histograms(
            _fit_out_of_fold_scorer(model, x_positive, x_unlabelled),
            positives,
            unlabelled,
        )
    )
    gradient = _non_negative_risk_gradient(
        model.inputs(x_positive), model.inputs(x_unlabelled), prior
    )
    return replace(
        model, weights=minimise_adam(gradient, zero_weights), class_prior=prior
    )


def score_quality(
    features_df: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= min_score``, else 0.

    Every text is scored, including empty ones.
    """
    score_udf = _make_score_udf(features_df, model.scores)
    scored = with_struct_fields(
        features_df, struct(score_udf("features").alias("score"))
    )
    predicted = (col("score") >= min_score).cast("int")
    return with_struct_fields(scored, struct(predicted.alias("predicted")))


def estimate_class_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data from the two score histograms.

    Assuming only positives score above a high threshold, the ratio of the two upper tails is the
    prior. The threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    histograms = (positive_counts, unlabelled_counts)
    positive_tail, unlabelled_tail = (
        np.cumsum(hist[::-1]) / hist.sum() for hist in histograms
    )
    error_bound = sum(
        np.sqrt(log(4 / (1 - _CONFIDENCE)) / (2 * hist.sum())) for hist in histograms
    )
    valid_bins = np.flatnonzero(positive_tail)
    best_bin = valid_bins[
        np.argmin(
            (unlabelled_tail[valid_bins] + error_bound) / positive_tail[valid_bins]
        )
    ]
    return float(np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 1))


def _fit_out_of_fold_scorer(
    initial_model: QualityModel, x_positive: np.ndarray, x_unlabelled: np.ndarray
) -> _Scorer:
    """Fit a positive-versus-unlabelled scorer that returns out-of-fold predictions.

    Examples are split into two folds, and each fold is scored by the model fitted on the other.
    """

    def assign_folds(features: np.ndarray) -> np.ndarray:
        return np.bitwise_count(features.view(np.uint64)).sum(axis=1) % 2

    def fit_excluding_fold(fold: int) -> QualityModel:
        positive_inputs, unlabelled_inputs = (
            initial_model.inputs(x[assign_folds(x) != fold])
            for x in (x_positive, x_unlabelled)
        )

        def gradient(weights: np.ndarray) -> np.ndarray:
            risk_grad = (
                _logistic_risk(positive_inputs, weights, 1)[1]
                + _logistic_risk(unlabelled_inputs, weights, -1)[1]
            )
            return risk_grad + _weight_decay_gradient(weights)

        if not len(positive_inputs) or not len(unlabelled_inputs):
            return initial_model
        return replace(
            initial_model, weights=minimise_adam(gradient, initial_model.weights)
        )

    models = [fit_excluding_fold(fold) for fold in (0, 1)]
    return lambda x: np.where(
        assign_folds(x) == 0, *(model.scores(x) for model in models)
    )


def _non_negative_risk_gradient(
    positive_inputs: np.ndarray, unlabelled_inputs: np.ndarray, prior: float
) -> Callable[[np.ndarray], np.ndarray]:
    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_risk, unlabelled_grad = _logistic_risk(
            unlabelled_inputs, weights, -1
        )
        positive_risk, positive_grad = _logistic_risk(positive_inputs, weights, -1)
        negative_class_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_risk - prior * positive_risk < 0:
            return -negative_class_grad
        return (
            prior * _logistic_risk(positive_inputs, weights, 1)[1]
            + negative_class_grad
            + _weight_decay_gradient(weights)
        )

    return gradient


def _logistic_risk(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, assigning ``label`` (1 or -1) to all rows."""
    margins = label * (inputs @ weights)
    return np.logaddexp(0, -margins).mean(), -label * (
        _sigmoid(-margins) @ inputs
    ) / len(inputs)


def _weight_decay_gradient(weights: np.ndarray) -> np.ndarray:
    return _WEIGHT_DECAY * np.append(weights[:-1], 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_features(df: DataFrame, n: int) -> np.ndarray:
    sampled = bounded_sample(df.select("features"), n)
    return _to_feature_matrix(sampled.toArrow()["features"].combine_chunks())


def _compute_score_histograms(scorer: _Scorer, *dfs: DataFrame) -> np.ndarray:
    histograms = np.zeros((len(dfs), _SCORE_BINS + 1))
    for histogram, df in zip(histograms, dfs):
        score_bin = floor(_make_score_udf(df, scorer)("features") * _SCORE_BINS)
        binned = df.select("features").distinct().select(score_bin.alias("bin"))
        for bin_index, count in binned.groupBy("bin").count().collect():
            histogram[bin_index] = count
    return histograms


def _make_score_udf(df: DataFrame, scorer: _Scorer) -> Callable[[str], Column]:
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(scorer(_to_feature_matrix(features)))

    return make_batch_udf(df.sparkSession, score_batch, pa.float64())


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _extract_features(text: bytes) -> list[float]:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words or [b""]), float)
    return [
        *_BYTE_CLASS_MATRIX @ byte_freqs,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        log(n_words),
        word_lengths.mean(),
        word_lengths.std(),
        (word_lengths <= 3).mean(),
        log(len(word_counts) + 1) / log(n_words + 1),
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]


_N_FEATURES = len(_extract_features(b""))
