"""Tests for the positive-unlabelled quality classifier and its class prior estimate."""

import numpy as np
import pytest
from pyspark.sql.functions import col, udf

from orderloom.llm import queries
from orderloom.llm.columns import is_held_out
from orderloom.llm.quality_classifier import (
    estimate_class_prior,
    fit_quality_model,
    score_quality,
    with_text_features,
)
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    make_documents,
    collect_sorted,
    prose,
    documents_from_texts,
    with_conflicting_columns,
)


def good(seed: int) -> str:
    return prose(seed, 40 + seed % 200)


def junk(seed: int) -> str:
    words = good(seed).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:3] * 40)),
    ][seed % 3]


def featurize_texts(spark, texts):
    return with_text_features(documents_from_texts(spark, list(texts)))


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_texts = [
        *map(good, range(1000, 1900)),
        *map(junk, range(2000, 2600)),
        *[junk(1)] * 2000,
        None,
    ]
    return fit_quality_model(
        featurize_texts(spark, map(good, range(800))),
        featurize_texts(spark, unlabelled_texts),
        700,
    )


def test_class_prior_is_ratio_of_upper_tails():
    assert estimate_class_prior(
        np.array([0, 4000, 6000]), np.array([7000, 1200, 1800])
    ) == pytest.approx(0.3)


def test_class_prior_estimate_counts_duplicates_once(model):
    assert model.class_prior == pytest.approx(0.6, abs=0.05)


def test_classifies_unseen_texts(spark, model):
    texts = [*map(good, range(5000, 5060)), *map(junk, range(6000, 6060))]
    predicted = [
        row.predicted
        for row in collect_sorted(score_quality(featurize_texts(spark, texts), model))
    ]
    assert predicted == [1] * 60 + [0] * 60


def test_scores_edge_case_and_long_texts(spark, model):
    texts = [None, "", " ", "x", good(1) + junk(3) * 3000]
    scores = [
        row.score
        for row in collect_sorted(score_quality(featurize_texts(spark, texts), model))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] < 0.3


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, good(7))] * 2), "features", "score", "bin"
    )
    assert collect_multiset(
        score_quality(with_text_features(input_df), model), "predicted", "bin"
    ) == {(1, "given"): 2}


def test_model_without_positives_returns_neutral_score(spark):
    empty_df = featurize_texts(spark, [])
    single_row_df = featurize_texts(spark, ["word"])
    neutral_model = fit_quality_model(empty_df, single_row_df)
    assert collect_multiset(
        score_quality(single_row_df, neutral_model, min_score=0.5), "score", "predicted"
    ) == {(0.5, 1): 1}
    assert score_quality(empty_df, neutral_model).isEmpty()


def test_positives_are_computed_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def is_positive(doc_id):
        udf_calls.add(1)
        return doc_id < 10

    features_df = featurize_texts(spark, map(good, range(30)))
    fit_quality_model(features_df.filter(is_positive("doc_id")), features_df)
    assert udf_calls.value == 30


def test_null_and_duplicate_ids_do_not_add_positives_or_drop_rows(spark, tmp_path):
    positive_rows = [
        *((n, good(n)) for n in range(40)),
        (1, good(99)),
        (2, None),
        (3, ""),
        (4, "x"),
    ]
    other_rows = [*((n, junk(n)) for n in range(40, 60)), (None, junk(0)), (None, None)]
    corpus_df = make_documents(spark, positive_rows * 2 + other_rows)
    labels = [
        *((n, int(n < 40)) for n in range(50)),
        (1, 1),
        (2, 0),
        (None, 1),
        (50, None),
    ]
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def build_training_features(rows):
        return with_text_features(
            make_documents(spark, rows).filter(~is_held_out(col("doc_id")))
        )

    reference_model = fit_quality_model(
        build_training_features(positive_rows),
        build_training_features(positive_rows + other_rows),
    )
    expected, actual = (
        df.orderBy("doc_id", "score").collect()
        for df in (
            score_quality(with_text_features(corpus_df), reference_model),
            queries.quality_scores(spark, str(tmp_path)),
        )
    )
    assert [row.doc_id for row in actual] == [row.doc_id for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected]
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels_df = queries.read_table(spark, sample.folder, "labels")
    scores_df = queries.quality_scores(spark, sample.folder)
    rows = scores_df.join(labels_df, "doc_id").filter("held_out").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.9
        )

    queries.read_table(spark, sample.folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.filter(~is_held_out(col("doc_id"))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rescored_rows = collect_sorted(queries.quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in collect_sorted(scores_df)]
    )
