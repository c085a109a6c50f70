"""Test that context trees match reference PPM code lengths and identify the language."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import queries
from orderloom.llm.language_id import NgramTable, fit_language_model, identify_languages
from tests.llm.corpus import (
    LANGUAGES,
    generate_clean_rows,
    make_documents,
    collect_sorted,
    prose,
    documents_from_texts,
    with_conflicting_columns,
)


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits using byte-level PPM method C with exclusion."""

    def extract_ngrams(content: str):
        data = b"\xff" * order + re.sub(
            rb"[^a-z\x80-\xff]+", b" ", content.lower().encode()
        )
        return [(data[end - order : end], data[end]) for end in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for content in training_texts for ngram in extract_ngrams(content)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1

    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            seen = {
                b: n
                for b, n in context_counts[context[backoff:]].items()
                if b not in excluded
            }
            if seen:
                bits -= math.log2(
                    seen.get(byte, len(seen)) / (sum(seen.values()) + len(seen))
                )
            if byte in seen:
                break
            excluded |= seen.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "en"),
        (90, "", "xx"),
        (91, prose(1, language="de"), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_documents(spark, generate_clean_rows() + edge_cases), "language"
        )
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    rows = generate_clean_rows(2) * 2
    test_texts = [prose(50), prose(51, 20, "ru"), "", "Zebra, 12 QUIZ!\n杂货", "a"]
    fitted_model = fit_language_model(make_documents(spark, rows), max_order=order)
    expected = [
        [
            reference_code_length(
                [t for _, t, label in rows if label == language], text, order
            )
            for language in fitted_model.trees
        ]
        for text in test_texts
    ]
    assert fitted_model.code_lengths(pa.array(test_texts))[0] == pytest.approx(
        np.array(expected)
    )


def test_rare_ngrams_are_retained_regardless_of_corpus_size(spark):
    rare_text = "杂货店"
    training_texts = [prose(1, 3000), "杂货店"]
    rows = [(0, text, "en") for text in training_texts] + [
        (i, "x", f"x{i}") for i in range(99)
    ]
    training_df = make_documents(spark, rows)
    small_model = fit_language_model(training_df)
    large_model = fit_language_model(
        training_df.selectExpr("*", "explode(sequence(1, 1000))")
    )
    bits = small_model.code_lengths(pa.array([rare_text]))[0][0, 0]
    assert bits == pytest.approx(reference_code_length(training_texts, rare_text, 3))
    for fitted_model in (small_model, large_model):
        predictions = identify_languages(
            documents_from_texts(spark, [rare_text, prose(2)]), fitted_model
        ).collect()
        assert [(row.lang_pred, row.kept) for row in predictions] == [("en", True)] * 2


@pytest.mark.parametrize("order", [0, 3])
def test_non_broadcast_model_matches_broadcast_predictions(spark, order):
    training_df = make_documents(
        spark, generate_clean_rows(2) + [(8, "same words", "b"), (9, "same words", "a")]
    )
    texts = [
        prose(50),
        prose(51, 20, "ru"),
        None,
        "",
        "12 €!",
        "Zebra\n杂货",
        "same words",
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, list(enumerate(texts)) * 2), "SCORE", "node", "row"
    )
    broadcast_model = fit_language_model(training_df, max_order=order)
    table_model = fit_language_model(
        training_df, max_order=order, max_broadcast_grams=10
    )
    assert isinstance(table_model, NgramTable)
    expected, actual = (
        collect_sorted(identify_languages(input_df, m))
        for m in (broadcast_model, table_model)
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


def test_pruned_tree_respects_size_limit_and_probabilities_sum_to_one(spark):
    pruned_model = fit_language_model(
        make_documents(spark, generate_clean_rows()), max_grams_per_order=300
    )
    for tree in pruned_model.trees.values():
        assert all(len(level.grams) <= 100 for level in tree._levels[1:])
        for context in (b"the", b"sch", b"qqq"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text(spark, model):
    long_text = prose(1, 2000, "en") + prose(2, 200_000, "de")
    texts = [*(prose(99, 12, language).upper() for language in LANGUAGES), long_text]
    rows = collect_sorted(identify_languages(documents_from_texts(spark, texts), model))
    assert [row.lang_pred for row in rows] == [*LANGUAGES, "de"]
    assert all(row.kept and row.score > 0.99 for row in rows)


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, model):
    *no_letter_rows, unknown_script_row = collect_sorted(
        identify_languages(
            documents_from_texts(spark, [None, "", "12 €!", "杂货" * 9]), model
        )
    )
    assert {
        (r.lang_pred, r.score, r.bits_per_byte, r.kept) for r in no_letter_rows
    } == {("und", 0, None, False)}
    assert unknown_script_row.lang_pred in LANGUAGES and not unknown_script_row.kept


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_df = make_documents(spark, [(0, "same words", "b"), (1, "same words", "a")])
    rows = identify_languages(tied_df, fit_language_model(tied_df)).collect()
    assert {(row.lang_pred, row.score, row.kept) for row in rows} == {("a", 0.5, False)}


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, prose(7))] * 2), "SCORE", "gram"
    )
    rows = identify_languages(input_df, model).collect()
    assert [(row.lang_pred, row.score, row.gram) for row in rows] == [
        ("en", 1.0, "given")
    ] * 2


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = fit_language_model(documents_from_texts(spark, []))
    assert identify_languages(documents_from_texts(spark, []), empty_model).isEmpty()
    rows = collect_sorted(
        identify_languages(documents_from_texts(spark, ["word", "1"]), empty_model)
    )
    assert [(row.lang_pred, row.kept) for row in rows] == [
        ("und", True),
        ("und", False),
    ]


def test_held_out_documents_are_classified_accurately(spark, sample):
    labels_df = queries.read_table(spark, sample.folder, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, sample.folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
