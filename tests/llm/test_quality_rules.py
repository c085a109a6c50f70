"""Tests for text quality metrics and distance-based filtering of low-quality text."""

import math
import re
from collections import Counter
from itertools import groupby, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import avg, col, lit

from orderloom.llm import queries, quality_rules
from orderloom.llm.quality_rules import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.helpers import get_physical_plan, session_setting
from tests.llm.corpus import (
    generate_clean_rows,
    make_documents,
    collect_sorted,
    prose,
    documents_from_texts,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
    ),
    *("x\n\nx\n \n \nx\r\nx \nx", "😀 a b \x1c #*$%&|<>!", "a b c d a b c e b c d"),
    *(
        prose(1, 49),
        prose(1, 50),
        f"{prose(2, 50)}{' x' * 50}",
        f"{prose(2, 50)}{' x' * 51}",
    ),
    *(prose(3, 120_000), "echo " * 100_000, "y" * 1_000_000),
]


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    edge_case_rows = [
        (None, None, "en"),
        (90, "", "de"),
        (91, prose(1), None),
        (92, prose(2), "rare"),
    ]
    return fit_references(
        with_conflicting_columns(
            make_documents(spark, generate_clean_rows() + edge_case_rows),
            "word",
            "copies",
        )
    )


def test_metrics_are_exact_for_edge_case_and_long_texts(spark, references):
    rows = collect_sorted(
        evaluate_quality(documents_from_texts(spark, EDGE_CASE_TEXTS), references)
    )
    assert [tuple(row[column] for column in BASE_COLUMNS) for row in rows] == list(
        map(plain_measures, EDGE_CASE_TEXTS)
    )
    assert not any(row.kept for row in rows if row.base_failed)


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions(
    spark,
):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert distances_df.first() == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_distance_rejects_low_quality_text_that_passes_base_rules(spark, references):
    words = prose(70, 300).split()
    low_quality_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"z{word}" for word in words),
    ]
    accepted, *rejected = collect_sorted(
        evaluate_quality(
            documents_from_texts(spark, [" ".join(words), *low_quality_texts]),
            references,
        )
    )
    assert (accepted.kept, accepted.reference_lang) == (True, "en")
    assert [(row.base_failed, row.kept) for row in rejected] == [(False, False)] * len(
        low_quality_texts
    )
    assert rejected[-1].class_distance < 0.15 < rejected[-1].word_distance


def test_short_text_skips_word_distance_check(spark, references):
    texts = [" ".join(f"z{word}" for word in prose(70, n).split()) for n in (55, 100)]
    assert [
        row.kept
        for row in collect_sorted(
            evaluate_quality(documents_from_texts(spark, texts), references)
        )
    ] == [True, False]


def test_keeps_text_with_wrong_missing_or_rare_language_label(spark, references):
    rows = [
        (n, prose(80, 200, "ru"), language)
        for n, language in enumerate(["en", None, "rare"])
    ]
    results = collect_sorted(evaluate_quality(make_documents(spark, rows), references))
    assert [(r.kept, r.reference_lang) for r in results] == [
        (True, "ru"),
        (True, "ru"),
        (True, None),
    ]


def test_long_word_can_be_most_frequent(spark):
    rows = [(n, prose(n).replace(". ", ". nevertheless "), "en") for n in range(10)]
    (reference,) = fit_references(make_documents(spark, rows))
    assert reference.common_words[0] == "nevertheless"
    assert reference.word_shares[0] == pytest.approx(11 / 131, rel=0.02)


def test_heavily_duplicated_text_does_not_skew_reference(spark):
    spam_rows = [(100 + n, prose(5, 300).upper(), "en") for n in range(300)]
    corpus_df = make_documents(spark, generate_clean_rows() + spam_rows)
    accepted_df = evaluate_quality(corpus_df, fit_references(corpus_df)).where("kept")
    assert [row.doc_id for row in collect_sorted(accepted_df)] == [
        row[0] for row in generate_clean_rows()
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicates_count_once_even_as_small_fraction_of_corpus(spark, broadcast_limit):
    rows = [
        (0, "one two three", "en"),
        *[(1, "buy", "en")] * 9,
        (2, prose(1, 9000, "de"), "de"),
    ]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        _, english_reference = fit_references(make_documents(spark, rows), min_texts=1)
    assert english_reference.word_shares == [0.25] * 4


def test_keeps_text_without_frequent_boilerplate_word(spark):
    rows = [(n, prose(n, 200) + " Menu" * (150 if n else 0), "en") for n in range(20)]
    corpus_df = make_documents(spark, rows)
    clean_row = collect_sorted(evaluate_quality(corpus_df, fit_references(corpus_df)))[
        0
    ]
    assert clean_row.word_distance < 0.22 and clean_row.kept


def test_duplicate_lines_within_text_count_once(spark):
    corpus_df = make_documents(spark, [(0, "one two" + "\nhome menu" * 9, "en")])
    assert fit_references(corpus_df, min_texts=1)[0].word_shares == [0.25] * 4


def test_word_counting_uses_whole_stage_codegen(spark, monkeypatch):
    plans, materialize = [], quality_rules.materialize

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(quality_rules, "materialize", record_plan)
    corpus_df = make_documents(spark, [(0, " a\ta  b\r\nb\x0bc\x0ca a", "en")])
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        (reference,) = fit_references(corpus_df, min_texts=1)
    assert (reference.common_words, reference.word_shares) == (
        ["a", "b", "c"],
        [0.5, 0.25, 0.25],
    )
    assert "lambdafunction" not in plans[-1]
    assert set(re.findall(r"(\S) Generate \(\d+\)", plans[-1])) == {"*"}


def reference_common_words(
    texts: set[str | None], n: int
) -> tuple[list[str], list[float]]:
    counts = Counter()
    for text in filter(None, texts):
        deduplicated_text = " ".join(dict.fromkeys(text.split("\n")))
        counts.update(
            word
            for word, _ in groupby(re.findall(r"[^\x20\x09-\x0D]+", deduplicated_text))
        )
    top_words = sorted(
        filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
    )[:n]
    return top_words, [counts[word] / counts.total() for word in top_words]


def test_rare_words_are_not_shuffled_individually_or_rescanned(spark, monkeypatch):
    row_counts, scans = [], []
    materialize = quality_rules.materialize
    unrepeated_words = quality_rules._unrepeated_words

    def record_row_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    def record_scan(df):
        scans.append(df)
        return unrepeated_words(df)

    monkeypatch.setattr(quality_rules, "materialize", record_row_count)
    monkeypatch.setattr(quality_rules, "_unrepeated_words", record_scan)
    # Synthetic gibberish: 17,576 rare words interleaved with three frequent ones.
    rare_words = [
        "z" + "".join(letters) for letters in product(ascii_lowercase, repeat=3)
    ]
    rows = [(n, " the | of ".join(rare_words[n::100]), "en") for n in range(100)]
    (reference,) = fit_references(make_documents(spark, rows), n_common_words=2)
    expected = reference_common_words({text for _, text, _ in rows}, 2)
    assert (reference.common_words, reference.word_shares) == expected
    assert max(row_counts) < len(rare_words) / 50
    assert len(scans) == 1


@pytest.mark.parametrize(("n", "broadcast_limit"), [(0, "10m"), (1, "10m"), (20, "-1")])
def test_common_words_match_reference_implementation(spark, n, broadcast_limit):
    # The languages and their texts are synthetic.
    texts_by_language = {
        "bare": ["| 12 !", "3 4"],
        "en": [*map(prose, range(200)), *[prose(1)] * 2, *[prose(2)] * 6, None, ""],
        "long": [f"{'w' * 500} and {'w' * 500} {number}" for number in range(9)],
        "odd": EDGE_CASE_TEXTS[:15],
        # The first word of a text is never sampled, but must still win the tie.
        "tied": [f"aaaaaaaa zz {number}" for number in range(9)],
    }
    rows = [
        (7, text, language)
        for language, texts in texts_by_language.items()
        for text in texts
    ] + [(7, "a b", None)]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        actual = fit_references(
            make_documents(spark, rows), n_common_words=n, min_texts=1
        )
    assert {ref.language: (ref.common_words, ref.word_shares) for ref in actual} == {
        language: reference_common_words(set(texts), n)
        for language, texts in texts_by_language.items()
    }


def test_rejects_gibberish_containing_one_common_word(spark, references):
    # Synthetic gibberish.
    words = [
        f"z{word}" if n % 5 else "the" for n, word in enumerate(prose(70, 1000).split())
    ]
    row = evaluate_quality(
        documents_from_texts(spark, [" ".join(words)]), references
    ).first()
    assert row.class_distance < 0.15 and not row.base_failed
    assert not row.kept


def test_preserves_duplicate_rows_and_extra_columns(spark, references):
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, prose(7))] * 2), "kept", "words"
    )
    rows = evaluate_quality(input_df, references).collect()
    assert [(row.kept, row.words, row["odd.name"]) for row in rows] == [
        (True, "given", "given")
    ] * 2


def test_falls_back_to_base_rules_without_references(spark):
    assert fit_references(documents_from_texts(spark, [])) == []
    assert evaluate_quality(documents_from_texts(spark, []), []).isEmpty()
    row = evaluate_quality(documents_from_texts(spark, [prose(1).upper()]), []).first()
    assert (row.kept, row.class_distance) == (True, None)


def test_rejects_low_quality_sample_texts_without_python_udfs_or_shuffle(spark, sample):
    result_df = queries.quality_verdicts(spark, sample.folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    labelled_df = result_df.join(
        queries.read_table(spark, sample.folder, "labels"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    assert dict(pass_rates_df.collect()) == {
        0: pytest.approx(0, abs=0.1),
        1: pytest.approx(1, abs=0.005),
    }
