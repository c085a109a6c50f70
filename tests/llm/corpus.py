"""Helpers for building small test corpora. All vocabularies, text and noise are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Each language's stop words, and the syllables used to generate its other words.
_LANGUAGES = {
    "en": (
        "the of and to in is that it".split(),
        "th er ing wh sh ea ly st ou nd".split(),
    ),
    "de": (
        "der die und den von zu das mit".split(),
        "sch ung ei ö ü keit pf tz ge ver".split(),
    ),
    "ru": ("и в не на что он как по".split(), "ст но ка ли ро ва ени ов пр ть".split()),
}
LANGUAGES = tuple(_LANGUAGES)


def prose(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate ten-word sentences in which about a third of the words are stop words."""
    rng, (stop_words, syllables) = random.Random(seed), _LANGUAGES[language]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_clean_rows(docs_per_language: int = 15) -> list[tuple]:
    """Generate (ID, text, language) rows for distinct, valid documents."""
    languages = LANGUAGES * docs_per_language
    return [
        (i, prose(i, 80 + 7 * i, language), language)
        for i, language in enumerate(languages)
    ]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) or (ID, text, language) tuples."""
    document_rows = [
        (
            doc_id,
            text,
            language[0] if language else None,
            f"site{i % 7}",
            text and len(text) or 0,
        )
        for i, (doc_id, text, *language) in enumerate(rows)
    ]
    return spark.createDataFrame(document_rows, DOCUMENTS_SCHEMA).coalesce(2)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index in ``texts`` as its ID."""
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("given") for name in (*names, "odd.name")})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows of ``df`` in ascending order of ``key``."""
    return sorted(df.collect(), key=lambda row: row[key])


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to its connected component by propagating the minimum label until convergence."""
    labels = {node: node for node in ids}
    while unresolved_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unresolved_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
