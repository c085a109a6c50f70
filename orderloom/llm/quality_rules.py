"""Quality rules that compare documents with per-language distributions fitted on the corpus.

Each document has two histograms: one over character classes and one over a language's common words.
All-caps text, markup, tables and word lists shift the first away from the language's reference;
gibberish and keyword spam shift the second. Both are compared using the Jensen-Shannon distance,
which ranges from 0 to 1. Only built-in Spark expressions are used.

A word is a run of characters other than space and U+0009 to U+000D, with no normalisation.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    median,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from orderloom.errors import BadDataError
from orderloom.functions.evaluation import eval_once
from orderloom.llm.columns import (
    has_word,
    let,
    quoted_col,
    sanitized_text_col,
    total,
    with_struct_fields,
)
from orderloom.operators.joins import join_dimension
from orderloom.operators.ordering import top_n_per_group
from orderloom.workspace import materialize

MAX_LANGUAGES = 1000

_SYMBOLS = "#*$%&|<>"
# Character classes, most frequent first: lowercase letters and space, line breaks and prose
# punctuation, uppercase letters, digits, caseless letters. Spaces are later counted separately from
# lowercase letters, and a final catch-all class covers the remaining characters.
_CLASSES = (
    r"\p{Ll} ",
    r""".,;:?'"()\x09-\x0D\p{Pd}\p{Pi}\p{Pf}""",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"\p{Lo}\p{Lm}\p{M}",
)
_N_CLASSES = len(_CLASSES) + 2
# By Zipf's law, this gives each rare-word bucket about a tenth of the last common word's count.
_BUCKETS_PER_COMMON_WORD = 100
_EXCERPT_BYTES = 200
_REFERENCES_TYPE = (
    "array<struct<language string, class_shares array<double>,"
    " common_words array<string>, word_shares array<double>>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Reference character class and word distributions for one language.

    Words outside ``common_words`` account for the remaining probability mass.
    """

    language: str
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DistanceLimit:
    """Threshold capping the squared distance at ``long_run ** 2 + noise / n`` for length ``n``."""

    min_length: int
    long_run: float
    noise: float

    def is_exceeded(self, distance: Column, length: Column) -> Column:
        """Return whether ``distance`` exceeds the threshold.

        False if the distance is null or the text is shorter than ``min_length``.
        """
        threshold = sqrt(self.long_run**2 + self.noise / greatest(length, lit(1)))
        return ((length >= self.min_length) & (distance > threshold)).eqNullSafe(True)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Sampling noise alone puts a short text's histogram far from any reference, so each distance
    check has a minimum length and is more tolerant of shorter texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    classes: DistanceLimit = DistanceLimit(min_length=200, long_run=0.15, noise=25)
    words: DistanceLimit = DistanceLimit(min_length=60, long_run=0.22, noise=3.5)


def fit_references(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    n_common_words: int = 20,
    min_texts: int = 10,
) -> list[LanguageReference]:
    """Fit a reference for each language with at least ``min_texts`` distinct non-blank texts.

    Scans all documents. Character class frequencies are medians over distinct texts, which makes
    them robust to outliers. Word counts are also summed over distinct texts, so a heavily
    duplicated text cannot dominate its language. Likewise, duplicate lines within a text and
    consecutive repeats of a word count once. Rows with a null language or text are ignored. Raises
    :class:`BadDataError` if there are more than :data:`MAX_LANGUAGES` references.
    """
    labelled = (
        documents.select(
            quoted_col(language).cast("string").alias("language"),
            eval_once(sanitized_text_col(text)),
        )
        .toDF("language", "text")
        .filter(col("language").isNotNull() & has_word(col("text")))
        .withColumn("text_hash", xxhash64("language", "text"))
    )
    profile_cols = (
        _count_char_classes(col("text")).alias("counts"),
        _sample_word(col("text"), col("text_hash")).alias("word"),
    )
    profiles = materialize(
        labelled.select("language", "text_hash", *profile_cols)
        .groupBy("language", "text_hash", "counts", "word")
        .agg(F.count("*").alias("copies"))
    )
    class_shares = _median_class_shares(profiles, min_texts)

    duplicates = profiles.filter(col("copies") > 1).select("text_hash", "copies")
    weight = 1 / coalesce("copies", lit(1))

    def get_words(languages: list[str]) -> DataFrame:
        filtered = labelled.filter(col("language").isin(languages))
        weighted = join_dimension(
            filtered, duplicates, ["text_hash"], "left"
        ).withColumn("weight", weight)
        return _unrepeated_words(weighted)

    word_shares = {name: {} for name in class_shares}
    for row in sorted(
        _common_words(get_words, list(class_shares), profiles, n_common_words).collect()
    ):
        word_shares[row.language][row.word] = row.share
    return [
        LanguageReference(name, class_shares[name], list(shares), list(shares.values()))
        for name, shares in sorted(word_shares.items())
    ]


def evaluate_quality(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    text: str = "text",
    language: str = "lang",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full text, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and
      characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a word trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``reference_lang``, ``class_distance``, ``word_distance``: the nearest reference by word
      distance (ties broken by class distance, then language name) and the distances to it. A
      missing or incorrect language label therefore does not penalise a document.
    - ``kept``: whether the text passes the base rules and both distance checks.

    Null text is treated as empty: all its counts are 0 and it is rejected. Only the base rules
    apply, and distances are null, if a document has no words, there are no references, or its
    declared language has no reference.
    """
    # Spark constant-folds this, so the JSON is parsed once at planning time.
    references_col = from_json(
        lit(json.dumps(list(map(asdict, references)))), _REFERENCES_TYPE
    )
    declared_lang = quoted_col(language).cast("string")
    is_comparable = declared_lang.isNull() | declared_lang.isin(
        [ref.language for ref in references]
    )

    def build_metrics(content: Column, tokens: Column, words: Column) -> Column:
        n_symbols = F.length(regexp_replace(content, f"[^{_SYMBOLS}]+", ""))
        nearest = _nearest_reference(content, words, references_col, references)
        return struct(
            F.length(content).alias("n_chars"),
            size(words).alias("n_words"),
            (F.length(content) - size(tokens) + 1).alias("word_chars"),
            n_symbols.alias("n_symbols"),
            _count_duplicate_lines(content).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            when(is_comparable & (size(words) > 0), nearest).alias("nearest"),
        )

    def measure_text(content: Column) -> Column:
        return let(
            _pieces(content),
            lambda t: let(_words(t), lambda w: build_metrics(content, t, w)),
        )

    metrics = let(sanitized_text_col(text), measure_text)
    return with_struct_fields(
        documents, let(metrics, lambda m: _apply_thresholds(m, thresholds))
    )


def _apply_thresholds(metrics: Column, thresholds: QualityThresholds) -> Column:
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts = {name: metrics[name].cast("long") for name in count_fields}
    nearest = metrics["nearest"]
    base_failed = (counts["n_words"] < thresholds.min_words) | (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeat_percent * counts["n_words"]
    )
    classes_diverge = thresholds.classes.is_exceeded(
        nearest["class_distance"], metrics["n_chars"]
    )
    words_diverge = thresholds.words.is_exceeded(
        nearest["word_distance"], counts["n_words"]
    )
    return struct(
        *(value.alias(name) for name, value in counts.items()),
        base_failed.alias("base_failed"),
        (~(base_failed | classes_diverge | words_diverge)).alias("kept"),
        nearest["language"].alias("reference_lang"),
        nearest["class_distance"].alias("class_distance"),
        nearest["word_distance"].alias("word_distance"),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def divergence_term(p: Column, q: Column) -> Column:
        term = p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))
        return when((p > 0) & (q > 0), term).otherwise(p + q)

    divergence = total(zip_with(left, right, divergence_term)) / 2
    return sqrt(greatest(divergence, lit(0.0)))


def _nearest_reference(
    text: Column,
    words: Column,
    references_col: Column,
    references: Sequence[LanguageReference],
) -> Column:
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )

    def append_remainder(shares: Column) -> Column:
        return array_append(shares, greatest(1 - total(shares), lit(0.0)))

    def compare_to_reference(observed: Column, reference: Column) -> Column:
        def compute_distances(word_shares: Column) -> Column:
            ref_shares = reference["word_shares"]
            word_distance = jensen_shannon_distance(
                append_remainder(word_shares), append_remainder(ref_shares)
            )
            class_distance = jensen_shannon_distance(
                observed["classes"], reference["class_shares"]
            )
            return struct(
                word_distance.alias("word_distance"),
                class_distance.alias("class_distance"),
                reference["language"].alias("language"),
            )

        def get_word_share(word: Column) -> Column:
            return coalesce(try_element_at(observed["words"], word), lit(0)) / size(
                words
            )

        return let(
            transform(reference["common_words"], get_word_share), compute_distances
        )

    histograms = struct(
        _normalise_counts(_count_char_classes(text)).alias("classes"),
        _count_occurrences(F.filter(words, lambda word: word.isin(vocabulary))).alias(
            "words"
        ),
    )
    return let(
        histograms,
        lambda h: array_min(
            transform(references_col, lambda r: compare_to_reference(h, r))
        ),
    )


def _median_class_shares(profiles: DataFrame, min_texts: int) -> dict[str, list[float]]:
    # Rounding to three decimals bounds the exact median's state to about a thousand counters.
    medians = [median(F.round(col("shares")[index], 3)) for index in range(_N_CLASSES)]
    rows = (
        profiles.withColumn("shares", eval_once(_normalise_counts(col("counts"))))
        .groupBy("language")
        .agg(F.count("*").alias("n_texts"), array(*medians).alias("medians"))
        .filter((col("n_texts") >= min_texts) & (array_max("medians") > 0))
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise BadDataError(f"The documents name more than {MAX_LANGUAGES} languages.")
    return {
        row.language: [share / sum(row.medians) for share in row.medians]
        for row in rows
    }


def _sample_word(text: Column, seed: Column) -> Column:
    """Return the first full word after an offset derived from ``seed``, or "" if none is nearby."""
    # Slice bytes so that Spark does not have to count the text's characters.
    start = pmod(seed, octet_length(text)).cast("int")
    excerpt = substring(text.cast("binary"), start, _EXCERPT_BYTES).cast("string")
    return regexp_extract(excerpt, r"\s(\S+)\s", 1)


def _candidate_words(profiles: DataFrame, n_buckets: int) -> list[str]:
    """Return likely heavy hitters: words sampled often enough in a language to fill a bucket."""
    text_counts = profiles.groupBy("language").agg(F.count("*").alias("size"))
    sample_counts = (
        profiles.groupBy("language", "word")
        .count()
        .join(broadcast(text_counts), "language")
    )
    frequent = sample_counts.filter(
        (col("count") > 1) & (col("count") * n_buckets > col("size"))
    )
    return sorted({row.word for row in frequent.collect()})


def _common_words(
    get_words: Callable[[list[str]], DataFrame],
    languages: list[str],
    profiles: DataFrame,
    n: int,
) -> DataFrame:
    """Return each language's ``n`` most frequent words and their share of its total word count.

    To avoid shuffling the vocabulary, only candidates sampled in ``profiles`` are counted
    individually; other words are hashed into a fixed number of buckets. A bucket's count is an
    upper bound for every word in it. Buckets that reach the ``n``-th candidate's count are
    recounted per word in a second pass, so the result is exact regardless of the sample.
    """
    word = col("word")
    n_buckets = _BUCKETS_PER_COMMON_WORD * max(n, 1)
    candidates = _candidate_words(
        profiles.filter(col("language").isin(languages)), n_buckets
    )
    is_candidate = word.isin(candidates)
    is_alphabetic = word.rlike(r"\A[\p{L}\p{M}]+\z")
    bucket = pmod(F.hash(word), n_buckets)
    weighted_count = F.round(F.sum("weight")).alias("count")

    group_keys = (
        "language",
        bucket.alias("bucket"),
        when(is_candidate, word).alias("word"),
    )
    counts = materialize(get_words(languages).groupBy(*group_keys).agg(weighted_count))
    language_totals = counts.groupBy("language").agg(F.sum("count").alias("size"))

    # Bucket rows have a null word. They sort first on ties, as they may contain the winning word.
    by_frequency = [desc("count"), asc_nulls_first("word")]
    n_ahead = count_if(is_alphabetic).over(
        Window.partitionBy("language").orderBy(*by_frequency)
    )
    heavy_buckets = counts.withColumn("n_ahead", n_ahead).filter(
        word.isNull() & (col("n_ahead") < n)
    )
    if rescan_languages := [
        row.language for row in heavy_buckets.select("language").distinct().collect()
    ]:
        non_candidates = (
            get_words(rescan_languages)
            .filter(~is_candidate)
            .withColumn("bucket", bucket)
        )
        to_recount = non_candidates.join(
            broadcast(heavy_buckets), ["language", "bucket"], "left_semi"
        )
        counts = counts.unionByName(
            to_recount.groupBy("language", "bucket", "word").agg(weighted_count)
        )
    return (
        top_n_per_group(counts.filter(is_alphabetic), ["language"], by_frequency, n)
        .join(language_totals, "language")
        .select(
            "language", "place", "word", (col("count") / col("size")).alias("share")
        )
    )


def _pieces(text: Column) -> Column:
    """Split the text on each whitespace character, keeping empty tokens."""
    # Splitting on a single literal character is much cheaper than on a character class.
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _words(tokens: Column) -> Column:
    return array_remove(tokens, "")


def _unrepeated_words(weighted: DataFrame) -> DataFrame:
    """Explode each text's distinct lines into one row per ``word``, dropping consecutive repeats.

    Avoids higher-order functions so that whole-stage codegen can fuse these steps with the
    downstream count.
    """
    lines = concat_ws(" ", array_distinct(split("text", "\n")))
    pairs = arrays_zip("words", array_prepend("words", ""))
    return (
        weighted.select("language", "weight", _words(_pieces(lines)).alias("words"))
        .select("language", "weight", inline(pairs).alias("word", "previous"))
        .filter(col("word") != col("previous"))
    )


def _count_char_classes(text: Column) -> Column:
    """Count characters per class, stripping each in turn so only the first scans the full text."""

    def count_classes(remaining: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return array(F.length(remaining))
        return let(
            regexp_replace(remaining, f"[{classes[0]}]+", ""),
            lambda stripped: array_prepend(
                count_classes(stripped, classes[1:]),
                F.length(remaining) - F.length(stripped),
            ),
        )

    def separate_spaces(counts: Column, n_spaces: Column) -> Column:
        return concat(
            array(counts[0] - n_spaces, n_spaces), F.slice(counts, 2, len(_CLASSES))
        )

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return let(
        count_classes(text, _CLASSES),
        lambda c: let(n_spaces, lambda n: separate_spaces(c, n)),
    )


def _normalise_counts(counts: Column) -> Column:
    return let(
        counts, lambda c: let(total(c), lambda n: transform(c, lambda count: count / n))
    )


def _count_occurrences(values: Column) -> Column:
    """Return a map from each distinct element of ``values`` to its count."""

    def count_runs(sorted_values: Column) -> Column:
        run_ends = F.filter(
            sequence(lit(0), size(sorted_values)),
            lambda end: (end > 0)
            & ~get(sorted_values, end - 1).eqNullSafe(get(sorted_values, end)),
        )
        return let(
            run_ends,
            lambda ends: map_from_arrays(
                transform(ends, lambda end: sorted_values[end - 1]),
                transform(
                    ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
                ),
            ),
        )

    return let(sort_array(values), count_runs)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), has_word)
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams in O(n log n).

    Candidates are found by hash and verified against their words, so the count is exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), size(words) - 3), pack_hash_and_start)
    candidates = _filter_by_duplicate_key(hashed, lambda packed: shiftright(packed, 32))
    repeated = _filter_by_duplicate_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered = transform(
        repeated["start"], lambda start: array(start, start + 1, start + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_by_duplicate_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their key first."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        repeat_indices = F.filter(
            sequence(lit(0), size(sorted_values)),
            lambda i: key(get(sorted_values, i)) == key(get(sorted_values, i - 1)),
        )
        indices = flatten(transform(repeat_indices, lambda i: array(i - 1, i)))
        return transform(array_distinct(indices), lambda i: sorted_values[i])

    return let(sort_array(values), find_adjacent_duplicates)
