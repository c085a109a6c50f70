"""Predefined queries. Each takes a SparkSession and the directory containing the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from orderloom.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    minhash_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    warc,
)
from orderloom.llm.columns import is_held_out
from orderloom.workspace import materialize, new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using context trees fitted on the 80% training split."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.withColumn("held_out", is_held_out(col("doc_id")))
    model = language_id.fit_language_model(documents.filter(~col("held_out")))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte", "kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and pass/fail flags."""
    documents = read_table(spark, data_dir, "documents")
    evaluated = quality_rules.evaluate_quality(
        documents, quality_rules.fit_references(documents)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    distance_cols = ("reference_lang", "class_distance", "word_distance")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and an audit digest."""
    detections = pii.detect_pii(read_table(spark, data_dir, "documents"))
    mandatory_kinds = [recognizer.kind for recognizer in pii.MANDATORY_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ),
        sha2(format_spans(filter_spans(*mandatory_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component.

    Edges connect vectors with the same label and a cosine similarity of at least 0.98.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    marked = embedding_dedup.mark_similar_vectors(vectors, min_cosine=0.98)
    return marked.select("vec_id", "n_links", "component_id", "kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokenizer = byte_bpe.Tokenizer(byte_bpe.read_ranks())
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a positive-unlabelled model fitted on the 80% training split."""
    features_df = quality_classifier.with_text_features(
        read_table(spark, data_dir, "documents")
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    features_df = materialize(features_df.select("doc_id", held_out, "features"))
    unlabelled = features_df.filter(~col("held_out"))
    positive_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    positives = unlabelled.join(positive_ids, "doc_id", "left_semi")
    model = quality_classifier.fit_quality_model(positives, unlabelled)
    return quality_classifier.score_quality(features_df, model).drop("features")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences and return each document's position.

    Packing keeps sources and near-duplicates apart. Near-duplicates are documents connected by a
    Jaccard similarity of at least 80% on five-word shingles.
    """
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_by_words(documents, near_copies=minhash_dedup.MinHashJoin())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 85% Jaccard similarity on 5-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    minhash_join = minhash_dedup.MinHashJoin(min_percent=85)
    marked = minhash_dedup.mark_near_duplicates(documents, join=minhash_join)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and return the records read back from it."""
    archive = warc.WebArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.write(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
