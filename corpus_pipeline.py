"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
corpus tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from orderloom.llm import language_id, minhash_dedup, packing, pii, quality_rules
from orderloom.llm.queries import read_table
from orderloom.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or unlike any reference language."""
    evaluated = quality_rules.evaluate_quality(
        _wrap_documents(docs), quality_rules.fit_references(docs)
    )
    return evaluated.filter("kept").select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including those with null text or no letters.

    A null or incorrect ``lang`` label is left unchanged.
    """
    classified = language_id.identify_languages(
        _wrap_documents(docs), language_id.fit_language_model(docs)
    )
    return classified.filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest id.

    Duplicate rows are kept once. Texts without words are not considered duplicates of each other.
    """
    return minhash_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    redacted = col("document").withField("text", col("text"))
    redacted = redacted.withField("n_chars", length("text").cast("long"))
    document = when(col("n_redacted") > 0, redacted).otherwise(col("document"))
    return (
        pii.redact_pii(_wrap_documents(docs))
        .select(document.alias("result"))
        .select("result.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's words into training sequences. Null or empty text yields no segments."""
    return packing.pack_by_words(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is written as Parquet to ``<output>/<stage name>`` and read back for the next stage.
    ``output`` defaults to a new shared scratch directory. The packed segments reference the texts
    in the ``pii`` output.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs, and copy the row into ``document`` so results cannot overwrite it."""
    return docs.select("text", "lang", struct("*").alias("document"))
