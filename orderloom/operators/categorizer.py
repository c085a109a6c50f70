"""Predict a product's report category from the words in its name and description."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    ln,
    lower,
    nullif,
    regexp_extract_all,
)

from orderloom.operators.joins import join_dimension
from orderloom.schemas import REPORT_CATEGORIES
from orderloom.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Smoothing pseudocount added to every word, distributed across categories according to the priors.
# This limits the influence of words that occur in only a few products.
_PRIOR_PSEUDOCOUNT = 9.0


def predict_categories(
    products: DataFrame,
    categories: Sequence[str] = REPORT_CATEGORIES,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Return the known category, if any, and the naive Bayes prediction for each product id.

    Products whose id is divisible by ``holdout_modulus`` are scored but excluded from training, so
    they can be used to evaluate accuracy. The model is a table with one row per word, which is
    joined to the products and never collected to the driver.
    """
    classes = sorted(categories)
    position = nullif(array_position(lit(classes), col("category")), lit(0)).cast("int")
    is_held_out = col("label").isNotNull() & (col("product_id") % holdout_modulus == 0)
    valid_products = products.filter(col("product_id").isNotNull())
    labels = materialize(
        valid_products.groupBy("product_id")
        .agg((F.min(position) - 1).alias("label"))
        .withColumn("held_out", is_held_out)
    )
    training = labels.filter(col("label").isNotNull() & ~col("held_out"))

    text = lower(concat_ws(" ", "name", "description"))
    word = explode(array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0)))
    words = materialize(
        valid_products.select("product_id", word.alias("word")).distinct()
    )

    priors = _category_priors(training, len(classes))
    model = materialize(
        _word_log_likelihood_ratios(words.join(training, "product_id"), priors)
    )
    columns = [name for name in model.columns if name != "word"]
    totals = (
        join_dimension(words, model, ["word"], "inner")
        .groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )
    scores = array(
        *(
            ln(lit(prior)) + coalesce(name, lit(0.0))
            for name, prior in zip(columns, priors)
        )
    )
    predicted_label = array_position(scores, array_max(scores)).cast("int") - 1
    return labels.join(totals, "product_id", "left").select(
        "product_id",
        get(lit(classes), col("label")).alias("known_category"),
        "held_out",
        get(lit(classes), predicted_label).alias("predicted_category"),
    )


def _category_priors(training: DataFrame, category_count: int) -> list[float]:
    """Return each category's prior probability, with add-one smoothing so that none is zero."""
    label_counts = dict(training.groupBy("label").count().collect())
    total = sum(label_counts.values()) + category_count
    return [(label_counts.get(label, 0) + 1) / total for label in range(category_count)]


def _word_log_likelihood_ratios(
    labelled_words: DataFrame, priors: Sequence[float]
) -> DataFrame:
    """Return the smoothed log of P(category | word) / P(category) per word and category."""
    smoothed_count = count("*") + _PRIOR_PSEUDOCOUNT
    log_ratios = (
        ln(
            (count_if(col("label") == label) / prior + _PRIOR_PSEUDOCOUNT)
            / smoothed_count
        ).alias(f"evidence_{label}")
        for label, prior in enumerate(priors)
    )
    return labelled_words.groupBy("word").agg(*log_ratios)
