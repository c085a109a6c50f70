"""Parse and validate the records of the catalogue's CSV export.

Input columns are ``file_id``, ``record_no`` and ``record_text``. Record 1 of each file is the
header. Fields are mapped by position, regardless of the header names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)

from orderloom.functions import csv_fields
from orderloom.functions.evaluation import eval_once
from orderloom.operators.joins import join_dimension, inherit_size_bound
from orderloom.schemas import PRODUCT_COLUMNS

HEADER_RECORD = 1
_FIELD_COUNT = len(PRODUCT_COLUMNS)

# Inferred types, from narrowest to widest. A column takes the widest type among its values.
_INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def split_records(records: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag and an array of five ``fields``, all null if malformed."""
    text = col("record_text")
    raw_fields = col("_raw")
    null_fields = array_repeat(lit(None), _FIELD_COUNT)
    fields = when(col("well_formed"), transform(raw_fields, csv_fields.field_text))
    return (
        records.withColumn("_raw", eval_once(csv_fields.split_record(text)))
        .withColumn(
            "well_formed", csv_fields.is_well_formed(text, raw_fields, _FIELD_COUNT)
        )
        .withColumn("fields", eval_once(fields.otherwise(null_fields)))
        .drop("_raw")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse non-header records into typed product columns, with a ``reason`` if invalid.

    ``record_text`` is retained only for invalid records.
    """
    id_text, name, description, price_text, category = (
        col("fields")[index] for index in range(_FIELD_COUNT)
    )
    product_id = csv_fields.parse_id(id_text)
    price = csv_fields.parse_price(price_text)
    reason = (
        when(~col("well_formed"), "bad_shape")
        .when(id_text.isNotNull() & product_id.isNull(), "bad_id")
        .when(price_text.isNotNull() & price.isNull(), "bad_price")
    )
    parsed = split_records(records.filter(col("record_no") > HEADER_RECORD)).select(
        "file_id",
        "record_no",
        "record_text",
        product_id.alias("product_id"),
        name.alias("name"),
        description.alias("description"),
        price.alias("price"),
        category.alias("category"),
        reason.alias("reason"),
    )
    is_invalid = col("reason").isNotNull()
    return parsed.withColumn("record_text", when(is_invalid, col("record_text")))


def refused_files(parsed: DataFrame) -> DataFrame:
    """Return files containing invalid records, with ``file_records`` and ``bad_records`` counts."""
    return (
        parsed.groupBy("file_id")
        .agg(count("*").alias("file_records"), count("reason").alias("bad_records"))
        .filter(col("bad_records") > 0)
    )


def get_loadable_products(parsed: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the products from non-rejected files. Each file is loaded in full or not at all."""
    rejected_ids = inherit_size_bound(rejected_files.select("file_id"), rejected_files)
    return join_dimension(parsed, rejected_ids, ["file_id"], "left_anti").select(
        *PRODUCT_COLUMNS
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records with their reason and ``file_records``, their file's record count."""
    invalid = parsed.filter(col("reason").isNotNull())
    with_file_counts = join_dimension(
        invalid, refused_files(parsed), ["file_id"], "inner"
    )
    return with_file_counts.select(
        "file_id", "record_no", "reason", "record_text", "file_records"
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return each file's column names and the narrowest type that fits each column's values."""
    text = nullif(col("text"), lit(""))
    is_header = col("record_no") == HEADER_RECORD
    value = when(~is_header, text)
    type_rank = (
        when(value.isNull(), _INFERRED_TYPES.index("empty"))
        .when(value.rlike(csv_fields.INTEGER), _INFERRED_TYPES.index("integer"))
        .when(value.rlike(csv_fields.DECIMAL_PATTERN), _INFERRED_TYPES.index("decimal"))
        .otherwise(_INFERRED_TYPES.index("text"))
    )
    fields = split_records(records).select(
        "file_id", "record_no", posexplode("fields").alias("index", "text")
    )
    # Group by name first so the large aggregation has no string buffer and can use HashAggregate.
    column_stats = fields.groupBy(
        "file_id", "index", when(is_header, text).alias("name")
    ).agg(F.max(type_rank).alias("width"), count(value).alias("filled"))
    return column_stats.groupBy("file_id", (col("index") + 1).alias("field_no")).agg(
        F.max("name").alias("column_name"),
        get(lit(list(_INFERRED_TYPES)), F.max("width")).alias("inferred_type"),
        F.sum("filled").alias("filled_values"),
    )


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the product IDs whose set of distinct rows differs between two catalogues."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    entries = (
        combined.filter(col("product_id").isNotNull())
        .groupBy(*PRODUCT_COLUMNS)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
    in_old, in_new = col("in_old"), col("in_new")
    outcome = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "removed")
        .when(bool_or(in_old != in_new), "changed")
    )
    diff = entries.groupBy("product_id").agg(
        outcome.alias("outcome"),
        F.max(when(in_old, col("price"))).alias("old_price"),
        F.max(when(in_new, col("price"))).alias("new_price"),
    )
    return diff.filter(col("outcome").isNotNull())
