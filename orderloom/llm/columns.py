"""Column expressions shared by the text operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    unhex,
)

from orderloom.functions.evaluation import eval_once
from orderloom.schemas import quote_identifier

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_NUM_FOLDS = 5


def quoted_col(name: str) -> Column:
    """Return the column ``name``, quoted so that dots are treated literally."""
    return col(quote_identifier(name))


def sanitized_text_col(name: str) -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``text``, for use as a deduplication key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def is_held_out(row_id: Column) -> Column:
    """Return whether an id is in the 20% holdout set. Null ids are never held out."""
    return (crc32(row_id.cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if array functions reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array column as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df``, replacing any columns with the same names."""
    temp_name = f"results_{uuid.uuid4().hex}"
    struct_df = df.select("*", eval_once(struct_col).alias(temp_name))
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
