"""Strict parsing of CSV records.

Spark's built-in CSV reader tolerates malformed quoting and cannot distinguish an empty field from
a quoted empty string. The catalog load must detect both cases, so records are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    when,
)

INTEGER = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?\d+(?:\.\d+)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
# One field and its trailing comma, anchored to the end of the previous match.
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"


def split_record(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)


def has_valid_quoting(record: Column) -> Column:
    """Check that every quote opens a field, closes it or is escaped by doubling inside it."""
    return record.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\r?\z")


def is_well_formed(record: Column, raw_fields: Column, field_count: int) -> Column:
    """Check that ``raw_fields`` has exactly ``field_count`` fields and covers the whole record."""
    is_fully_parsed = octet_length(array_join(raw_fields, ",")) == octet_length(record)
    return (size(raw_fields) == field_count) & is_fully_parsed


def field_text(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. An unquoted empty field becomes null."""
    inner = raw_field.substr(lit(2), length(raw_field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(raw_field.startswith('"'), unquoted).when(raw_field != "", raw_field)


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if invalid."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal as ``decimal(10,2)``, rounded half up; null if invalid or too large."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(10,2)"))
