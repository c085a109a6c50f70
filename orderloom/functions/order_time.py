"""Expressions for order timestamps: ``yyyy-MM-dd-HH-mm-ss`` strings in shop local time.

Functions without arguments read the order item's ``timestamp`` column. Nearly every job uses them,
so they are built as SQL strings, which take one JVM call instead of a dozen per operator.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, translate, when

from orderloom.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, from_epoch

_TIMESTAMP_COLUMN = "`timestamp`"

# The strict format (a separate cast checks that the date exists) and the repairable formats.
_STRICT_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d-(?:[01]\d|2[0-3])-[0-5]\d-[0-5]\d\z"
_LENIENT_SEPARATOR = "[-/:. T]"
_LENIENT_PATTERN = rf"^\d{{4}}(?:{_LENIENT_SEPARATOR}\d\d?){{2,5}}\z"


def is_valid() -> Column:
    """Check that the timestamp is a valid datetime in the strict format. Never returns null."""
    return F.expr(_is_valid_sql(_TIMESTAMP_COLUMN))


def is_malformed() -> Column:
    """Check whether the timestamp is non-null but invalid."""
    return F.expr(
        f"{_TIMESTAMP_COLUMN} IS NOT NULL AND NOT {_is_valid_sql(_TIMESTAMP_COLUMN)}"
    )


def is_between(start: datetime, end: datetime) -> Column:
    """Check whether the timestamp string falls in ``[start, end)``.

    The format sorts chronologically, and comparing raw strings allows predicate pushdown to
    Parquet and databases.
    """
    low, high = (f"{time.year:04d}-{time:%m-%d-%H-%M-%S}" for time in (start, end))
    return F.expr(f"{_TIMESTAMP_COLUMN} >= '{low}' AND {_TIMESTAMP_COLUMN} < '{high}'")


def date() -> Column:
    """Extract the date from a timestamp that passed :func:`is_valid`."""
    return F.expr(_date_sql(_TIMESTAMP_COLUMN))


def hour() -> Column:
    """Extract the hour of day from a timestamp that passed :func:`is_valid`."""
    return F.expr(_two_digits_sql(12))


def epoch_seconds() -> Column:
    """Convert a timestamp that passed :func:`is_valid` to epoch seconds in shop local time."""
    return F.expr(
        f"unix_date({_date_sql(_TIMESTAMP_COLUMN)}) * {SECONDS_PER_DAY}L + {_two_digits_sql(12)} * {SECONDS_PER_HOUR}"
        f" + {_two_digits_sql(15)} * 60 + {_two_digits_sql(18)}"
    )


def parse_timestamp() -> Column:
    """Parse the timestamp string as ``timestamp_ntz``, returning null if invalid."""
    return when(is_valid(), from_epoch(epoch_seconds()))


def repair_timestamp() -> Column:
    """Normalize separators and pad unpadded or truncated timestamps; null if unrepairable."""
    dashed = f"regexp_replace(trim({_TIMESTAMP_COLUMN}), '{_LENIENT_SEPARATOR}', '-')"
    padded = rf"regexp_replace({dashed}, r'-(\d)(?!\d)', '-0$1')"
    repaired = f"rpad({padded}, 19, '-00')"
    is_repairable = f"trim({_TIMESTAMP_COLUMN}) RLIKE r'{_LENIENT_PATTERN}' AND {_is_valid_sql(repaired)}"
    return F.expr(f"CASE WHEN {is_repairable} THEN {repaired} END")


def format_timestamp(time: Column) -> Column:
    """Format ``time`` as an order timestamp string, truncating fractional seconds."""
    return translate(substring_index(time.cast("string"), ".", 1), " :", "--")


def _is_valid_sql(expr: str) -> str:
    return f"({expr} RLIKE r'{_STRICT_PATTERN}' AND {_date_sql(expr)} IS NOT NULL)"


def _date_sql(expr: str) -> str:
    return _substring_sql(expr, 1, 10, "DATE")


def _two_digits_sql(start: int) -> str:
    return _substring_sql(_TIMESTAMP_COLUMN, start, 2, "INT")


def _substring_sql(expr: str, start: int, length: int, data_type: str) -> str:
    """Build SQL to cast an ASCII substring. Slicing bytes avoids counting characters each time."""
    return f"try_cast(string(substr(binary({expr}), {start}, {length})) AS {data_type})"
