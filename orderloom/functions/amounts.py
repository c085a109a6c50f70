"""Monetary calculations for order items."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def line_revenue() -> Column:
    """Return quantity times unit price, in double precision regardless of ANSI mode."""
    return expr("double(quantity) * double(price_per_unit)")
