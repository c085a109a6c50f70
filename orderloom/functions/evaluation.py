"""Optimization barriers that prevent Spark from re-evaluating expensive expressions.

Predicate pushdown inlines a projected expression into every filter that uses it, which would
reparse a message for each field checked. Filters on a generator's output are not pushed below it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def eval_once(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so that it is evaluated once per row."""
    return explode(array(expression))


def expand_struct_once(struct: Column) -> Column:
    """Expand ``struct`` into columns, evaluating it once per row. A null struct yields nulls."""
    return inline(array(struct))
