"""Predefined queries. Each takes a SparkSession and the directory of the shop's input tables.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the job's
persisted output. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the
tests use as the reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import analysis, audits, catalog, live, models, reports, upkeep


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (reports, upkeep, catalog, audits, analysis, live, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
