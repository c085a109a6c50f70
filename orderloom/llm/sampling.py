"""Bounded, deterministic sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` distinct rows with the lowest hashes, regardless of partitioning.

    An approximate distinct count sets a prefilter, so only a small multiple of ``n`` rows is
    shuffled.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    n_distinct = df.agg(approx_count_distinct(row_hash)).first()[0]
    fraction = min((2 * n + 100) / max(n_distinct, 1), 1)
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(n)
    )
