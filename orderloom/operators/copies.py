"""Count duplicate rows in a table where almost all rows are distinct.

A plain ``groupBy`` partially aggregates each input split in memory, which saves nothing at this
cardinality and uses many times the split's size. Rows are instead repartitioned first, with the
partition count scaled to the row count, so per-task memory does not grow with the table.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom.schemas import quote_identifier
from orderloom.workspace import get_shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.orderloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

_SAMPLE_ROWS_PER_TASK = 100
_HOT_HASH_MIN_SAMPLES = 20


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row of ``df`` with its exact occurrence count in ``copies``."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(df.count() / rows_per_task)
    )
    columns = [quote_identifier(name) for name in df.columns]
    hashed = df.withColumn("_hash", F.hash(*columns))

    def count_occurrences(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy("_hash", *columns)
            .agg(count("*").alias("copies"))
            .drop("_hash")
        )

    # The few rows with enough duplicates to overload a task use map-side aggregation instead.
    is_hot = col("_hash").isin(_find_hot_hashes(hashed, rows_per_task))
    repartitioned = hashed.filter(~is_hot).repartition(num_partitions, "_hash")
    return count_occurrences(repartitioned).unionByName(
        count_occurrences(hashed.filter(is_hot))
    )


def _find_hot_hashes(hashed: DataFrame, rows_per_task: int) -> list[int]:
    """Estimate which hashes fill at least a fifth of a task. Misestimates do not affect counts."""
    sample = hashed.sample(min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task), seed=0)
    hot_hashes = (
        sample.groupBy("_hash").count().filter(col("count") >= _HOT_HASH_MIN_SAMPLES)
    )
    return [row["_hash"] for row in hot_hashes.collect()]
