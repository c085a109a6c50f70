"""Spark session configuration for jobs run from the command line."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # A long-running stream materializes results in every batch; let Spark clean up the checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Running totals grow with the catalogue, so keep them off the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch runs the same few dozen stages, so reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Disable the Spark UI unless the job's settings enable it.
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. The launcher sets master and resources."""
    return SparkSession.builder.appName("orderloom").config(map=RECOMMENDED_SETTINGS)
