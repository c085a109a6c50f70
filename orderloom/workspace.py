"""Scratch storage shared by all executors, so that results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import SettingsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise SettingsError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="orderloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputing a reused result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
