"""Run a streaming query in micro-batches with checkpointing."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming job.

    ``checkpoint`` is the checkpoint directory on shared storage. With a trigger ``interval``, such
    as ``"30 seconds"``, the job runs until stopped; without one it processes the available messages
    and exits. ``after_batch`` is called with each batch ID after the batch is written but before it
    is committed to the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    after_batch: Callable[[int], None] | None = None


def run_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    config: Progress,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch of ``stream_df`` and a globally unique batch name.

    On restart Spark retries the last uncommitted batch under the same name, so ``write_batch`` must
    be idempotent. An error in ``write_batch`` stops the query and propagates to the caller.
    """

    def write_and_log(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_name = f"{query_id}-{batch_id:08d}"
        try:
            write_batch(batch_df, batch_name)
        except Exception:
            log.exception("Could not write batch %s", batch_name)
            raise
        log.info("Wrote batch %s", batch_name)
        if config.after_batch is not None:
            config.after_batch(batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_and_log)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
