"""Replay retained messages through a streaming job and test its checkpoint recovery."""

from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from orderloom.sources.topic import ParquetTopic
from orderloom.streaming.runner import Progress

_UNLIMITED_FILES_PER_TRIGGER = 2**31 - 1


class PlannedStop(Exception):
    """Raised to stop a streaming query intentionally."""


def replay_by_arrival(
    messages: DataFrame,
    job: Callable[[DataFrame], DataFrame],
    topic_path: str,
    batches: int,
) -> DataFrame:
    """Replay ``messages`` through ``job`` in arrival order, regardless of storage layout.

    Messages are split by arrival time into ``batches`` chunks of roughly equal size. Each is
    published in turn to a new topic at ``topic_path``, and ``job`` is run to consume it as its next
    micro-batch. Ordering therefore needs neither a sort nor file modification times. Returns the
    result of the job's last run.
    """
    topic = ParquetTopic(topic_path, files_per_batch=_UNLIMITED_FILES_PER_TRIGGER)
    for batch_df in _split_by_arrival_time(messages, batches):
        topic.publish(batch_df)
        result_df = job(topic.stream(messages.sparkSession))
    return result_df


def run_with_restart(
    job: Callable[[Progress], DataFrame], checkpoint: str, stop_after_batch: int
) -> DataFrame:
    """Run ``job``, inject a failure between a batch's write and commit, then rerun to completion.

    The second run reprocesses that batch. Its result must match that of an uninterrupted run.
    """
    failure_injected = False

    def inject_failure(batch_id: int) -> None:
        nonlocal failure_injected
        if batch_id == stop_after_batch:
            failure_injected = True
            raise PlannedStop(f"Stopping on purpose after batch {batch_id}.")

    try:
        return job(Progress(checkpoint, after_batch=inject_failure))
    except StreamingQueryException:
        if not failure_injected:
            raise
    return job(Progress(checkpoint))


def _split_by_arrival_time(messages: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    arrived_at = col("arrived_at")
    percentiles = [(i + 1) / n_batches for i in range(n_batches)]
    bounds_row = messages.agg(
        percentile_approx(arrived_at, percentiles, 100).cast("array<string>")
    ).first()
    for upper_bound in (bounds_row[0] or [])[:-1]:
        is_in_batch = arrived_at <= lit(upper_bound).cast("timestamp_ntz")
        yield messages.filter(is_in_batch)
        messages = messages.filter(~is_in_batch)
    yield messages
