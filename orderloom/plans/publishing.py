"""Job that prices pending orders and publishes them to the topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom import schemas
from orderloom.errors import BadDataError
from orderloom.operators import pricing
from orderloom.sources.tables import Table
from orderloom.sources.topic import Topic
from orderloom.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The published messages and the count of held-back drafts per reason."""

    messages: DataFrame
    held_back: dict[str, int]


def publish_orders(
    drafts: DataFrame,
    prices: DataFrame,
    topic: Topic,
    warehouse: str,
    strict: bool = False,
) -> PublishResult:
    """Publish every unsent draft that can be priced from ``prices``.

    ``sent_drafts`` in ``warehouse`` records what was sent. ``held_back_drafts`` stores drafts that
    cannot be priced yet, which the next run retries. With ``strict``, a draft with an unknown
    product fails the job before anything is sent. Delivery is at-least-once: if a run fails between
    publishing drafts and recording them, they are sent again.
    """
    spark = drafts.sparkSession
    sent_table = Table(spark, f"{warehouse}/sent_drafts", "draft_id BIGINT")
    retry_table = Table(
        spark, f"{warehouse}/held_back_drafts", f"{schemas.ORDER_DRAFTS}, reason STRING"
    )
    retry_drafts = (
        retry_table.read().drop("reason").join(drafts, "draft_id", "left_anti")
    )
    unsent = drafts.unionByName(retry_drafts).join(
        sent_table.read(), "draft_id", "left_anti"
    )
    priced_drafts = materialize(pricing.price_drafts(unsent, prices))
    retry_table.replace(pricing.held_back(priced_drafts))
    counts = dict(retry_table.read().groupBy("reason").count().collect())
    if strict and pricing.UNKNOWN_PRODUCT in counts:
        unknown_count = counts[pricing.UNKNOWN_PRODUCT]
        raise BadDataError(
            f"{unknown_count} drafts name an unknown product; see {retry_table.path}"
        )
    if counts:
        log.warning(
            "Held back %d drafts in %s: %s",
            sum(counts.values()),
            retry_table.path,
            counts,
        )

    messages = pricing.order_messages(priced_drafts)
    topic.publish(messages)
    sent_table.append(priced_drafts.filter("reason IS NULL"))
    return PublishResult(messages, counts)
