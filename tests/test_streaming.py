"""Test that streaming results are independent of micro-batch boundaries and failure points."""

import logging
from datetime import datetime

import pytest
from orderloom.queries import live_sql
from orderloom.sources.tables import Table
from orderloom.streaming import alerts, health, products, revenue
from orderloom.streaming.runner import Progress
from tests.helpers import (
    multiset,
    make_catalog,
    write_topic_batches,
    frame,
    make_message,
    make_order_payload,
    collect_multiset,
)


def hourly_revenue(messages, shop, folder, progress):
    return revenue.maintain_hourly_revenue(messages, shop.products, folder, progress)


def closed_hours(messages, shop, folder, progress):
    return revenue.report_closed_hours(messages, shop.products, folder, progress)


def adapt_messages_only_job(job):
    def run(messages, _shop, folder, progress):
        return job(messages, folder, progress)

    run.__name__ = job.__name__
    return run


ORDER_SENSITIVE_JOBS = {
    closed_hours: live_sql.CLOSED_HOURS,
    adapt_messages_only_job(alerts.alert_price_changes): live_sql.PRICE_CHANGES,
    adapt_messages_only_job(alerts.flag_resends): live_sql.RESENT_MESSAGES,
}


class FaultInjector:
    """Fail the second micro-batch once after each table write and once at the end of the batch."""

    def __init__(self):
        self.is_second_batch = False
        self.stops = set()

    def after(self, write_fn):
        def write_then_fail(table, *args):
            write_fn(table, *args)
            self._stop_once(table.path)

        return write_then_fail

    def after_batch(self, batch_id: int) -> None:
        self._stop_once("end of batch")
        self.is_second_batch = batch_id == 0

    def _stop_once(self, failure_point: str) -> None:
        if self.is_second_batch and failure_point not in self.stops:
            self.stops.add(failure_point)
            raise InterruptedError("sabotage")


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(f"{tmp_path}/progress")


def test_closed_hour_is_immutable_and_late_sales_are_stored_separately(
    spark, tmp_path, progress
):
    topic = write_topic_batches(
        tmp_path / "topic",
        [
            make_message(0, make_order_payload(), "2024-07-15 02:59:59.999"),
            make_message(1, make_order_payload(), "2024-07-15 03:00"),
        ],
        [make_message(2, make_order_payload(), "2024-07-15 02:00", partition=1)],
    )
    catalog_df = make_catalog(spark, (1, "Home"))
    report_df = revenue.report_closed_hours(
        topic.stream(spark), lambda: catalog_df, tmp_path, progress
    )
    assert collect_multiset(report_df, "hour_start", "home") == multiset(
        (datetime(2024, 7, 15, 9), 10.0)
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/late_sales"), "msg_offset"
    ) == multiset((1,), (2,))


def test_late_sale_merges_two_bursts_across_midnight(spark, tmp_path, progress):
    first_ts = "2024-07-14-23-20-00"
    middle_ts = "2024-07-14-23-50-00"
    last_ts = "2024-07-15-00-20-00"
    batches = [
        [
            make_message(0, make_order_payload(timestamp=ts))
            for ts in (first_ts, last_ts)
        ]
    ]
    topic = write_topic_batches(
        tmp_path / "topic",
        *batches,
        [make_message(1, make_order_payload(timestamp=middle_ts))],
    )
    bursts_df = products.keep_selling_bursts(
        topic.stream(spark), f"{tmp_path}/runs", progress
    )
    expected_range = (datetime(2024, 7, 14, 23, 20), datetime(2024, 7, 15, 0, 20))
    assert collect_multiset(bursts_df) == multiset((1, *expected_range, 3, 3))


def test_resends_are_detected_across_batches_and_redeliveries(
    spark, tmp_path, progress
):
    first_msg = make_message(0, b"ping")
    second_msg = make_message(0, b"ping", "2024-07-15 01:01", partition=1)
    third_msg = make_message(1, b"ping", "2024-07-15 01:01:30")
    outside_window_msg = make_message(2, b"ping", "2024-07-15 01:02:30.001")
    topic = write_topic_batches(
        tmp_path / "topic",
        [first_msg],
        [second_msg],
        [first_msg, second_msg, third_msg, outside_window_msg],
    )
    resends_df = alerts.flag_resends(topic.stream(spark), str(tmp_path), progress)
    assert collect_multiset(resends_df.drop("arrived_at")) == multiset(
        (1, 0, 0, 0), (0, 1, 1, 0)
    )


def test_topic_health_includes_partition_lagging_by_a_month(spark, tmp_path, progress):
    batches = [
        [make_message(0, make_order_payload())],
        [make_message(1, None)],
        [make_message(7, make_order_payload(), "2024-06-15", 1)],
    ]
    topic = write_topic_batches(tmp_path / "topic", *batches)
    hourly_health_df = health.maintain_topic_health(
        topic.stream(spark), f"{tmp_path}/hours", progress
    )
    assert collect_multiset(
        hourly_health_df, "partition_id", "message_count", "bad_messages"
    ) == multiset((0, 2, 1), (1, 1, 0))


def test_sales_returns_remove_products_and_empty_windows_from_stored_ranking(
    spark, tmp_path, progress
):
    june_ts = "2024-06-01-09-00-00"
    sales = [
        make_order_payload(1, 5),
        make_order_payload(2, 2),
        make_order_payload(3, 1),
        make_order_payload(4, 0),
        make_order_payload(1, 1, timestamp=june_ts),
    ]
    returns = [
        make_order_payload(1, -5),
        make_order_payload(2, -4),
        make_order_payload(1, -1, timestamp=june_ts),
    ]
    topic = write_topic_batches(
        tmp_path / "topic",
        *(
            [make_message(0, payload) for payload in batch]
            for batch in (sales, returns)
        ),
    )
    products.keep_trending_products(topic.stream(spark), str(tmp_path), progress)
    ranking_df = spark.read.parquet(f"{tmp_path}/ranking")
    assert collect_multiset(ranking_df, "place", "product_id", "units") == multiset(
        *[(1, 3, 1)] * 4
    )


def test_out_of_order_sale_is_quarantined(spark, tmp_path, progress):
    first_msg = make_message(0, make_order_payload())
    out_of_order_msg = make_message(
        0, make_order_payload(price=7), "2024-07-15 00:59:59", 1
    )
    topic = write_topic_batches(
        tmp_path / "topic", [first_msg], [first_msg, out_of_order_msg]
    )
    assert alerts.alert_price_changes(
        topic.stream(spark), str(tmp_path), progress
    ).isEmpty()
    quarantined_df = spark.read.parquet(f"{tmp_path}/out_of_order")
    assert collect_multiset(
        quarantined_df, "partition_id", "price_per_unit"
    ) == multiset((1, 7.0))
