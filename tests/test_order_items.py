"""Order publishing and order item maintenance jobs neither drop nor duplicate rows."""

from datetime import datetime

import pytest

from orderloom import schemas
from orderloom.errors import BadDataError
from orderloom.operators.messages import decode_order_items, judge_messages
from orderloom.operators.pricing import get_latest_prices
from orderloom.plans import order_items
from orderloom.plans.publishing import publish_orders
from orderloom.sources.tables import Table
from orderloom.sources.topic import ParquetTopic
from tests.helpers import (
    multiset,
    make_csv_records,
    frame,
    make_message,
    make_order_payload,
    collect_multiset,
)

VALID_ITEM = (1, 1, 10.0, "2024-07-15-09-00-00")
LATER_ITEM = (None, None, None, "2024-07-16-10-00-00")
REPAIRABLE_ITEM = (2, 1, 10.0, "2024/7/15 9:05")
UNREPAIRABLE_ITEMS = [(3, 1, 10.0, "soon"), (4, 1, 10.0, None)]
PLACED_AT = datetime(2024, 8, 12, 1, 5, 0, 999_999)
PRICE_FILES = (["7,,,1,", "8,,,3,"], ["7,,,10.499,", "8,,,,", "broken"])


@pytest.fixture
def items(spark):
    return frame(
        spark,
        "order_items",
        [VALID_ITEM, VALID_ITEM, LATER_ITEM, REPAIRABLE_ITEM, *UNREPAIRABLE_ITEMS],
    )


@pytest.fixture
def drafts(spark):
    orders = [(7, 2), (7, 2), (7, None), (8, 1), (9, 1), (None, 1)]
    return frame(
        spark,
        "order_drafts",
        [(draft_id, *order, PLACED_AT) for draft_id, order in enumerate(orders)],
    )


def test_publishes_decodable_orders_and_holds_back_invalid_drafts(
    spark, drafts, tmp_path
):
    topic = ParquetTopic(f"{tmp_path}/topic")
    held_back_path = f"{tmp_path}/held_back_drafts"
    prices_df = get_latest_prices(make_csv_records(spark, *PRICE_FILES))
    result = publish_orders(drafts, prices_df, topic, str(tmp_path))

    expected_item = (7, 2, 10.5, "2024-08-12-09-05-00")
    assert collect_multiset(topic.read(spark), "key", "value") == multiset(
        *[(None, make_order_payload(*expected_item))] * 2
    )
    assert collect_multiset(decode_order_items(topic.read(spark))) == multiset(
        expected_item, expected_item
    )
    reasons = ["no_quantity", "no_price", "unknown_product", "no_product_id"]
    assert result.held_back == dict.fromkeys(reasons, 1)
    held_back_df = spark.read.parquet(held_back_path)
    assert collect_multiset(held_back_df, "draft_id", "reason") == multiset(
        *enumerate(reasons, start=2)
    )


def test_rerun_publishes_only_held_back_or_new_drafts(spark, drafts, tmp_path):
    topic = ParquetTopic(f"{tmp_path}/topic")
    next_batch_df = frame(
        spark, "order_drafts", [(0, 7, 2, PLACED_AT), (6, 7, 2, PLACED_AT)]
    )
    for batch_df, price_files in [
        (drafts, PRICE_FILES),
        *[(next_batch_df, [["7,,,1,", "9,,,1,"]])] * 2,
    ]:
        publish_orders(
            batch_df,
            get_latest_prices(make_csv_records(spark, *price_files)),
            topic,
            str(tmp_path),
        )
    assert collect_multiset(topic.read(spark), "msg_offset") == multiset(
        (0,), (1,), (4,), (6,)
    )


def test_strict_mode_publishes_nothing_on_unknown_product(spark, drafts, tmp_path):
    records_df = make_csv_records(spark, *PRICE_FILES)
    topic = ParquetTopic(f"{tmp_path}/topic")
    with pytest.raises(BadDataError, match="unknown product"):
        publish_orders(
            drafts, get_latest_prices(records_df), topic, str(tmp_path), strict=True
        )
    assert not (tmp_path / "topic").exists()


def test_each_item_is_repaired_or_quarantined(spark, items, tmp_path):
    order_items.repair_timestamps(items, f"{tmp_path}/repaired", f"{tmp_path}/aside")
    repaired_item = (2, 1, 10.0, "2024-07-15-09-05-00")
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/repaired")) == multiset(
        VALID_ITEM, VALID_ITEM, LATER_ITEM, repaired_item
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/aside")) == multiset(
        *UNREPAIRABLE_ITEMS
    )


def test_extract_is_idempotent_after_failure_before_watermark_commit(
    items, tmp_path, monkeypatch
):
    def run_extract(day: int, hour: int):
        run_at = datetime(2024, 7, day, hour, 30)
        return order_items.extract_incremental(
            items, str(tmp_path), datetime(2024, 7, 15, 9), run_at
        )

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", simulate_failure)
        run_extract(15, 10)
    for run in [(16, 10), (16, 10), (16, 11), (15, 10)]:
        extracted_df = run_extract(*run)
    assert collect_multiset(extracted_df) == multiset(
        (1, *VALID_ITEM), (1, *VALID_ITEM), (2, *LATER_ITEM)
    )


def test_archive_is_idempotent(spark, items, tmp_path):
    for _ in range(2):
        summary_df = order_items.archive(
            items, f"{tmp_path}/archive", f"{tmp_path}/quarantine"
        )

    first_sold_at = datetime(2024, 7, 15, 9)
    second_sold_at = datetime(2024, 7, 16, 10)
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/archive")) == multiset(
        *[(*VALID_ITEM, first_sold_at, first_sold_at.date())] * 2,
        (*LATER_ITEM, second_sold_at, second_sold_at.date()),
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/quarantine")) == multiset(
        REPAIRABLE_ITEM, *UNREPAIRABLE_ITEMS
    )
    assert collect_multiset(summary_df, "item_rows", "units") == multiset(
        (2, 2), (1, 0), (3, 3)
    )


def test_archive_preserves_previously_quarantined_rows(spark, tmp_path):
    for rows in (
        [VALID_ITEM, REPAIRABLE_ITEM, REPAIRABLE_ITEM],
        [LATER_ITEM, *UNREPAIRABLE_ITEMS],
        [REPAIRABLE_ITEM],
    ):
        items_df = frame(spark, "order_items", rows)
        order_items.archive(items_df, f"{tmp_path}/archive", f"{tmp_path}/quarantine")
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/quarantine")) == multiset(
        REPAIRABLE_ITEM, REPAIRABLE_ITEM, *UNREPAIRABLE_ITEMS
    )


def test_recovery_appends_latest_occurrences_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.ORDER_ITEMS)
    table.append_once(
        frame(spark, "order_items", [VALID_ITEM, REPAIRABLE_ITEM]), "ingested"
    )
    messages = [
        make_message(5, make_order_payload(), "2024-07-15 01:02"),
        make_message(6, make_order_payload()),
        make_message(7, make_order_payload(2)),
    ]
    messages_df = frame(spark, "order_messages", messages * 2)

    first_run_df = order_items.recover_missing_items(messages_df, table.path)
    second_run_df = order_items.recover_missing_items(messages_df, table.path)
    assert collect_multiset(first_run_df, "msg_offset") == multiset((5,), (7,))
    assert second_run_df.isEmpty()
    assert collect_multiset(table.read()) == multiset(
        VALID_ITEM, VALID_ITEM, REPAIRABLE_ITEM, (2, *VALID_ITEM[1:])
    )


def test_quarantined_message_is_recovered_exactly_once(spark, tmp_path):
    messages = [make_message(0, make_order_payload(quantity="2"))] * 2 + [
        make_message(1, make_order_payload(price="10"))
    ]
    for received_messages in (messages[:2], messages):
        validated_df = judge_messages(frame(spark, "order_messages", received_messages))
        quarantine_df = validated_df.drop("is_object", *schemas.ORDER_ITEM_COLUMNS)
        recovered_df = order_items.reprocess_quarantined(quarantine_df, str(tmp_path))
    assert collect_multiset(recovered_df, "msg_offset", "reason") == multiset(
        (0, "bad_quantity"), (1, "bad_price")
    )
