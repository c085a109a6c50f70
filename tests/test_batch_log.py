"""A batch log counts every batch once, reads few folders, and writes only what a batch holds."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from orderloom.sources import filesystem, order_table
from orderloom.sources.batch_log import BatchLog
from orderloom.sources.tables import Table
from orderloom.streaming import alerts, products, revenue
from orderloom.streaming.runner import Progress
from tests.helpers import (
    multiset,
    write_topic_batches,
    frame,
    make_message,
    make_order_payload,
    collect_multiset,
)


@pytest.fixture
def log(spark, tmp_path) -> BatchLog:
    def add_up(rows):
        return rows.selectExpr("sum(units) AS units")

    return BatchLog(spark, str(tmp_path), "units BIGINT", add_up, spans=[2, 4])


def add_batch(log: BatchLog, number: int) -> None:
    log.append_once(log.spark.sql(f"SELECT {10**number}L AS units"), f"batch-{number}")


def get_input_folders(rows) -> set[str]:
    return {path.split("/")[-2] for path in rows.inputFiles()}


def test_a_reader_takes_copies_in_place_of_the_batches_they_cover(log):
    for number in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        add_batch(log, number)
    assert collect_multiset(log.read()) == multiset((1_111_111,))
    assert get_input_folders(log.changes()) == {"batch=0-4", "batch=4-6", "batch=6-7"}


@pytest.mark.parametrize("stop_at", ["3-4", "_names", "_counts", "2-4", "0-4"])
def test_a_stop_at_any_step_of_a_batch_or_its_copies_changes_nothing(
    log, tmp_path, monkeypatch, stop_at
):
    def then_stop(step):
        def run(*arguments):
            step(*arguments)
            if stop_at in arguments[-1].removeprefix(str(tmp_path)):
                for mark in tmp_path.glob(f"_combined/batch={stop_at}/_SUCCESS"):
                    mark.unlink()
                raise InterruptedError

        return run

    for number in range(3):
        add_batch(log, number)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "put_batch", then_stop(Table.put_batch))
        patch.setattr(filesystem, "touch", then_stop(filesystem.touch))
        add_batch(log, 3)
    assert log.read().first().units in (111, 1111)
    for number in (3, 4):
        add_batch(log, number)
    assert collect_multiset(log.changes()) == multiset((1111,), (10_000,))


@pytest.mark.parametrize(
    "job",
    [
        products.keep_product_totals,
        products.keep_trending_products,
        products.keep_selling_bursts,
        revenue.keep_product_hours,
        alerts.alert_price_changes,
    ],
    ids=lambda job: job.__name__,
)
def test_a_batch_writes_no_more_rows_into_a_table_ten_times_as_large(
    spark, tmp_path, job
):
    def sale(offset: int, product_id: int, minute: int) -> tuple:
        sold_at = datetime(2024, 7, 15, 9) + timedelta(minutes=minute)
        return make_message(
            offset,
            make_order_payload(product_id, timestamp=f"{sold_at:%Y-%m-%d-%H-%M-%S}"),
        )

    def rows_written_by_100_messages(n_products: int) -> int:
        folder, seen = tmp_path / str(n_products), set()
        folder.mkdir()
        earlier = [sale(n, n // 3, 20 * (n % 3)) for n in range(3 * n_products)]
        for batch in (earlier, [sale(10**6 + n, n, 50) for n in range(100)]):
            stream = write_topic_batches(folder / "topic", batch).stream(spark)
            job(stream, f"{folder}/result", Progress(f"{folder}/progress"))
            new_files = set((folder / "result").rglob("*.parquet")) - seen
            seen |= new_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    assert (
        rows_written_by_100_messages(200) == rows_written_by_100_messages(2000) <= 200
    )


def test_a_report_reads_only_its_hour_and_the_unreadable_items(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(order_table, "_BATCHES_PER_COPY", 2)
    table = order_table.OrderTable(spark, str(tmp_path))
    items = [
        (1, 1, 2.0, time)
        for time in ("2024-07-15-09-00-00", "junk", "2024-07-15-10-00-00", None)
    ]
    for name in "abc":
        table.ingested.append_once(frame(spark, "order_items", items), name)

    assert collect_multiset(table.read()) == multiset(*items * 3)
    assert collect_multiset(table.read_for_report(9)) == multiset(*items[:2] * 3)
    assert {
        "/".join(path.split("/")[-3:-1])
        for path in table.read_for_report(9).inputFiles()
    } == {
        f"batch={batches}/sale_hour={hour}"
        for batches in ("0-2", "2-3")
        for hour in (9, "unreadable")
    }
