"""Clock-hour reports are idempotent and update only the data covered by each run."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from orderloom.operators.clock_hours import category_to_column_name
from orderloom.plans import clock_reports
from tests.awkward_shop import CATEGORIES
from tests.helpers import (
    multiset,
    make_catalog,
    frame,
    make_message,
    make_order_payload,
    collect_multiset,
    fetch_sql_rows,
)

LATE = datetime(2024, 7, 14, 23)
MORNING = datetime(2024, 7, 15, 9)


@pytest.fixture
def products(spark):
    return make_catalog(spark, (1, "Kitchen"))


def make_order_items(spark, *sales: tuple[datetime, float]):
    rows = [(1, 1, price, f"{sold_at:%Y-%m-%d-%H-%M-%S}") for sold_at, price in sales]
    return frame(spark, "order_items", rows)


def test_rerun_overwrites_only_target_hour(spark, products, tmp_path):
    initial_df = make_order_items(spark, (LATE, -4.0), (MORNING, 1.0))
    updated_df = make_order_items(
        spark, (MORNING.replace(minute=59), 2.0), (MORNING.replace(hour=10), 50.0)
    )
    for items_df, hour in [(initial_df, 0), (initial_df, 10), (updated_df, 10)]:
        run_at = datetime(2024, 7, 15, hour, 30)
        report_df = clock_reports.report_previous_hour(
            items_df, products, str(tmp_path), run_at
        )
    assert collect_multiset(report_df, "hour_start", "kitchen") == multiset(
        (LATE, -4.0), (MORNING, 2.0)
    )


def test_backfill_overwrites_only_requested_dates(spark, products, tmp_path):
    day1, day2, day3 = (datetime(2024, 7, day, 9) for day in (1, 2, 3))
    initial_df = make_order_items(spark, (day1, 1.0), (day2, 1.0), (day3, 1.0))
    clock_reports.backfill(initial_df, products, str(tmp_path))

    updated_df = make_order_items(spark, (day1.replace(hour=23), 2.0), (day2, 2.0))
    report_df = clock_reports.backfill(
        updated_df, products, str(tmp_path), [day1.date(), day3.date()]
    )
    assert collect_multiset(
        report_df, "hour_start", "sale_date", "kitchen"
    ) == multiset(
        (day1.replace(hour=23), date(2024, 7, 1), 2.0), (day2, date(2024, 7, 2), 1.0)
    )


def test_missed_hours_backfill_is_idempotent(spark, products, tmp_path):
    at_23 = datetime(2024, 7, 14, 15)
    at_midnight = datetime(2024, 7, 14, 16)
    run_log = [(1, at_23, at_23, "success"), (2, at_midnight, at_midnight, "success")]
    inputs = (
        frame(spark, "report_runs", run_log),
        make_order_items(spark, (LATE, 3.0)),
        products,
    )
    first_hour = datetime(2024, 7, 14, 22)
    last_hour = datetime(2024, 7, 15, 0)
    for _ in range(2):
        report_df = clock_reports.backfill_missed_hours(
            *inputs, str(tmp_path), first_hour, last_hour
        )
    assert collect_multiset(report_df, "hour_start", "kitchen") == multiset(
        (LATE, 3.0), (last_hour, 0.0)
    )


def test_merge_arrivals_is_idempotent(spark, products, tmp_path):
    early_batch = [make_message(0, make_order_payload())]
    late_batch = [
        make_message(1, make_order_payload()),
        make_message(2, make_order_payload(timestamp="2024-07-14-23-10-00")),
    ]
    for batch in (early_batch, late_batch, late_batch[::-1], early_batch):
        messages_df = frame(spark, "order_messages", batch)
        report_df = clock_reports.merge_arrivals(messages_df, products, str(tmp_path))
    assert collect_multiset(report_df) == multiset(
        (MORNING, "Kitchen", 2, 20.0), (LATE, "Kitchen", 1, 10.0)
    )


def test_rebatched_arrivals_are_deduplicated_by_offset_not_payload(
    spark, products, tmp_path
):
    for offsets in ([0, 1], [1], [1, 2, 2], [], [0, 2]):
        messages_df = frame(
            spark,
            "order_messages",
            [make_message(offset, make_order_payload()) for offset in offsets],
        )
        report_df = clock_reports.merge_arrivals(messages_df, products, str(tmp_path))
    assert collect_multiset(report_df) == multiset((MORNING, "Kitchen", 4, 40.0))


def test_failure_before_merge_does_not_mark_arrivals_as_merged(
    spark, products, tmp_path
):
    messages_df = frame(
        spark,
        "order_messages",
        [make_message(0, make_order_payload()), make_message(1, make_order_payload())],
    )
    with pytest.raises(AnalysisException):
        clock_reports.merge_arrivals(
            messages_df.limit(1), products.drop("category"), str(tmp_path)
        )
    report_df = clock_reports.merge_arrivals(messages_df, products, str(tmp_path))
    assert collect_multiset(report_df) == multiset((MORNING, "Kitchen", 2, 20.0))


def test_restatement_is_idempotent_and_updates_only_repaired_hours(
    spark, products, tmp_path
):
    valid_df = make_order_items(spark, (LATE, 3.0), (MORNING, 1.0))
    path = f"{tmp_path}/report"
    clock_reports.report_previous_hour(
        make_order_items(spark, (LATE, 99.0)), products, path, datetime(2024, 7, 15)
    )
    malformed_df = frame(
        spark, "order_items", [(1, 1, 2.0, " 2024/7/15 9"), (1, 1, 2.0, "soon")]
    )
    for _ in range(2):
        restated_df = clock_reports.restate_repaired_hours(
            valid_df.union(malformed_df), products, path, f"{tmp_path}/bad"
        )
    assert collect_multiset(
        restated_df, "hour_start", "repaired_sales", "kitchen"
    ) == multiset((MORNING, 1, 3.0))
    assert collect_multiset(
        spark.read.parquet(path), "hour_start", "kitchen"
    ) == multiset((LATE, 99.0), (MORNING, 3.0))
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/bad"), "timestamp"
    ) == multiset(("soon",))


def test_report_supports_thousands_of_categories_including_one_named_month(
    spark, tmp_path
):
    products_df = make_catalog(
        spark, (1, "Month"), *((2, f"Shelf {i}") for i in range(2499))
    )
    report_df = clock_reports.report_all_categories(
        make_order_items(spark, (LATE, 5.0)), products_df, str(tmp_path)
    )
    assert len(report_df.columns) == 1 + 2500
    assert collect_multiset(
        report_df, "month", category_to_column_name("Shelf 7")
    ) == multiset((5.0, 0.0))


def test_schema_evolution_adds_new_category_and_preserves_existing_columns(
    spark, tmp_path
):
    june = datetime(2024, 6, 1)
    for sold_at, category in [(june, "Kitchen"), (MORNING, "Garden")]:
        items_df = make_order_items(spark, (sold_at, 5.0))
        products_df = make_catalog(spark, (1, category))
        report_df = clock_reports.report_all_categories(
            items_df, products_df, str(tmp_path)
        )
    assert report_df.columns == ["hour_start", "kitchen", "garden"]
    assert collect_multiset(report_df) == multiset(
        (june, 5.0, 0.0), (MORNING, 0.0, 5.0)
    )


def test_edge_case_categories_get_distinct_revenue_columns(awkward, tmp_path):
    inputs = (awkward.order_items(), awkward.products(), str(tmp_path))
    report_df = clock_reports.report_all_categories(*inputs)
    columns = "date_trunc('hour', sold_at), category, sum(revenue)::FLOAT"
    expected = fetch_sql_rows(awkward, f"SELECT {columns} FROM listed GROUP BY ALL")
    cells = {
        (row[0], name): row[name]
        for row in report_df.collect()
        for name in report_df.columns[1:]
    }

    assert len(report_df.columns) == 1 + len(set(CATEGORIES))
    zeros = dict.fromkeys(cells, 0.0)
    expected_revenue = {
        (hour, category_to_column_name(category)): revenue
        for hour, category, revenue in expected
    }
    assert cells == zeros | expected_revenue


def test_empty_catalog_produces_no_category_columns(spark, tmp_path):
    report_df = clock_reports.report_all_categories(
        make_order_items(spark), make_catalog(spark), str(tmp_path)
    )
    assert (report_df.columns, report_df.count()) == (["hour_start"], 0)
