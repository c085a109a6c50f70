"""Tests for catalogue reads, loads, exports and merges. Malformed records are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from orderloom.errors import BadDataError, TableStateError
from orderloom.functions import clock
from orderloom.operators.catalog_csv import parse_records
from orderloom.operators.catalog_history import with_effective_load
from orderloom.plans import catalog
from orderloom.schemas import PRODUCT_COLUMNS
from orderloom.sources.csv_files import read_csv_records
from orderloom.sources.shop import ShopReader
from tests.helpers import (
    CSV_HEADER,
    multiset,
    make_csv_records,
    frame,
    collect_multiset,
    session_setting,
)

GOOD_RECORDS = {
    '1,"Pan, ""large""","two\nlines\\",10.995,Kitchen': (
        (1, 'Pan, "large"', "two\nlines\\", Decimal("11.00"), "Kitchen")
    ),
    '"2","", padded ,"+7",杂货': (2, "", " padded ", Decimal("7.00"), "杂货"),
    "-3,,,-0.005,": (-3, None, None, Decimal("-0.01"), None),
    ",,,,": (None, None, None, None, None),
}
BAD_RECORDS = {
    "1,a,b,2": "bad_shape",
    "1,a,b,2,c,d": "bad_shape",
    '1,a,"b,2,c': "bad_shape",
    '1,a"a,b,2,c': "bad_shape",
    "SKU-1,a,b,x,c": "bad_id",
    "9223372036854775808,a,b,2,c": "bad_id",
    "1,a,b,1e2,c": "bad_price",
    "1,a,b,99999999.995,c": "bad_price",
}


@pytest.fixture
def shop(spark, tmp_path) -> ShopReader:
    return ShopReader(spark, str(tmp_path))


def load(shop, records_df, strict=False) -> catalog.CatalogLoadResult:
    return catalog.load_catalog(
        records_df, shop.path("products"), shop.path("refused"), strict
    )


def test_valid_records_are_parsed_by_column_position(spark):
    parsed_df = parse_records(make_csv_records(spark, GOOD_RECORDS))
    assert collect_multiset(
        parsed_df.filter("reason IS NULL"), *PRODUCT_COLUMNS
    ) == multiset(*GOOD_RECORDS.values())


def test_invalid_records_get_first_matching_rejection_reason(spark):
    parsed_df = parse_records(make_csv_records(spark, BAD_RECORDS))
    assert collect_multiset(parsed_df, "record_text", "reason") == multiset(
        *BAD_RECORDS.items()
    )


def test_reads_multiline_records_across_file_splits(spark, tmp_path):
    records = [
        CSV_HEADER,
        *(f'{n},"a ""{n}""","b\r\n\n{n},,,,",1,c' for n in range(60)),
    ]
    (tmp_path / "large.csv").write_bytes("\r\n".join(records).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        actual = collect_multiset(
            read_csv_records(spark, str(tmp_path)), "record_no", "record_text"
        )
    assert actual == multiset(*enumerate(records, start=1))


def test_unclosed_quote_rejects_file_without_creating_oversized_record(
    spark, shop, tmp_path
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "good.csv").write_text(f"{CSV_HEADER}\n1,a,b,2,c\n")
    (export_dir / "open.csv").write_text(
        f'{CSV_HEADER}\n2,"a,b,2,c\n' + "3,a,b,2,c\n" * 100
    )
    records_df = read_csv_records(spark, str(export_dir), part_lines=10)

    assert records_df.agg(F.max(length("record_text"))).first()[0] <= 100
    assert collect_multiset(load(shop, records_df).products, "product_id") == multiset(
        (1,)
    )


def test_two_unescaped_quotes_do_not_create_oversized_record(spark, tmp_path):
    malformed_line = '2,12" shelf,b,2,c\n'
    (tmp_path / "stray.csv").write_text(
        f"{CSV_HEADER}\n{malformed_line}" + "3,a,b,2,c\n" * 100 + malformed_line
    )
    records_df = read_csv_records(spark, str(tmp_path), part_lines=10)
    assert records_df.agg(F.max(length("record_text"))).first()[0] <= 110


def test_long_multiline_description_round_trips(spark, shop):
    rows = [(1, "a", 'a "line",\r\n' * 50_000, Decimal(1), "Home")]
    catalog.export_catalog(frame(spark, "products", rows), shop.path("product_csv"))
    assert collect_multiset(
        load(shop, shop.product_csv(), strict=True).products
    ) == multiset(*rows)


def test_load_overwrites_table_without_affecting_earlier_result(spark, shop):
    first_load = load(shop, make_csv_records(spark, ["1,a,b,2,c"]))
    second_load = load(
        shop, make_csv_records(spark, ["2,a,b,2,c"] * 2, ["3,a,b,2,c", "broken"])
    )

    stored_df = spark.read.parquet(shop.path("products"))
    assert stored_df.columns == [
        "ProductID",
        "Name",
        "Description",
        "Price",
        "Category",
    ]
    assert collect_multiset(stored_df, "ProductID") == multiset((2,), (2,))
    assert collect_multiset(
        second_load.refused_files, "file_id", "file_records", "bad_records"
    ) == multiset((1, 2, 1))
    assert collect_multiset(first_load.products, "product_id") == multiset((1,))


def test_strict_load_raises_on_bad_data_and_leaves_table_unchanged(spark, shop):
    load(shop, make_csv_records(spark, ["1,a,b,2,c"]), strict=True)
    with pytest.raises(BadDataError, match="1 catalogue files"):
        load(shop, make_csv_records(spark, ["2,a,b,2,c"], ["broken"]), strict=True)
    assert collect_multiset(shop.products(), "product_id") == multiset((1,))


def test_reading_incomplete_load_raises(spark, shop, tmp_path):
    load(shop, make_csv_records(spark, ["1,a,b,2,c"]))
    (tmp_path / "products" / "_SUCCESS").unlink()
    with pytest.raises(TableStateError, match="no complete load"):
        shop.products()


def test_export_round_trips(spark, shop):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "a\r",
        "a\r\nb\n",
        "\\",
        '\\"',
        "#a",
        "null",
        "杂",
    ]
    rows = [(None, text, text, Decimal("-0.50"), text) for text in texts] + [
        (None,) * 5
    ]
    catalog.export_catalog(frame(spark, "products", rows), shop.path("product_csv"))
    assert collect_multiset(
        load(shop, shop.product_csv(), strict=True).products
    ) == multiset(*rows)


def test_stores_one_snapshot_per_load_time(spark, shop):
    products_df = frame(spark, "products", [(1, "a", "b", Decimal(2), "Home")])
    for day in (1, 8, 8):
        catalog.save_catalog_snapshot(
            products_df, shop.path("product_snapshots"), datetime(2024, 7, day)
        )
    expected = ((1, Decimal(2), "Home", datetime(2024, 7, day)) for day in (1, 8))
    assert collect_multiset(shop.product_snapshots()) == multiset(*expected)


@pytest.mark.parametrize(
    "load_minutes", [[], [30], [0, 1, 2, 45, 46]], ids=["none", "one", "many"]
)
def test_effective_load_is_latest_as_of_event_time(spark, load_minutes):
    minutes = [datetime(1969, 12, 31, 23, 30) + timedelta(minutes=n) for n in range(60)]
    load_times = [minutes[n] for n in load_minutes]
    event_times = [
        time + timedelta(microseconds=offset) for time in minutes for offset in (-1, 0)
    ]
    drafts_df = frame(
        spark, "order_drafts", [(0, None, None, time) for time in event_times]
    )
    snapshots_df = frame(
        spark,
        "product_snapshots",
        [(None, None, None, loaded_at) for loaded_at in load_times],
    )

    result_df = with_effective_load(
        drafts_df, snapshots_df, clock.epoch_micros(col("created_at"))
    )
    expected_load_times = (
        max((loaded_at for loaded_at in load_times if loaded_at <= time), default=None)
        for time in event_times
    )
    assert collect_multiset(result_df, "created_at", "loaded_at") == multiset(
        *zip(event_times, expected_load_times)
    )


def test_snapshot_merge_is_order_independent_and_idempotent(spark, tmp_path):
    may, june, july = (datetime(2024, month, 1) for month in (5, 6, 7))
    snapshots = {
        may: [(1, Decimal(5), "Home"), (2, Decimal(7), "Tools")],
        june: [(2, Decimal(8), "Tools"), (2, None, "Sports")],
        july: [(1, None, None), (3, Decimal(1), "Home")],
    }
    for loaded_at in (may, july, june, july):
        snapshot_df = frame(
            spark,
            "product_snapshots",
            [(*row, loaded_at) for row in snapshots[loaded_at]],
        )
        merged_df = catalog.merge_catalog_snapshots(snapshot_df, str(tmp_path))
    assert collect_multiset(merged_df.drop("as_of")) == multiset(
        (1, None, None, may, july, False),
        (2, Decimal(8), "Tools", may, june, True),
        (3, Decimal(1), "Home", july, july, False),
    )
