"""Tests for settings parsing and end-to-end runs of each CLI command on a small warehouse."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.cli import main
from orderloom.errors import SettingsError
from orderloom.schemas import REPORT_CATEGORIES
from orderloom.settings import read_settings
from orderloom.sources.topic import ParquetTopic
from tests.awkward_shop import to_arrow_table
from tests.helpers import (
    CSV_HEADER,
    multiset,
    write_topic_batches,
    make_message,
    make_order_payload,
    collect_multiset,
)

RUN_AT_ARG = "--run-at 2024-07-15T02:30Z"
NINE_AM = datetime(2024, 7, 15, 9)

# Maps each command to its output table, the columns to check, and the expected rows.
EXPECTED_OUTPUTS = {
    f"hourly-report {RUN_AT_ARG}": (
        "hourly_sales_data",
        "hour_of_day Kitchen",
        [(9, 30.0)],
    ),
    "rebuild-scheduled-reports": ("hourly_sales_by_run", "run_id Kitchen", [(1, 30.0)]),
    f"report-previous-hour {RUN_AT_ARG}": (
        "clock_hour_sales",
        "hour_start kitchen",
        [(NINE_AM, 30.0)],
    ),
    "catch-up --first-hour 2024-07-15T09:30 --last-hour 2024-07-15T02:00Z": (
        ("clock_hour_sales", "hour_start kitchen", [(NINE_AM.replace(hour=10), 0.0)])
    ),
    "backfill --dates 2024-07-15": (
        "hourly_sales_history",
        "kitchen",
        [(30.0,), (12.0,)],
    ),
    "restate": ("unrepairable_order_items", "product_id", []),
    "report-all-categories": ("all_category_sales", "kitchen", [(30.0,), (12.0,)]),
    f"ingest-and-report {RUN_AT_ARG}": ("hourly_sales_data", "Kitchen", [(30.0,)]),
    f"total-and-report {RUN_AT_ARG}": ("hourly_sales_data", "Kitchen", [(30.0,)]),
    "ingest-exactly-once": (
        "positioned_order_items",
        "msg_offset",
        [(n,) for n in range(5)],
    ),
    "ingest-enriched": ("enriched_sales", "category", [(None,)] * 4),
    "keep-hourly-revenue": ("hourly_revenue", "revenue", [(30.0,), (12.0,)]),
    "report-closed-hours": (
        "closed_hours/report",
        "hour_start kitchen",
        [(NINE_AM, 30.0)],
    ),
    "keep-product-totals": ("product_totals", "units last_price", [(4, 12.0)]),
    "keep-trending-products": ("trending/ranking", "units", [(3,), (1,)] * 4),
    "keep-selling-bursts": ("selling/bursts", "sale_count", [(3,)]),
    "alert-price-changes": (
        "price_changes/alerts",
        "old_price new_price",
        [(10.0, 12.0)],
    ),
    "flag-resends": ("retries/resends", "msg_offset", [(1,), (2,)]),
    "keep-topic-health": (
        "topic_health",
        "message_count bad_messages",
        [(3, 0), (2, 1)],
    ),
    f"extract --first-mark 2024-07-15T01:00Z {RUN_AT_ARG}": (
        ("extracted_order_items", "run_no", [(1,)] * 3)
    ),
    "archive": ("archived_order_items", "product_id", [(7,)] * 4),
    "repair-timestamps": ("repaired_order_items", "product_id", [(7,)] * 4),
    "recover-lost": ("order_items", "product_id", [(7,)] * 4),
    "rescue-quarantined": ("rescued_order_items", "msg_offset quantity", [(4, 2)]),
    "check-catalog": ("rejected_csv_records", "record_text", [("broken",)]),
    "merge-catalog": ("keyed_products", "product_id withdrawn", [(7, False)]),
}


def run(warehouse: Path, command: str, extra_settings: str = "") -> int:
    settings_path = warehouse / "settings.toml"
    settings_path.write_text(f'warehouse = "{warehouse}"\n{extra_settings}')
    return main(["--settings", str(settings_path), *command.split()])


def load_settings_from_text(directory: Path, text: str):
    (directory / "settings.toml").write_text(text)
    return read_settings(str(directory / "settings.toml"))


@pytest.fixture(scope="module")
def filled_warehouse(spark, tmp_path_factory) -> Path:
    """Load a catalog into a new warehouse and ingest three published orders and two later messages."""
    warehouse = tmp_path_factory.mktemp("warehouse")
    later_payloads = [
        make_order_payload(7, 1, 12.0, "2024-07-15-12-00-00"),
        make_order_payload(7, "2", 12.0, "2024-07-15-12-00-00"),
    ]
    run_start = datetime(2024, 7, 15, 2)
    inputs = {
        "order_drafts": [
            (draft_id, 7, 1, datetime(2024, 7, 15, 1)) for draft_id in range(3)
        ],
        "order_messages": [
            make_message(*pair, "2024-07-15 04:00")
            for pair in enumerate(later_payloads, 3)
        ],
        "report_runs": [(1, run_start, run_start, "success")],
    }
    for name in [*inputs, "product_csv"]:
        (warehouse / name).mkdir()
    for name, rows in inputs.items():
        pq.write_table(to_arrow_table(name, rows), warehouse / name / "given.parquet")
    (warehouse / "product_csv" / "good.csv").write_text(
        f"{CSV_HEADER}\n7,Pan,,10,Kitchen\n"
    )
    (warehouse / "product_csv" / "bad.csv").write_text(f"{CSV_HEADER}\nbroken\n")

    for command in ("load-catalog --keep", "publish", "ingest-with-quarantine"):
        assert run(warehouse, command) == 0
    return warehouse


@pytest.mark.parametrize(
    "command", EXPECTED_OUTPUTS, ids=lambda command: command.split()[0]
)
def test_command_writes_expected_rows(spark, filled_warehouse, command):
    table, columns, expected = EXPECTED_OUTPUTS[command]
    path = filled_warehouse / table

    def read_output_rows():
        return collect_multiset(
            spark.read.parquet(str(path), recursiveFileLookup=True), *columns.split()
        )

    # Several commands append to the same report table.
    existing_rows = (
        read_output_rows() if path.exists() and table != "order_items" else multiset()
    )
    assert run(filled_warehouse, command) == 0
    assert read_output_rows() == existing_rows + multiset(*expected)


def test_source_start_time_and_target_are_configurable(
    spark, filled_warehouse, tmp_path
):
    topic_settings = f"""
        [topic]
        path = "{filled_warehouse}/order_messages"
        start = 2024-07-15T12:00:00+08:00
    """
    assert run(tmp_path, f"ingest --target {tmp_path}/elsewhere", topic_settings) == 0
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/elsewhere"), "quantity"
    ) == multiset((1,), (None,))


def test_snapshot_contains_only_latest_changelog_rows(spark, tmp_path):
    for offset in range(2):
        write_topic_batches(
            tmp_path / "order_messages", [make_message(offset, make_order_payload())]
        )
        assert run(tmp_path, "keep-product-totals") == 0
    assert (
        run(tmp_path, f"snapshot --table product_totals --target {tmp_path}/copy") == 0
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/copy"), "sale_count"
    ) == multiset((2,))


def test_exported_catalog_loads_into_another_warehouse(
    spark, filled_warehouse, tmp_path
):
    assert run(filled_warehouse, f"export-catalog --target {tmp_path}/export") == 0
    assert (
        run(tmp_path, "--strict load-catalog", f'catalog_csv = "{tmp_path}/export"')
        == 0
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/products"), "ProductID"
    ) == multiset((7,))


def test_query_runs_on_job_outputs(spark, filled_warehouse, tmp_path, capsys):
    assert run(filled_warehouse, "query --name category_revenue") == 0
    assert "Kitchen" in capsys.readouterr().out
    assert (
        run(
            filled_warehouse,
            f"query --name category_revenue --target {tmp_path}/result",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("--strict load-catalog", "1 catalogue files"),
        ("ingest-to-database", "[database]"),
    ],
)
def test_expected_job_failure_prints_error_message(
    filled_warehouse, capsys, command, complaint
):
    assert run(filled_warehouse, command) == 1
    assert complaint in capsys.readouterr().err


def test_missing_input_error_includes_path(spark, tmp_path, capsys):
    assert run(tmp_path, "archive") == 1
    assert f"{tmp_path}/order_items" in capsys.readouterr().err


def test_example_settings_are_valid(monkeypatch):
    # Dummy passwords for this test only.
    monkeypatch.setenv("SHOP_TOPIC_PASSWORD", "made-up-1")
    monkeypatch.setenv("SHOP_DATABASE_PASSWORD", "made-up-2")
    settings = read_settings(
        str(Path(__file__).parent.parent / "settings.example.toml")
    )
    assert (settings.topic.password, settings.database.password) == (
        "made-up-1",
        "made-up-2",
    )
    assert tuple(settings.report.categories) == REPORT_CATEGORIES
    assert "made-up" not in repr(settings)


def test_topic_path_setting_creates_parquet_topic(tmp_path):
    text = 'warehouse = "w"\n[topic]\npath = "t"\nstart = 2024-07-15T00:00:00Z'
    start = datetime(2024, 7, 15, tzinfo=timezone.utc)
    assert load_settings_from_text(tmp_path, text).topic == ParquetTopic("t", start)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("warehouse = ", "Cannot read"),
        ("[report]\nstrict = true", "warehouse"),
        ('warehouse = "w"\n[report]\nstrcit = true', "strcit"),
        (
            'warehouse = "w"\n[database]\nurl = "u"\npassword_env = "NEVER_SET"',
            "NEVER_SET",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_settings_from_text(tmp_path, text)
