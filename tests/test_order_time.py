"""Order timestamps are parsed, repaired and formatted exactly in any session time zone."""

import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import hour

from orderloom.functions import clock, order_time
from tests.awkward_shop import EDGE_CASE_TIMESTAMPS
from tests.helpers import frame

REPAIRS = {
    "2024/07/15 09:30:05": "2024-07-15-09-30-05",
    " 2024-07-15T09:30 ": "2024-07-15-09-30-00",
    "2024.7.5.9": "2024-07-05-09-00-00",
    "2024-2-29": "2024-02-29-00-00-00",
    "2023-2-29": None,
    "2024-07": None,
    "2024-07-15-24": None,
    "2024--07-15": None,
    "2024-007-15": None,
    "2024-07-15-09-30-05-1": None,
    "24-07-15": None,
    "\t2024-07-15": None,
    "": None,
}


def evaluate_expression(spark, raw_timestamps, expression) -> dict:
    items_df = frame(
        spark, "order_items", [(1, 1, 1.0, text) for text in raw_timestamps]
    )
    return dict(items_df.select("timestamp", expression).collect())


def parse_with_python(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(r"[0-9]{4}(-[0-9]{2}){5}", text):
        return None
    try:
        return datetime(*map(int, text.split("-")))
    except ValueError:
        return None


def test_parses_valid_timestamps_and_rejects_invalid_ones(spark):
    # Fuzz the timestamps by replacing, inserting or deleting one character.
    rng = random.Random(1)
    raw_timestamps = set(EDGE_CASE_TIMESTAMPS)
    for _ in range(5000):
        timestamp = datetime(1896, 1, 1) + timedelta(seconds=rng.randrange(2**33))
        text, index = f"{timestamp:%Y-%m-%d-%H-%M-%S}", rng.randrange(19)
        replacement = rng.choice([*"0123456789-+ :T٣", "", "00"])
        raw_timestamps.add(text[:index] + replacement + text[index + 1 :])

    expected = {text: parse_with_python(text) for text in raw_timestamps}
    assert (
        evaluate_expression(spark, raw_timestamps, order_time.parse_timestamp())
        == expected
    )
    expected_validity = {
        text: timestamp is not None for text, timestamp in expected.items()
    }
    assert (
        evaluate_expression(spark, raw_timestamps, order_time.is_valid())
        == expected_validity
    )


def test_repair_normalizes_timestamps_and_returns_null_if_unrepairable(spark):
    assert evaluate_expression(spark, REPAIRS, order_time.repair_timestamp()) == REPAIRS


@pytest.mark.parametrize(
    ("time", "text"),
    [
        (datetime(2024, 3, 10, 2, 30, 0, 999_999), "2024-03-10-02-30-00"),
        (datetime(1969, 12, 31, 23, 59, 59, 1), "1969-12-31-23-59-59"),
        (datetime(988, 7, 1), "0988-07-01-00-00-00"),
    ],
)
def test_timestamp_conversions_preserve_wall_clock_time(spark, time, text):
    timestamp_col = clock.time_literal(time)
    result_df = spark.range(1).select(
        order_time.format_timestamp(timestamp_col),
        clock.epoch_micros(timestamp_col),
        clock.from_epoch(clock.epoch_seconds(timestamp_col)),
        clock.hour_to_timestamp(timestamp_col.cast("date"), hour(timestamp_col)),
    )
    micros = (time - clock.EPOCH) // timedelta(microseconds=1)
    truncated_time = time.replace(microsecond=0)
    assert tuple(result_df.first()) == (
        text,
        micros,
        truncated_time,
        clock.start_of_hour(time),
    )


def test_run_time_is_converted_to_shop_time_zone():
    instant = datetime(2024, 7, 14, 16, 30, tzinfo=timezone.utc)
    assert clock.wall_clock(instant) == datetime(2024, 7, 15, 0, 30)
    assert clock.wall_clock(instant, "Europe/Paris") == datetime(2024, 7, 14, 18, 30)
    assert clock.wall_clock(datetime(2024, 7, 15, 9)) == datetime(2024, 7, 15, 9)


def test_run_time_defaults_to_now():
    utc_now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert abs(clock.wall_clock() - clock.SHOP_UTC_OFFSET - utc_now) < timedelta(
        minutes=1
    )
