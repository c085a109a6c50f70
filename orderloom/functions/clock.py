"""Timestamp helpers and conversions to and from shop local time.

All timestamp columns are ``timestamp_ntz``. Nothing here depends on the session or system time
zone.
"""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, minute, second, unix_date

# The shop's time zone and its UTC offset.
SHOP_ZONE = "Asia/Shanghai"
SHOP_UTC_OFFSET = timedelta(hours=8)

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS = 1_000_000


def hour_to_timestamp(day: Column, hour_of_day: Column) -> Column:
    """Return the timestamp at the start of ``hour_of_day`` on ``day``."""
    return from_epoch(midnight_epoch(day) + hour_of_day * SECONDS_PER_HOUR)


def floor_to_interval(seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval_seconds``."""
    return floor(seconds / interval_seconds) * interval_seconds


def midnight_epoch(day: Column) -> Column:
    """Return the start of ``day`` in epoch seconds."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def epoch_seconds(time: Column) -> Column:
    """Convert ``time`` to epoch seconds, rounded down, with no time zone adjustment."""
    seconds = hour(time) * SECONDS_PER_HOUR + minute(time) * 60 + second(time)
    return midnight_epoch(time.cast("date")) + seconds


def epoch_micros(time: Column) -> Column:
    """Convert ``time`` to epoch microseconds, with no time zone adjustment."""
    return ((time - time_literal(EPOCH)).cast("decimal(18,6)") * MICROS).cast("long")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return time_literal(EPOCH) + seconds.cast("interval second")


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal, truncated to whole seconds."""
    return expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def time_literal(time: datetime) -> Column:
    """Convert a naive datetime to a timestamp literal, with no time zone adjustment."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def to_shop_time(utc_time: Column) -> Column:
    """Convert a UTC timestamp to shop local time."""
    return utc_time + interval(SHOP_UTC_OFFSET)


def to_utc(shop_time: Column) -> Column:
    """Convert a timestamp in shop local time to UTC."""
    return shop_time - interval(SHOP_UTC_OFFSET)


def wall_clock(run_at: datetime | None = None, zone: str = SHOP_ZONE) -> datetime:
    """Return ``run_at`` (default: now) as a naive local datetime in ``zone``.

    A naive input is assumed to be in that time zone already.
    """
    run_at = run_at or datetime.now(ZoneInfo(zone))
    if run_at.tzinfo is None:
        return run_at
    return run_at.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def start_of_hour(time: datetime) -> datetime:
    """Truncate ``time`` to the hour."""
    return time.replace(minute=0, second=0, microsecond=0)
