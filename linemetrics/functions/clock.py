"""Date and time arithmetic in UTC.

``date_trunc`` and casts between TIMESTAMP and TIMESTAMP_NTZ depend on the session time zone.
These expressions use epoch offsets instead, so results are the same in any session.
"""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemetrics.functions.reuse import reused

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_DECIMAL_TYPE = "decimal(20,6)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return F.expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def utc_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.astimezone(UTC).replace(tzinfo=None)}'")


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add a number of microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded down (negative before 1970)."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def hour_start(hour_index: Column) -> Column:
    """Convert an hourly :func:`period_index` to its UTC start time, as a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + interval_literal(HOUR) * hour_index


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


@reused
def event_hour() -> Column:
    """Return the index of the UTC hour in which the event started."""
    return period_index("event_time", HOUR)


@reused
def event_date() -> Column:
    """Return the UTC date on which the event started."""
    return utc_date("event_time")


@reused
def event_end() -> Column:
    """Return the event's end timestamp."""
    return add_micros(
        "event_time", (F.col("cycle_time_sec") * to_micros(SECOND)).cast("long")
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the local date of a timestamp in ``time_zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to exact decimal seconds."""
    return (microseconds * Decimal("0.000001")).cast(_SECONDS_DECIMAL_TYPE)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, with microsecond precision."""
    return (end - start).cast(_SECONDS_DECIMAL_TYPE)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch seconds, with microsecond precision."""
    return seconds_between(F.expr(_EPOCH), timestamp)
