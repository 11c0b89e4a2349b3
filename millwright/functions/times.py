"""Helpers for ``timestamp_ntz`` arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, pmod, unix_micros

from millwright.functions.numbers import as_column

MINUTE, HOUR, DAY = 60, 3_600, 86_400
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_time_range(
    ts: Column | str,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
) -> Column:
    """Return true if the timestamp is in ``[start, end)``. Both bounds are optional."""
    ts = as_column(ts)
    in_range = ts.isNotNull()
    if start is not None:
        in_range &= ts >= timestamp_literal(start)
    if end is not None:
        in_range &= ts < timestamp_literal(end)
    return in_range


def on_day(ts: Column | str, day: date) -> Column:
    """Return true if the timestamp falls on ``day``. Uses a range filter to allow Parquet predicate pushdown."""
    return in_time_range(ts, day, day + timedelta(days=1))


def to_utc(ts: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``, matching the tables' timestamps."""
    return timestamp_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(ts)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def milliseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole milliseconds, rounded down."""
    return floor(seconds_between(start, end) * 1000).cast("bigint")


def bin_start(ts: Column | str, bin_seconds: Column | int) -> Column:
    """Floor a timestamp to the start of its bin. Bins are ``bin_seconds`` wide and aligned to the Unix epoch."""
    epoch_seconds = floor(seconds_between(timestamp_literal(EPOCH), ts)).cast("bigint")
    return timestamp_literal(EPOCH) + expr("INTERVAL 1 SECOND") * (
        epoch_seconds - pmod(epoch_seconds, bin_seconds)
    )
