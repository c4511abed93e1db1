"""Conversions for the feeds' numeric timestamps (YYYYMMDDHHMMSS) and date keys (YYYYMMDD).

All times are UTC and stored as ``timestamp_ntz``, so results do not depend on the session time zone.
Timestamp components are extracted with integer arithmetic, which is faster than string formatting and parsing.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
HOUR_SECONDS = 3600


def _timestamp_parts_sql(ts_expr: str) -> list[str]:
    """Return SQL expressions for the year, month, day, hour, minute and second of a 14-digit timestamp."""
    return [
        f"int({ts_expr} div {10**10})",
        *(f"int({ts_expr} div {10**power} % 100)" for power in (8, 6, 4, 2, 0)),
    ]


def _is_valid_timestamp_sql(ts_expr: str) -> str:
    year, month, day, hour, minute, second = _timestamp_parts_sql(ts_expr)
    is_day_in_month = f"({day} <= 28 OR try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0) IS NOT NULL)"
    is_valid_time = f"{hour} < 24 AND {minute} < 60 AND {second} < 60"
    is_valid = f"{month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {is_day_in_month} AND {is_valid_time}"
    # Use CASE to guard the casts against year overflow, since the optimizer may reorder AND predicates.
    return f"CASE WHEN {ts_expr} < {10**13} THEN false WHEN {ts_expr} < {10**14} THEN {is_valid} ELSE false END"


def _try_make_timestamp(ts_expr: str) -> Column:
    parts = ", ".join(_timestamp_parts_sql(ts_expr))
    return F.expr(
        f"IF({_is_valid_timestamp_sql(ts_expr)}, try_make_timestamp_ntz({parts}), NULL)"
    )


def is_valid_timestamp(column: str) -> Column:
    """Check whether a numeric timestamp has 14 digits and is a valid date and time. Null returns false."""
    return F.expr(_is_valid_timestamp_sql(f"`{column}`"))


def parse_timestamp(column: str) -> Column:
    """Parse a numeric timestamp as ``timestamp_ntz``, returning null if it is invalid."""
    return _try_make_timestamp(f"`{column}`")


def timestamp_to_date_key(column: str) -> Column:
    """Extract the YYYYMMDD date key from a numeric timestamp, returning null if the timestamp is invalid."""
    return F.when(is_valid_timestamp(column), F.expr(f"int(`{column}` div 1000000)"))


def truncate_to_hour(column: str) -> Column:
    """Truncate a valid numeric timestamp to the start of the hour."""
    return F.expr(f"`{column}` div 10000 * 10000")


def parse_date_key(column: str) -> Column:
    """Parse a date key, returning null unless it is a valid 8-digit date."""
    return _try_make_timestamp(f"(bigint(`{column}`) * 1000000)").cast("date")


def to_date_key(time: Column) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer."""
    return F.year(time) * 10_000 + F.month(time) * 100 + F.day(time)


def stamp_number(time: Column) -> Column:
    """Convert a timestamp to a YYYYMMDDHHMMSS integer."""
    hhmmss = F.hour(time) * 10_000 + F.minute(time) * 100 + F.second(time)
    return to_date_key(time).cast("bigint") * 1_000_000 + hhmmss


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a UTC datetime. Plain ``F.lit`` would use the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Convert a UTC timestamp to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(EPOCH), time)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a UTC timestamp."""
    return timestamp_literal(EPOCH) + F.lit(timedelta(seconds=1)) * seconds


def to_zoned(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the zoned ``timestamp`` that watermarks require, at second precision."""
    return F.timestamp_seconds(epoch_seconds(time))


def from_zoned(timestamp: Column) -> Column:
    """Convert a zoned ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`to_zoned`."""
    return from_epoch_seconds(F.unix_seconds(timestamp))


def delivery_date() -> Column:
    """Return the UTC date of ``batch_ts``, aliased as ``batch_date``."""
    return F.col("batch_ts").cast("date").alias("batch_date")
