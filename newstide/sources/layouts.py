"""Delivery-time partition layouts for raw tables, and partition pruning by time range."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.functions.stamps import stamp_number, timestamp_literal


@dataclass(frozen=True)
class PartitionLayout:
    """A mapping from ``batch_ts`` to a table's partition folders, whose names sort chronologically."""

    column: str
    data_type: str
    of_column: Callable[[Column], Column]
    of_instant: Callable[[datetime], object]
    folder_start: Callable[[datetime], datetime]


# One partition per slice, for the short retention window that the loader maintains.
BY_SLICE = PartitionLayout(
    "slice",
    "bigint",
    of_column=stamp_number,
    of_instant=lambda ts: int(f"{ts:%Y%m%d%H%M%S}"),
    folder_start=lambda ts: ts.replace(microsecond=0),
)

# One partition per delivery day, for long-term history.
BY_DAY = PartitionLayout(
    "batch_date",
    "date",
    of_column=lambda column: column.cast("date"),
    of_instant=datetime.date,
    folder_start=lambda ts: datetime.combine(ts.date(), time()),
)


def filter_by_delivery_time(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter to rows with ``since <= batch_ts < before``, pruning partitions outside that range."""
    layouts = [layout for layout in (BY_SLICE, BY_DAY) if layout.column in df.columns]
    if since:
        df = df.filter(F.col("batch_ts") >= timestamp_literal(since))
        for layout in layouts:
            df = df.filter(F.col(layout.column) >= layout.of_instant(since))
    if before:
        df = df.filter(F.col("batch_ts") < timestamp_literal(before))
        for layout in layouts:
            df = df.filter(
                F.col(layout.column) <= layout.of_instant(before - timedelta.resolution)
            )
    return df
