"""Event time and watermarks for streams that arrive in delivery order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.functions.stamps import parse_timestamp, to_zoned

ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(hours=24)


def filter_near_delivery_time(
    df: DataFrame, source_col: str, event_time_col: str, tolerance: timedelta
) -> DataFrame:
    """Parse ``source_col`` into ``event_time_col`` and keep rows with a valid time within ``tolerance`` of delivery."""
    return df.withColumn(event_time_col, parse_timestamp(source_col)).filter(
        F.abs(F.col("batch_ts") - F.col(event_time_col)) <= F.lit(tolerance)
    )


def with_watermark(
    df: DataFrame, source_col: str, event_time_col: str, tolerance: timedelta
) -> DataFrame:
    """Apply :func:`filter_near_delivery_time` and set a watermark on ``event_time_col``.

    One row may be ``tolerance`` ahead of its delivery time and the next equally far behind. The watermark delay is
    therefore twice the tolerance, plus one second because a row exactly at the watermark counts as late. No row that
    passes the filter is dropped, regardless of micro-batch boundaries.
    """
    filtered = filter_near_delivery_time(
        df, source_col, event_time_col, tolerance
    ).withColumn(event_time_col, to_zoned(F.col(event_time_col)))
    return filtered.withWatermark(
        event_time_col, f"{2 * int(tolerance.total_seconds()) + 1} seconds"
    )
