"""Operators for time series with at most one row per key and tick.

A *tick* is an integer index of a time period, such as an hour or a day. Inputs are pre-aggregated, so the
size of a window partition is bounded by the time range rather than by the key's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def tick_range_window(key: str, tick_col: str, start: int, end: int) -> WindowSpec:
    """Return a per-key window from tick offset ``start`` to ``end``; missing ticks count toward the range."""
    return Window.partitionBy(key).orderBy(tick_col).rangeBetween(start, end)


def trailing_rows_window(key: str, order_by: str, num_rows: int) -> WindowSpec:
    """Return a per-key window over the last ``num_rows`` rows, including the current row, regardless of time gaps."""
    return Window.partitionBy(key).orderBy(order_by).rowsBetween(1 - num_rows, 0)


def with_next_tick(
    series: DataFrame, tick_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next tick's ``value_col`` to an unkeyed series as ``output_col``, or null if that tick is missing.

    Each row is also grouped under the preceding tick, which avoids both the second scan of a self-join and
    a single-partition window.
    """
    is_current = F.col("ahead") == 0
    paired = (
        series.select(
            F.struct("*").alias("row"), F.explode(F.lit([0, 1])).alias("ahead")
        )
        .groupBy(F.col("row")[tick_col] - F.col("ahead"))
        .agg(
            F.first(F.when(is_current, F.col("row")), ignorenulls=True).alias("own"),
            F.first(
                F.when(~is_current, F.col("row")[value_col]), ignorenulls=True
            ).alias(output_col),
        )
    )
    return paired.filter(F.isnotnull("own")).select("own.*", output_col)


def find_gaps(series: DataFrame, keys: Sequence[str], tick_col: str) -> DataFrame:
    """Return the first and last missing tick (``first_silent``, ``last_silent``) of each gap in a key's series."""
    prev_tick = F.lag(tick_col).over(Window.partitionBy(*keys).orderBy(tick_col))
    gaps = series.select(
        *keys,
        (prev_tick + 1).alias("first_silent"),
        (F.col(tick_col) - 1).alias("last_silent"),
    )
    return gaps.filter("first_silent <= last_silent")


def compute_sliding_totals(
    series: DataFrame, key: str, tick_col: str, count_col: str, window_size: int
) -> DataFrame:
    """Return the ``total`` of each non-empty sliding window of ``window_size`` ticks, identified by its ``last_tick``.

    Each positive count is added to a running total at its own tick and subtracted ``window_size`` ticks later. The
    total is constant between these deltas, so individual windows are exploded only after the shuffle.
    """
    deltas = series.selectExpr(
        key,
        f"stack(2, `{tick_col}`, `{count_col}`, `{tick_col}` + {window_size}, -`{count_col}`) AS (since, change)",
    )
    window = Window.partitionBy(key).orderBy("since")
    intervals = deltas.select(
        key,
        "since",
        F.lead("since").over(window).alias("before"),
        F.sum("change")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("total"),
    )
    return intervals.filter("total > 0 AND before > since").select(
        key,
        F.explode(F.sequence("since", F.col("before") - 1)).alias("last_tick"),
        "total",
    )
