"""Rankings and percentiles that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstide.scratch import materialize


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, which should break all ties. Each task emits at most ``k`` rows."""
    return df.orderBy(*order_by).limit(k)


def ranked_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Like :func:`top_k`, with a 1-based ``ranking`` computed after the limit, over at most ``k`` rows."""
    return top_k(df, order_by, k).withColumn(
        "ranking", F.row_number().over(Window.orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a 1-based ``ranking``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranking = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("ranking", ranking).filter(F.col("ranking") <= k)


def filter_min_per_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Keep all rows tied for their group's minimum ``value_col``. Nulls sort first, and null keys form a group.

    Ties are unbounded, and a ``rank`` window would shuffle all of a group's ties to one task. Instead, the
    minimums are aggregated first and the rows are filtered with a semi join.
    """
    min_value = F.when(F.count(value_col) == F.count("*"), F.min(value_col))
    minimums = materialize(
        df.groupBy(F.col(group_col).alias("floor_of")).agg(min_value.alias("floor")),
        "lowest",
    )
    is_group_min = F.col(group_col).eqNullSafe(F.col("floor_of")) & F.col(
        value_col
    ).eqNullSafe(F.col("floor"))
    return df.join(minimums, is_group_min, "left_semi")


def compute_percentiles(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's total ``count_col`` and the named nearest-rank ``percentiles`` of ``value_col``.

    ``histogram`` has one row per group and value. The result is exact, and tasks only sort the distinct values.
    """
    window = Window.partitionBy(group_col).orderBy(value_col)
    frame_ends = {"covered": Window.currentRow, "whole": Window.unboundedFollowing}
    cumulative = histogram.withColumns(
        {
            name: F.sum(count_col).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )
    percentile_exprs = (
        F.min(
            F.when(100 * F.col("covered") >= percent * F.col("whole"), F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return cumulative.groupBy(group_col).agg(
        F.sum(count_col).alias(count_col), *percentile_exprs
    )
