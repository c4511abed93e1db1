"""Aggregate expressions: ANSI-safe correlation, pooled means and distinct-count sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences between means below this tolerance are floating-point error caused by summation order.
MEAN_TOLERANCE = 1e-9

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def pearson(x: str, y: str, tolerance: float = 0.0) -> Column:
    """Compute the Pearson correlation of two non-null columns.

    Return null if there are fewer than two rows or either column's range is at most ``tolerance``. Spark's ``corr``
    raises a division-by-zero error on a constant column in ANSI mode, even when guarded by a ``CASE``.
    """
    x_varies, y_varies = (
        F.max(column).cast("double") - F.min(column) > tolerance for column in (x, y)
    )
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(x_varies & y_varies & ~F.isnan(correlation), correlation)


def pooled_mean(sum_col: str, count_col: str) -> Column:
    """Compute the overall mean from partial sums and counts, returning null if there are no values."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def hash_or_null(column: Column | str) -> Column:
    """Compute a 64-bit hash, preserving nulls. Sketches support few types and would ignore empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def distinct_sketch(column: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null ids or hashes."""
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a column of sketches and estimate the overall distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
