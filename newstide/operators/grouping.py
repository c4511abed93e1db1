"""Grouping and aggregation helpers for reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets per shuffle partition used for skew detection.
BUCKETS_PER_PARTITION = 16

# A bucket is skewed if it exceeds both this fraction of the mean rows per shuffle partition and this row count.
SKEW_MIN_SHARE = 0.25
SKEW_MIN_ROWS = 100


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Count rows by ``keys`` into ``output_col``; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def sum_by(df: DataFrame, keys: Sequence[Column | str], *columns: str) -> DataFrame:
    """Sum ``columns`` by ``keys``, preserving the column names."""
    return df.groupBy(*keys).agg(*(F.sum(column).alias(column) for column in columns))


def collect_distinct_values(df: DataFrame, column: Column) -> list:
    """Collect the distinct non-null values of a low-cardinality expression, such as a partition column."""
    return df.agg(F.collect_set(column)).first()[0]


def explode_columns(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Emit one row per non-null value of ``columns``, as ``output_col``, in a single scan instead of a union."""
    any_not_null = " OR ".join(f"`{column}` IS NOT NULL" for column in columns)
    return filter_not_null(
        df.filter(any_not_null).withColumn(output_col, F.explode(F.array(*columns))),
        output_col,
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that adaptive query execution would coalesce into a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def is_skewed_key(df: DataFrame, *keys: str) -> Column:
    """Return a predicate matching all rows whose ``keys`` would skew a shuffle partition, with few false positives.

    Rows are counted per hash bucket, so the data collected to the driver grows with neither rows nor distinct keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.hash(*keys), F.lit(BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(count_by(df, [bucket], "size").collect())
    threshold = max(
        SKEW_MIN_SHARE * sum(bucket_sizes.values()) / num_partitions, SKEW_MIN_ROWS
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        report_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
