"""Read and overwrite selected partitions of a Parquet table without accessing files in other partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newstide.files import list_folder, make_folder


def partition_folder_name(column: str, value: object) -> str:
    """Return Spark's folder name for a numeric or date partition value."""
    return f"{column}={value}"


def _list_existing_folders(
    spark: SparkSession, path: str, column: str, values: Collection
) -> list[str]:
    folder_names = {partition_folder_name(column, value) for value in values}
    return (
        [f"{path}/{name}" for name in sorted(folder_names & list_folder(spark, path))]
        if folder_names
        else []
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    column: str,
    values: Collection,
) -> DataFrame:
    """Read the partitions where ``column`` is in ``values``, avoiding the full file listing a filter would need."""
    folders = _list_existing_folders(spark, path, column, values)
    reader = spark.read.schema(schema)
    # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
    return (
        reader.option("basePath", path).parquet(*folders)
        if folders
        else reader.parquet().limit(0)
    )


def repartition_for_write(
    rows: DataFrame, *columns: str, split_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Repartition by ``columns`` to avoid small files; large partitions are still split across tasks.

    Rows that also match on ``split_by`` are co-located in one task, so they can be compared without another shuffle.
    """
    return (
        rows.repartitionByRange(*columns, *split_by)
        if split_by
        else rows.hint("rebalance", *columns)
    )


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` partitioned by ``columns``, using dynamic partition overwrite."""
    make_folder(rows.sparkSession, path)
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*columns).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, claimed: Collection = ()
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate any ``claimed`` partitions that receive no rows."""
    spark = rows.sparkSession
    files_before = {
        folder: list_folder(spark, folder)
        for folder in _list_existing_folders(spark, path, column, claimed)
    }
    overwrite_partitions(rows, path, column)
    for folder, files in files_before.items():
        # Every write generates new file names, so an unchanged listing means the partition received no rows.
        if list_folder(spark, folder) == files:
            rows.drop(column).limit(0).write.mode("overwrite").parquet(folder)
